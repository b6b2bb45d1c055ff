"""Fingerprints and the search for similar ones, against comparing all pairs of made-up documents."""

import random

from playlytics.llm.fingerprints import common_words, fingerprint, likeness, signatures, similar_documents

ANCHORS = frozenset("the and at in a of".split())


def test_fingerprints_follow_the_words_after_common_ones():
    text = "The quick fox and the lazy dog met at a river in spring"
    assert fingerprint(text, ANCHORS) == fingerprint(text.upper(), ANCHORS) != fingerprint(text + " again", ANCHORS)
    assert likeness(text, text, ANCHORS) == 1.0 and likeness("", "", ANCHORS) == 1.0 and likeness(text, "", ANCHORS) == 0.0
    assert 0.3 < likeness(text, text.replace("river", "lake"), ANCHORS) < 1.0
    assert fingerprint("", ANCHORS) != fingerprint("the", ANCHORS) != fingerprint("of the", ANCHORS)


def test_texts_with_few_anchors_are_judged_as_a_whole():
    one = "мы живём " + " ".join(f"слово{i}" for i in range(40))
    other = "мы живём " + " ".join(f"дело{i}" for i in range(40))
    assert fingerprint(one, ANCHORS) != fingerprint(other, ANCHORS) and likeness(one, other, ANCHORS) == 0.0
    assert likeness(one, one.replace("слово30", "дом"), ANCHORS) > 0.7


def test_common_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([(1, "Die Äpfel, die DIE"), (2, "und äpfel und x"), (None, None)], "doc_id long, text string")
    assert common_words(docs, 3) == {"die", "und", "äpfel"} and common_words(docs.limit(0)) == frozenset()


def test_similar_documents_equal_brute_force(spark):
    pick = random.Random(7)
    words = [*ANCHORS] * 3 + [f"w{i}" for i in range(60)]
    bases = [pick.choices(words, k=pick.randint(3, 60)) for _ in range(12)]
    texts = {}
    for i in range(160):
        text = list(pick.choice(bases))
        for _ in range(pick.randint(0, 12)):
            text[pick.randrange(len(text))] = pick.choice(words)
        texts[i] = " ".join(text[: pick.choice([len(text), len(text), 30])])
    texts |= {200: "", 201: "", 202: "но " * 9, 203: "но " * 9}
    docs = spark.createDataFrame([*texts.items(), (None, texts[0]), (300, None)], "doc_id long, text string").repartition(4)
    for least in (0.3, 0.5, 0.8):
        found = similar_documents(docs.filter("doc_id % 5 = 0 or doc_id > 200"), docs, ANCHORS, least).collect()
        wanted = {
            (a, b)
            for a in texts
            for b in texts
            if a != b and (a % 5 == 0 or a > 200) and signatures(texts[a], ANCHORS) and likeness(texts[a], texts[b], ANCHORS, least) > 0
        }
        assert {(r.wanted_id, r.doc_id) for r in found} == wanted and len(found) == len(wanted) > 5
