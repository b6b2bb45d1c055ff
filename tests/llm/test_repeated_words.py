"""Removal of repeated word windows, against a plain version on made-up documents."""

import random
from collections import Counter

from playlytics.llm.repeated_words import remove_repeated_words

SCHEMA = "doc_id long, text string, start int, place string, spans int, anchor string"


def _docs(spark, texts):
    """Documents with further columns named like those that the operator uses inside."""
    return spark.createDataFrame([(i, text, 1, "p", None, "a") for i, text in texts], SCHEMA)


def _brute(texts, length=35):
    words = {i: (text or "").encode().split() for i, text in texts}
    windows = {i: [tuple(own[k : k + length]) for k in range(len(own) - length + 1)] for i, own in words.items()}
    seen = Counter(window for own in windows.values() for window in own)
    out = {}
    for i, own in words.items():
        gone = {k + n for k, window in enumerate(windows[i]) if seen[window] > 1 for n in range(length)}
        out[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return out


def _found(docs):
    return {
        r.doc_id: (r.n_words, sum(s.end - s.start for s in r.removed), r.kept) for r in remove_repeated_words(docs).collect()
    }


def test_repeated_windows_equal_brute_force(spark):
    pick = random.Random(3)

    def made(count):
        return [pick.choice(["to", "and", "é", "of", "Of", "x" * 200]) + pick.choice("abcdefgh,.") for _ in range(count)]

    passages = [made(n) for n in (34, 35, 36, 70, 300)]
    texts = [(0, None), (1, ""), (2, " \n\x0b "), (3, "a " * 34), (4, "b " * 35), (5, "c\t" * 36), (6, "d e " * 60), (-7, "\x1f\xa0 " * 40)]
    for i in range(10, 80):
        parts = [made(pick.randint(0, 30))]
        for _ in range(pick.randint(0, 3)):
            passage = pick.choice(passages)
            cut = passage[pick.randint(0, 3) :] if pick.random() < 0.5 else passage[: len(passage) - pick.randint(0, 40)]
            parts += [cut, made(pick.randint(0, 40))]
        texts.append((i, pick.choice([" ", "\n", " \r\n"]).join(word for part in parts for word in part)))
    texts += [(90 + i, texts[20][1]) for i in range(4)]
    pick.shuffle(texts)
    assert _found(_docs(spark, texts).repartition(6)) == _brute(texts)


def test_rows_that_share_an_id_are_not_copies(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = _docs(spark, [(1, text), (1, text), (None, "short")])
    assert _found(docs) == {1: (50, 0, text), None: (1, 0, "short")}
    assert _found(docs.limit(0)) == {}
    copied = remove_repeated_words(docs.union(_docs(spark, [(2, text), (1, "a b"), (None, text)]))).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.kept) for r in copied) == [
        (0, 1, ""), (0, 50, ""), (1, 2, ""), (1, 50, ""), (1, 50, ""), (2, 50, "")
    ]
