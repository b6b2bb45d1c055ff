"""Trained models by held-out accuracy on made-up texts; rules, mixing and their edge cases."""

import random

from pyspark.sql import functions as F

from playlytics.llm.languages import identify_language, train_languages
from playlytics.llm.mixing import flattened_weights, mix_sources, text_by_source
from playlytics.llm.quality_model import quality_score, train_quality
from playlytics.llm.quality_rules import COUNTS, at_most, choose_cutoffs, passes_rules, text_counts
from playlytics.llm.toxicity import toxicity_score, train_toxicity


def _words(pick, letters, n):
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n))


def test_toxic_words_are_learned(spark):
    pick = random.Random(1)  # made-up texts; "grr" stands for an insult
    rows = [(i, _words(pick, "abcde", 30) + " grr!" * (i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, None, 0)], "doc_id long, text string, label int")
    scored = docs.select("doc_id", "label", toxicity_score(F.col("text"), train_toxicity(docs.filter("doc_id < 600"))).alias("s"))
    fresh = scored.filter("doc_id between 600 and 799").collect()
    assert all((r.s >= 0.3) == r.label for r in fresh)
    assert scored.filter("s is null or s < 0 or s > 1").count() == 0
    none = train_toxicity(docs.limit(0))
    assert docs.select(toxicity_score(F.col("text"), none)).distinct().count() == 1


def test_languages_are_told_apart(spark):
    pick = random.Random(2)
    letters = {"xx": "abcde", "yy": "defgh", "zz": "éèmno"}
    rows = [(i, _words(pick, letters[lang], 12), lang) for i in range(300) for lang in letters]
    docs = spark.createDataFrame([*rows, (400, None, "xx"), (401, "12 !", "yy"), (402, "abc", None)], "doc_id long, text string, label string")
    model = train_languages(docs.filter("doc_id < 200"))
    found = docs.select("doc_id", "label", identify_language(F.col("text"), model).alias("f")).select("doc_id", "label", "f.*")
    fresh = found.filter("doc_id between 200 and 299").collect()
    assert sum(r.lang == r.label for r in fresh) >= 0.98 * len(fresh)
    assert {(r.lang, r.score) for r in found.filter("doc_id in (400, 401)").collect()} == {("und", 0.0)}
    nothing = train_languages(docs.limit(0))
    assert {r[0] for r in docs.select(identify_language(F.col("text"), nothing)["lang"]).collect()} == {"und"}


def test_quality_views_agree_on_fresh_pages(spark):
    pick = random.Random(3)
    rows = []
    for i in range(600):
        bad = i % 3 == 0
        text = _words(pick, "abcdefg", 60)
        label = None if i % 2 else int(not bad)
        rows.append((i, text.upper() + "!!" if bad else text, None, "forum" if bad else "press", 5, label, int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, label int, truth int")
    found = docs.select("truth", quality_score(train_quality(docs.filter("doc_id < 400"))).alias("q"), "doc_id")
    assert all((r.q.score > 0.5) == r.truth for r in found.filter("doc_id >= 400").collect())
    assert {r.q.score for r in docs.select(quality_score(train_quality(docs.limit(0))).alias("q")).collect()} == {0.5}


def test_views_teach_each_other_from_all_documents(spark):
    # Made-up pages: the text tells bad ones from the start, the source only through what the text teaches.
    pick, rows = random.Random(6), []
    for i in range(3000):
        bad = i % 3 == 0
        text = _words(pick, "abcdefg", 40)
        source = "old" if i < 100 else "spam" if bad else "press"
        rows.append((i, text.upper() + "!!" if bad else text, None, source, 5, int(not bad) if i < 100 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, label int")
    new = docs.filter("doc_id >= 2900").withColumn("text", F.lit("neither"))
    found = new.select("source", quality_score(train_quality(docs.filter("doc_id < 2900"), max_taught=20)).alias("q")).collect()
    scores = {source: {r.q.page_score for r in found if r.source == source} for source in ("spam", "press")}
    assert max(scores["spam"]) < 0.5 < min(scores["press"])


def test_counts_equal_brute_force(spark):
    pick = random.Random(8)
    parity = "".join("ab"[n.bit_count() % 2] for n in range(1024))  # long regular lines that simple hashes confuse
    texts = [f"{parity}\n{parity.translate(str.maketrans('ab', 'ba'))}\n", f"{parity} {parity}"]
    for _ in range(200):
        lines = [" ".join(pick.choices(["a", "b", "#", "é", "\t"], k=pick.randint(0, 5))) for _ in range(pick.randint(0, 12))]
        texts.append("\n".join(lines))
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", text_counts(F.col("text")).alias("c"))
    for text, found in rows.collect():
        words, lines = text.encode().split(), [line for line in text.split("\n") if line.encode().split()]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + n for k, window in enumerate(windows) if windows.count(window) > 1 for n in range(3)}
        assert (found.n_words, found.n_dup_lines, found.n_repeat_words) == (len(words), len(lines) - len(set(lines)), len(repeated))


def test_counts_of_a_small_text(spark):
    text = "a b c\n#x | a b c\n\na b c\n \ta\xa0b É"
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(text_counts(F.col("text")).alias("c")).collect()
    # 13 words; # and | are symbols; one line comes twice; the window "a b c" stands three times;
    # only ASCII capitals count.
    assert [rows[0].c[name] for name in COUNTS] == [13, 16, 2, 1, 9, 4, 0]
    assert all(not any(r.c) for r in rows[1:])


def test_cutoffs_need_enough_good_documents(spark):
    assert abs(at_most(1, 3, 0.5) - 0.5) < 1e-12 and at_most(3, 3, 0.2) == 1.0
    rows = [("en", 100, 500, s, 0, 0, 5, 0, label) for label, s in ((1, 0), (0, 90)) for _ in range(1500)]
    rows += [(None, 100, 500, s, 0, 0, 5, 0, label) for label, s in ((1, 0), (0, 90)) for _ in range(20)]
    kind = ", ".join(["lang string", *(f"{name} long" for name in COUNTS), "label int"])
    docs = spark.createDataFrame(rows, kind)
    cutoffs = choose_cutoffs(docs, "lang")
    assert [(s, m) for s, m, _ in cutoffs] == [("en", "symbols")]
    kept = docs.filter(passes_rules(F.col("lang"), cutoffs)).groupBy("lang", "label").count().collect()
    assert {tuple(r) for r in kept} == {("en", 1, 1500), (None, 1, 20), (None, 0, 20)}


def test_mix_reaches_its_weights_and_repeats_itself(spark):
    rows = [(i, "x" * 50, "big" if i % 10 else None, 7) for i in range(20_000)] + [(None, None, "none", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    sizes = text_by_source(docs)
    assert sizes == {"big": 900_000, None: 100_000}
    mixed = mix_sources(docs, {"big": 1.0, None: 3.0}, sizes)
    counts = {r[0]: r[1] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 5_000) < 350 and abs(counts[None] - 15_000) < 700
    again = mix_sources(docs.repartition(7), {"big": 1.0, None: 3.0}, sizes)
    assert mixed.exceptAll(again).count() == 0 and mixed.columns == docs.columns
    first = [r.doc_id for r in mixed.limit(200).collect()]
    assert first != sorted(first)
    assert abs(sum(flattened_weights(sizes).values()) - 1) < 1e-9
