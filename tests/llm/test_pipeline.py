"""Each stage of the corpus pipeline on made-up documents with missing ids, repeated rows and further columns."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, doc int"


def _sentence(pick, letters="abcdef", words=30):
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(words))


def _docs(spark, rows):
    """Documents from (doc_id, text, lang, source), with columns named like those used inside."""
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "l", 1) for i, t, lang, source in rows], SCHEMA)


def _run(stage, docs):
    found = stage(docs.sparkSession, docs, "")
    assert found.columns == docs.columns
    assert stage(docs.sparkSession, docs.limit(0), "").count() == 0
    return found.collect()


def test_language_stage_keeps_texts_with_letters(spark):
    pick, letters = random.Random(1), {"xx": "abcde", "yy": "vwxyz"}
    rows = [(2 * i + k, _sentence(pick, letters[lang]), lang, "s") for i in range(60) for k, lang in enumerate(letters)]
    odd = [(None, _sentence(pick, "abcde"), None, "s"), (500, None, "xx", "s"), (501, "", "xx", "s"), (502, "12 - 7", "yy", "s"), rows[0]]
    found = _run(pipeline.keep_known_languages, _docs(spark, [*rows, *odd]))
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, *_ in [*rows, rows[0], odd[0]])
    assert {r.lang for r in found if r.doc_id is None} == {"xx"}


def test_language_stage_looks_at_each_text_once(spark, capsys):
    pick = random.Random(5)
    docs = _docs(spark, [(i, _sentence(pick), "xx", "s") for i in range(20)])
    pipeline.keep_known_languages(spark, docs, "").explain("simple")
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_line_stage_cuts_later_copies_of_passages(spark):
    pick = random.Random(2)
    passage, own = "\n".join(_sentence(pick, words=5) for _ in range(4)), _sentence(pick)
    rows = [(1, passage, "x", "s"), (2, f"{own}\n{passage}", "x", "s"), (3, passage, "x", "s"), (4, None, "x", "s"), (5, " ", "x", "s")]
    found = _run(pipeline.cut_repeated_passages, _docs(spark, [*rows, (None, passage, "x", "s")]))
    assert sorted((r.doc_id or 0, r.text, r.n_chars) for r in found) == [
        (0, passage, len(passage)), (1, passage, len(passage)), (2, own, len(own))
    ]


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    pick = random.Random(3)
    one, other = _sentence(pick, words=60), _sentence(pick, words=60)
    rows = [(4, one, "x", "s"), (7, f"{one} more", "x", "s"), (5, other, "x", "s"), (5, other, "x", "s"), (None, one, "x", "s"), (None, one, "x", "s")]
    found = _run(pipeline.keep_one_of_near_duplicates, _docs(spark, rows))
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted([(0, one), (0, one), (4, one), (5, other)])


def test_mixing_stage_repeats_small_sources(spark):
    pick = random.Random(4)
    rows = [(i, _sentence(pick), "x", None if i % 10 == 0 else "big") for i in range(2000)] + [(None, None, "x", "empty")]
    found = _run(pipeline.mix, _docs(spark, rows))
    assert 230 < sum(r.source is None for r in found) < 450 and not any(r.source == "empty" for r in found)


def test_encoding_stage_gives_back_the_text(spark):
    rows = [(1, "Two words", "x", "s"), (1, "Two words", "x", "s"), (None, "é", "x", "s"), (3, None, "x", "s"), (4, "", "x", "s")]
    found = pipeline.encode(spark, _docs(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in found) == [(0, "é"), (1, "Two words"), (1, "Two words"), (3, ""), (4, "")]


@pytest.mark.parametrize("scale", ["odd"])
def test_all_stages_over_stored_tables(spark, scale):
    from tests.conftest import tables_dir

    assert pipeline.run(spark, tables_dir(scale)).count() > 100
