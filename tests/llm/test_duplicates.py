"""Removal of repeated text and grouping of near-duplicates, against plain versions on made-up documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playlytics.llm import near_duplicates, repeated_bytes
from playlytics.llm.line_chunks import remove_repeated_chunks
from playlytics.llm.near_duplicates import COORDINATES, Sketched, links, near_duplicate_groups
from playlytics.llm.repeated_bytes import remove_repeated_bytes

SCHEMA = "doc_id long, text string, start int, removed string, key int"


def _sentence(pick, words):
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(words))


def _docs(spark, texts):
    """Documents with further columns named like those that the operators use inside."""
    return spark.createDataFrame([(i, text, 1, "r", None) for i, text in texts], SCHEMA)


def _brute_cut(texts, length=100):
    seen, out = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            if window in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(window)
        out[i] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    return out


def test_repeated_bytes_equal_brute_force(spark):
    pick = random.Random(5)
    shared = [_sentence(pick, 40) for _ in range(4)]
    texts = [(0, None), (1, ""), (2, "é" * 400), (3, "é" * 120), (4, "ab" * 200), (5, "x" * 99), (6, "x" * 100)]
    for i in range(7, 60):
        parts = [pick.choice([_sentence(pick, 12), pick.choice(shared), pick.choice(shared)[k:]]) for k in range(4)]
        texts.append((i, pick.choice([" ", "\n"]).join(parts)))
    texts.append((60, texts[20][1]))
    pick.shuffle(texts)
    found = remove_repeated_bytes(_docs(spark, texts).repartition(5)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == _brute_cut(texts)


def test_repeated_bytes_of_repeated_rows_and_no_rows(spark):
    text = _sentence(random.Random(1), 60)
    found = remove_repeated_bytes(_docs(spark, [(1, text), (1, text), (None, text[:50])])).collect()
    assert sorted(bytes(r.kept).decode() for r in found) == sorted([text, text, text[:50]])
    assert remove_repeated_bytes(_docs(spark, [(1, text)]).limit(0)).collect() == []


def test_windows_that_come_in_many_pieces_are_sorted_together():
    run = np.zeros(1, repeated_bytes.RUN)
    run["end"] = 120
    pieces = pa.RecordBatch.from_pydict(
        {"part": [0] * 50, "items": [repeated_bytes._pack(run)] * 50, "bytes": [bytes(range(120))] * 50}
    )
    assert len(list(repeated_bytes._compare_windows(100, 1)(iter([pieces])))) <= 2


def test_map_of_places_stays_sparse(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "MAP_BITS", 18)
    places = np.random.default_rng(1).integers(0, 2**30, 60_000)
    marked = repeated_bytes._marked(spark.createDataFrame([(places.tobytes(),)], "items binary"))
    assert 0 < np.unpackbits(marked).mean() < 0.1


def test_later_copies_of_passages_go_wherever_they_stand(spark):
    pick = random.Random(2)
    passage = "\n".join(_sentence(pick, 5) for _ in range(40))
    own = {i: "\n".join(_sentence(pick, 5) for _ in range(3)) for i in range(4)}
    texts = [(i, f"{own[i]}\n{passage}\n{own[i][::-1]}") for i in range(4)] + [(8, None), (9, ""), (None, passage)]
    result = remove_repeated_chunks(_docs(spark, texts))
    assert result.columns == ["doc_id", "text", "start", "removed", "key"]
    found = {r.doc_id: r.text for r in result.collect()}
    assert found[0] == texts[0][1] and found[8] is None and found[9] == "" and found[None] == passage
    for i in (1, 2, 3):
        lines = found[i].split("\n")
        assert lines == [*own[i].split("\n"), *own[i][::-1].split("\n")]
    assert remove_repeated_chunks(_docs(spark, texts).limit(0)).collect() == []


def _brute_cut_lines(texts):
    seen, out = set(), {}
    for i, text in sorted(texts):
        lines = text.split("\n")
        gone = set()
        for at, pair in enumerate(zip(lines, lines[1:], strict=False)):
            gone |= {at, at + 1} if pair in seen else set()
            seen.add(pair)
        out[i] = "\n".join(line for at, line in enumerate(lines) if at not in gone)
    return out


def test_whole_passages_of_two_lines_or_more_go(spark):
    pick = random.Random(3)
    passages = [[_sentence(pick, 4) for _ in range(size)] for size in (1, 2, 2, 3, 4, 6, 12)]
    texts = [(100, "\n".join(passages[-1])), (101, "one line"), (102, "one line"), (103, "same\nsame\nsame\nsame")]
    for i in range(60):
        parts = [[_sentence(pick, 4)] + pick.choice(passages) for _ in range(3)]
        texts.append((i, "\n".join(line for part in parts for line in part)))
    found = {r.doc_id: r.text for r in remove_repeated_chunks(_docs(spark, texts).repartition(5)).collect()}
    assert found == _brute_cut_lines(texts)
    assert found[100] == "" and found[102] == "one line"


def test_blank_lines_go_only_inside_a_repeated_passage(spark):
    texts = [(1, "a\n\n\n\nb\nc"), (2, "own\n\n\nx\na\n\n\n\nb\nc\nend"), (3, "\n\n\n")]
    found = {r.doc_id: r.text for r in remove_repeated_chunks(_docs(spark, texts)).collect()}
    assert found == {1: texts[0][1], 2: "own\n\n\nx\nend", 3: "\n\n\n"}


@pytest.fixture
def near_texts():
    pick = random.Random(4)
    source = _sentence(pick, 200).split()
    texts = {1: " ".join(source), 2: " ".join(source)}
    for i in range(3, 40):  # each has another word changed, so they are like the source and less like each other
        changed = source.copy()
        changed[5 * i] = "changed"
        texts[i] = " ".join(changed).upper()
    texts |= {i: _sentence(pick, 100) for i in range(50, 80)}
    return texts | {90: None, 91: "", 92: "two words", 93: "Two words!", 94: "!!!"}


def test_near_duplicates_are_grouped_and_others_left_alone(spark, near_texts):
    found = {r.doc_id: r.group_id for r in near_duplicate_groups(_docs(spark, near_texts.items())).collect()}
    assert len(found) == len(near_texts)
    assert {found[i] for i in range(1, 40)} == {1}
    assert all(found[i] == i for i in [*range(50, 80), 90, 91, 92, 94]) and found[93] == 92
    assert near_duplicate_groups(_docs(spark, [(1, "a")]).limit(0)).collect() == []


def _groups(count, links):
    group = list(range(count))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    return {frozenset(i for i in range(count) if group[i] == g) for g in group}


@pytest.mark.parametrize("seed", range(5))
def test_texts_of_a_band_are_linked_as_if_all_were_compared(seed):
    pick = np.random.default_rng(seed)
    sketches = pick.integers(0, 9, (1, COORDINATES)).repeat(120, axis=0).astype(np.uint16)
    for i in range(1, 120):  # each is a changed copy of an earlier one, so there are chains as well as stars
        sketches[i] = sketches[pick.integers(0, i)]
        changed = pick.random(COORDINATES) < pick.uniform(0.05, 0.4)
        sketches[i, changed] = pick.integers(9, 999, changed.sum())
    every = [(a, b) for a in range(120) for b in range(a) if (sketches[a] == sketches[b]).mean() >= 0.74]
    found = list(links(Sketched(sketches), 0.74))
    assert {tuple(sorted(link)) for link in found} <= {tuple(sorted(link)) for link in every}
    assert _groups(120, found) == _groups(120, every)


def _shingle_counts(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


@pytest.mark.parametrize("block", [4096, 25])
def test_groups_are_those_of_exact_similarity(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block)
    pick = random.Random(6)
    texts = []
    for _ in range(4):  # pairs and chains of copies just above and below the bar, around a source each
        family = [_sentence(pick, 150).split()]
        for _ in range(45):
            copy = pick.choice(family[:3]).copy()
            for at in pick.sample(range(150), pick.randint(1, 6)):
                copy[at] = _sentence(pick, 1)
            family.append(copy)
        texts += [" ".join(words) for words in family]
    counts = [_shingle_counts(text) for text in texts]
    alike = [(a, b) for a in range(len(texts)) for b in range(a) if (counts[a] & counts[b]).total() >= 0.8 * (counts[a] | counts[b]).total()]
    found = near_duplicate_groups(_docs(spark, enumerate(texts)).repartition(3)).collect()
    assert _groups(len(texts), [(r.doc_id, r.group_id) for r in found]) == _groups(len(texts), alike)
    assert len(_groups(len(texts), alike)) > 8


def test_near_duplicates_of_repeated_rows(spark):
    found = near_duplicate_groups(_docs(spark, [(1, "one two"), (1, "one two"), (None, "one two"), (2, None)])).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (1, 1), (2, 2)]
