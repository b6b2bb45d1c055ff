"""Near-duplicate documents by weighted minwise signatures of their word shingles.

Signatures are drawn with darts (DartMinHash). Every shingle has its own random
darts, each with a height and a coordinate of the signature, and a coordinate
keeps the lowest dart of the text's shingles. Two texts agree in a coordinate as
often as their shingles, counted with repeats, overlap (weighted Jaccard
similarity), and a text needs some hundred darts in all, not one for each
shingle and coordinate.

Texts that agree in all rows of a band and in about enough coordinates are put
into one neighbourhood. Within it, shingles are counted to find which texts are
similar indeed. Texts with the same shingles are one, whatever the number of copies.
"""

from collections.abc import Iterator
from math import exp, factorial, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.text_arrays import chains, mix, slices, words
from playlytics.operators.graph import connected_components
from playlytics.session import work_dir

SHINGLE_WORDS = 5
COORDINATES, BAND_ROWS = 128, 5
SIMILARITY = 0.8
#: A signature estimates the similarity to about 0.035; a pair is let go only where it seems this much too low.
LEEWAY = 0.15
ROWS_AT_ONCE = 512
#: A larger band or neighbourhood is dealt into blocks of about this size, and every two blocks are compared.
BLOCK_ROWS, BLOCK_CHARS = 4096, 1 << 24

#: Enough darts that all but a few texts fill every coordinate at the first throw.
DARTS = COORDINATES * (log(COORDINATES) + 3)
_UNIT = 1 << 48  # one unit of height; what is over it are whole units
_AT_MOST = np.cumsum([exp(-1) / factorial(n) for n in range(16)])
_EMPTY = np.uint64(2**64 - 1)


def _shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of each shingle; the nth occurrence in a row is an element of its own.

    A text with fewer words than a shingle has is one shingle itself.
    """
    hashes, rows = words(data, bounds)
    found, starts = chains(hashes, rows, tuple(range(SHINGLE_WORDS)))
    owners = rows[starts]
    counts = np.bincount(rows, minlength=len(bounds) - 1)
    short = (counts > 0) & (counts < SHINGLE_WORDS)
    heads = np.cumsum(counts) - counts
    if short.any():
        place = np.arange(len(hashes)) - heads[rows]
        parts = mix(hashes + place.astype(np.uint64))[short[rows]]
        first = np.cumsum(counts[short]) - counts[short]
        found = np.append(found, mix(np.add.reduceat(parts, first)))
        owners = np.append(owners, np.flatnonzero(short))
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    changed = np.ones(len(found), bool)
    changed[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    runs = np.flatnonzero(changed)
    occurrence = np.arange(len(found)) - runs[np.cumsum(changed) - 1]
    return mix(found + occurrence.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)), owners


def _throw(elements: np.ndarray, rows: np.ndarray, height: np.ndarray, out: np.ndarray) -> None:
    """Puts into ``out`` the lowest dart of each row and coordinate, of those below the row's ``height``.

    Each element has one dart on average in each unit of height.
    """
    units = np.ceil(height[rows]).astype(np.int64)
    cell = np.repeat(np.arange(len(elements)), units)
    unit = (np.arange(len(cell)) - np.repeat(np.cumsum(units) - units, units)).astype(np.uint64)
    seeds = mix(elements[cell] + (unit + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))
    darts = np.searchsorted(_AT_MOST, (seeds >> np.uint64(11)) / float(1 << 53), "right")
    dart = np.repeat(np.arange(len(cell)), darts)
    number = (np.arange(len(dart)) - np.repeat(np.cumsum(darts) - darts, darts)).astype(np.uint64)
    drawn = mix(seeds[dart] + (number + np.uint64(1)) * np.uint64(0x165667B19E3779F9))
    heights = (unit[dart] << np.uint64(48)) | (drawn >> np.uint64(16))
    owner = rows[cell[dart]]
    low = heights < (height * _UNIT).astype(np.uint64)[owner]
    coordinate = (drawn[low] & np.uint64(0xFFFF)).astype(np.int64) % COORDINATES
    np.minimum.at(out.reshape(-1), owner[low] * COORDINATES + coordinate, heights[low])


def signatures(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(signature of each row, a hash of all its shingles, whether the row has a word)."""
    elements, rows = _shingles(data, bounds)
    sizes = np.bincount(rows, minlength=len(bounds) - 1)
    out = np.full((len(sizes), COORDINATES), _EMPTY, np.uint64)
    height = np.minimum(DARTS / np.maximum(sizes, 1), float(1 << 15))
    pending = sizes > 0
    while pending.any():
        chosen = pending[rows]
        _throw(elements[chosen], rows[chosen], height, out)
        pending &= (out == _EMPTY).any(axis=1)
        height = height * 2
    whole = np.zeros(len(sizes), np.uint64)
    np.add.at(whole, rows, mix(elements))
    return out, whole, sizes > 0


def sketch_text(text: Column) -> Column:
    """A struct of ``sketch``, 16 bits of each coordinate and a hash of all shingles, and ``bands``, hashes of groups of coordinates.

    Letter case and punctuation don't count. Null where a text has no word.
    """

    def sketch(texts: pa.Array) -> pa.Array:
        parts = []
        for _, data, bounds in slices(pc.utf8_lower(texts), rows=ROWS_AT_ONCE):
            found, every, worded = signatures(data, bounds)
            found = mix(found)
            short = np.hstack([(found >> np.uint64(48)).astype(np.uint16), every.view(np.uint16).reshape(-1, 4)])
            whole = COORDINATES // BAND_ROWS
            rows = found[:, : whole * BAND_ROWS].reshape(-1, whole, BAND_ROWS)
            bands = np.arange(1, whole + 1, dtype=np.uint64) * np.ones((len(found), 1), np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), whole)
            binary = pa.array([row.tobytes() for row in short], pa.binary())
            fields = [binary, lists.cast(pa.list_(pa.int64()))]
            parts.append(pa.StructArray.from_arrays(fields, ["sketch", "bands"], mask=pa.array(~worded)))
        kind = pa.struct({"sketch": pa.binary(), "bands": pa.list_(pa.int64())})
        return pa.concat_arrays([pa.array([], kind), *parts])

    return F.arrow_udf(sketch, "struct<sketch:binary,bands:array<long>>")(text)


class Sketched:
    """Texts by their sketches, whose similarity is estimated."""

    def __init__(self, sketches: np.ndarray):
        self.sketches = sketches

    def __len__(self) -> int:
        return len(self.sketches)

    def similarity(self, one: int, others: np.ndarray) -> np.ndarray:
        return (self.sketches[others] == self.sketches[one]).mean(axis=1)

    def centre(self, among: np.ndarray) -> int:
        ordered = np.sort(self.sketches[among], axis=0)
        middle = ordered[len(among) // 2]  # a value that most have is also the middle one
        return among[(self.sketches[among] == middle).sum(axis=1).argmax()]


class Shingled:
    """Texts by their shingles, from which the similarity is counted: ``elements`` of text after text, ``sizes`` of them each."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        distinct, self.elements = np.unique(elements, return_inverse=True)
        self.sizes, self.ends = sizes, np.cumsum(sizes)
        self.marked = np.zeros(len(distinct), np.int32)
        self.chosen = None

    def __len__(self) -> int:
        return len(self.sizes)

    def _choose(self, texts: np.ndarray) -> None:
        if texts is not self.chosen:
            sizes = self.sizes[texts]
            self.heads = np.cumsum(sizes) - sizes
            self.parts = self.elements[np.arange(sizes.sum()) + np.repeat(self.ends[texts] - sizes - self.heads, sizes)]
            self.chosen = texts

    def similarity(self, one: int, others: np.ndarray) -> np.ndarray:
        self._choose(others)
        own = self.elements[self.ends[one] - self.sizes[one] : self.ends[one]]
        self.marked[own] = 1
        shared = np.add.reduceat(self.marked[self.parts], self.heads)
        self.marked[own] = 0
        return shared / (self.sizes[others] + self.sizes[one] - shared)

    def centre(self, among: np.ndarray) -> int:
        self._choose(among)
        spread = np.bincount(self.parts, minlength=len(self.marked)) - len(among) / 2  # above 0 for what most have
        return among[np.add.reduceat(spread[self.parts], self.heads).argmax()]


def links(texts: Sketched | Shingled, least: float) -> Iterator[tuple[int, int]]:
    """Yields pairs of similar texts that link whatever comparing all pairs would link.

    The text that agrees most with the rest is compared with all and becomes a
    hub; then the same goes for those it isn't similar to, until none is left.
    So texts that are similar only to their common source meet at the source. A
    text may also be similar to one that a hub took and not to the hub. As
    differences add up at most, that text is at most twice as far from the hub
    as similar texts are, and only such texts are compared with those taken.
    """
    rest = np.arange(len(texts))
    while len(rest):
        hub = texts.centre(rest)
        alike = texts.similarity(hub, rest)
        near = alike >= least
        yield from ((hub, other) for other in rest[near] if other != hub)
        apart = rest[~near & (alike >= 2 * least - 1 - 1e-9)]
        for taken in rest[near & (alike < 1)]:
            if not len(apart):
                break
            linked = texts.similarity(taken, apart) >= least
            if linked.any():
                yield from ((taken, other) for other in apart[linked])
                apart = apart[~linked]
        rest = rest[~near]


def _edges(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end of the last."""
    return np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)] if len(keys) else np.zeros(1, np.int64)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows, which are ordered by ``key``, cut between keys only."""
    held, last = [], None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch["key"].to_numpy()
        if held and keys[0] == keys[-1] == last:
            held.append(batch)
            continue
        start = int(_edges(keys)[-2])
        if held or start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
        held, last = [batch.slice(start)], keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def _pairs(ids: np.ndarray, found: list) -> pa.RecordBatch:
    ends = ids[np.array(found, np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def _estimated_links(least: float):
    """Turns rows of ``key, id, sketch``, ordered by key, into pairs that seem similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            edges = _edges(table["key"].to_numpy())
            joined = b"".join(table["sketch"].to_pylist())
            sketches = np.frombuffer(joined, np.uint16).reshape(len(table), -1)[:, :COORDINATES]
            twos = edges[:-1][np.diff(edges) == 2]  # most bands that are shared at all
            twos = twos[(sketches[twos] == sketches[twos + 1]).mean(axis=1) >= least]
            found = list(zip(twos, twos + 1, strict=True))
            for k in np.flatnonzero(np.diff(edges) > 2):
                a, b = edges[k], edges[k + 1]
                found += [(a + i, a + j) for i, j in links(Sketched(sketches[a:b]), least)]
            yield _pairs(table["id"].to_numpy(), found)

    return run


def _counted_links(least: float):
    """Turns rows of ``key, id, text``, ordered by key, into pairs that are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            elements, sizes = [], []
            for _, data, bounds in slices(pc.utf8_lower(pa.concat_arrays(table["text"].chunks))):
                found, rows = _shingles(data, bounds)
                elements.append(found)
                sizes.append(np.bincount(rows, minlength=len(bounds) - 1))
            elements, sizes = np.concatenate(elements), np.concatenate(sizes)
            worded = sizes > 0
            sizes, ids, edges = sizes[worded], table["id"].to_numpy()[worded], _edges(table["key"].to_numpy()[worded])
            ends, found = np.r_[0, np.cumsum(sizes)], []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                texts = Shingled(elements[ends[a] : ends[b]], sizes[a:b])
                found += [(a + i, a + j) for i, j in links(texts, least)]
            yield _pairs(ids, found)

    return run


def _dealt(rows: DataFrame, group: str, blocks: Column, *columns: str) -> DataFrame:
    """Rows by ``key`` so that every two of a ``group`` meet under some key, and none has more than two blocks."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != own)
    keys = F.transform(others, lambda other: F.xxhash64(group, F.least(own, other), F.greatest(own, other)))
    keys = F.when(F.col("blocks") == 1, F.array(F.xxhash64(group))).otherwise(keys)
    dealt = rows.withColumn("blocks", blocks.cast("long")).select(F.explode(keys).alias("key"), "id", *columns)
    return dealt.repartition("key").sortWithinPartitions("key")


def _stored(pairs: DataFrame) -> DataFrame:
    """The pairs written and read again, so that they are found once however often they are used."""
    path = work_dir(pairs.sparkSession, "pairs")
    pairs.write.parquet(path)
    return pairs.sparkSession.read.schema("a long, b long").parquet(path)


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, group_id``: documents of one group are linked by pairs of at least the given similarity.

    ``group_id`` is the smallest ``doc_id`` of the group. A text without a word
    is similar to none, and one of fewer than five words only to those with the
    same words. Rows without ``doc_id`` are left out; rows that share one are one
    document, similar to what any of them is similar to.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "sketches")
    known = docs.select("doc_id", "text").filter("doc_id is not null")
    sketches = known.select("doc_id", F.length("text").alias("chars"), sketch_text(F.col("text")).alias("found"))
    sketches.select("doc_id", "chars", "found.*").write.parquet(path)
    sketched = spark.read.parquet(path).filter("sketch is not null")
    copies = sketched.groupBy("sketch").agg(F.min("doc_id").alias("id"))
    members = sketched.join(copies, "sketch").select("id", "doc_id")
    texts = sketched.join(copies, "sketch").filter("doc_id = id").dropDuplicates(["id", "sketch"])
    banded = texts.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("texts")).filter("texts > 1")
    candidates = banded.join(shared, "band").join(texts.select("id", "sketch"), "id")
    candidates = _dealt(candidates, "band", F.ceil(F.col("texts") / BLOCK_ROWS), "sketch")
    seeming = candidates.mapInArrow(_estimated_links(similarity - LEEWAY), "a long, b long").distinct()
    near = connected_components(_stored(seeming)).withColumnsRenamed({"node": "id", "component": "near"})
    sizes = near.join(texts.select("id", "chars"), "id").groupBy("near").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("chars") / BLOCK_CHARS)).alias("parts")
    )
    compared = known.withColumnRenamed("doc_id", "id").join(near.join(sizes, "near"), "id")
    pairs = _dealt(compared, "near", F.col("parts"), "text").mapInArrow(_counted_links(similarity), "a long, b long")
    components = connected_components(_stored(pairs).union(members))
    return known.select("doc_id").join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("group_id")
    )
