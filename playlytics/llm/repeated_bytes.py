"""Exact removal of long byte strings that already occur earlier in the corpus.

An index of every suffix of every text would hold a row for each byte. Here only
some suffixes are indexed, chosen by content: of the short strings within each
window of the wanted length, the one with the smallest hash is the window's
anchor. Neighbouring windows mostly share their anchor, and equal windows have
equal anchors wherever they stand, so comparing windows of one anchor is enough.

Work is dealt out by anchor. Each batch of text arrives as an array of suffixes
sorted by content; it is merged into levels of sorted arrays whose sizes grow
geometrically, and each merge finds the strings that both sides have. The earlier
occurrence stays in the index, the later one is reported.

This happens twice. First runs of windows that share an anchor are compared as a
whole, which settles most of the text by one hash a run. Runs that differ although
their anchors agree lie where a repeated passage begins, ends or was edited; only
their bytes are sent on and compared window by window.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.text_arrays import mix, prefix_sums, slices, span_hashes
from playlytics.session import work_dir

LENGTH, ANCHOR_LENGTH = 100, 32
SLICE = 1 << 18
#: Windows that are gathered before they are sorted: sorting takes a while to set up, so few at a time would cost most.
WINDOWS = 1 << 19
#: A map of 2^n bits tells which runs need their bytes compared: 8 MB for few such runs, 128 MB for very many.
#: A fuller map sends more bytes, never fewer.
MAP_BITS, MOST_MAP_BITS, BITS_A_PLACE = 26, 30, 24

RUN = np.dtype([("anchor", "u8"), ("content", "u8"), ("doc", "i8"), ("start", "i4"), ("end", "i4")])
SPAN = np.dtype([("doc", "i8"), ("start", "i4"), ("end", "i4")])


def _runs(data: np.ndarray, bounds: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor, and where each starts in ``data``."""
    reach = length - ANCHOR_LENGTH + 1
    if len(data) < length:
        return np.empty(0, RUN), np.empty(0, np.int64)
    sums = prefix_sums(data)
    at = np.arange(len(data) - ANCHOR_LENGTH + 1)
    grams = span_hashes(sums, at, at + ANCHOR_LENGTH)
    places = np.uint64((1 << int(len(data)).bit_length()) - 1)
    least = (grams * np.uint64(0xD6E8FEB86659FD93)) & ~places | at.astype(np.uint64)
    width = 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[: width - reach], least[reach - width :])
    anchors = (least & places).astype(np.int64)
    change = np.zeros(len(data) + 1, np.int32)
    long = np.diff(bounds) >= length
    change[bounds[:-1][long]] += 1
    change[bounds[1:][long] - length + 1] -= 1
    inside = np.cumsum(change)[: len(anchors)] > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1])
    last = inside.copy()
    last[:-1] &= ~inside[1:] | (anchors[1:] != anchors[:-1])
    starts, ends = np.flatnonzero(new), np.flatnonzero(last) + length
    anchors, rows = anchors[starts], np.searchsorted(bounds, starts, "right") - 1
    runs = np.empty(len(starts), RUN)
    runs["anchor"] = mix(grams[anchors])
    runs["content"] = mix(span_hashes(sums, starts, ends) + (anchors - starts).astype(np.uint64))
    runs["doc"], runs["start"], runs["end"] = docs[rows], starts - bounds[rows], ends - bounds[rows]
    return runs, starts


def _sorted_unique(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of the items with each anchor and content, sorted by those, and the later ones.

    An item met twice at one place, as by a retry or a repeated row, counts once.
    """
    items = items[np.argsort(np.ascontiguousarray(items["anchor"]))]
    next_ = items["anchor"][1:] == items["anchor"][:-1]
    shared = np.flatnonzero(np.r_[next_, False] | np.r_[False, next_]) if len(items) else []
    group = items[shared]  # the other columns put in order only those with one anchor
    items[shared] = group[np.lexsort((group["start"], group["doc"], group["content"], group["anchor"]))]
    same = np.zeros(len(items), bool)
    same[1:] = (items["anchor"][1:] == items["anchor"][:-1]) & (items["content"][1:] == items["content"][:-1])
    heads = np.flatnonzero(~same)
    first = items[heads][np.cumsum(~same) - 1]
    later = same & ((items["doc"] != first["doc"]) | (items["start"] != first["start"]))
    return items[~same], items[later]


class SuffixLevels:
    """Sorted arrays of suffixes, each larger than those after it, that find repeats as they merge."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> np.ndarray:
        """Takes in a batch; returns the items found to repeat an earlier one."""
        batch, later = _sorted_unique(batch)
        found = [later]
        while self.levels and len(self.levels[-1]) <= 2 * len(batch):
            batch, later = _sorted_unique(np.concatenate([self.levels.pop(), batch]))
            found.append(later)
        self.levels.append(batch)
        return np.concatenate(found)

    def close(self) -> tuple[np.ndarray, np.ndarray]:
        """Merges all levels into one; returns it and the last repeats."""
        return _sorted_unique(np.concatenate([np.empty(0, RUN), *self.levels[::-1]]))


def _pack(items: np.ndarray) -> bytes:
    """Column by column, which compresses far better than row by row."""
    return b"".join(np.ascontiguousarray(items[name]).tobytes() for name in items.dtype.names)


def _unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    items, at = np.empty(len(data) // kind.itemsize, kind), 0
    for name in kind.names:
        items[name] = np.frombuffer(data, kind[name], len(items), at)
        at += len(items) * kind[name].itemsize
    return items


def _deal(items: np.ndarray, to: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yields (part, its items)."""
    order = np.argsort(to, kind="stable")
    parts, heads = np.unique(to[order], return_index=True)
    yield from zip(parts.tolist(), np.split(items[order], heads[1:]) if len(parts) else [], strict=True)


def _rows(kind: str, dealt) -> pa.RecordBatch | None:
    dealt = list(dealt)
    columns = [[kind] * len(dealt), [part for part, _ in dealt], [_pack(items) for _, items in dealt]]
    kinds = pa.string(), pa.int32(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["kind", "part", "items"])


def _spans(found: np.ndarray, parts: int) -> pa.RecordBatch:
    """Spans to remove, dealt out by document; touching ones are joined."""
    found = found[np.lexsort((found["start"], found["doc"]))]
    new = np.ones(len(found), bool)
    new[1:] = (found["doc"][1:] != found["doc"][:-1]) | (found["start"][1:] > found["end"][:-1])
    heads = np.flatnonzero(new)
    spans = np.empty(len(heads), SPAN)
    spans["doc"], spans["start"] = found["doc"][heads], found["start"][heads]
    spans["end"] = np.maximum.reduceat(found["end"], heads) if len(heads) else 0
    return _rows("span", _deal(spans, spans["doc"] % parts))


def _documents(batches: Iterator[pa.RecordBatch], length: int):
    """Yields (data, runs, places of the runs in data) of each slice of documents."""
    for batch in batches:
        ids = pc.fill_null(batch["doc_id"], np.iinfo(np.int64).min).to_numpy()
        for first, data, bounds in slices(batch["text"], SLICE):
            yield data, *_runs(data, bounds, ids[first : first + len(bounds) - 1], length)


def _index_runs(length: int, parts: int) -> Callable:
    """Texts to runs dealt out by anchor; repeats within a task's batch are settled at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.empty(0, RUN), *(runs for _, runs, _ in _documents(iter([batch]), length))]
            first, later = _sorted_unique(np.concatenate(runs))
            yield _rows("run", _deal(first, (first["anchor"] % np.uint64(parts)).astype(np.int32)))
            yield _spans(later, parts)

    return run


def _place_key(items: np.ndarray, bits: int = MOST_MAP_BITS) -> np.ndarray:
    return (mix(items["doc"].view(np.uint64) + mix(items["start"].astype(np.uint64))) >> np.uint64(64 - bits)).astype(np.int64)


def _compare_runs(parts: int) -> Callable:
    """Dealt runs to spans, and to the places of runs whose anchor has other contents too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = SuffixLevels()
        for batch in batches:
            runs = [_unpack(items, RUN) for items in batch["items"].to_pylist()]
            yield _spans(levels.add(np.concatenate([np.empty(0, RUN), *runs])), parts)
        kept, later = levels.close()
        yield _spans(later, parts)
        same = kept["anchor"][1:] == kept["anchor"][:-1]
        open_ = np.r_[same, False] | np.r_[False, same] if len(kept) else np.empty(0, bool)
        keys = np.unique(_place_key(kept[open_]))
        yield _rows("open", [(-1, keys.view([("key", "i8")]))])

    return run


def _send_bytes(length: int, parts: int, wanted: np.ndarray) -> Callable:
    """Texts to the bytes of the runs whose place is marked in the map, dealt out by anchor."""
    bits = len(wanted).bit_length() + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sent, texts = [np.empty(0, RUN)], []
            for data, runs, starts in _documents(iter([batch]), length):
                keys = _place_key(runs, bits)
                marked = np.flatnonzero(wanted[keys >> 3] >> (keys & 7).astype(np.uint8) & 1)
                own = runs[marked]
                sent.append(own)
                texts += [data[s : s + n].tobytes() for s, n in zip(starts[marked], own["end"] - own["start"], strict=True)]
            # A row for each part and batch, not for each part and slice.
            runs = np.concatenate(sent)
            to = (runs["anchor"] % np.uint64(parts)).astype(np.int32)
            rows = [(part, _pack(runs[own]), b"".join([texts[i] for i in own])) for part, own in _deal(np.arange(len(runs)), to)]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            kinds = pa.int32(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["part", "items", "bytes"])

    return run


def _windows(runs: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """Each window of the runs, whose bytes follow one another in ``data``."""
    sizes = runs["end"] - runs["start"]
    counts = sizes - length + 1
    of = np.repeat(np.arange(len(runs)), counts)
    shift = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[of] + shift
    windows = runs[of]
    windows["content"] = mix(span_hashes(prefix_sums(data), starts, starts + length))
    windows["anchor"] = windows["content"]  # equal windows have equal anchors, so these need not be told apart any more
    windows["start"] += shift.astype(np.int32)
    windows["end"] = windows["start"] + length
    return windows


def _compare_windows(length: int, parts: int) -> Callable:
    """Bytes of runs to spans of their windows that occur earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, gathered = SuffixLevels(), []
        for batch in batches:
            for items, data in zip(batch["items"].to_pylist(), batch["bytes"].to_pylist(), strict=True):
                gathered.append(_windows(_unpack(items, RUN), np.frombuffer(data, np.uint8), length))
                if sum(map(len, gathered)) >= WINDOWS:
                    yield _spans(levels.add(np.concatenate(gathered)), parts)
                    gathered = []
        yield _spans(levels.add(np.concatenate([np.empty(0, RUN), *gathered])), parts)
        yield _spans(levels.close()[1], parts)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans, then documents, to documents with their joined spans and the bytes outside them."""
    spans, kept = [np.empty(0, SPAN)], None
    for batch in batches:
        spans += [_unpack(items, SPAN) for items in batch["items"].drop_null().to_pylist()]
        batch = batch.filter(pc.is_valid(batch["text"]))
        if not len(batch):
            continue
        if kept is None:
            kept = np.concatenate(spans)
            kept = kept[np.lexsort((kept["start"], kept["doc"]))]
        removed, texts = [], []
        ids = pc.fill_null(batch["doc_id"], np.iinfo(np.int64).min).to_numpy()
        firsts, lasts = np.searchsorted(kept["doc"], ids), np.searchsorted(kept["doc"], ids, "right")
        for text, first, last in zip(batch["text"], firsts, lasts, strict=True):
            text, own, at, left = text.as_buffer().to_pybytes(), [], 0, []
            for _, start, end in kept[first:last].tolist():
                if own and start <= own[-1]["end"]:
                    own[-1]["end"] = max(end, own[-1]["end"])
                else:
                    own.append({"start": start, "end": end})
            for span in own:
                left.append(text[at : span["start"]])
                at = span["end"]
            removed.append(own)
            texts.append(b"".join([*left, text[at:]]))
        kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        columns = [batch["doc_id"], pa.array(removed, kind), pa.array(texts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "removed", "kept"])


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, the byte spans ``removed`` from each text, and the bytes ``kept``, for each row of ``docs``.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    earlier: in a document with a smaller ``doc_id``, or before in the same one.
    Occurrences may overlap, and all are judged on the texts as given. Null
    texts are empty. Rows that share a ``doc_id`` are one document told more
    than once, and a missing ``doc_id`` comes before all others. ``length`` must
    be over 32. What is kept may not be valid UTF-8, as cuts fall between bytes.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    packed, path = "kind string, part int, items binary", work_dir(spark, "repeated-runs")
    indexed = texts.mapInArrow(_index_runs(length, parts), packed)
    indexed.write.partitionBy("kind").parquet(f"{path}/indexed", compression="zstd")
    indexed = spark.read.schema("part int, items binary, kind string").parquet(f"{path}/indexed")
    dealt = indexed.filter("kind = 'run'").repartitionById(parts, F.col("part"))
    dealt.mapInArrow(_compare_runs(parts), packed).write.partitionBy("kind").parquet(f"{path}/compared")
    compared = spark.read.schema("part int, items binary, kind string").parquet(f"{path}/compared")

    wanted = _marked(compared.filter("kind = 'open'"))
    sent = texts.mapInArrow(_send_bytes(length, parts, wanted), "part int, items binary, bytes binary")
    windows = sent.repartitionById(parts, F.col("part")).mapInArrow(_compare_windows(length, parts), packed)
    spans = [df.filter("kind = 'span'").select("part", "items") for df in (indexed, compared, windows)]
    found = spans[0].union(spans[1]).union(spans[2]).select(
        "part", "items", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text")
    )
    part = F.pmod(F.coalesce("doc_id", F.lit(-(2**63))), F.lit(parts)).cast("int")
    rows = texts.select(part.alias("part"), F.lit(None).cast("binary").alias("items"), "doc_id", "text")
    together = found.union(rows).repartitionById(parts, F.col("part")).sortWithinPartitions(F.isnull("items"))
    return together.mapInArrow(_cut, "doc_id long, removed array<struct<start:int,end:int>>, kept binary")


def _marked(places: DataFrame) -> np.ndarray:
    """A map with the bits of the given places set, larger the more there are."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items in batch["items"].to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(items, np.int64))], ["key"])

    count = (places.agg(F.sum(F.length("items"))).first()[0] or 0) // 8
    bits = min(MOST_MAP_BITS, max(MAP_BITS, (count * BITS_A_PLACE).bit_length()))
    key = places.select("items").mapInArrow(keys, "key long").select(F.shiftright("key", MOST_MAP_BITS - bits).alias("key"))
    rows = key.groupBy(F.shiftright("key", 15).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("key").bitwiseAND(32767)).alias("bits")
    )
    marked = np.zeros(1 << (bits - 3), np.uint8)
    for row in rows.toLocalIterator():  # at most 32768 rows of 4 KB
        marked[row["bucket"] * 4096 : (row["bucket"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return marked
