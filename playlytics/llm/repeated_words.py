"""Removal of long word sequences that occur more than once in the corpus, all copies included.

Texts are parsed relative to the corpus itself, as Relative Lempel-Ziv parsing does
against a reference: a text becomes a list of factors, each a stretch that also
stands elsewhere. Comparing every text with every block of a large reference would
never end, so blocks are cut by content. In each window of the wanted length, the
few words with the smallest hash are its anchor. Neighbouring windows with the same
anchor form a phrase, and equal windows have equal anchors wherever they stand, so a
phrase need only be looked up in the part of the reference that has its anchor.

A phrase that the reference has as a whole extends a factor. A phrase that differs
from the others of its anchor may hold the boundary of a factor, so its windows are
looked up one by one. Factors of at least one window are what gets removed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.text_arrays import hash_spans, prefix_sums, running_hash, slices, span_hashes, spans
from playlytics.session import work_dir

LENGTH, ANCHOR_LENGTH = 35, 8
NO_ID = -(2**63)
IN_WORD = np.array([b not in b" \t\n\v\f\r" for b in range(256)])


def _words(batches: Iterator[pa.RecordBatch]):
    """Yields (batch, first row, word hashes, row of each word) of each slice of texts."""
    for batch in batches:
        for first, data, bounds in slices(batch["text"]):
            starts, ends, rows = spans(data, bounds, IN_WORD)
            yield batch, first, hash_spans(data, prefix_sums(data), starts, ends), rows


def _leftmost_least(values: np.ndarray, reach: int) -> np.ndarray:
    """For each i, where the least of values[i : i + reach] first stands."""
    places = np.uint64((1 << int(len(values)).bit_length()) - 1)
    least, width = values & ~places | np.arange(len(values), dtype=np.uint64), 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & places).astype(np.int64)


def _phrases(length: int) -> Callable:
    """Texts to phrases: ``anchor``, ``content``, and the ``windows`` windows from word ``start`` on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first, words, rows in _words(batches):
            if len(words) < length:
                continue
            sums, at = running_hash(words), np.arange(len(words) - ANCHOR_LENGTH + 1)
            grams = span_hashes(sums, at, at + ANCHOR_LENGTH)
            anchors = _leftmost_least(grams, length - ANCHOR_LENGTH + 1)
            change = np.r_[True, anchors[1:] != anchors[:-1], True]
            whole = np.r_[False, rows[: len(anchors)] == rows[length - 1 :], False]
            starts = np.flatnonzero(whole[1:-1] & (change[:-1] | ~whole[:-2]))
            ends = np.flatnonzero(whole[1:-1] & (change[1:] | ~whole[2:])) + 1
            content = span_hashes(sums, starts, ends + length - 1) + (anchors[starts] - starts).astype(np.uint64)
            text_start = np.searchsorted(rows, rows[starts])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(grams[anchors[starts]].view(np.int64)),
                    pa.array(content.view(np.int64)),
                    batch["doc_id"].take(pa.array(first + rows[starts])),
                    pa.array((starts - text_start).astype(np.int32)),
                    pa.array((ends - starts).astype(np.int32)),
                ],
                ["anchor", "content", "doc_id", "start", "windows"],
            )

    return run


def _windows(length: int) -> Callable:
    """Texts with the phrases to look up closely, to the single windows of those phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first, words, rows in _words(batches):
            sums, counts = running_hash(words), np.bincount(rows, minlength=1)
            own = batch["phrases"].slice(first, len(counts))
            of = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
            phrase = own.flatten()
            anchor, start, size = (phrase.field(name).to_numpy() for name in ("anchor", "start", "windows"))
            nth = np.repeat(np.arange(len(of)), size)
            start = start[nth] + np.arange(len(nth)) - np.repeat(np.cumsum(size) - size, size)
            fits = start + length <= counts[of[nth]]  # not so where rows with one id have different texts
            nth, start = nth[fits], start[fits]
            at = np.searchsorted(rows, of[nth]) + start
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor[nth]),
                    pa.array(span_hashes(sums, at, at + length).view(np.int64)),
                    batch["doc_id"].take(pa.array(first + of[nth])),
                    pa.array(start.astype(np.int32)),
                ],
                ["anchor", "content", "doc_id", "start"],
            )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with the spans to remove, in any order, to joined spans and the other words."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, found in zip(batch["text"], batch["spans"], strict=True):
            words, own, at, left = (text.as_buffer().to_pybytes() if text.is_valid else b"").split(), [], 0, []
            for span in sorted(found.as_py() or (), key=lambda s: s["start"]):
                if own and span["start"] <= own[-1]["end"]:
                    own[-1]["end"] = max(own[-1]["end"], span["end"])
                else:
                    own.append(span)
            for span in own:
                left += words[at : span["start"]]
                at = span["end"]
            counts.append(len(words))
            removed.append(own)
            kept.append(b" ".join([*left, *words[at:]]))
        kinds = pa.int64(), pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})), pa.binary()
        columns = [pa.array(values, kind) for values, kind in zip((counts, removed, kept), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["id"], *columns[:2], columns[2].cast(pa.string())], ["doc_id", "n_words", "removed", "kept"])


def _places(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys`` with the least and the greatest of their places; two places differ where these do."""
    return rows.groupBy(*keys).agg(F.min("place").alias("first"), F.max("place").alias("last"))


def remove_repeated_words(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_words, removed, kept`` for each row of ``docs``: word spans cut out, and the words left.

    Words are what stands between spaces and the control characters from tab to
    carriage return. A word goes if it lies in ``length`` successive words that
    also start at another place, in the same text or another; such places may
    overlap, and all are judged on the texts as given. ``kept`` has the other
    words, joined by single spaces. Null texts have no words. Rows that share a
    ``doc_id``, or have none, count as one document told more than once: they
    aren't copies of each other, and each loses what any of them loses.
    ``length`` must be over 8.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "repeated-words")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(
        F.col("doc_id").alias("id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text"
    )
    kind = "anchor long, content long, doc_id long, start int"
    place = F.xxhash64("doc_id", "start")
    phrases = stored(texts.select("doc_id", "text").mapInArrow(_phrases(length), f"{kind}, windows int"), "phrases")
    phrases = phrases.withColumn("place", place)
    # Each set of keys is stored before it is joined, so that Spark can split the rows of a frequent key over tasks.
    anchors = phrases.groupBy("anchor").agg(
        F.min("place").alias("first"), F.max("place").alias("last"), (F.min("content") != F.max("content")).alias("differ")
    )
    anchors = stored(anchors.filter("first <> last").select("anchor", "differ"), "anchors")
    met = stored(phrases.join(anchors, "anchor"), "met")
    differing = met.filter("differ")
    contents = stored(_places(differing, "anchor", "content"), "contents")
    differing = stored(differing.join(contents, ["anchor", "content"]), "differing")

    close = differing.filter("place = first").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "windows")).alias("phrases")
    )
    looked_up = texts.select("doc_id", "text").join(close, "doc_id")
    windows = stored(looked_up.mapInArrow(_windows(length), kind), "windows").withColumn("place", place)
    repeated = _places(windows, "anchor", "content").filter("first <> last").select("anchor", "content")
    repeated = stored(repeated, "repeated")

    whole = met.filter("not differ").select("doc_id", "start", "windows").union(
        differing.filter("first <> last").select("doc_id", "start", "windows")
    )
    single = windows.join(repeated, ["anchor", "content"]).select("doc_id", "start", F.lit(1).alias("windows"))
    found = whole.union(single).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("windows") + length - 1).alias("end"))).alias("spans")
    )
    cut = texts.join(found, "doc_id", "left").select("id", "text", "spans")
    result = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long"
    return cut.mapInArrow(_cut, f"{result}, removed array<struct<start:int,end:int>>, kept string")
