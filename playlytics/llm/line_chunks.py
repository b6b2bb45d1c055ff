"""Removal of passages of several lines that the corpus already has elsewhere.

Texts are cut into chunks of lines where a rolling hash over the hashes of
successive lines says so. What stands in a passage so decides where it is cut, and
its copies are cut alike however far they are shifted. A chunk that an earlier one
equals goes as a whole. What chunks don't cover are the ends of shared passages,
which differ between texts. There, every two successive lines of the first copy of
each chunk are looked up among those of the others, so a passage of two lines or
more is found from its first line to its last.

Neighbouring chunks share a line, so that any two successive lines are in one
chunk. Lines count as equal where their SHA-256 digests are, which holds for equal
bytes only. In order of document and place, the first copy of every line stays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.session import work_dir

LINES_PER_CHUNK = 4


def _blank(text: Column) -> Column:
    return F.trim(F.translate(text, "\n\r\t", "")) == ""


def _successive(lines: str, combine) -> Column:
    """``combine`` of each line and the one after it."""
    return F.zip_with(F.slice(lines, 1, F.size(lines) - 1), F.slice(lines, 2, F.size(lines)), combine)


def _bounds() -> Column:
    """The first and last of ``lines`` and, on average, one in ``LINES_PER_CHUNK`` between them, by what they say."""

    def rolling_hash(line: Column, following: Column) -> Column:
        low = [F.xxhash64(text).bitwiseAND(0xFFFFFFFF) for text in (line, following)]
        return (low[0] * 31 + low[1]) % 1_000_003

    chosen = F.transform(
        _successive("lines", rolling_hash), lambda rolled, i: F.when(rolled % LINES_PER_CHUNK == 0, i + 1)
    )
    return F.array_union(F.array(F.lit(0)), F.array_append(F.array_compact(chosen), F.size("lines") - 1))


def line_chunks(docs: DataFrame) -> DataFrame:
    """One row for each chunk that isn't blank: ``chunk, doc_id, start, pairs``, lines counted from 0.

    ``chunk`` is the digest of its lines, and ``pairs`` has ``at`` and ``key``, the
    place in the chunk and the digest, of each two successive lines not both blank.
    """
    split = docs.select("doc_id", "text").dropna().select("doc_id", F.split("text", "\n").alias("lines"))
    bounds = split.filter(F.size("lines") > 1).withColumn("bounds", _bounds())
    cut = _successive(
        "bounds",
        lambda start, end: F.struct(start.alias("start"), F.slice("lines", start + 1, end - start + 1).alias("lines")),
    )
    chunks = bounds.select("doc_id", F.explode(cut).alias("cut")).select("doc_id", "cut.start", "cut.lines")
    pairs = F.transform(
        _successive("lines", lambda line, following: F.concat(line, F.lit("\n"), following)),
        lambda pair, at: F.when(~_blank(pair), F.struct(at.alias("at"), F.unhex(F.sha2(pair, 256)).alias("key"))),
    )
    digest = F.unhex(F.sha2(F.array_join("lines", "\n"), 256))
    keyed = chunks.select(digest.alias("chunk"), "doc_id", "start", F.array_compact(pairs).alias("pairs"))
    return keyed.filter(F.size("pairs") > 0)


def _kept_lines() -> Column:
    """``lines`` without the two from each place in ``removed``, nor blank lines between such places."""
    between = F.zip_with(
        F.concat(F.array(F.lit(0)), F.transform("removed", lambda start: start + 2)),
        F.concat("removed", F.array(F.size("lines"))),
        lambda start, end: F.slice("lines", start + 1, F.greatest(end - start, F.lit(0))),
    )
    outer = F.size("removed")
    return F.flatten(F.filter(between, lambda kept, i: (i == 0) | (i == outer) | ~_blank(F.array_join(kept, "\n"))))


def _later_copies(rows: DataFrame, first: DataFrame, key: str) -> DataFrame:
    """``rows`` that stand after the ``first`` with their ``key``."""
    place = F.struct(F.col("first.doc_id"), F.col("first.start"))
    return rows.join(first.select(key, place.alias("first")), key).filter(F.struct("doc_id", "start") > F.col("first"))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with every later copy of a passage of two lines or more cut out of ``text``.

    All columns and rows stay; a text of which nothing is left is empty. Null
    and empty texts, blank passages and rows without ``doc_id`` are left as they
    are. Rows that share a ``doc_id`` lose the lines that any of them loses.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "line-chunks")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    # Each set of keys is stored before it is joined, so that Spark can split the rows of a frequent key over tasks.
    chunks = stored(line_chunks(docs), "chunks")
    distinct = stored(chunks.groupBy("chunk").agg(F.min(F.struct("doc_id", "start", "pairs")).alias("first")), "distinct")
    copies = _later_copies(chunks, distinct, "chunk").select("doc_id", "start", F.explode("pairs.at").alias("at"))

    pairs = distinct.select("first.doc_id", "first.start", F.explode("first.pairs").alias("pair")).select(
        "pair.key", "doc_id", (F.col("start") + F.col("pair.at")).alias("start")
    )
    places = pairs.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies"))
    ends = _later_copies(pairs, stored(places.filter("copies > 1"), "pairs"), "key")

    found = copies.select("doc_id", (F.col("start") + F.col("at")).alias("start")).union(ends.select("doc_id", "start"))
    removed = found.groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_set("start")).alias("removed"))
    marked = docs.select(F.struct("*").alias("doc")).join(removed, F.col("doc.doc_id") == F.col("of"), "left")
    lines = marked.select("doc", "removed", F.split("doc.text", "\n").alias("lines"))
    text = F.when(F.isnull("removed"), F.col("doc.text")).otherwise(F.array_join(_kept_lines(), "\n"))
    return lines.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
