"""Keyed totals of which a merge rewrites only the parts that it changes.

Keys are dealt into buckets by hash. A merge writes the buckets that its keys fall
in, under its own number, and then a list of where the current files of every bucket
are. Readers go by the newest list, so a merge that was cut off changes nothing, and
one that is repeated starts from the same list as before and comes to the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.sources import versioned

BUCKETS = 256

#: Most tasks that the sums of one merge are kept in while it runs. Each is gone through three times, so small ones add up.
PARTS = 48


def _current(spark: SparkSession, root: str, before: int | None = None) -> dict[int, int]:
    """By which merge each bucket was last written; at most one entry for each bucket."""
    files = versioned.read_version(spark, f"{root}/current", before)
    return {} if files is None else {row["bucket"]: row["merge"] for row in files.collect()}


def _read(spark: SparkSession, root: str, files: dict[int, int]) -> DataFrame | None:
    paths = [f"{root}/merge={merge}/bucket={bucket}" for bucket, merge in sorted(files.items())]
    return spark.read.parquet(*paths) if paths else None


def read_totals(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The totals after the newest merge (the newest older than ``before`` if given), or None."""
    return _read(spark, root, _current(spark, root, before))


def merge_sums(
    spark: SparkSession, root: str, merge: int, deltas: DataFrame, keys: list[str], measures: list[str], buckets: int = BUCKETS
) -> None:
    """Add ``deltas`` to the totals by key as merge number ``merge``.

    ``buckets`` must stay the same for a table. It should leave some hundred
    megabytes in each bucket, as a merge reads and writes whole ones.
    """
    files = _current(spark, root, before=merge)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    deltas = deltas.select(*keys, *measures).withColumn("bucket", bucket).coalesce(PARTS).persist()
    touched = [row["bucket"] for row in deltas.select("bucket").distinct().collect()]
    stored = _read(spark, root, {b: files[b] for b in touched if b in files})
    rows = deltas if stored is None else deltas.unionByName(stored.withColumn("bucket", bucket))
    merged = rows.groupBy("bucket", *keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/merge={merge}")
    deltas.unpersist()
    current = files | dict.fromkeys(touched, merge)
    versioned.replace_all(spark.createDataFrame(list(current.items()), "bucket int, merge long").coalesce(1), f"{root}/current", merge)
