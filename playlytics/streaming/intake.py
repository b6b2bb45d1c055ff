"""The unattended daily run: plain feed files that have landed since the last run become the next delivery.

Each feed has one landing folder, in which files stay. A run reads both folders as
a stream that ends with what is there, so the stream's checkpoint keeps which files
were taken, and the number of its micro-batch numbers the delivery. A run that was
stopped midway is repeated with the same files and the same number, and everything
that it stores replaces what the first attempt left of that delivery.

Under its root folder, a job keeps the ``plays`` and ``reports`` of each delivery,
the log of its ``runs`` and its ``checkpoint``. The plays are stored as
``plans.play_store`` has them. Later lookup loads can correct them if runs are given
the store's known lookups.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators import conform, enrich
from playlytics.plans import batch, play_store
from playlytics.sources import sinks
from playlytics.streaming.ingest import read_feed_stream

RUNS = "batch_id bigint, files bigint, rows bigint, failed boolean, ended_at timestamp"


def _landed_files(spark: SparkSession, web: str, mobile: str) -> DataFrame:
    """Typed rows of both feeds' plain files as one stream, with ``file_name``."""
    raw = [
        read_feed_stream(spark, path, feed).withColumn("file_name", F.coalesce("file_name", F.col("_metadata.file_name")))
        for feed, path in (("web", web), ("mobile", mobile))
    ]
    return conform.union_feeds(conform.conform_web_plays(raw[0]), conform.conform_mobile_plays(raw[1]))


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """A row for each attempt to take in a delivery; ``files`` and ``rows`` are null where it failed before they were read."""
    return spark.read.schema(RUNS).parquet(f"{root}/runs")


def take_new_files(
    spark: SparkSession,
    web: str,
    mobile: str,
    songs: DataFrame,
    stations: DataFrame,
    subs: DataFrame,
    pairs: DataFrame,
    root: str,
    sizes: enrich.LookupSizes | None = None,
) -> list[int]:
    """Take in all files of the folders ``web`` and ``mobile`` that no earlier run took, as the next delivery.

    Returns its number, one above the last: none if nothing has landed, and two
    if a run that was stopped had to be finished first. Raises what made the
    delivery fail, after logging that it did.
    """
    taken = []

    def deliver(typed: DataFrame, micro_batch: int) -> None:
        number, read = micro_batch + 1, (None, None)

        def log(failed: bool) -> None:
            run = (number, *read, failed, datetime.now(UTC))
            spark.createDataFrame([run], RUNS).coalesce(1).write.mode("append").parquet(f"{root}/runs")

        # Kept for the time of the run, so that counting and storing read the files once.
        rows = typed.withColumn("batch_id", F.lit(number).cast("bigint")).persist()
        try:
            read = tuple(rows.agg(F.count_distinct("feed", "file_name"), F.count("*")).first())
            plays = play_store.resolve_plays(rows, songs, stations, sizes)
            sinks.overwrite_partition(plays, f"{root}/plays", "batch_id", number)
            kept = play_store.read_plays(spark, f"{root}/plays").filter(F.col("batch_id") == number)
            batch.store_reports(spark, kept, subs, pairs, f"{root}/reports")
        except Exception:
            log(failed=True)
            raise
        finally:
            rows.unpersist()
        log(failed=False)
        taken.append(number)

    stream = _landed_files(spark, web, mobile).writeStream.foreachBatch(deliver)
    stream.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return taken
