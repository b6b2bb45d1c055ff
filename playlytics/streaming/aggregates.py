"""Running aggregates over streamed plays.

* distinct liked songs per station, kept in streaming state and published as
  a complete table after every micro-batch;
* plays per region in hourly event-time windows, with a seven-day watermark
  bounding the state, finished windows appended to a table;
* per-listener totals by subscription state, merged into a keyed table by
  adding each micro-batch's sums, of which only the touched parts are written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlytics.functions import is_liked
from playlytics.operators import subscription
from playlytics.sources import bucketed
from playlytics.sources import versioned as tables


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_station_liked_songs(
    plays: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the count of distinct liked songs per station as plays stream in.

    Liked (station, song) pairs are deduplicated in state, so a song liked
    again adds nothing; the per-station counts are republished as a new
    table version after each micro-batch.
    """
    pairs = plays.filter(is_liked()).select("station_id", "song_id").dropDuplicates(["station_id", "song_id"])
    counts = pairs.groupBy("station_id").agg(F.count(F.lit(1)).alias("count"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: tables.replace_all(df, table, epoch))
    )
    return _trigger(writer, available_now).start()


def read_station_liked_songs(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest published per-station counts, or None before the first micro-batch."""
    return tables.read_version(spark, table)


HOUR = "1 hour"


def hourly_windows(plays: DataFrame, watermark: str = "7 days") -> DataFrame:
    """Plays per region and UTC hour window, with an event-time watermark.

    Plays that already carry a watermarked ``event_time`` (see
    :func:`ingest.enriched_stream`) keep it; otherwise one is added here.
    """
    if "event_time" not in plays.columns:
        plays = plays.withColumn("event_time", F.timestamp_seconds("timestamp")).withWatermark(
            "event_time", watermark
        )
    timed = plays.filter(F.col("timestamp").isNotNull())
    return timed.groupBy(F.window("event_time", HOUR).alias("window"), "geo_cd").agg(
        F.count(F.lit(1)).alias("plays")
    )


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

#: Open windows are few, some days' hours for each region, but every micro-batch stores a file for each part of them.
WINDOW_PARTS = 32


def start_hourly_plays_by_region(
    plays: DataFrame, table: str, checkpoint: str, watermark: str = "7 days", available_now: bool = True
) -> StreamingQuery:
    """Append each finished hourly window to ``table`` once the watermark passes it.

    Files are taken oldest first, so deliveries must land in the order they
    arrive; a play more than ``watermark`` older than the newest event seen
    in earlier micro-batches is dropped as too late.

    A new query keeps its state in at most ``WINDOW_PARTS`` parts. One that goes on
    from a checkpoint keeps the number of parts that it has there.
    """
    out = hourly_windows(plays, watermark).select(F.col("window.start").alias("window_start"), "geo_cd", "plays")
    writer = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    conf = plays.sparkSession.conf
    parts = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, str(min(int(parts), WINDOW_PARTS)))
    try:
        return _trigger(writer, available_now).start(table)  # the query takes a copy of the settings
    finally:
        conf.set(SHUFFLE_PARTITIONS, parts)


def read_hourly_plays_by_region(spark: SparkSession, table: str, checkpoint: str) -> DataFrame:
    """Finished windows from the table plus windows still open in the query's state.

    An open window has not yet been passed by the watermark; its running
    count is read from the checkpointed state with Spark's state reader.
    """
    finished = spark.read.schema("window_start timestamp, geo_cd string, plays bigint").parquet(table)
    state = spark.read.format("statestore").load(checkpoint)
    # The state value holds the count's running buffer as its only field.
    running = state.select("value.*").columns[0]
    open_windows = state.select(
        F.col("key.window.start").alias("window_start"),
        F.col("key.geo_cd").alias("geo_cd"),
        F.col(f"value.{running}").cast("bigint").alias("plays"),
    )
    return finished.unionByName(open_windows)


USER_TOTAL_KEYS = ["user_id", "type_of_user"]
USER_TOTAL_MEASURES = ["plays", "total_duration"]


def user_totals_delta(plays: DataFrame, subs: DataFrame) -> DataFrame:
    """One micro-batch's plays and signed seconds per listener and state."""
    tagged = subscription.tag_subscription_status(plays, subs)
    return tagged.groupBy(*USER_TOTAL_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("plays"), F.sum("duration").cast("bigint").alias("total_duration")
    )


def start_user_listening_totals(
    plays: DataFrame, subs: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each micro-batch's per-listener totals into ``table`` by key."""

    def merge(batch: DataFrame, epoch: int) -> None:
        bucketed.merge_sums(
            batch.sparkSession, table, epoch, user_totals_delta(batch, subs), USER_TOTAL_KEYS, USER_TOTAL_MEASURES
        )

    writer = plays.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now).start()


def read_user_listening_totals(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest merged per-listener totals, or None before the first micro-batch."""
    return bucketed.read_totals(spark, table)
