"""Approximate distinct counts, quantiles and heavy hitters.

Distinct listeners per station use HyperLogLog++ (``approx_count_distinct``):
each task keeps a fixed-size register array per group and only the registers
are shuffled, so a station with billions of plays costs the same memory as a
small one. Artists' days are many and mostly small; their sketches list the few
listeners they have and turn into registers only when they outgrow that. Quantiles use Spark's mergeable quantile summaries
(``percentile_approx``), whose rank error is 1/accuracy of the group size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.functions import utc_date
from playlytics.operators import aggregates as agg
from playlytics.plans import base

# Relative standard deviation of the distinct-count sketches: 1%, so 5% is
# five standard errors.
DISTINCT_RSD = 0.01
# Registers (as a power of two) of a sketch that has grown: a standard error of 0.8%.
SKETCH_BITS = 14
# Rank accuracy of the quantile summaries: error at most n / 10000 ranks.
QUANTILE_ACCURACY = 10000
# A heavy hitter takes at least this share of all plays.
HEAVY_SHARE = 0.005


def approx_listeners_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listeners per station; repeated plays do not count twice."""
    plays = base.enriched_plays(spark, tables_dir)
    return plays.groupBy("station_id").agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("listeners"))


def approx_listeners_per_artist_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listeners per artist and UTC day of timed plays."""
    plays = base.enriched_plays(spark, tables_dir).filter(F.col("timestamp").isNotNull())
    return plays.groupBy("artist_id", utc_date().alias("play_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS))).alias("listeners")
    )


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of signed duration per subscription state."""
    status = base.status_plays(spark, tables_dir)
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return status.groupBy("type_of_user").agg(F.count(F.lit(1)).alias("plays"), q.alias("_q")).select(
        "type_of_user",
        "plays",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitters(plays: DataFrame, key: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their exact counts.

    A per-key count is one aggregation whose partial step runs before the
    shuffle, so it is as cheap as a sketch here and carries no error. The
    threshold needs the total row count first, which is a single number.
    """
    total = plays.count()
    counts = agg.count_by(plays, key, "plays")
    return counts.filter(F.col("plays") >= F.lit(share * total))


def heavy_hitter_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs that each take at least half a percent of all plays."""
    return heavy_hitters(base.enriched_plays(spark, tables_dir).select("song_id"), "song_id")
