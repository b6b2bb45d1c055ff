"""Publication of deliveries whose feeds look complete; the others are held back.

A delivery is held if one of its feeds kept less than half the plays that it usually
does, which is the median over the deliveries just before. Its plays are stored apart
from published ones, to be released or replaced later. What is published goes by the
list of ``deliveries``, stored last: a run that was cut off publishes nothing, and a
delivery whose status changed isn't read from where it was before.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playlytics import schemas
from playlytics.plans import base
from playlytics.session import work_dir

USUAL_OVER = 7
DELIVERIES = "batch_id bigint, web_kept bigint, mobile_kept bigint, usual_web double, usual_mobile double, status string"
STORED_PLAYS = StructType([*schemas.ENRICHED_PLAYS, StructField("status", StringType())])


def check_deliveries(kept: DataFrame, delivered: DataFrame) -> DataFrame:
    """The kept plays of each feed, what is usual, and the ``status`` that follows, for each delivery.

    ``kept`` has ``batch_id`` and ``feed`` of each play, ``delivered`` the
    ``batch_id`` of all deliveries, those without a play too. The window over
    all deliveries has one row for each.
    """
    counts = kept.groupBy("batch_id").agg(
        F.count_if(F.col("feed") == "web").alias("web_kept"), F.count_if(F.col("feed") == "mobile").alias("mobile_kept")
    )
    every = delivered.select("batch_id").dropna().distinct().join(counts, "batch_id", "left").na.fill(0)
    before = Window.orderBy("batch_id").rowsBetween(-USUAL_OVER, -1)
    usual = every.withColumns({f"usual_{feed}": F.percentile(f"{feed}_kept", 0.5).over(before) for feed in ("web", "mobile")})
    short = (F.col("web_kept") < F.col("usual_web") / 2) | (F.col("mobile_kept") < F.col("usual_mobile") / 2)
    return usual.withColumn("status", F.when(short, "held").otherwise("published"))


def publish(spark: SparkSession, plays: DataFrame, delivered: DataFrame, root: str) -> DataFrame:
    """Check and store enriched ``plays`` (with ``feed``) under ``root``; returns the list of deliveries.

    ``plays`` and ``delivered`` are those of all deliveries so far. Running it
    again replaces deliveries by what they have now. Plays without ``batch_id``
    belong to no delivery and are not stored.
    """
    staged = work_dir(spark, "unchecked-plays")
    plays.select(*schemas.ENRICHED_FIELDS, "feed").write.parquet(staged)
    plays = spark.read.parquet(staged)
    checked = spark.createDataFrame(check_deliveries(plays, delivered).collect(), DELIVERIES)  # one row a delivery
    with_status = plays.select(*schemas.ENRICHED_FIELDS).join(F.broadcast(checked.select("batch_id", "status")), "batch_id")
    writer = with_status.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("status", "batch_id").parquet(f"{root}/plays")
    checked.coalesce(1).write.mode("overwrite").parquet(f"{root}/deliveries")
    return spark.read.schema(DELIVERIES).parquet(f"{root}/deliveries")


def read_plays(spark: SparkSession, root: str, status: str = "published") -> DataFrame:
    """The plays of all deliveries that are now ``published``, or ``held``."""
    stored = spark.read.schema(STORED_PLAYS).parquet(f"{root}/plays").filter(F.col("status") == status)
    # A delivery that has no plays any more may have left some from an earlier run.
    now = spark.read.schema(DELIVERIES).parquet(f"{root}/deliveries").filter("web_kept + mobile_kept > 0")
    return stored.join(now.select("batch_id", "status"), ["batch_id", "status"], "left_semi").select(*schemas.ENRICHED_FIELDS)


def publish_checked_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery with its kept plays, the usual ones, and whether it was published."""
    delivered = base.typed_plays(spark, tables_dir).select("batch_id")
    return publish(spark, base.enriched(spark, tables_dir), delivered, work_dir(spark, "published"))


PUBLISH_CHECKED_DELIVERIES_SQL = f"""WITH {base.ENRICHED_CTES},
counts AS (
  SELECT batch_id, count(*) FILTER (feed = 'web') AS web_kept, count(*) FILTER (feed = 'mobile') AS mobile_kept
  FROM enriched GROUP BY ALL),
every AS (
  SELECT batch_id, coalesce(web_kept, 0) AS web_kept, coalesce(mobile_kept, 0) AS mobile_kept
  FROM (SELECT DISTINCT batch_id FROM typed WHERE batch_id IS NOT NULL) LEFT JOIN counts USING (batch_id)),
usual AS (
  SELECT *, median(web_kept) OVER before AS usual_web, median(mobile_kept) OVER before AS usual_mobile FROM every
  WINDOW before AS (ORDER BY batch_id ROWS BETWEEN {USUAL_OVER} PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN web_kept < usual_web / 2 OR mobile_kept < usual_mobile / 2 THEN 'held' ELSE 'published' END AS status
FROM usual"""
