"""The nightly run: enrich the feeds once, then run the listening analyses on what was stored."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators.subscription import tag_subscription_status
from playlytics.plans import analytics, base, lookup_jobs
from playlytics.session import work_dir
from playlytics.sources.tables import read_lookup

#: Each analysis, whether it needs the listeners' subscription state, and whether it leaves out plays without a time.
ANALYSES = {
    "daily_plays_by_station": (analytics.daily_plays_by_station_from, False, True),
    "plays_by_day_and_user_type": (analytics.plays_by_day_and_user_type_from, True, True),
    "user_daily_listening": (analytics.user_daily_listening_from, False, True),
    "hourly_listening_profile": (analytics.hourly_listening_profile_from, False, True),
    "listening_time_by_region": (analytics.listening_time_by_region_from, True, False),
    "song_completion_rates": (analytics.song_completion_rates_from, False, False),
    "royalty_counts_by_artist": (analytics.royalty_counts_by_artist_from, False, False),
    "artist_like_dislike": (analytics.artist_like_dislike_from, False, False),
}


def store_tables(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Store the enriched plays, the resolved lookups and the profiles under ``out``; returns plays and profiles."""
    for name in ("song_artist", "station_geo"):
        lookup_jobs.store_lookup(spark, read_lookup(spark, tables_dir, name), name, f"{out}/{name}", 1)
    follows, subs = (read_lookup(spark, tables_dir, name) for name in ("user_follows", "subscriptions"))
    profiles = lookup_jobs.store_profiles(spark, follows, subs, f"{out}/users", 1)
    return base.store_enriched(spark, base.enriched_plays(spark, tables_dir), f"{out}/plays"), profiles


def analyse(spark: SparkSession, plays: DataFrame, profiles: DataFrame, out: str) -> DataFrame:
    """Write each analysis of stored plays under ``out`` and count what it covers.

    Returns ``analysis, rows, plays, skipped``. The plays an analysis counts and
    those it leaves out must add up to the stored ones, or the run fails.
    """
    stored, untimed = plays.agg(F.count(F.lit(1)), F.count_if(F.isnull("timestamp"))).first()
    status = tag_subscription_status(plays, profiles)
    counts = []
    for name, (analysis, needs_status, timed) in ANALYSES.items():
        analysis(status if needs_status else plays).write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append(
            spark.read.parquet(f"{out}/{name}").agg(
                F.lit(name).alias("analysis"),
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("plays"),
                F.lit(untimed if timed else 0).cast("bigint").alias("skipped"),
            )
        )
    report = reduce(DataFrame.union, counts)
    wrong = [row["analysis"] for row in report.collect() if row["plays"] + row["skipped"] != stored]  # one row for each
    if wrong:
        raise RuntimeError(f"analyses that don't add up to the {stored} stored plays: {', '.join(wrong)}")
    return report


def nightly_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the night's plays and lookups, analyse them and reconcile each analysis with the stored plays."""
    out = work_dir(spark, "nightly")
    return analyse(spark, *store_tables(spark, tables_dir, f"{out}/tables"), f"{out}/analyses")


NIGHTLY_ANALYSIS_RUN_SQL = f"""WITH {base.ENRICHED_CTES},
timed AS (
  SELECT *, floor("timestamp" / 86400) AS day, floor("timestamp" / 3600) % 24 AS hour
  FROM status WHERE "timestamp" IS NOT NULL),
counted AS (
  SELECT 'daily_plays_by_station' AS analysis, count(*) AS plays FROM timed GROUP BY day, station_id
  UNION ALL SELECT 'plays_by_day_and_user_type', count(*) FROM timed GROUP BY day, type_of_user
  UNION ALL SELECT 'user_daily_listening', count(*) FROM timed GROUP BY user_id, day
  UNION ALL SELECT 'hourly_listening_profile', count(*) FROM timed GROUP BY geo_cd, hour
  UNION ALL SELECT 'listening_time_by_region', count(*) FROM status GROUP BY geo_cd, type_of_user
  UNION ALL SELECT 'song_completion_rates', count(*) FROM status GROUP BY song_id
  UNION ALL SELECT 'royalty_counts_by_artist', count(*) FROM status GROUP BY artist_id
  UNION ALL SELECT 'artist_like_dislike', count(*) FROM status GROUP BY artist_id)
SELECT analysis, count(*) AS rows, CAST(sum(plays) AS BIGINT) AS plays,
  (SELECT count(*) FROM status) - CAST(sum(plays) AS BIGINT) AS skipped
FROM counted GROUP BY analysis"""
