"""Feed typing and data-quality jobs.

They answer: what did each delivery bring, what was dropped and why, what
arrived twice, which ids the lookups do not know, where feeds and lookups
disagree, and which durations or deliveries look wrong. Nothing here
corrects data; every count includes repeated rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics import schemas
from playlytics.functions import duration, epoch_day_number, utc_week_number, week_start
from playlytics.operators import aggregates as agg
from playlytics.operators import enrich
from playlytics.operators.joins import join_lookup
from playlytics.plans import base
from playlytics.session import work_dir
from playlytics.sources import sinks
from playlytics.sources.tables import read_feed

# First day of delivery numbering: batch 1 is this UTC date.
FIRST_DELIVERY_DAY = "2024-01-01"
FIRST_DELIVERY_EPOCH = 1704067200


def conform_web_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The web feed's rows typed: blank text missing, UTC text times as epoch seconds."""
    return base.typed_feed(spark, tables_dir, "web")


def conform_mobile_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mobile feed's rows typed: blank text missing, junk numbers null."""
    return base.typed_feed(spark, tables_dir, "mobile")


def enrich_plays_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched plays under the strict rule: artist and region must both resolve."""
    return base.enriched(spark, tables_dir, strict=True).select(*schemas.ENRICHED_FIELDS)


QUARANTINE_COLUMNS = ["feed", "reason", *schemas.PLAY_FIELDS, "batch_id", "file_name"]


QUARANTINE_TABLE = T.StructType(
    [T.StructField("feed", T.StringType()), T.StructField("reason", T.StringType())]
    + [f for f in schemas.ENRICHED_PLAYS.fields if f.name != "batch_id"]
    + [T.StructField("file_name", T.StringType()), T.StructField("batch_id", T.LongType())]
)


def quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed feed row that enrichment drops, with ``reason`` and ``feed``."""
    return enrich.quarantine(base.annotated(spark, tables_dir)).select(*QUARANTINE_COLUMNS)


def quarantine_bad_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the dropped rows as their own table partitioned by ``batch_id``; return them as stored."""
    path = work_dir(spark, "quarantine")
    sinks.write_enriched(quarantined(spark, tables_dir), path, mode="overwrite")
    return spark.read.schema(QUARANTINE_TABLE).parquet(path).select(*QUARANTINE_COLUMNS)


def feed_quality_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery and feed: rows in, dropped by reason, kept, filled, bad time text.

    One pass over the annotated rows with conditional counts; the raw rows
    always equal incomplete + unresolved + kept.
    """
    rows = base.annotated(spark, tables_dir, flag_bad_times=True)
    kept = F.col("reason").isNull()
    return rows.groupBy("batch_id", "feed").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        agg.count_if(F.col("reason") == "incomplete").alias("incomplete_rows"),
        agg.count_if(F.col("reason") == "unresolved").alias("unresolved_rows"),
        agg.count_if(kept).alias("kept_rows"),
        agg.count_if(kept & F.col("artist_filled")).alias("artist_filled"),
        agg.count_if(kept & F.col("region_filled")).alias("region_filled"),
        agg.count_if(F.col("bad_time_text")).alias("bad_time_text"),
    )


def delivery_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows received, kept and dropped, and its event-time span.

    One row per ``batch_id``, ``feed`` and ``file_name``; a file whose rows
    are mostly dropped, or whose times fall far from its delivery, stands out.
    """
    rows = base.annotated(spark, tables_dir)
    return rows.groupBy("batch_id", "feed", "file_name").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        agg.count_if(F.col("reason").isNull()).alias("kept_rows"),
        agg.count_if(F.col("reason").isNotNull()).alias("dropped_rows"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )


def distinct_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched plays with exact repeats collapsed into ``copies``; nulls equal nulls."""
    return agg.count_by(base.enriched_plays(spark, tables_dir), schemas.ENRICHED_FIELDS, "copies")


def duplicate_play_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows delivered more than once within a feed, compared as raw text."""
    cols = schemas.RAW_FEED.fieldNames()

    def dups(feed: str) -> DataFrame:
        counted = agg.count_by(read_feed(spark, tables_dir, feed), cols, "copies")
        return counted.filter(F.col("copies") >= 2).select(F.lit(feed).alias("feed"), *cols, "copies")

    return dups("web").unionByName(dups("mobile"))


CROSS_FEED_KEY = ["user_id", "song_id", "timestamp", "start_ts", "end_ts", "station_id"]


def cross_feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays reported by both feeds, matched on their typed values.

    Each feed is collapsed to one row per value tuple before the join, so the
    join sees distinct tuples, not plays.
    """

    def per_tuple(feed: str, name: str) -> DataFrame:
        typed = base.typed_feed(spark, tables_dir, feed).dropna(subset=CROSS_FEED_KEY)
        return agg.count_by(typed, CROSS_FEED_KEY, name)

    return per_tuple("web", "web_rows").join(per_tuple("mobile", "mobile_rows"), CROSS_FEED_KEY, "inner")


def lookup_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song and station ids named by feed rows that their lookup lacks."""
    typed = base.typed_plays(spark, tables_dir)

    def gaps(kind: str, col: str, lookup: DataFrame) -> DataFrame:
        named = agg.count_by(typed.filter(F.col(col).isNotNull()), col, "plays")
        # A left join and a null test rather than an anti join, which Catalyst
        # would push below the aggregate onto the raw rows.
        known = lookup.select(col, F.lit(True).alias("_known"))
        missing = named.join(known, col, "left").filter(F.col("_known").isNull())
        return missing.select(F.lit(kind).alias("kind"), F.col(col).alias("id"), "plays")

    return gaps("song", "song_id", base.songs(spark, tables_dir)).unionByName(
        gaps("station", "station_id", base.stations(spark, tables_dir))
    )


def _mismatches(plays: DataFrame, lookup: DataFrame, key: str, value: str, lookup_name: str) -> DataFrame:
    per_pair = agg.count_by(plays, [key, value], "plays")
    resolved = lookup.filter(F.col(value).isNotNull()).select(key, F.col(value).alias(lookup_name))
    joined = join_lookup(per_pair, resolved, key, "inner")
    return joined.filter(F.col(value) != F.col(lookup_name)).select(key, value, lookup_name, "plays")


def artist_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays whose own artist differs from the catalog artist of the song."""
    return _mismatches(
        base.enriched_plays(spark, tables_dir), base.songs(spark, tables_dir), "song_id", "artist_id", "lookup_artist"
    )


def region_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays whose region differs from the region of their station."""
    return _mismatches(
        base.enriched_plays(spark, tables_dir), base.stations(spark, tables_dir), "station_id", "geo_cd", "lookup_geo"
    )


def station_region_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and week, the share of plays reporting another region than the station's.

    Timed plays of stations with a known lookup region only. Weeks run Monday
    to Sunday UTC; ``plays`` counts them, ``other_region`` those whose region
    differs, exactly, from the lookup's, and ``drift`` is their share. A
    station whose share jumps from one week to the next has likely moved or
    is mislabelled in the lookup.
    """
    plays = base.enriched_plays(spark, tables_dir).filter(F.col("timestamp").isNotNull())
    regions = base.stations(spark, tables_dir).filter(F.col("geo_cd").isNotNull())
    regions = regions.select("station_id", F.col("geo_cd").alias("lookup_geo"))
    joined = join_lookup(plays, regions, "station_id", "inner")
    counted = joined.groupBy("station_id", "lookup_geo", utc_week_number().alias("week")).agg(
        F.count(F.lit(1)).alias("plays"), agg.count_if(F.col("geo_cd") != F.col("lookup_geo")).alias("other_region")
    )
    return counted.select(
        "station_id",
        week_start("week").alias("week_start"),
        "lookup_geo",
        "plays",
        "other_region",
        (F.col("other_region") / F.col("plays")).alias("drift"),
    )


def illogical_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: negative, zero and over-a-day durations, and the extremes."""
    plays = base.enriched_plays(spark, tables_dir).withColumn("duration", duration())
    d = F.col("duration")
    return plays.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("plays"),
        agg.count_if(d < 0).alias("negative"),
        agg.count_if(d == 0).alias("zero"),
        agg.count_if(d > 86400).alias("over_day"),
        F.min(d).alias("min_duration"),
        F.max(d).alias("max_duration"),
    )


def late_plays_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: timed plays, those from an earlier day, and the largest delay in days."""
    plays = base.enriched_plays(spark, tables_dir).filter(F.col("timestamp").isNotNull())
    event_day = epoch_day_number(F.try_subtract(F.col("timestamp"), F.lit(FIRST_DELIVERY_EPOCH))) + 1
    late_by = F.col("batch_id") - event_day
    return plays.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("plays"),
        agg.count_if(late_by > 0).alias("late_plays"),
        F.coalesce(F.max(F.when(late_by > 0, late_by)), F.lit(0)).cast("bigint").alias("max_days_late"),
    )


# --- DuckDB statements -----------------------------------------------------

_W = f"WITH {base.ENRICHED_CTES}"
_TYPED_COLS = (
    'user_id, song_id, artist_id, "timestamp", start_ts, end_ts, geo_cd, station_id, '
    'song_end_type, "like", dislike, batch_id, file_name'
)

CONFORM_WEB_PLAYS_SQL = f"WITH {base.ENRICHED_CTES} SELECT {_TYPED_COLS} FROM web_typed"
CONFORM_MOBILE_PLAYS_SQL = f"WITH {base.ENRICHED_CTES} SELECT {_TYPED_COLS} FROM mobile_typed"

ENRICH_PLAYS_STRICT_SQL = f"""{_W}
SELECT {base.PLAY_COLS_SQL} FROM enriched WHERE artist_id <> 'invalid' AND geo_cd <> 'invalid'"""

_ANNOTATED_CTE = """,
annotated AS (
  SELECT feed, 'incomplete' AS reason, user_id, song_id, artist_id, "timestamp", start_ts, end_ts, geo_cd,
    station_id, song_end_type, "like", dislike, batch_id, file_name, bad_time_text,
    false AS artist_filled, false AS region_filled
  FROM typed
  WHERE user_id IS NULL OR song_id IS NULL OR start_ts IS NULL OR end_ts IS NULL
  UNION ALL
  SELECT feed, CASE WHEN artist_id = 'invalid' AND geo_cd = 'invalid' THEN 'unresolved' END, user_id, song_id,
    artist_id, "timestamp", start_ts, end_ts, geo_cd, station_id, song_end_type, "like", dislike, batch_id,
    file_name, bad_time_text, artist_filled, region_filled
  FROM filled)"""

QUARANTINE_BAD_PLAYS_SQL = f"""{_W}{_ANNOTATED_CTE}
SELECT feed, reason, user_id, song_id, artist_id, "timestamp", start_ts, end_ts, geo_cd, station_id,
  song_end_type, "like", dislike, batch_id, file_name
FROM annotated WHERE reason IS NOT NULL"""

FEED_QUALITY_BY_BATCH_SQL = f"""{_W}{_ANNOTATED_CTE}
SELECT batch_id, feed, count(*) AS raw_rows,
  count(*) FILTER (WHERE reason = 'incomplete') AS incomplete_rows,
  count(*) FILTER (WHERE reason = 'unresolved') AS unresolved_rows,
  count(*) FILTER (WHERE reason IS NULL) AS kept_rows,
  count(*) FILTER (WHERE reason IS NULL AND artist_filled) AS artist_filled,
  count(*) FILTER (WHERE reason IS NULL AND region_filled) AS region_filled,
  count(*) FILTER (WHERE bad_time_text) AS bad_time_text
FROM annotated GROUP BY batch_id, feed"""

DELIVERY_FILE_INVENTORY_SQL = f"""{_W}{_ANNOTATED_CTE}
SELECT batch_id, feed, file_name, count(*) AS raw_rows, count(*) FILTER (WHERE reason IS NULL) AS kept_rows,
  count(*) FILTER (WHERE reason IS NOT NULL) AS dropped_rows, min("timestamp") AS first_event,
  max("timestamp") AS last_event
FROM annotated GROUP BY batch_id, feed, file_name"""

DISTINCT_PLAYS_SQL = f"""{_W}
SELECT {base.PLAY_COLS_SQL}, count(*) AS copies FROM enriched GROUP BY ALL"""

_RAW_COLS = (
    'user_id, song_id, artist_id, "timestamp", start_ts, end_ts, geo_cd, station_id, '
    'song_end_type, "like", dislike, batch_id, file_name'
)
DUPLICATE_PLAY_REPORTS_SQL = f"""
SELECT 'web' AS feed, {_RAW_COLS}, count(*) AS copies FROM web_plays GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'mobile' AS feed, {_RAW_COLS}, count(*) AS copies FROM mobile_plays GROUP BY ALL HAVING count(*) >= 2"""

_KEY = 'user_id, song_id, "timestamp", start_ts, end_ts, station_id'
_KEY_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in _KEY.split(", "))
CROSS_FEED_DUPLICATES_SQL = f"""{_W}
SELECT w.*, m.mobile_rows FROM
  (SELECT {_KEY}, count(*) AS web_rows FROM web_typed WHERE {_KEY_NOT_NULL} GROUP BY ALL) w
  JOIN (SELECT {_KEY}, count(*) AS mobile_rows FROM mobile_typed WHERE {_KEY_NOT_NULL} GROUP BY ALL) m
  USING (user_id, song_id, "timestamp", start_ts, end_ts, station_id)"""

LOOKUP_COVERAGE_GAPS_SQL = f"""{_W}
SELECT 'song' AS kind, song_id AS id, count(*) AS plays FROM typed t
WHERE song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM songs s WHERE s.song_id = t.song_id) GROUP BY song_id
UNION ALL
SELECT 'station', station_id, count(*) FROM typed t
WHERE station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = t.station_id)
GROUP BY station_id"""

ARTIST_MISMATCHES_SQL = f"""{_W}
SELECT e.song_id, e.artist_id, s.artist_id AS lookup_artist, count(*) AS plays
FROM enriched e JOIN songs s ON e.song_id = s.song_id
WHERE s.artist_id IS NOT NULL AND e.artist_id <> s.artist_id GROUP BY ALL"""

REGION_MISMATCHES_SQL = f"""{_W}
SELECT e.station_id, e.geo_cd, s.geo_cd AS lookup_geo, count(*) AS plays
FROM enriched e JOIN stations s ON e.station_id = s.station_id
WHERE s.geo_cd IS NOT NULL AND e.geo_cd <> s.geo_cd GROUP BY ALL"""

ILLOGICAL_DURATIONS_SQL = f"""{_W}
SELECT batch_id, count(*) AS plays,
  count(*) FILTER (WHERE end_ts - start_ts < 0) AS negative,
  count(*) FILTER (WHERE end_ts - start_ts = 0) AS zero,
  count(*) FILTER (WHERE end_ts - start_ts > 86400) AS over_day,
  min(end_ts - start_ts) AS min_duration, max(end_ts - start_ts) AS max_duration
FROM enriched GROUP BY batch_id"""

LATE_PLAYS_BY_BATCH_SQL = f"""{_W},
timed AS (SELECT batch_id,
  batch_id - (CAST(floor(("timestamp" - {FIRST_DELIVERY_EPOCH}) / 86400) AS BIGINT) + 1) AS late_by
  FROM enriched WHERE "timestamp" IS NOT NULL)
SELECT batch_id, count(*) AS plays, count(*) FILTER (WHERE late_by > 0) AS late_plays,
  CAST(coalesce(max(late_by) FILTER (WHERE late_by > 0), 0) AS BIGINT) AS max_days_late
FROM timed GROUP BY batch_id"""

STATION_REGION_DRIFT_SQL = f"""{_W}
SELECT e.station_id, DATE '1970-01-01' + (CAST(floor((floor(e."timestamp" / 86400) - 4) / 7) AS INTEGER) * 7 + 4)
    AS week_start,
  s.geo_cd AS lookup_geo, count(*) AS plays, count(*) FILTER (WHERE e.geo_cd <> s.geo_cd) AS other_region,
  (count(*) FILTER (WHERE e.geo_cd <> s.geo_cd)) / count(*) AS drift
FROM enriched e JOIN stations s ON e.station_id = s.station_id
WHERE e."timestamp" IS NOT NULL AND s.geo_cd IS NOT NULL
GROUP BY e.station_id, 2, s.geo_cd"""
