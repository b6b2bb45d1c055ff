"""Inputs shared by the jobs: typed feeds, resolved lookups, enriched plays.

Each job takes a Spark session and the folder holding the stored tables,
and builds its plan from the raw tables, so Catalyst sees the whole query:
filters reach the Parquet scans and only the columns a job uses are read.

The ``*_CTES`` constants state the same inputs in DuckDB SQL over views
named like the tables; the per-job ``*_SQL`` constants build on them. They
are an independent statement of each job's result, used by the tests.
"""

from pyspark.sql import DataFrame, SparkSession

from playlytics import schemas
from playlytics.operators import conform, enrich, lookups, subscription
from playlytics.operators.joins import BROADCAST_MAX_ROWS
from playlytics.session import work_dir
from playlytics.sources import sinks
from playlytics.sources.tables import read_feed, read_lookup


def typed_feed(spark: SparkSession, tables_dir: str, feed: str, flag_bad_times: bool = False) -> DataFrame:
    """Typed rows of one stored feed, ``'web'`` or ``'mobile'``."""
    raw = read_feed(spark, tables_dir, feed)
    if feed == "web":
        return conform.conform_web_plays(raw, flag_bad_times)
    return conform.conform_mobile_plays(raw, flag_bad_times)


def typed_plays(spark: SparkSession, tables_dir: str, flag_bad_times: bool = False) -> DataFrame:
    """Typed rows of both feeds, with ``batch_id``, ``file_name`` and ``feed``."""
    return conform.union_feeds(
        typed_feed(spark, tables_dir, "web", flag_bad_times), typed_feed(spark, tables_dir, "mobile", flag_bad_times)
    )


def songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The song catalog resolved to one artist per song."""
    return lookups.load_song_artist(read_lookup(spark, tables_dir, "song_artist"))


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station regions resolved to one region per station."""
    return lookups.load_station_geo(read_lookup(spark, tables_dir, "station_geo"))


def subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved subscriptions: ``user_id, sub_start, sub_end``."""
    return lookups.resolve_subscriptions(read_lookup(spark, tables_dir, "subscriptions"))


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per user: follow list and typed subscription bounds."""
    return lookups.load_user_profiles(
        read_lookup(spark, tables_dir, "user_follows"), read_lookup(spark, tables_dir, "subscriptions")
    )


def follow_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listener and distinct followed artist."""
    return lookups.follow_pairs_from_follows(read_lookup(spark, tables_dir, "user_follows"))


def stored_rows_at_most(spark: SparkSession, tables_dir: str, name: str, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Does the stored lookup table ``name`` hold at most ``max_rows`` rows?

    Resolving a lookup never adds rows, so this bounds the resolved lookup.
    Counting a Parquet table needs no column data, so the check stays cheap
    however large the table is.
    """
    return read_lookup(spark, tables_dir, name).count() <= max_rows


def lookup_sizes(spark: SparkSession, tables_dir: str, with_subscriptions: bool = True) -> enrich.LookupSizes:
    """Broadcast decisions for the song and station lookups, and the subscriptions if asked."""
    return enrich.LookupSizes(
        songs=stored_rows_at_most(spark, tables_dir, "song_artist"),
        stations=stored_rows_at_most(spark, tables_dir, "station_geo"),
        subscriptions=stored_rows_at_most(spark, tables_dir, "subscriptions") if with_subscriptions else None,
    )


def enriched(
    spark: SparkSession, tables_dir: str, strict: bool = False, sizes: enrich.LookupSizes | None = None
) -> DataFrame:
    """Kept plays with ``batch_id``, ``file_name`` and ``feed``."""
    sizes = sizes or lookup_sizes(spark, tables_dir, with_subscriptions=False)
    return enrich.enrich(
        typed_plays(spark, tables_dir), songs(spark, tables_dir), stations(spark, tables_dir), strict, sizes=sizes
    )


def annotated(spark: SparkSession, tables_dir: str, flag_bad_times: bool = False) -> DataFrame:
    """Every typed row with its enrichment outcome; see :func:`enrich.annotate_plays`."""
    typed = typed_plays(spark, tables_dir, flag_bad_times)
    return enrich.annotate_plays(
        typed,
        songs(spark, tables_dir),
        stations(spark, tables_dir),
        sizes=lookup_sizes(spark, tables_dir, with_subscriptions=False),
    )


def enriched_plays(spark: SparkSession, tables_dir: str, sizes: enrich.LookupSizes | None = None) -> DataFrame:
    """The fact table's rows: kept plays in their twelve columns."""
    return enriched(spark, tables_dir, sizes=sizes).select(*schemas.ENRICHED_FIELDS)


def store_enriched(spark: SparkSession, plays: DataFrame, path: str) -> DataFrame:
    """Store plays as the Parquet fact table partitioned by ``batch_id``; return it as stored."""
    sinks.write_enriched(plays, path, mode="overwrite")
    return sinks.read_enriched(spark, path)


def enrich_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge both feeds into the typed, cleaned and filled fact table, and store it.

    The table goes to a new folder under the session's checkpoint root,
    partitioned by delivery; the rows are returned as stored.
    """
    return store_enriched(spark, enriched_plays(spark, tables_dir), work_dir(spark, "enriched"))


def status_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept plays with ``sub_end``, ``type_of_user`` and ``duration``."""
    sizes = lookup_sizes(spark, tables_dir)
    return subscription.tag_subscription_status(
        enriched_plays(spark, tables_dir, sizes), subscriptions(spark, tables_dir), sizes.subscriptions
    )


def status_plays_no_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept plays tagged with the status that ignores subscription dates."""
    sizes = lookup_sizes(spark, tables_dir)
    return subscription.tag_subscription_status_no_expiry(
        enriched_plays(spark, tables_dir, sizes), subscriptions(spark, tables_dir), sizes.subscriptions
    )


STATUS_COLUMNS = [
    "user_id",
    "song_id",
    "artist_id",
    "timestamp",
    "start_ts",
    "end_ts",
    "geo_cd",
    "station_id",
    "batch_id",
    "sub_end",
    "type_of_user",
    "duration",
]


def play_subscription_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept play with its listener's subscription state and signed duration."""
    return status_plays(spark, tables_dir).select(*STATUS_COLUMNS)


# --- DuckDB statement of the same inputs -----------------------------------

_WS = r"\s*"


def _sql_text(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_WS}') THEN NULL ELSE {c} END"


def _sql_int(c: str, t: str = "BIGINT") -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_WS}[+-]?[0-9]+{_WS}') "
        f"THEN TRY_CAST(trim({c}, ' ' || chr(9) || chr(10) || chr(13)) AS {t}) END"
    )


def _sql_web_time(c: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return (
        f"CASE WHEN regexp_full_match({c}, '{pattern}') "
        f"THEN CAST(epoch(try_strptime({c}, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END"
    )


def _sql_typed(table: str, time_expr, feed: str) -> str:
    bad = " OR ".join(
        f'({_sql_text(chr(34) + c + chr(34))} IS NOT NULL AND {time_expr(chr(34) + c + chr(34))} IS NULL)'
        for c in schemas.TIME_FIELDS
    )
    cols = [f'{_sql_text(c)} AS {c}' for c in ("user_id", "song_id", "artist_id")]
    cols += [f'{time_expr(chr(34) + c + chr(34))} AS "{c}"' for c in schemas.TIME_FIELDS]
    cols += [f"{_sql_text(c)} AS {c}" for c in ("geo_cd", "station_id")]
    cols += [
        f"{_sql_int('song_end_type', 'INTEGER')} AS song_end_type",
        f"coalesce({_sql_int(chr(34) + 'like' + chr(34), 'INTEGER')}, 0) AS \"like\"",
        f"coalesce({_sql_int('dislike', 'INTEGER')}, 0) AS dislike",
        "batch_id",
        "file_name",
        f"'{feed}' AS feed",
        f"coalesce({bad}, false) AS bad_time_text",
    ]
    return "SELECT " + ",\n  ".join(cols) + f"\nFROM {table}"


def _sql_latest(table: str, key: str, values: list[str]) -> str:
    order = ", ".join(f"{v} DESC NULLS LAST" for v in values)
    cols = ", ".join([key, *values, "loaded_at"])
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY loaded_at DESC, {order}) AS rn FROM {table}) WHERE rn = 1"
    )


WEB_TYPED_SQL = _sql_typed("web_plays", _sql_web_time, "web")
MOBILE_TYPED_SQL = _sql_typed("mobile_plays", lambda c: _sql_int(c), "mobile")

LOOKUP_CTES = f"""
songs AS ({_sql_latest("song_artist", "song_id", ["artist_id"])}),
stations AS ({_sql_latest("station_geo", "station_id", ["geo_cd"])}),
subs_latest AS ({_sql_latest("subscriptions", "user_id", ["sub_start", "sub_end"])}),
subs AS (SELECT user_id, {_sql_int("sub_start")} AS sub_start, {_sql_int("sub_end")} AS sub_end FROM subs_latest),
follows_latest AS ({_sql_latest("user_follows", "user_id", ["artists"])}),
follows AS (
  SELECT user_id,
    coalesce(list_filter(string_split(artists, '&'), lambda x: x <> ''), []::VARCHAR[]) AS artists
  FROM follows_latest),
profiles AS (
  SELECT coalesce(f.user_id, s.user_id) AS user_id,
    coalesce(f.artists, []::VARCHAR[]) AS artists, s.sub_start, s.sub_end
  FROM follows f FULL OUTER JOIN subs s ON f.user_id = s.user_id),
pairs AS (SELECT DISTINCT user_id, unnest(artists) AS artist_id FROM follows)
"""

PLAY_COLS_SQL = (
    'user_id, song_id, artist_id, "timestamp", start_ts, end_ts, geo_cd, station_id, '
    'song_end_type, "like", dislike, batch_id'
)

ENRICHED_CTES = f"""
web_typed AS ({WEB_TYPED_SQL}),
mobile_typed AS ({MOBILE_TYPED_SQL}),
typed AS (SELECT * FROM web_typed UNION ALL SELECT * FROM mobile_typed),
{LOOKUP_CTES},
filled AS (
  SELECT t.user_id, t.song_id,
    coalesce(t.artist_id, s.artist_id, 'invalid') AS artist_id,
    t."timestamp", t.start_ts, t.end_ts,
    coalesce(t.geo_cd, g.geo_cd, 'invalid') AS geo_cd,
    t.station_id, t.song_end_type, t."like", t.dislike, t.batch_id, t.file_name, t.feed, t.bad_time_text,
    t.artist_id IS NULL AND s.artist_id IS NOT NULL AS artist_filled,
    t.geo_cd IS NULL AND g.geo_cd IS NOT NULL AS region_filled
  FROM typed t
  LEFT JOIN songs s ON t.song_id = s.song_id
  LEFT JOIN stations g ON t.station_id = g.station_id
  WHERE t.user_id IS NOT NULL AND t.song_id IS NOT NULL AND t.start_ts IS NOT NULL AND t.end_ts IS NOT NULL),
enriched AS (SELECT * FROM filled WHERE NOT (artist_id = 'invalid' AND geo_cd = 'invalid')),
status AS (
  SELECT e.*, s.sub_end,
    CASE WHEN e."timestamp" IS NULL THEN NULL
         WHEN e."timestamp" > coalesce(s.sub_end, 0) THEN 'unsubscribed' ELSE 'subscribed' END AS type_of_user,
    e.end_ts - e.start_ts AS duration
  FROM enriched e LEFT JOIN subs s ON e.user_id = s.user_id)
"""

ENRICH_PLAYS_SQL = f"WITH {ENRICHED_CTES} SELECT {PLAY_COLS_SQL} FROM enriched"

PLAY_SUBSCRIPTION_STATUS_SQL = (
    f"WITH {ENRICHED_CTES} SELECT user_id, song_id, artist_id, \"timestamp\", start_ts, end_ts, geo_cd, "
    "station_id, batch_id, sub_end, type_of_user, duration FROM status"
)
