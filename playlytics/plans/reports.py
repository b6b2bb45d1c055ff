"""The five daily reports, and variants that read the reports' stated intent.

* top stations by distinct liked songs, and by distinct liking listeners;
* listening seconds by subscription state, with and without expiry;
* artists most played by their own followers, by plays and by listeners;
* songs with the most royalty-earning plays (liked or played to the end);
* listeners with the most seconds played while unsubscribed, with and
  without expiry.

The ``*_no_expiry`` variants count any listed subscriber as subscribed,
whatever the dates, which reproduces results computed when subscription ends
could not be read as numbers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.functions import earns_royalty, is_liked
from playlytics.operators import aggregates as agg
from playlytics.operators.subscription import keep_followed
from playlytics.plans import base
from playlytics.session import work_dir
from playlytics.sources.sinks import publish_report

TOP_K = 10


def top_stations_from(plays: DataFrame, k: int = TOP_K) -> DataFrame:
    """Stations by distinct songs liked on them, top ``k``."""
    liked = plays.filter(is_liked())
    return agg.top_k(agg.count_distinct_by(liked, "station_id", "song_id", "count"), "count", "station_id", k)


def top_stations_by_listeners_from(plays: DataFrame, k: int = TOP_K) -> DataFrame:
    """Stations by distinct listeners who liked a song there, top ``k``."""
    liked = plays.filter(is_liked())
    return agg.top_k(agg.count_distinct_by(liked, "station_id", "user_id", "listeners"), "listeners", "station_id", k)


def duration_by_user_type_from(status: DataFrame) -> DataFrame:
    """Signed seconds played per subscription state of tagged plays."""
    return agg.sum_by(status, "type_of_user", "duration", "total_duration")


def plays_per_user_artist(plays: DataFrame) -> DataFrame:
    """Plays per listener and artist: the pre-aggregate for follower reports.

    Collapsing plays to pairs before the follow-list join shrinks the join's
    shuffle from one row per play to one row per listener and artist.
    """
    return agg.count_by(plays, ["user_id", "artist_id"], "plays")


def followed_pairs_played(plays: DataFrame, pairs: DataFrame) -> DataFrame:
    """Listener/artist pairs with plays, kept when the listener follows the artist."""
    return keep_followed(plays_per_user_artist(plays), pairs)


def top_connected_artists_from(plays: DataFrame, pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Artists by plays from their own followers, top ``k``."""
    per_artist = agg.sum_by(followed_pairs_played(plays, pairs), "artist_id", "plays", "count")
    return agg.top_k(per_artist, "count", "artist_id", k)


def top_artists_by_followers_from(plays: DataFrame, pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Artists by distinct followers who played them, top ``k``."""
    per_artist = agg.count_by(followed_pairs_played(plays, pairs), "artist_id", "listeners")
    return agg.top_k(per_artist, "listeners", "artist_id", k)


def top_royalty_songs_from(plays: DataFrame, k: int = TOP_K) -> DataFrame:
    """Songs by liked or completed plays, top ``k``."""
    return agg.top_k(agg.count_by(plays.filter(earns_royalty()), "song_id", "count"), "count", "song_id", k)


def top_unsubscribed_users_from(status: DataFrame, k: int = TOP_K) -> DataFrame:
    """Listeners by seconds played while unsubscribed, top ``k``."""
    unsub = status.filter(F.col("type_of_user") == "unsubscribed")
    return agg.top_k(agg.sum_by(unsub, "user_id", "duration", "duration_length"), "duration_length", "user_id", k)


# --- jobs over the stored tables -------------------------------------------
#
# The five reports are published: written as a single CSV file into a new
# folder under the session's checkpoint root (with a header line for top
# stations, connected artists and royalty songs, without for the two
# duration reports) and returned as read back from that file.


def _publish(spark: SparkSession, df: DataFrame, name: str, header: bool) -> DataFrame:
    return publish_report(spark, df, f"{work_dir(spark, 'reports')}/{name}", header)


def top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stations with the most distinct songs liked on them, published as CSV."""
    return _publish(spark, top_stations_from(base.enriched_plays(spark, tables_dir)), "top_stations", True)


def top_stations_by_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stations with the most distinct listeners who liked a song there."""
    return top_stations_by_listeners_from(base.enriched_plays(spark, tables_dir))


def duration_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed seconds played per subscription state, expiry applied, published as CSV."""
    report = duration_by_user_type_from(base.status_plays(spark, tables_dir))
    return _publish(spark, report, "duration_by_user_type", False)


def duration_by_user_type_no_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds played per state where any listed subscriber counts as subscribed."""
    return duration_by_user_type_from(base.status_plays_no_expiry(spark, tables_dir))


def top_connected_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artists with the most plays by listeners who follow them, published as CSV."""
    report = top_connected_artists_from(base.enriched_plays(spark, tables_dir), base.follow_pairs(spark, tables_dir))
    return _publish(spark, report, "top_connected_artists", True)


def top_artists_by_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artists with the most distinct followers who played them."""
    return top_artists_by_followers_from(base.enriched_plays(spark, tables_dir), base.follow_pairs(spark, tables_dir))


def top_royalty_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten songs with the most plays that were liked or played to the end, published as CSV."""
    return _publish(spark, top_royalty_songs_from(base.enriched_plays(spark, tables_dir)), "top_royalty_songs", True)


def top_unsubscribed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten listeners with the most seconds played while unsubscribed, published as CSV."""
    report = top_unsubscribed_users_from(base.status_plays(spark, tables_dir))
    return _publish(spark, report, "top_unsubscribed_users", False)


def top_unsubscribed_users_no_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like :func:`top_unsubscribed_users`; only listeners without a subscription count."""
    return top_unsubscribed_users_from(base.status_plays_no_expiry(spark, tables_dir))


# --- DuckDB statements -----------------------------------------------------

_W = f"WITH {base.ENRICHED_CTES}"

TOP_STATIONS_SQL = f"""{_W}
SELECT station_id, count(DISTINCT song_id) AS count FROM enriched WHERE "like" = 1
GROUP BY station_id ORDER BY count DESC, station_id ASC NULLS LAST LIMIT 10"""

TOP_STATIONS_BY_LISTENERS_SQL = f"""{_W}
SELECT station_id, count(DISTINCT user_id) AS listeners FROM enriched WHERE "like" = 1
GROUP BY station_id ORDER BY listeners DESC, station_id ASC NULLS LAST LIMIT 10"""

DURATION_BY_USER_TYPE_SQL = f"""{_W}
SELECT type_of_user, CAST(sum(duration) AS BIGINT) AS total_duration FROM status GROUP BY type_of_user"""

STATUS_NO_EXPIRY_CTE = """,
status_nx AS (
  SELECT e.*, CASE WHEN e."timestamp" IS NULL THEN NULL
    WHEN EXISTS (SELECT 1 FROM subs s WHERE s.user_id = e.user_id AND s.sub_end IS NOT NULL) THEN 'subscribed'
    ELSE 'unsubscribed' END AS type_of_user,
    e.end_ts - e.start_ts AS duration
  FROM enriched e)"""

DURATION_BY_USER_TYPE_NO_EXPIRY_SQL = f"""{_W}{STATUS_NO_EXPIRY_CTE}
SELECT type_of_user, CAST(sum(duration) AS BIGINT) AS total_duration FROM status_nx GROUP BY type_of_user"""

TOP_CONNECTED_ARTISTS_SQL = f"""{_W}
SELECT e.artist_id, count(*) AS count FROM enriched e
WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = e.user_id AND p.artist_id = e.artist_id)
GROUP BY e.artist_id ORDER BY count DESC, e.artist_id LIMIT 10"""

TOP_ARTISTS_BY_FOLLOWERS_SQL = f"""{_W}
SELECT e.artist_id, count(DISTINCT e.user_id) AS listeners FROM enriched e
WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = e.user_id AND p.artist_id = e.artist_id)
GROUP BY e.artist_id ORDER BY listeners DESC, e.artist_id LIMIT 10"""

TOP_ROYALTY_SONGS_SQL = f"""{_W}
SELECT song_id, count(*) AS count FROM enriched WHERE "like" = 1 OR song_end_type = 1
GROUP BY song_id ORDER BY count DESC, song_id LIMIT 10"""

TOP_UNSUBSCRIBED_USERS_SQL = f"""{_W}
SELECT user_id, CAST(sum(duration) AS BIGINT) AS duration_length FROM status
WHERE type_of_user = 'unsubscribed' GROUP BY user_id ORDER BY duration_length DESC, user_id LIMIT 10"""

TOP_UNSUBSCRIBED_USERS_NO_EXPIRY_SQL = f"""{_W}{STATUS_NO_EXPIRY_CTE}
SELECT user_id, CAST(sum(duration) AS BIGINT) AS duration_length FROM status_nx
WHERE type_of_user = 'unsubscribed' GROUP BY user_id ORDER BY duration_length DESC, user_id LIMIT 10"""
