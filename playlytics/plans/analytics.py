"""Listening analytics over enriched plays.

Every job counts repeated plays each time and compares ids exactly. Jobs
that need follow membership first collapse plays to one row per listener
and artist (or listener, artist and day), then join the follow pairs, so the
join moves aggregates rather than plays. Jobs with a ``*_from`` form also run on
plays that are already stored.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlytics.functions import (
    duration,
    earns_royalty,
    epoch_day_number,
    is_liked,
    utc_date,
    utc_hour,
    utc_week_number,
    week_start,
)
from playlytics.operators import aggregates as agg
from playlytics.operators.subscription import keep_followed, mark_followed
from playlytics.plans import base

# The span of event days the feeds cover, inclusive.
EVENT_SPAN = ("2024-01-01", "2024-03-31")


def _timed(plays: DataFrame) -> DataFrame:
    return plays.filter(F.col("timestamp").isNotNull())


def expired_listener_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners who kept playing after their subscription ended."""
    status = base.status_plays(spark, tables_dir)
    after = status.filter(F.col("sub_end").isNotNull() & (F.col("timestamp") > F.col("sub_end")))
    return after.groupBy("user_id").agg(
        F.max("sub_end").alias("sub_end"),
        F.count(F.lit(1)).alias("plays"),
        F.sum("duration").cast("bigint").alias("total_duration"),
        F.max("timestamp").alias("last_play"),
    )


def plays_by_day_and_user_type_from(status: DataFrame) -> DataFrame:
    """Per UTC day and subscription state: plays and distinct listeners."""
    status = _timed(status).withColumn("play_date", utc_date())
    return status.groupBy("play_date", "type_of_user").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def plays_by_day_and_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`plays_by_day_and_user_type_from` over all plays."""
    return plays_by_day_and_user_type_from(base.status_plays(spark, tables_dir))


def station_user_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: plays by subscribed, unsubscribed and untimed listeners."""
    t = F.col("type_of_user")
    counted = base.status_plays(spark, tables_dir).groupBy("station_id").agg(
        agg.count_if(t == "subscribed").alias("subscribed"),
        agg.count_if(t == "unsubscribed").alias("unsubscribed"),
        agg.count_if(t.isNull()).alias("unknown"),
    )
    return counted.withColumn(
        "unsubscribed_share", agg.safe_ratio(F.col("unsubscribed"), F.col("subscribed") + F.col("unsubscribed"))
    )


def _per_user_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays collapsed per listener and artist, marked followed or not."""
    plays = base.enriched_plays(spark, tables_dir)
    counted = plays.groupBy("user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(duration()).cast("bigint").alias("total_duration"),
        agg.count_if(is_liked()).alias("likes"),
        agg.count_if(F.col("song_end_type") == 1).alias("completed"),
    )
    return mark_followed(counted, base.follow_pairs(spark, tables_dir))


def followed_share_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: plays, plays of followed artists and their share."""
    pairs = _per_user_artist(spark, tables_dir)
    per_user = pairs.groupBy("user_id").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.sum(F.when(F.col("followed"), F.col("plays")).otherwise(0)).cast("bigint").alias("followed_plays"),
    )
    return per_user.withColumn("followed_share", F.col("followed_plays") / F.col("plays"))


def artist_daily_followed_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist and UTC day: plays by the artist's followers and how many followers."""
    plays = _timed(base.enriched_plays(spark, tables_dir)).withColumn("play_date", utc_date())
    per_user_day = agg.count_by(plays, ["user_id", "artist_id", "play_date"], "plays")
    followed = keep_followed(per_user_day, base.follow_pairs(spark, tables_dir))
    return followed.groupBy("artist_id", "play_date").agg(
        F.sum("plays").cast("bigint").alias("followed_plays"), F.count(F.lit(1)).alias("followers")
    )


def user_listening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per profiled listener: follows, plays, seconds, artists played."""
    per_user = _per_user_artist(spark, tables_dir).groupBy("user_id").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.sum("total_duration").cast("bigint").alias("total_duration"),
        F.count(F.lit(1)).alias("artists_played"),
        agg.count_if(F.col("followed")).alias("followed_artists_played"),
    )
    profiles = base.profiles(spark, tables_dir).select(
        "user_id", F.size(F.array_distinct("artists")).cast("bigint").alias("follows")
    )
    joined = profiles.join(per_user, "user_id", "left")
    return joined.select(
        "user_id",
        "follows",
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
        "total_duration",
        F.coalesce("artists_played", F.lit(0)).cast("bigint").alias("artists_played"),
        F.coalesce("followed_artists_played", F.lit(0)).cast("bigint").alias("followed_artists_played"),
    )


def hourly_listening_profile_from(plays: DataFrame) -> DataFrame:
    """Per region and UTC hour of day: plays and distinct listeners."""
    plays = _timed(plays).withColumn("hour", utc_hour())
    return plays.groupBy("geo_cd", "hour").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def hourly_listening_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`hourly_listening_profile_from` over all plays."""
    return hourly_listening_profile_from(base.enriched_plays(spark, tables_dir))


def song_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily plays per song with the trailing seven-calendar-day average.

    The window runs over one row per song and day, so a hit song's partition
    holds at most one row per day, never its plays.
    """
    plays = _timed(base.enriched_plays(spark, tables_dir)).withColumn("day", epoch_day_number())
    daily = agg.count_by(plays, ["song_id", "day"], "plays")
    week = Window.partitionBy("song_id").orderBy("day").rangeBetween(-6, 0)
    return daily.select(
        "song_id",
        F.date_from_unix_date("day").alias("play_date"),
        "plays",
        (F.sum("plays").over(week) / F.lit(7.0)).alias("avg_7d"),
    )


def active_subscribers_by_day(
    spark: SparkSession, tables_dir: str, first_day: str = EVENT_SPAN[0], last_day: str = EVENT_SPAN[1]
) -> DataFrame:
    """Listeners whose subscription covers some of each day of the span.

    Each subscription adds +1 on its first covered day and -1 after its last,
    and a running sum over the span's days gives the count. The work is one
    pass over the profiles plus a window over the span's few days.
    """
    subs = base.subscriptions(spark, tables_dir).filter(
        F.col("sub_start").isNotNull() & F.col("sub_end").isNotNull() & (F.col("sub_start") <= F.col("sub_end"))
    )
    lo = F.unix_date(F.to_date(F.lit(first_day)))
    hi = F.unix_date(F.to_date(F.lit(last_day)))

    def day(seconds: str) -> Column:
        # Held within a day of the span as seconds, so that any number at all has a day.
        near = F.greatest(F.least(F.col(seconds), (hi + 1).cast("bigint") * 86400), (lo - 1).cast("bigint") * 86400)
        return F.floor(near / 86400).cast("int")

    start_day = F.greatest(day("sub_start"), lo)
    end_day = F.least(day("sub_end"), hi)
    covered = subs.select(start_day.alias("start_day"), end_day.alias("end_day")).filter(
        F.col("start_day") <= F.col("end_day")
    )
    steps = covered.select(F.col("start_day").alias("day"), F.lit(1).alias("step")).unionByName(
        covered.select((F.col("end_day") + 1).alias("day"), F.lit(-1).alias("step"))
    )
    per_day = steps.groupBy("day").agg(F.sum("step").alias("step"))
    days = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(per_day, "day", "left").select(
        F.date_from_unix_date("day").alias("play_date"),
        F.sum(F.coalesce("step", F.lit(0))).over(running).cast("bigint").alias("subscribers"),
    )


def user_artist_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener and resolved artist: plays, likes, completions, and follow flag."""
    pairs = _per_user_artist(spark, tables_dir).filter(F.col("artist_id") != "invalid")
    return pairs.select("user_id", "artist_id", "plays", "likes", "completed", "followed")


def daily_plays_by_station_from(plays: DataFrame) -> DataFrame:
    """Per UTC day and station: plays, liked plays and distinct listeners."""
    plays = _timed(plays).withColumn("play_date", utc_date())
    return plays.groupBy("play_date", "station_id").agg(
        F.count(F.lit(1)).alias("plays"),
        agg.count_if(is_liked()).alias("liked_plays"),
        F.count_distinct("user_id").alias("listeners"),
    )


def daily_plays_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`daily_plays_by_station_from` over all plays."""
    return daily_plays_by_station_from(base.enriched_plays(spark, tables_dir))


def listening_time_by_region_from(status: DataFrame) -> DataFrame:
    """Per region and subscription state: plays and signed seconds."""
    return status.groupBy("geo_cd", "type_of_user").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("duration").cast("bigint").alias("total_duration")
    )


def listening_time_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`listening_time_by_region_from` over all plays."""
    return listening_time_by_region_from(base.status_plays(spark, tables_dir))


def top_songs_per_station(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The three most played songs of each station, ranked 1 to 3."""
    plays = base.enriched_plays(spark, tables_dir).filter(F.col("station_id").isNotNull())
    counted = agg.count_by(plays, ["station_id", "song_id"], "plays")
    ranked = agg.top_k_per_group(counted, "station_id", "plays", "song_id", k)
    return ranked.select("station_id", F.col("rank").cast("int"), "song_id", "plays")


def top_stations_per_region(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Within each region, the five stations with the most distinct liked songs."""
    liked = base.enriched_plays(spark, tables_dir).filter(is_liked() & F.col("station_id").isNotNull())
    counted = agg.count_distinct_by(liked, ["geo_cd", "station_id"], "song_id", "count")
    ranked = agg.top_k_per_group(counted, "geo_cd", "count", "station_id", k)
    return ranked.select("geo_cd", F.col("rank").cast("int"), "station_id", "count")


def royalty_counts_by_artist_from(plays: DataFrame) -> DataFrame:
    """Per artist: all plays, royalty-earning plays and their share."""
    counted = plays.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), agg.count_if(earns_royalty()).alias("royalty_plays")
    )
    return counted.withColumn("royalty_share", F.col("royalty_plays") / F.col("plays"))


def royalty_counts_by_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`royalty_counts_by_artist_from` over all plays."""
    return royalty_counts_by_artist_from(base.enriched_plays(spark, tables_dir))


def song_completion_rates_from(plays: DataFrame) -> DataFrame:
    """Per song: plays, completed plays, plays of unknown end and the completion rate."""
    end = F.col("song_end_type")
    counted = plays.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"),
        agg.count_if(end == 1).alias("completed"),
        agg.count_if(end.isNull()).alias("unknown_end"),
    )
    return counted.withColumn(
        "completion_rate", agg.safe_ratio(F.col("completed"), F.col("plays") - F.col("unknown_end"))
    )


def song_completion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`song_completion_rates_from` over all plays."""
    return song_completion_rates_from(base.enriched_plays(spark, tables_dir))


def artist_like_dislike_from(plays: DataFrame) -> DataFrame:
    """Per artist: plays, likes, dislikes and plays both liked and disliked."""
    like, dislike = F.col("like") == 1, F.col("dislike") == 1
    return plays.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        agg.count_if(like).alias("likes"),
        agg.count_if(dislike).alias("dislikes"),
        agg.count_if(like & dislike).alias("both"),
    )


def artist_like_dislike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`artist_like_dislike_from` over all plays."""
    return artist_like_dislike_from(base.enriched_plays(spark, tables_dir))


def user_daily_listening_from(plays: DataFrame) -> DataFrame:
    """Per listener and UTC day: plays, distinct songs and signed seconds."""
    plays = _timed(plays).withColumn("play_date", utc_date())
    return plays.groupBy("user_id", "play_date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("song_id").alias("songs"),
        F.sum(duration()).cast("bigint").alias("total_duration"),
    )


def user_daily_listening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`user_daily_listening_from` over all plays."""
    return user_daily_listening_from(base.enriched_plays(spark, tables_dir))


def new_listeners_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many listeners have their first timed play on each UTC day."""
    first = _timed(base.enriched_plays(spark, tables_dir)).groupBy("user_id").agg(F.min("timestamp").alias("first"))
    return first.groupBy(utc_date("first").alias("play_date")).agg(F.count(F.lit(1)).alias("new_listeners"))


def follower_reach_by_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per followed artist: followers, followers who played it, and those plays."""
    pairs = base.follow_pairs(spark, tables_dir)
    followers = agg.count_by(pairs, "artist_id", "followers")
    per_pair = agg.count_by(base.enriched_plays(spark, tables_dir), ["user_id", "artist_id"], "plays")
    played = keep_followed(per_pair, pairs)
    reach = played.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("active_followers"), F.sum("plays").cast("bigint").alias("followed_plays")
    )
    return followers.join(reach, "artist_id", "left").select(
        "artist_id",
        "followers",
        F.coalesce("active_followers", F.lit(0)).cast("bigint").alias("active_followers"),
        F.coalesce("followed_plays", F.lit(0)).cast("bigint").alias("followed_plays"),
    )


def listener_weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention by first-play cohort.

    A listener's cohort is the UTC week (Monday to Sunday) of their first
    timed play. For each cohort and each week offset at which some of its
    listeners play again (0 is the first week), ``listeners`` counts them,
    ``cohort_size`` is the cohort's size and ``retention`` their share.
    Plays are first collapsed to one row per listener and week, so the
    cohort join moves at most one row per listener and week.
    """
    plays = _timed(base.enriched_plays(spark, tables_dir))
    active = plays.select("user_id", utc_week_number().alias("week")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort"))
    sizes = agg.count_by(cohorts, "cohort", "cohort_size")
    offsets = active.join(cohorts, "user_id").select(
        "cohort", (F.col("week") - F.col("cohort")).alias("week_offset")
    )
    counted = agg.count_by(offsets, ["cohort", "week_offset"], "listeners").join(sizes, "cohort")
    return counted.select(
        week_start("cohort").alias("cohort_week"),
        F.col("week_offset").cast("int"),
        "listeners",
        "cohort_size",
        (F.col("listeners") / F.col("cohort_size")).alias("retention"),
    )


def station_churn_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and week, listeners who do not come back to the station the next week.

    Weeks run Monday to Sunday UTC. ``listeners`` played on the station that
    week, ``returning`` of them also played on it the following week and
    ``churned`` did not; ``churn_rate`` is churned / listeners. The last week
    with plays is left out, because its following week is not seen yet. The
    work runs on distinct (station, listener, week) rows, so a station with a
    tenth of all plays spreads over its listeners.
    """
    plays = _timed(base.enriched_plays(spark, tables_dir)).filter(F.col("station_id").isNotNull())
    active = plays.select("station_id", "user_id", utc_week_number().alias("week")).distinct()
    last_week = active.agg(F.max("week")).first()[0]
    came_back = active.select("station_id", "user_id", (F.col("week") - 1).alias("week"), F.lit(True).alias("back"))
    marked = active.filter(F.col("week") < F.lit(last_week)).join(came_back, ["station_id", "user_id", "week"], "left")
    counted = marked.groupBy("station_id", "week").agg(
        F.count(F.lit(1)).alias("listeners"), agg.count_if(F.col("back")).alias("returning")
    )
    return counted.select(
        "station_id",
        week_start("week").alias("week_start"),
        "listeners",
        "returning",
        (F.col("listeners") - F.col("returning")).alias("churned"),
        ((F.col("listeners") - F.col("returning")) / F.col("listeners")).alias("churn_rate"),
    )


# Largest gap, in seconds, between two plays of one listening session.
SESSION_GAP = 30 * 60


def listening_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Listening sessions: a listener's timed plays with no gap over ``gap_seconds``.

    One row per session: its first and last play time, its plays and their
    signed listening seconds. Plays of one listener within the same minute
    are always in one session (the gap is at least a minute), so plays are
    first collapsed to one row per listener and minute; the gap test then
    runs as a window over each listener's active minutes, whose number is
    bounded by the time span however many plays a listener makes.
    """
    if gap_seconds < 60:
        raise ValueError("the session gap must be at least a minute")
    plays = _timed(base.enriched_plays(spark, tables_dir))
    minutes = plays.groupBy("user_id", F.floor(F.col("timestamp") / 60).alias("minute")).agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("plays"),
        F.sum(duration()).alias("listened"),
    )
    by_time = Window.partitionBy("user_id").orderBy("minute")
    starts = minutes.withColumn(
        "new_session",
        F.coalesce((F.col("first") - F.lag("last").over(by_time)) > gap_seconds, F.lit(True)).cast("int"),
    )
    numbered = starts.withColumn(
        "session", F.sum("new_session").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.sum("listened").cast("bigint").alias("listened_seconds"),
    ).drop("session")


# --- DuckDB statements -----------------------------------------------------

_W = f"WITH {base.ENRICHED_CTES}"
_DATE = "(DATE '1970-01-01' + CAST(floor(\"timestamp\" / 86400) AS INTEGER))"
_HOUR = "CAST(floor(((\"timestamp\" % 86400 + 86400) % 86400) / 3600) AS INTEGER)"
_FOLLOWED = "EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = e.user_id AND p.artist_id = e.artist_id)"

EXPIRED_LISTENER_ACTIVITY_SQL = f"""{_W}
SELECT user_id, max(sub_end) AS sub_end, count(*) AS plays, CAST(sum(duration) AS BIGINT) AS total_duration,
  max("timestamp") AS last_play
FROM status WHERE sub_end IS NOT NULL AND "timestamp" > sub_end GROUP BY user_id"""

PLAYS_BY_DAY_AND_USER_TYPE_SQL = f"""{_W}
SELECT {_DATE} AS play_date, type_of_user, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM status WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

STATION_USER_TYPE_MIX_SQL = f"""{_W}
SELECT station_id,
  count(*) FILTER (WHERE type_of_user = 'subscribed') AS subscribed,
  count(*) FILTER (WHERE type_of_user = 'unsubscribed') AS unsubscribed,
  count(*) FILTER (WHERE type_of_user IS NULL) AS unknown,
  CASE WHEN count(*) FILTER (WHERE type_of_user IS NOT NULL) = 0 THEN NULL ELSE
    count(*) FILTER (WHERE type_of_user = 'unsubscribed') / count(*) FILTER (WHERE type_of_user IS NOT NULL) END
    AS unsubscribed_share
FROM status GROUP BY station_id"""

FOLLOWED_SHARE_BY_USER_SQL = f"""{_W}
SELECT user_id, count(*) AS plays, count(*) FILTER (WHERE {_FOLLOWED}) AS followed_plays,
  (count(*) FILTER (WHERE {_FOLLOWED})) / count(*) AS followed_share
FROM enriched e GROUP BY user_id"""

ARTIST_DAILY_FOLLOWED_PLAYS_SQL = f"""{_W}
SELECT artist_id, {_DATE} AS play_date, count(*) AS followed_plays, count(DISTINCT user_id) AS followers
FROM enriched e WHERE "timestamp" IS NOT NULL AND {_FOLLOWED} GROUP BY ALL"""

USER_LISTENING_SUMMARY_SQL = f"""{_W},
marked AS (SELECT e.*, {_FOLLOWED} AS followed FROM enriched e),
per_user AS (
  SELECT user_id, count(*) AS plays, CAST(sum(end_ts - start_ts) AS BIGINT) AS total_duration,
    count(DISTINCT artist_id) AS artists_played,
    count(DISTINCT artist_id) FILTER (WHERE followed) AS followed_artists_played
  FROM marked GROUP BY user_id)
SELECT p.user_id, CAST(len(list_distinct(p.artists)) AS BIGINT) AS follows, coalesce(u.plays, 0) AS plays,
  u.total_duration, coalesce(u.artists_played, 0) AS artists_played,
  coalesce(u.followed_artists_played, 0) AS followed_artists_played
FROM profiles p LEFT JOIN per_user u ON p.user_id = u.user_id"""

HOURLY_LISTENING_PROFILE_SQL = f"""{_W}
SELECT geo_cd, {_HOUR} AS hour, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM enriched WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

SONG_DAILY_TREND_SQL = f"""{_W},
daily AS (SELECT song_id, CAST(floor("timestamp" / 86400) AS INTEGER) AS day, count(*) AS plays
  FROM enriched WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT d.song_id, DATE '1970-01-01' + d.day AS play_date, d.plays,
  (SELECT sum(x.plays) FROM daily x WHERE x.song_id = d.song_id AND x.day BETWEEN d.day - 6 AND d.day) / 7.0
    AS avg_7d
FROM daily d"""

ACTIVE_SUBSCRIBERS_BY_DAY_SQL = f"""{_W},
days AS (SELECT CAST(d AS DATE) AS play_date,
  CAST(epoch(CAST(d AS DATE)) AS BIGINT) AS lo FROM generate_series(DATE '{EVENT_SPAN[0]}', DATE '{EVENT_SPAN[1]}',
  INTERVAL 1 DAY) t(d))
SELECT d.play_date, count(s.user_id) AS subscribers FROM days d
LEFT JOIN subs s ON s.sub_start IS NOT NULL AND s.sub_end IS NOT NULL AND s.sub_start <= s.sub_end
  AND s.sub_start < d.lo + 86400 AND s.sub_end >= d.lo
GROUP BY d.play_date"""

USER_ARTIST_AFFINITY_SQL = f"""{_W}
SELECT user_id, artist_id, count(*) AS plays, count(*) FILTER (WHERE "like" = 1) AS likes,
  count(*) FILTER (WHERE song_end_type = 1) AS completed,
  EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = e.user_id AND p.artist_id = e.artist_id) AS followed
FROM enriched e WHERE artist_id <> 'invalid' GROUP BY user_id, artist_id"""

DAILY_PLAYS_BY_STATION_SQL = f"""{_W}
SELECT {_DATE} AS play_date, station_id, count(*) AS plays, count(*) FILTER (WHERE "like" = 1) AS liked_plays,
  count(DISTINCT user_id) AS listeners
FROM enriched WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

LISTENING_TIME_BY_REGION_SQL = f"""{_W}
SELECT geo_cd, type_of_user, count(*) AS plays, CAST(sum(duration) AS BIGINT) AS total_duration
FROM status GROUP BY ALL"""

TOP_SONGS_PER_STATION_SQL = f"""{_W}
SELECT station_id, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
  SELECT station_id, song_id, count(*) AS plays,
    row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, song_id) AS rank
  FROM enriched WHERE station_id IS NOT NULL GROUP BY station_id, song_id)
WHERE rank <= 3"""

TOP_STATIONS_PER_REGION_SQL = f"""{_W}
SELECT geo_cd, CAST(rank AS INTEGER) AS rank, station_id, count FROM (
  SELECT geo_cd, station_id, count(DISTINCT song_id) AS count,
    row_number() OVER (PARTITION BY geo_cd ORDER BY count(DISTINCT song_id) DESC, station_id) AS rank
  FROM enriched WHERE "like" = 1 AND station_id IS NOT NULL GROUP BY geo_cd, station_id)
WHERE rank <= 5"""

ROYALTY_COUNTS_BY_ARTIST_SQL = f"""{_W}
SELECT artist_id, count(*) AS plays, count(*) FILTER (WHERE "like" = 1 OR song_end_type = 1) AS royalty_plays,
  (count(*) FILTER (WHERE "like" = 1 OR song_end_type = 1)) / count(*) AS royalty_share
FROM enriched GROUP BY artist_id"""

SONG_COMPLETION_RATES_SQL = f"""{_W}
SELECT song_id, count(*) AS plays, count(*) FILTER (WHERE song_end_type = 1) AS completed,
  count(*) FILTER (WHERE song_end_type IS NULL) AS unknown_end,
  CASE WHEN count(song_end_type) = 0 THEN NULL
    ELSE (count(*) FILTER (WHERE song_end_type = 1)) / count(song_end_type) END AS completion_rate
FROM enriched GROUP BY song_id"""

ARTIST_LIKE_DISLIKE_SQL = f"""{_W}
SELECT artist_id, count(*) AS plays, count(*) FILTER (WHERE "like" = 1) AS likes,
  count(*) FILTER (WHERE dislike = 1) AS dislikes, count(*) FILTER (WHERE "like" = 1 AND dislike = 1) AS both
FROM enriched GROUP BY artist_id"""

USER_DAILY_LISTENING_SQL = f"""{_W}
SELECT user_id, {_DATE} AS play_date, count(*) AS plays, count(DISTINCT song_id) AS songs,
  CAST(sum(end_ts - start_ts) AS BIGINT) AS total_duration
FROM enriched WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

NEW_LISTENERS_PER_DAY_SQL = f"""{_W}
SELECT DATE '1970-01-01' + CAST(floor(first / 86400) AS INTEGER) AS play_date, count(*) AS new_listeners
FROM (SELECT user_id, min("timestamp") AS first FROM enriched WHERE "timestamp" IS NOT NULL GROUP BY user_id)
GROUP BY ALL"""

FOLLOWER_REACH_BY_ARTIST_SQL = f"""{_W},
reach AS (SELECT artist_id, count(DISTINCT user_id) AS active_followers, count(*) AS followed_plays
  FROM enriched e WHERE {_FOLLOWED} GROUP BY artist_id)
SELECT f.artist_id, f.followers, coalesce(r.active_followers, 0) AS active_followers,
  coalesce(r.followed_plays, 0) AS followed_plays
FROM (SELECT artist_id, count(DISTINCT user_id) AS followers FROM pairs GROUP BY artist_id) f
LEFT JOIN reach r ON f.artist_id = r.artist_id"""

_WEEK = 'CAST(floor((floor("timestamp" / 86400) - 4) / 7) AS INTEGER)'
LISTENER_WEEKLY_RETENTION_SQL = f"""{_W},
active AS (SELECT DISTINCT user_id, {_WEEK} AS week FROM enriched WHERE "timestamp" IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT DATE '1970-01-01' + (c.cohort * 7 + 4) AS cohort_week, CAST(a.week - c.cohort AS INTEGER) AS week_offset,
  count(*) AS listeners, s.cohort_size, count(*) / s.cohort_size AS retention
FROM active a JOIN cohorts c ON a.user_id = c.user_id JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, a.week - c.cohort, s.cohort_size"""

STATION_CHURN_BY_WEEK_SQL = f"""{_W},
active AS (SELECT DISTINCT station_id, user_id, {_WEEK} AS week FROM enriched
  WHERE "timestamp" IS NOT NULL AND station_id IS NOT NULL),
marked AS (SELECT a.*, EXISTS (SELECT 1 FROM active b WHERE b.station_id = a.station_id AND b.user_id = a.user_id
  AND b.week = a.week + 1) AS back FROM active a WHERE a.week < (SELECT max(week) FROM active))
SELECT station_id, DATE '1970-01-01' + (week * 7 + 4) AS week_start, count(*) AS listeners,
  count(*) FILTER (WHERE back) AS returning, count(*) FILTER (WHERE NOT back) AS churned,
  (count(*) FILTER (WHERE NOT back)) / count(*) AS churn_rate
FROM marked GROUP BY station_id, week"""

LISTENING_SESSIONS_SQL = f"""{_W},
timed AS (SELECT user_id, "timestamp" AS ts, end_ts - start_ts AS listened FROM enriched WHERE "timestamp" IS NOT NULL),
gaps AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= {SESSION_GAP}
  THEN 0 ELSE 1 END AS new_session FROM timed),
numbered AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM gaps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS plays,
  CAST(sum(listened) AS BIGINT) AS listened_seconds
FROM numbered GROUP BY user_id, session"""
