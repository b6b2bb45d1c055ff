"""What artists are owed: for plays from before a song changed hands, and under two ways to share the money.

A play earns royalties if it was liked or played to its end. One that was delivered
again counts once. Each job has a form that takes plays (``*_from``), to run it on a
stored fact table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlytics import schemas
from playlytics.functions import earns_royalty, has_date, utc_date
from playlytics.functions.plays import LAST_SECOND
from playlytics.plans import base, lookup_jobs
from playlytics.sources.tables import read_lookup


def _once(plays: DataFrame) -> DataFrame:
    return plays.filter(earns_royalty()).select(*schemas.PLAY_FIELDS).distinct()


def user_centric_from(subscribed_plays: DataFrame) -> DataFrame:
    """Each artist's part of a month's subscription money, by plays pooled and listener by listener.

    ``pooled_share`` is the artist's part of all plays, ``listener_share`` the mean
    of the artist's parts of each listener's plays. Plays are first counted by
    listener and artist, so the window over a listener's month has at most one row
    for each artist, however much that listener plays.
    """
    dated = _once(subscribed_plays.filter(has_date())).withColumn("play_month", F.trunc(utc_date(), "month"))
    counted = dated.groupBy("play_month", "user_id", "artist_id").agg(F.count("*").alias("plays"))
    own = Window.partitionBy("play_month", "user_id")
    parts = counted.select(
        "play_month",
        "artist_id",
        "plays",
        (F.col("plays") / F.sum("plays").over(own)).alias("part"),
        # One of a listener's artists stands for the listener when listeners are counted.
        (F.col("artist_id") == F.min("artist_id").over(own)).cast("int").alias("listener"),
    )
    artists = parts.groupBy("play_month", "artist_id").agg(
        F.sum("plays").alias("royalty_plays"), F.sum("part").alias("parts"), F.sum("listener").alias("listeners")
    )
    month = Window.partitionBy("play_month")
    return artists.select(
        "play_month",
        "artist_id",
        "royalty_plays",
        (F.col("royalty_plays") / F.sum("royalty_plays").over(month)).alias("pooled_share"),
        (F.col("parts") / F.sum("listeners").over(month)).alias("listener_share"),
    )


def user_centric_royalties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly shares of each artist, pooled and listener by listener, over plays of subscribed listeners."""
    return user_centric_from(base.status_plays(spark, tables_dir).filter(F.col("type_of_user") == "subscribed"))


def _named(artist: str) -> Column:
    return F.length(F.translate(artist, " \t\n\x0b\f\r", "")) > 0


def moved_songs(history: DataFrame) -> DataFrame:
    """``song_id, earlier_artist_id, artist_id, since, until`` for each time a song was with another artist than now.

    Times are epoch seconds. The first artist of a song also has the time before
    the song's first load, so ``since`` is then null; another artist's time has
    both bounds. ``history`` is that of the catalog, see ``lookup_jobs.value_history``.
    """
    song = Window.partitionBy("lookup", "lookup_key")
    whole_seconds = {name: F.ceil(F.unix_micros(name) / F.lit(1_000_000)) for name in ("valid_from", "valid_to")}
    spans = history.select(
        F.col("lookup_key").alias("song_id"),
        F.col("value").alias("earlier_artist_id"),
        F.max_by("value", "valid_from").over(song).alias("artist_id"),
        F.when(F.col("valid_from") > F.min("valid_from").over(song), whole_seconds["valid_from"]).alias("since"),
        whole_seconds["valid_to"].alias("until"),
    )
    moved = (F.col("earlier_artist_id") != F.col("artist_id")) & _named("earlier_artist_id") & _named("artist_id")
    return spans.filter(moved)


def royalties_of_moved_from(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Royalty-earning plays per song and earlier artist, from when the song was with that artist."""
    once = _once(plays.filter(F.col("timestamp").isNotNull())).select("song_id", "timestamp")
    met = once.join(moved_songs(history), "song_id").filter(
        (F.col("since").isNull() | (F.col("timestamp") >= F.col("since"))) & (F.col("timestamp") < F.col("until"))
    )
    return met.groupBy("song_id", "earlier_artist_id", "artist_id").agg(F.count("*").alias("royalty_plays"))


def royalties_of_moved_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What songs earned before they moved to the artist that the catalog has now."""
    loaded = lookup_jobs.values_loaded(read_lookup(spark, tables_dir, "song_artist"), "song_artist")
    return royalties_of_moved_from(base.enriched_plays(spark, tables_dir), lookup_jobs.value_history(loaded))


# --- DuckDB statements -----------------------------------------------------

_PLAY = ", ".join(f'"{name}"' for name in schemas.PLAY_FIELDS)

USER_CENTRIC_ROYALTIES_SQL = f"""WITH {base.ENRICHED_CTES},
once AS (
  SELECT DISTINCT {_PLAY} FROM enriched e LEFT JOIN (SELECT user_id AS subscriber, sub_end FROM subs) ON subscriber = user_id
  WHERE ("like" = 1 OR song_end_type = 1) AND "timestamp" <= coalesce(sub_end, 0)
    AND "timestamp" >= -62135596800 AND "timestamp" < {LAST_SECOND}),
dated AS (
  SELECT user_id, artist_id,
    CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)) AS DATE) AS play_month
  FROM once),
listeners AS (SELECT play_month, user_id, count(*) AS n FROM dated GROUP BY ALL),
months AS (SELECT play_month, sum(n) AS plays, count(*) AS listeners FROM listeners GROUP BY ALL)
SELECT d.play_month, d.artist_id, count(*) AS royalty_plays, count(*) / any_value(m.plays) AS pooled_share,
  sum(1 / l.n) / any_value(m.listeners) AS listener_share
FROM dated d JOIN listeners l ON d.play_month = l.play_month AND d.user_id = l.user_id
JOIN months m ON d.play_month = m.play_month
GROUP BY d.play_month, d.artist_id"""

ROYALTIES_OF_MOVED_SONGS_SQL = f"""WITH {base.ENRICHED_CTES},
once AS (
  SELECT DISTINCT {_PLAY} FROM enriched WHERE "timestamp" IS NOT NULL AND ("like" = 1 OR song_end_type = 1)),
history AS (SELECT lookup_key AS song_id, value, valid_from FROM ({lookup_jobs.LOOKUP_HISTORY_SQL}) WHERE lookup = 'song_artist'),
placed AS (
  SELECT o.song_id, coalesce(
      (SELECT struct_pack(v := arg_max_null(value, valid_from)) FROM history h
       WHERE h.song_id = o.song_id AND epoch_us(valid_from) <= o."timestamp"::HUGEINT * 1000000 HAVING count(*) > 0),
      (SELECT struct_pack(v := arg_min_null(value, valid_from)) FROM history h WHERE h.song_id = o.song_id HAVING count(*) > 0)
    ).v AS earlier_artist_id
  FROM once o)
SELECT p.song_id, earlier_artist_id, s.artist_id, count(*) AS royalty_plays
FROM placed p JOIN songs s ON p.song_id = s.song_id
WHERE earlier_artist_id <> s.artist_id AND regexp_matches(earlier_artist_id, '[^ \\t-\\r]') AND regexp_matches(s.artist_id, '[^ \\t-\\r]')
GROUP BY ALL"""
