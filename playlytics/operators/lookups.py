"""Lookup tables resolved to one row per key, and the per-user profile.

A lookup is loaded many times; a later stored value replaces an earlier one.
File order means nothing in a distributed read, so the version is the
explicit ``loaded_at`` column, with ties broken by the greatest value, nulls
lowest. Exact repeated rows therefore count once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions import to_long


def latest_per_key(df: DataFrame, key: str, values: list[str], version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``(version, *values)``.

    Struct ordering compares field by field with null lowest, which is the
    tie rule. The aggregate runs partially before the shuffle, so repeated
    keys collapse map-side.
    """
    best = F.max(F.struct(F.col(version).alias(version), *[F.col(v).alias(v) for v in values]))
    return df.groupBy(key).agg(best.alias("_best")).select(key, *[f"_best.{c}" for c in values], f"_best.{version}")


def load_song_artist(song_artist: DataFrame) -> DataFrame:
    """Song catalog: ``song_id, artist_id, loaded_at``, one row per song."""
    return latest_per_key(song_artist, "song_id", ["artist_id"])


def load_station_geo(station_geo: DataFrame) -> DataFrame:
    """Station regions: ``station_id, geo_cd, loaded_at``, one row per station."""
    return latest_per_key(station_geo, "station_id", ["geo_cd"])


def resolve_follows(user_follows: DataFrame) -> DataFrame:
    """Latest follow list per user, still as ``&``-joined text."""
    return latest_per_key(user_follows, "user_id", ["artists"])


def resolve_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Latest subscription per user with typed ``sub_start`` and ``sub_end``.

    The version rule compares the stored text; typing happens after, and text
    that is not an integer gives null. An end before its start is kept.
    """
    return type_subscriptions(latest_per_key(subscriptions, "user_id", ["sub_start", "sub_end"]))


def type_subscriptions(latest: DataFrame) -> DataFrame:
    """Typed ``sub_start`` and ``sub_end`` of resolved subscription text."""
    return latest.select(
        "user_id",
        to_long("sub_start").alias("sub_start"),
        to_long("sub_end").alias("sub_end"),
    )


def split_artist_list(text) -> "F.Column":
    """``&``-joined artist ids as an array in written order, empty items removed."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.array_remove(F.split(c, "&"), ""), F.array().cast("array<string>"))


def load_user_profiles(user_follows: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One profile per user present in either table.

    ``artists`` is the followed list (empty when unknown); ``sub_start`` and
    ``sub_end`` are null when the user has no usable subscription.
    """
    return profiles_from_latest(resolve_follows(user_follows), latest_per_key(subscriptions, "user_id", ["sub_start", "sub_end"]))


def profiles_from_latest(follows_latest: DataFrame, subs_latest: DataFrame) -> DataFrame:
    """Profiles from already resolved follow lists and subscriptions (still as text)."""
    follows = follows_latest.select("user_id", split_artist_list("artists").alias("artists"))
    subs = type_subscriptions(subs_latest)
    return follows.join(subs, "user_id", "full_outer").select(
        "user_id",
        F.coalesce("artists", F.array().cast("array<string>")).alias("artists"),
        "sub_start",
        "sub_end",
    )


def follow_pairs(profiles: DataFrame) -> DataFrame:
    """One row per user and distinct followed artist, with the 1-based position
    of the artist's first occurrence among the list's non-empty items."""
    # array_position finds the first occurrence, so no shuffle is needed.
    distinct = profiles.select("user_id", "artists", F.explode(F.array_distinct("artists")).alias("artist_id"))
    return distinct.select(
        "user_id", "artist_id", F.array_position("artists", F.col("artist_id")).cast("int").alias("position")
    )


def follow_pairs_from_follows(user_follows: DataFrame) -> DataFrame:
    """:func:`follow_pairs` straight from the follows table.

    Follow lists come only from ``user_follows``, so the pairs need no join
    with subscriptions.
    """
    follows = resolve_follows(user_follows).select("user_id", split_artist_list("artists").alias("artists"))
    return follow_pairs(follows)


def upsert_latest(stored: DataFrame, incoming: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Merge a later load into a stored resolved lookup: the latest version per key wins."""
    cols = [key, *values, "loaded_at"]
    return latest_per_key(stored.select(*cols).unionByName(incoming.select(*cols)), key, values)
