"""Subscription state of a play and follow membership of a play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions import duration, follows, type_of_user, type_of_user_no_expiry
from playlytics.operators.joins import join_lookup


def with_subscription(plays: DataFrame, subs: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Attach each play's ``sub_end``; plays of unknown users keep a null end."""
    return join_lookup(plays, subs.select("user_id", "sub_end"), "user_id", "left", broadcast=broadcast)


def tag_subscription_status(plays: DataFrame, subs: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Plays with ``sub_end``, ``type_of_user`` and signed ``duration``.

    ``type_of_user`` is 'unsubscribed' when the play is after ``sub_end`` (a
    user with no end counts as ending at 0), 'subscribed' otherwise and null
    for a play without timestamp.
    """
    tagged = with_subscription(plays, subs, broadcast)
    return tagged.select("*", type_of_user().alias("type_of_user"), duration().alias("duration"))


def tag_subscription_status_no_expiry(plays: DataFrame, subs: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Like :func:`tag_subscription_status`, but any listed subscriber with a
    usable end counts as subscribed, whatever the dates."""
    listed = subs.filter(F.col("sub_end").isNotNull()).select("user_id", F.lit(True).alias("has_subscription"))
    joined = join_lookup(plays, listed, "user_id", "left", broadcast=broadcast)
    return joined.select(
        *[c for c in joined.columns if c != "has_subscription"],
        type_of_user_no_expiry().alias("type_of_user"),
        duration().alias("duration"),
    )


def mark_followed(plays: DataFrame, pairs: DataFrame, name: str = "followed") -> DataFrame:
    """Add a boolean: is the play's artist, exactly, in its user's follow list?

    Plays meet the whole list of their listener, so those that have just been joined
    to their listener's subscription stay where they are.
    """
    lists = pairs.groupBy("user_id").agg(F.collect_set("artist_id").alias("_followed_artists"))
    marked = plays.join(lists, "user_id", "left").withColumn(name, follows("_followed_artists"))
    return marked.drop("_followed_artists")


def keep_followed(counted: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows already aggregated by listener and artist, kept when the listener follows the artist.

    An inner join, not a semi join: Catalyst pushes a semi join on grouping
    keys below the aggregate, which would shuffle raw plays instead of the
    partial counts when the pairs are too large to broadcast. The pairs hold
    each listener and artist once, so the inner join adds no rows.
    """
    return counted.join(pairs.select("user_id", "artist_id"), ["user_id", "artist_id"], "inner")


def followed_only(plays: DataFrame, pairs: DataFrame) -> DataFrame:
    """Plays whose listener follows the played artist; unknown users follow nobody."""
    return plays.join(pairs.select("user_id", "artist_id"), ["user_id", "artist_id"], "left_semi")
