"""Predicates and derived values on typed plays.

Time arithmetic is done on epoch seconds, so UTC dates and hours come out
the same whatever the session time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_liked(like="like") -> Column:
    """A liked play: ``like = 1``, whatever ``dislike`` says."""
    return _col(like) == 1


def earns_royalty(like="like", song_end_type="song_end_type") -> Column:
    """Liked or played to the end; a liked play with unknown end still earns.

    Never null: a null end type counts as not completed.
    """
    return (F.coalesce(_col(like), F.lit(0)) == 1) | (F.coalesce(_col(song_end_type), F.lit(-1)) == 1)


def duration(start="start_ts", end="end_ts") -> Column:
    """Signed seconds played; negative values are kept, and what 64 bits can't hold is null."""
    return F.try_subtract(_col(end), _col(start))


def is_unsubscribed(timestamp="timestamp", sub_end="sub_end") -> Column:
    """Played after the subscription ended; no subscription ends at 0.

    Null when the play has no timestamp.
    """
    return _col(timestamp) > F.coalesce(_col(sub_end), F.lit(0).cast("bigint"))


def type_of_user(timestamp="timestamp", sub_end="sub_end") -> Column:
    """'unsubscribed', 'subscribed', or null for a play without timestamp.

    A play exactly at ``sub_end`` is subscribed.
    """
    p = is_unsubscribed(timestamp, sub_end)
    return F.when(p, F.lit("unsubscribed")).when(~p, F.lit("subscribed"))


def type_of_user_no_expiry(timestamp="timestamp", has_subscription="has_subscription") -> Column:
    """Status that ignores dates: any listed subscriber is subscribed."""
    ts = _col(timestamp)
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        F.coalesce(_col(has_subscription), F.lit(False)), F.lit("subscribed")
    ).otherwise(F.lit("unsubscribed"))


# Midnight before 0001-01-01 and after 9999-12-31, in epoch seconds.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_800


def has_date(ts="timestamp") -> Column:
    """Do epoch seconds fall in the years 1 to 9999? Microseconds, for one, don't. Null for a null time."""
    return (_col(ts) >= FIRST_SECOND) & (_col(ts) < LAST_SECOND)


def epoch_day_number(ts="timestamp") -> Column:
    """Whole UTC days since 1970-01-01; null for times outside the years 1 to 9999."""
    return F.when(has_date(ts), F.floor(_col(ts) / SECONDS_PER_DAY).cast("int"))


def utc_date(ts="timestamp") -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(epoch_day_number(ts))


# 1970-01-05, the first Monday after the epoch, is day 4.
FIRST_MONDAY = 4


def utc_week_number(ts="timestamp") -> Column:
    """Whole weeks, Monday to Sunday UTC, since the week of 1970-01-05."""
    return F.floor((epoch_day_number(ts) - F.lit(FIRST_MONDAY)) / 7).cast("int")


def week_start(week_number) -> Column:
    """The Monday that starts a week numbered by :func:`utc_week_number`."""
    w = F.col(week_number) if isinstance(week_number, str) else week_number
    return F.date_from_unix_date(w * 7 + F.lit(FIRST_MONDAY))


def utc_hour(ts="timestamp") -> Column:
    """UTC hour of day, 0 to 23, of epoch seconds; null for times outside the years 1 to 9999."""
    return F.when(has_date(ts), F.floor(F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int"))


def follows(artists="artists", artist_id="artist_id") -> Column:
    """Is ``artist_id`` exactly an item of the follow list ``artists``?

    Whole-item membership, so 'A1' is not followed by a list holding 'A10'.
    For plays joined to their listener's profile or follow list.
    """
    return F.coalesce(F.array_contains(_col(artists), _col(artist_id)), F.lit(False))
