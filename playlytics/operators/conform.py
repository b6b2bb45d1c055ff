"""Typing raw feed rows into play rows, before anything is dropped or filled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics import schemas
from playlytics.functions import blank_to_null, flag_or_zero, to_int, to_long, web_time_to_epoch


def bad_time_text(time_expr) -> "F.Column":
    """True when a time field holds non-blank text that does not parse."""
    flags = [blank_to_null(name).isNotNull() & time_expr(name).isNull() for name in schemas.TIME_FIELDS]
    return flags[0] | flags[1] | flags[2]


def _conform(raw: DataFrame, time_expr, flag_bad_times: bool = False) -> DataFrame:
    cols = [blank_to_null(name).alias(name) for name in ("user_id", "song_id", "artist_id")]
    cols += [time_expr(name).alias(name) for name in schemas.TIME_FIELDS]
    cols += [blank_to_null(name).alias(name) for name in ("geo_cd", "station_id")]
    cols += [
        to_int("song_end_type").alias("song_end_type"),
        flag_or_zero("like").alias("like"),
        flag_or_zero("dislike").alias("dislike"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("file_name"),
    ]
    if flag_bad_times:
        cols.append(bad_time_text(time_expr).alias("bad_time_text"))
    return raw.select(*cols)


def conform_web_plays(raw: DataFrame, flag_bad_times: bool = False) -> DataFrame:
    """Typed rows of the web feed, whose times are ``yyyy-MM-dd HH:mm:ss`` UTC text.

    One row per raw row. Blank text is missing, ids are otherwise kept as
    given, numbers that do not parse are null and flags default to 0.
    """
    return _conform(raw, web_time_to_epoch, flag_bad_times)


def conform_mobile_plays(raw: DataFrame, flag_bad_times: bool = False) -> DataFrame:
    """Typed rows of the mobile feed, whose times are epoch seconds as text."""
    return _conform(raw, to_long, flag_bad_times)


def union_feeds(web_typed: DataFrame, mobile_typed: DataFrame) -> DataFrame:
    """Both typed feeds as one DataFrame with a ``feed`` column; repeats are kept."""
    return web_typed.withColumn("feed", F.lit("web")).unionByName(
        mobile_typed.withColumn("feed", F.lit("mobile"))
    )
