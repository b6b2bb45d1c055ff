"""Cleaning and enrichment of typed plays.

A play needs a listener, a song and both playback times. A missing artist is
filled from the song catalog and a missing region from the station's
region; what stays unknown becomes ``'invalid'``. A play is dropped only when
both stay unknown (``strict=True`` drops it when either does). Repeats are
kept: a play delivered twice, or by both feeds, is two rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics import schemas
from playlytics.operators.joins import BROADCAST_MAX_ROWS, join_lookup, small_enough_to_broadcast

REQUIRED = ["user_id", "song_id", "start_ts", "end_ts"]
UNRESOLVED = "invalid"


def is_complete() -> Column:
    """All of user_id, song_id, start_ts and end_ts are present; never null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED])


def drop_incomplete(plays: DataFrame) -> DataFrame:
    """Keep plays with a listener, a song, a start and an end."""
    return plays.filter(is_complete())


def fill_artist(
    plays: DataFrame, songs: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS, broadcast: bool | None = None
) -> DataFrame:
    """Fill a missing ``artist_id`` from the resolved song catalog.

    When the catalog passes the broadcast size check, the join is map-side and
    every play is read once. A larger catalog needs a shuffle join, to which only
    plays without their own artist go. The others, which are most and can't
    match, stay where they are; ``plays`` is read once for either kind, so it
    should be stored or cached if it is costly to read. ``artist_filled`` marks
    rows whose artist came from the catalog. A missing artist with no catalog
    value stays null here. ``broadcast`` is a size decision the caller has
    already checked; when None the catalog is counted here.
    """
    if broadcast is None:
        broadcast = small_enough_to_broadcast(songs, max_broadcast_rows)
    others = [c for c in plays.columns if c != "artist_id"]
    catalog = songs.select("song_id", F.col("artist_id").alias("_catalog_artist"))

    def filled(rows: DataFrame) -> DataFrame:
        return rows.select(
            *others,
            F.coalesce("artist_id", "_catalog_artist").alias("artist_id"),
            (F.col("artist_id").isNull() & F.col("_catalog_artist").isNotNull()).alias("artist_filled"),
        )

    if broadcast:
        return filled(plays.join(F.broadcast(catalog), "song_id", "left"))
    known = plays.filter(F.col("artist_id").isNotNull()).select(*others, "artist_id", F.lit(False).alias("artist_filled"))
    return known.union(filled(plays.filter(F.col("artist_id").isNull()).join(catalog, "song_id", "left")))


def fill_geo(plays: DataFrame, stations: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Fill a missing ``geo_cd`` from the resolved station regions.

    The station table is small and fixed in size, so it is joined to every
    play, broadcast after a size check; a null station matches nothing.
    ``region_filled`` marks rows whose region came from the lookup.
    """
    regions = stations.select("station_id", F.col("geo_cd").alias("_station_geo"))
    joined = join_lookup(plays, regions, "station_id", "left", broadcast=broadcast)
    others = [c for c in plays.columns if c != "geo_cd"]
    return joined.select(
        *others,
        F.coalesce("geo_cd", "_station_geo").alias("geo_cd"),
        (F.col("geo_cd").isNull() & F.col("_station_geo").isNotNull()).alias("region_filled"),
    )


class LookupSizes:
    """Which lookups are known to be small enough to broadcast.

    None for a lookup means "not known": it is counted where it is joined.
    """

    def __init__(self, songs: bool | None = None, stations: bool | None = None, subscriptions: bool | None = None):
        self.songs = songs
        self.stations = stations
        self.subscriptions = subscriptions


def _filled(typed, songs, stations, max_broadcast_rows, sizes):
    sizes = sizes or LookupSizes()
    artist = fill_artist(drop_incomplete(typed), songs, max_broadcast_rows, sizes.songs)
    return _with_unresolved_marked(fill_geo(artist, stations, sizes.stations))


def _with_unresolved_marked(filled: DataFrame) -> DataFrame:
    """Unknown artist and region after filling become ``'invalid'``."""
    others = [c for c in filled.columns if c not in ("artist_id", "geo_cd")]
    return filled.select(
        *others,
        F.coalesce("artist_id", F.lit(UNRESOLVED)).alias("artist_id"),
        F.coalesce("geo_cd", F.lit(UNRESOLVED)).alias("geo_cd"),
    )


def unresolved(strict: bool = False) -> Column:
    """Artist and region both ``'invalid'`` (either of them, with ``strict``)."""
    bad_artist = F.col("artist_id") == UNRESOLVED
    bad_geo = F.col("geo_cd") == UNRESOLVED
    return (bad_artist | bad_geo) if strict else (bad_artist & bad_geo)


def drop_unresolved(plays: DataFrame, strict: bool = False) -> DataFrame:
    """Drop plays whose artist and region both stayed ``'invalid'`` (either, with ``strict``)."""
    return plays.filter(~unresolved(strict))


def annotate_plays(
    typed: DataFrame,
    songs: DataFrame,
    stations: DataFrame,
    strict: bool = False,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    sizes: LookupSizes | None = None,
) -> DataFrame:
    """Every typed row with what enrichment does to it.

    ``reason`` is null for a kept row, ``'incomplete'`` for a row missing a
    required field (its artist and region left as typed) and ``'unresolved'``
    for a row whose artist and region both stay unknown after filling.
    ``artist_filled`` and ``region_filled`` mark values taken from lookups.
    Kept and unresolved rows carry ``'invalid'`` for unknown artist or region.
    """
    extra = [c for c in typed.columns if c not in schemas.PLAY_FIELDS]
    incomplete = typed.filter(~is_complete()).select(
        *typed.columns,
        F.lit("incomplete").alias("reason"),
        F.lit(False).alias("artist_filled"),
        F.lit(False).alias("region_filled"),
    )
    filled = _filled(typed, songs, stations, max_broadcast_rows, sizes)
    filled = filled.select(
        "*", F.when(unresolved(strict), F.lit("unresolved")).otherwise(F.lit(None).cast("string")).alias("reason")
    )
    cols = [*schemas.PLAY_FIELDS, *extra, "reason", "artist_filled", "region_filled"]
    return incomplete.select(*cols).unionByName(filled.select(*cols))


def enrich(
    typed: DataFrame,
    songs: DataFrame,
    stations: DataFrame,
    strict: bool = False,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    sizes: LookupSizes | None = None,
) -> DataFrame:
    """Kept plays: typed rows that survive cleaning, with artist and region filled.

    Extra columns of ``typed`` (such as ``batch_id``, ``file_name`` or
    ``feed``) are carried along. ``sizes`` carries broadcast decisions the
    caller has already checked.
    """
    extra = [c for c in typed.columns if c not in schemas.PLAY_FIELDS]
    filled = _filled(typed, songs, stations, max_broadcast_rows, sizes)
    return drop_unresolved(filled, strict).select(*schemas.PLAY_FIELDS, *extra)


def quarantine(annotated: DataFrame) -> DataFrame:
    """Rows that enrichment drops, with their reason."""
    return annotated.filter(F.col("reason").isNotNull())
