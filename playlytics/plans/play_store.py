"""Stored plays that stay right as deliveries are rerun and lookups change.

Every complete play is stored, delivery by delivery, whether its artist and region
resolved or not. ``kept`` tells which plays count, and ``artist_reported`` and
``region_reported`` which values the feed gave itself. A play that was dropped can so
come back, and a value that came from a lookup can be corrected, without the feeds.
A delivery always has the same rows, so rewriting one never leaves it empty.

A store is a folder with the ``plays``, their ``reports``, and the ``songs`` and
``stations`` by which the plays were resolved. What a later load of a lookup changes
is the difference between those and the lookup as it is then.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics import schemas
from playlytics.operators import conform, enrich
from playlytics.operators.joins import join_lookup
from playlytics.plans import batch
from playlytics.sources import feeds, sinks

FLAGS = ["artist_reported", "region_reported", "kept"]
STORED_PLAYS = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schemas.INGESTED_PLAYS)}, " + ", ".join(
    f"{flag} boolean" for flag in FLAGS
)


def resolve_plays(typed: DataFrame, songs: DataFrame, stations: DataFrame, sizes: enrich.LookupSizes | None = None) -> DataFrame:
    """Complete plays as they are stored: with values from the lookups, and what became of them."""
    reported = enrich.drop_incomplete(typed).withColumns(
        {"artist_reported": F.col("artist_id").isNotNull(), "region_reported": F.col("geo_cd").isNotNull()}
    )
    resolved = enrich.annotate_plays(reported, songs, stations, sizes=sizes)
    return resolved.withColumn("kept", F.col("reason").isNull()).select(*schemas.TYPED_FEED_FIELDS, *FLAGS)


def store_plays(plays: DataFrame, path: str) -> None:
    """Store resolved plays, replacing the deliveries that they are of and no others."""
    sinks.replace_enriched(plays, path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """All stored plays, dropped ones too."""
    return spark.read.schema(STORED_PLAYS).parquet(path)


def read_plays(spark: SparkSession, path: str) -> DataFrame:
    """The plays that count."""
    return read_stored(spark, path).filter("kept").select(*schemas.ENRICHED_FIELDS)


def run_delivery(
    spark: SparkSession,
    web: str | None,
    mobile: str | None,
    songs: DataFrame,
    stations: DataFrame,
    path: str,
    batch_id: int,
    sizes: enrich.LookupSizes | None = None,
) -> None:
    """Store one delivery from its plain feed files, replacing what was stored of it before.

    ``web`` and ``mobile`` are files or folders of XML and CSV files that don't
    tell which delivery they are of; either feed may be missing. Each play keeps
    the name of its file. Without a delivery number nothing is stored.
    """
    if batch_id is None or isinstance(batch_id, bool) or int(batch_id) != batch_id:
        raise ValueError(f"a delivery needs its number, not {batch_id!r}")
    raw = spark.createDataFrame([], schemas.RAW_FEED)
    web_raw = feeds.of_delivery(feeds.read_web_xml(spark, web), batch_id) if web else raw
    mobile_raw = feeds.of_delivery(feeds.read_mobile_csv(spark, mobile), batch_id) if mobile else raw
    # Kept for the time of the run, so that the files are parsed once however often the plays are gone through.
    typed = conform.union_feeds(conform.conform_web_plays(web_raw), conform.conform_mobile_plays(mobile_raw)).persist()
    try:
        plays = resolve_plays(typed, songs, stations, sizes)
        # Written to the delivery's own folder, which clears it even if no play is left.
        sinks.overwrite_partition(plays, path, "batch_id", batch_id)
    finally:
        typed.unpersist()


def changed_values(before: DataFrame, after: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and the new ``value`` (null if gone) of each key whose value differs between two resolved lookups."""
    old = before.select(key, F.col(value).alias("_old"))
    both = old.join(after.select(key, value), key, "full_outer")
    return both.filter(~F.col("_old").eqNullSafe(F.col(value))).select(key, value)


def _corrected(plays: DataFrame, songs: DataFrame, stations: DataFrame) -> DataFrame:
    """``plays`` with ``new_artist``, ``new_region`` and ``still_kept`` by changed songs and stations."""

    def renewed(value: str, reported: str, new: str, found: str) -> Column:
        corrected = F.coalesce(F.col(new), F.lit(enrich.UNRESOLVED))
        return F.when(~F.col(reported) & F.col(found).isNotNull(), corrected).otherwise(F.col(value))

    songs = songs.select("song_id", F.col("artist_id").alias("_artist"), F.lit(True).alias("_song_changed"))
    stations = stations.select("station_id", F.col("geo_cd").alias("_region"), F.lit(True).alias("_station_changed"))
    joined = join_lookup(join_lookup(plays, songs, "song_id"), stations, "station_id")
    renamed = joined.withColumns(
        {
            "new_artist": renewed("artist_id", "artist_reported", "_artist", "_song_changed"),
            "new_region": renewed("geo_cd", "region_reported", "_region", "_station_changed"),
        }
    )
    lost = (F.col("new_artist") == enrich.UNRESOLVED) & (F.col("new_region") == enrich.UNRESOLVED)
    return renamed.withColumn("still_kept", ~lost).select(*plays.columns, "new_artist", "new_region", "still_kept")


def refresh_plays(spark: SparkSession, path: str, songs: DataFrame, stations: DataFrame) -> DataFrame:
    """Correct stored plays by the songs and stations whose value changed; see ``changed_values``.

    Deliveries in which nothing changes keep their files. Returns a row for each
    other one: plays kept ``plays_before`` and ``plays_after``, how many were
    ``added`` and ``removed``, and how many stayed with another artist or region.
    """
    corrected = _corrected(read_stored(spark, path), songs, stations)
    stayed = F.col("kept") & F.col("still_kept")
    counts = {
        "plays_before": F.col("kept"),
        "plays_after": F.col("still_kept"),
        "added": ~F.col("kept") & F.col("still_kept"),
        "removed": F.col("kept") & ~F.col("still_kept"),
        "artist_changed": stayed & (F.col("artist_id") != F.col("new_artist")),
        "region_changed": stayed & (F.col("geo_cd") != F.col("new_region")),
    }
    per_delivery = corrected.groupBy("batch_id").agg(*(F.count_if(test).alias(name) for name, test in counts.items()))
    report = per_delivery.filter("added + removed + artist_changed + region_changed > 0").collect()  # one row a delivery
    if report:
        touched = F.col("batch_id").isin([row["batch_id"] for row in report])
        renewed = _corrected(read_stored(spark, path).filter(touched), songs, stations).withColumns(
            {"artist_id": F.col("new_artist"), "geo_cd": F.col("new_region"), "kept": F.col("still_kept")}
        )
        # Spark swaps the folders of these deliveries once all their rows are read and written.
        store_plays(renewed.select(*schemas.TYPED_FEED_FIELDS, *FLAGS), path)
    return spark.createDataFrame(report, per_delivery.schema)


LOOKUPS = {"songs": ("song_id", "artist_id"), "stations": ("station_id", "geo_cd")}


def store_known_lookups(songs: DataFrame, stations: DataFrame, root: str) -> None:
    """Store the lookups by which the plays of a store are resolved."""
    for name, rows in zip(LOOKUPS, (songs, stations), strict=True):
        rows.select(*LOOKUPS[name]).write.mode("overwrite").parquet(f"{root}/{name}")


def read_known_lookups(spark: SparkSession, root: str) -> list[DataFrame]:
    """The songs and stations by which the plays of a store are resolved; new deliveries need the same."""
    return [spark.read.schema(f"{key} string, {value} string").parquet(f"{root}/{name}") for name, (key, value) in LOOKUPS.items()]


def apply_lookups(
    spark: SparkSession, root: str, songs: DataFrame, stations: DataFrame, subs: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Bring a store up to date with the lookups as they are now; returns what ``refresh_plays`` does.

    The reports of deliveries that changed are computed again. The lookups are
    stored last, so a run that was cut off can simply be started again.
    """
    known = read_known_lookups(spark, root)
    changes = [changed_values(old, new, *LOOKUPS[name]) for name, old, new in zip(LOOKUPS, known, (songs, stations), strict=True)]
    report = refresh_plays(spark, f"{root}/plays", *changes)
    changed = [row["batch_id"] for row in report.select("batch_id").collect()]
    if changed:
        plays = read_plays(spark, f"{root}/plays").filter(F.col("batch_id").isin(changed))
        batch.store_reports(spark, plays, subs, pairs, f"{root}/reports")
    store_known_lookups(songs, stations, root)
    return report
