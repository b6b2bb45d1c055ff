"""Daily batch runs and report export.

The fact table is stored once, partitioned by delivery (``batch_id``), and
the reports are computed from the stored table, so enrichment runs once
however many reports read it.

``daily_batch_run`` rebuilds every delivery in one pass: the five reports
are grouped by ``batch_id`` and ranked per delivery, rather than looping
over deliveries on the Spark driver. ``run_batch`` rebuilds one delivery and
replaces only that delivery's folders, which is the daily operation.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics import schemas
from playlytics.functions import earns_royalty, is_liked
from playlytics.operators import aggregates as agg
from playlytics.operators import conform, enrich, subscription
from playlytics.plans import base
from playlytics.session import work_dir
from playlytics.sources import sinks

TOP_K = 10

# Report name, the name of its item and value columns in its own CSV, and
# whether its CSV carries a header line by default.
REPORTS = [
    ("top_stations", "station_id", "count", True),
    ("duration_by_user_type", "type_of_user", "total_duration", False),
    ("top_connected_artists", "artist_id", "count", True),
    ("top_royalty_songs", "song_id", "count", True),
    ("top_unsubscribed_users", "user_id", "duration_length", False),
]

REPORT_ROW = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)


def _ranked(df: DataFrame, by: list[str], item: str, value: str, k: int | None, name: str) -> DataFrame:
    """Number the rows of one report within each group of ``by``.

    Top-k reports rank by value descending, then item ascending with nulls
    last; with ``k`` None all rows are kept and ranked by item ascending.
    With no grouping and a limit, the top rows are taken directly; with a
    grouping, the ranking window is limited per group before its shuffle.
    """
    if k is None:
        order = [F.asc_nulls_last(item)]
    else:
        order = [F.desc(value), F.asc_nulls_last(item)]
    if not by and k is not None:
        df = df.orderBy(*order).limit(k)
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select(
        *by,
        F.lit(name).alias("report"),
        F.col("rank").cast("int").alias("rank"),
        F.col(item).cast("string").alias("item"),
        F.col(value).cast("bigint").alias("value"),
    )


def report_rows(plays: DataFrame, subs: DataFrame, pairs: DataFrame, by: list[str] = (), k: int = TOP_K) -> DataFrame:
    """The five reports as ``(*by, report, rank, item, value)`` rows.

    ``by`` groups every report, for instance by ``batch_id`` to get one set
    of reports per delivery; lookups and profiles apply to every group.
    """
    by = list(by)
    status = subscription.tag_subscription_status(plays, subs)
    liked = plays.filter(is_liked())
    stations = agg.count_distinct_by(liked, [*by, "station_id"], "song_id", "count")
    durations = agg.sum_by(status, [*by, "type_of_user"], "duration", "total_duration")
    per_pair = agg.count_by(plays, [*by, "user_id", "artist_id"], "plays")
    followed = subscription.keep_followed(per_pair, pairs)
    artists = agg.sum_by(followed, [*by, "artist_id"], "plays", "count")
    songs = agg.count_by(plays.filter(earns_royalty()), [*by, "song_id"], "count")
    unsub = status.filter(F.col("type_of_user") == "unsubscribed")
    users = agg.sum_by(unsub, [*by, "user_id"], "duration", "duration_length")
    parts = [
        _ranked(stations, by, "station_id", "count", k, "top_stations"),
        _ranked(durations, by, "type_of_user", "total_duration", None, "duration_by_user_type"),
        _ranked(artists, by, "artist_id", "count", k, "top_connected_artists"),
        _ranked(songs, by, "song_id", "count", k, "top_royalty_songs"),
        _ranked(users, by, "user_id", "duration_length", k, "top_unsubscribed_users"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# A stored per-delivery report row: the file's columns, then the folder level
# (``batch_id=<n>``) that partition discovery restores.
STORED_REPORT_ROW = T.StructType([*REPORT_ROW.fields, T.StructField("batch_id", T.LongType())])


def _report_writer(rows: DataFrame) -> DataFrameWriter:
    """A writer that replaces stored reports; those of other deliveries stay."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.option("header", "true").options(**sinks.REPORT_CSV_WRITE)


def read_delivery_reports(spark: SparkSession, path: str) -> DataFrame:
    """The stored reports of every delivery, whether rebuilt alone or with all others."""
    reader = spark.read.schema(STORED_REPORT_ROW).option("header", "true").options(**sinks.REPORT_CSV_READ)
    return reader.csv(path).select("batch_id", "report", "rank", "item", "value")


def _report_schema(item: str, value: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField("rank", T.IntegerType()),
            T.StructField(item, T.StringType()),
            T.StructField(value, T.LongType()),
        ]
    )


def write_reports(rows: DataFrame, folder: str, headers: dict | None = None) -> None:
    """Write each report of ``rows`` (no grouping) as its own CSV folder.

    Columns are the rank and the report's own item and value names.
    """
    headers = headers or {}
    for name, item, value, header in REPORTS:
        one = rows.filter(F.col("report") == name).select(
            "rank", F.col("item").alias(item), F.col("value").alias(value)
        )
        sinks.write_report_csv(one.orderBy("rank"), f"{folder}/{name}", headers.get(name, header))


def read_reports(spark: SparkSession, folder: str, headers: dict | None = None) -> DataFrame:
    """Read back the report folders written by :func:`write_reports` as report rows."""
    headers = headers or {}
    parts = []
    for name, item, value, header in REPORTS:
        df = sinks.read_report_csv(spark, f"{folder}/{name}", _report_schema(item, value), headers.get(name, header))
        parts.append(df.select(F.lit(name).alias("report"), "rank", F.col(item).alias("item"), F.col(value).alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def export_reports(spark: SparkSession, tables_dir: str, folder: str, headers: dict | None = None) -> DataFrame:
    """Store the plays, compute the five reports over them, write those as CSV and read them back."""
    plays = base.enrich_plays(spark, tables_dir)
    rows = report_rows(plays, base.subscriptions(spark, tables_dir), base.follow_pairs(spark, tables_dir))
    write_reports(rows, folder, headers)
    return read_reports(spark, folder, headers)


def export_reports_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five reports written as CSV (header line per report's default) and read back."""
    return export_reports(spark, tables_dir, work_dir(spark, "reports"))


def store_reports(spark: SparkSession, plays: DataFrame, subs: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """Compute the five reports of each delivery in ``plays``, replacing its stored ones; returns all stored reports."""
    rows = report_rows(plays, subs, pairs, by=["batch_id"])
    _report_writer(rows.hint("rebalance", "batch_id")).partitionBy("batch_id").csv(path)
    return read_delivery_reports(spark, path)


def rebuild_all_batches(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Rebuild the fact table and every delivery's reports under ``out``.

    Enriched plays go to ``<out>/enriched/batch_id=<n>``; the reports of a
    delivery go to ``<out>/reports/batch_id=<n>`` as CSV with a header.
    Deliveries stored before and absent from the tables stay as they are.
    Returns the reports read back from the stored CSV.
    """
    enriched_path = f"{out}/enriched"
    sinks.replace_enriched(base.enriched_plays(spark, tables_dir), enriched_path)
    plays = sinks.read_enriched(spark, enriched_path)
    subs, pairs = base.subscriptions(spark, tables_dir), base.follow_pairs(spark, tables_dir)
    return store_reports(spark, plays, subs, pairs, f"{out}/reports")


def daily_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery's enriched plays and five reports, stored and read back."""
    return rebuild_all_batches(spark, tables_dir, work_dir(spark, "batches"))


def run_batch(
    spark: SparkSession,
    web_raw: DataFrame,
    mobile_raw: DataFrame,
    songs: DataFrame,
    stations: DataFrame,
    subs: DataFrame,
    pairs: DataFrame,
    out: str,
    batch_id: int,
) -> DataFrame:
    """Rebuild one delivery: its enriched plays and its five reports.

    Only rows of ``batch_id`` are read (the filter reaches the scans), and
    only that delivery's folders are replaced, so a rerun with no rows
    leaves the delivery empty and other deliveries untouched.
    """
    in_batch = F.col("batch_id") == F.lit(batch_id)
    typed = conform.union_feeds(
        conform.conform_web_plays(web_raw.filter(in_batch)), conform.conform_mobile_plays(mobile_raw.filter(in_batch))
    )
    plays = enrich.enrich(typed, songs, stations).select(*schemas.ENRICHED_FIELDS)
    sinks.overwrite_partition(plays, f"{out}/enriched", "batch_id", batch_id)
    stored = sinks.read_enriched(spark, f"{out}/enriched").filter(in_batch)
    rows = report_rows(stored, subs, pairs)
    _report_writer(rows).csv(f"{out}/reports/batch_id={batch_id}")
    return read_delivery_reports(spark, f"{out}/reports").filter(in_batch).drop("batch_id")


# --- DuckDB statements -----------------------------------------------------


def _sql_reports(by: str) -> str:
    part = f"PARTITION BY {by} " if by else ""
    sel = f"{by}, " if by else ""
    grp = f"{by}, " if by else ""

    def ranked(name, inner, item, value, top=True):
        order = f"{value} DESC, {item} ASC NULLS LAST" if top else f"{item} ASC NULLS LAST"
        limit = "WHERE rank <= 10" if top else ""
        return (
            f"SELECT {sel}'{name}' AS report, CAST(rank AS INTEGER) AS rank, CAST({item} AS VARCHAR) AS item, "
            f"CAST({value} AS BIGINT) AS value FROM (SELECT *, row_number() OVER ({part}ORDER BY {order}) AS rank "
            f"FROM ({inner})) {limit}"
        )

    followed = "EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = e.user_id AND p.artist_id = e.artist_id)"
    parts = [
        ranked(
            "top_stations",
            f'SELECT {grp}station_id, count(DISTINCT song_id) AS count FROM enriched WHERE "like" = 1 '
            f"GROUP BY {grp}station_id",
            "station_id",
            "count",
        ),
        ranked(
            "duration_by_user_type",
            f"SELECT {grp}type_of_user, sum(duration) AS total_duration FROM status GROUP BY {grp}type_of_user",
            "type_of_user",
            "total_duration",
            top=False,
        ),
        ranked(
            "top_connected_artists",
            f"SELECT {grp}artist_id, count(*) AS count FROM enriched e WHERE {followed} GROUP BY {grp}artist_id",
            "artist_id",
            "count",
        ),
        ranked(
            "top_royalty_songs",
            f'SELECT {grp}song_id, count(*) AS count FROM enriched WHERE "like" = 1 OR song_end_type = 1 '
            f"GROUP BY {grp}song_id",
            "song_id",
            "count",
        ),
        ranked(
            "top_unsubscribed_users",
            f"SELECT {grp}user_id, sum(duration) AS duration_length FROM status "
            f"WHERE type_of_user = 'unsubscribed' GROUP BY {grp}user_id",
            "user_id",
            "duration_length",
        ),
    ]
    return f"WITH {base.ENRICHED_CTES} " + "\nUNION ALL\n".join(parts)


DAILY_BATCH_RUN_SQL = _sql_reports("batch_id")
EXPORT_REPORTS_CSV_SQL = _sql_reports("")
