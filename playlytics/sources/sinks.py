"""Writers for the fact table, lookups and reports, and readers for reports.

Writes replace what they own and nothing else: a batch rewrites its own
``batch_id=<n>`` folder, a report rewrites its own folder.
"""

from pyspark.sql import DataFrame, SparkSession

from playlytics import schemas


def write_enriched(df: DataFrame, path: str, mode: str = "append") -> None:
    """Store enriched plays as Parquet partitioned by ``batch_id``.

    Rows are rebalanced by delivery before the write, so each task writes
    few partition folders instead of one file per delivery it happens to
    hold. Rebalancing, unlike a plain repartition, lets adaptive execution
    split a delivery larger than the advisory partition size over several
    tasks and merge small ones, so no single task writes a whole day.
    """
    df.hint("rebalance", "batch_id").write.mode(mode).partitionBy("batch_id").parquet(path)


def replace_enriched(df: DataFrame, path: str) -> None:
    """Like :func:`write_enriched`, replacing the deliveries that ``df`` has and no others."""
    writer = df.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_id").parquet(path)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Scan the stored fact table; a filter on ``batch_id`` prunes whole deliveries."""
    return spark.read.schema(schemas.ENRICHED_PLAYS).parquet(path).select(*schemas.ENRICHED_FIELDS)


def overwrite_partition(df: DataFrame, root: str, column: str, value) -> str:
    """Replace one partition folder, ``<root>/<column>=<value>``, with ``df``.

    Writing to the partition's own path clears it even when ``df`` is empty,
    which dynamic partition overwrite would not, and leaves other partitions
    untouched.
    """
    target = f"{root.rstrip('/')}/{column}={value}"
    df.drop(column).write.mode("overwrite").parquet(target)
    return target


# CSV options for report files: a null is an empty field and ids keep their
# surrounding spaces. Spark's reader cannot tell ``""`` from an empty field
# when nulls are written empty, so an empty string reads back as null;
# report items are never empty strings, because blank text is already null.
REPORT_CSV_WRITE = {
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
REPORT_CSV_READ = {
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a small report as one CSV file, replacing the folder's content.

    Nulls and surrounding spaces read back as they were.
    """
    df.coalesce(1).write.mode("overwrite").option("header", str(header).lower()).options(**REPORT_CSV_WRITE).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """Read a report written by :func:`write_report_csv` with its declared schema."""
    return spark.read.schema(schema).option("header", str(header).lower()).options(**REPORT_CSV_READ).csv(path)


def publish_report(spark: SparkSession, df: DataFrame, folder: str, header: bool = True) -> DataFrame:
    """Write a report as one CSV file in ``folder`` and return it as read back."""
    write_report_csv(df, folder, header)
    return read_report_csv(spark, folder, df.schema, header)
