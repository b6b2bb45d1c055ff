"""Stored tables: one Parquet dataset per table under a tables folder."""

from pyspark.sql import DataFrame, SparkSession

from playlytics import schemas

FEED_TABLES = {"web": "web_plays", "mobile": "mobile_plays"}


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` is stored under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``; a given schema skips footer merging."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Raw rows of one landed feed ('web' or 'mobile'), every field as text."""
    return read_table(spark, tables_dir, FEED_TABLES[feed], schemas.RAW_FEED)


def read_lookup(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Full scan of a lookup table: song_artist, station_geo, user_follows or subscriptions."""
    return read_table(spark, tables_dir, name, schemas.LOOKUP_SCHEMAS[name])
