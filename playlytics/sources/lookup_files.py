"""Lookup loads delivered as headerless text files.

Each line is one key and its value, comma separated: ``song_id,artist_id``,
``station_id,geo_cd``, ``user_id,artists`` (artists joined with ``&``) or
``user_id,sub_start,sub_end``. A file carries no load time, so each row takes
its file's modification time as ``loaded_at``, unless one is given: a file
delivered later replaces values from earlier files when lookups are
resolved.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics import schemas


def _text_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.LOOKUP_SCHEMAS[name] if f.name != "loaded_at"])


def read_lookup_file(spark: SparkSession, path: str, name: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Rows of a lookup text file as the stored lookup table ``name`` holds them."""
    text = (
        spark.read.schema(_text_schema(name))
        .option("header", "false")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at else F.col("_metadata.file_modification_time")
    return text.select(*text.columns, stamp.alias("loaded_at")).filter(F.col(text.columns[0]).isNotNull())
