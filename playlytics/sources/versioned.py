"""Versioned keyed tables, replay-safe without a table format.

Each load or micro-batch writes a complete new version of the table into
``<root>/version=<n>``, computed from the newest version older than ``n``.
Rerunning a load or replaying a micro-batch therefore recomputes the same
version from the same base and changes nothing. Readers take the newest
version; older versions stay as the table's history.
"""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


# What Spark reports for a folder that is missing or holds no file; anything else is a fault.
NOT_STORED_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_VERSION_FOLDER = re.compile(r"/version=(\d+)/")


def versions(spark: SparkSession, root: str) -> list[int]:
    """Stored version numbers, from the file listing alone; no rows are read."""
    try:
        files = spark.read.parquet(root).inputFiles()
    except AnalysisException as error:
        if error.getCondition() not in NOT_STORED_YET:
            raise
        return []
    return sorted({int(m.group(1)) for f in files if (m := _VERSION_FOLDER.search(f))})


def read_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest stored version (older than ``before`` if given), or None.

    Only that version's folder is read, so the cost does not grow with the
    number of versions kept.
    """
    candidates = [v for v in versions(spark, root) if before is None or v < before]
    if not candidates:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/version={max(candidates)}")


def replace_all(df: DataFrame, root: str, epoch: int, key: str | None = None) -> None:
    """Store a complete result as version ``epoch``, clustered by ``key`` if given."""
    if key is not None:
        df = df.repartition(key).sortWithinPartitions(key)
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/version={epoch}")
