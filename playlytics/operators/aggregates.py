"""Grouped aggregates and top-k.

All aggregates are exact. Spark runs them in two steps, a partial aggregate
before the shuffle and a final one after, so a hot key is combined map-side
and never ships its raw rows to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_distinct_by(df: DataFrame, key, col: str, name: str = "count") -> DataFrame:
    """Distinct non-null values of ``col`` per ``key`` (one column or several)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))


def count_by(df: DataFrame, key, name: str = "count") -> DataFrame:
    """Rows per ``key``, repeats included; null keys form their own group."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, key, col, name: str) -> DataFrame:
    """Sum of ``col`` per ``key`` as a signed 64-bit integer."""
    keys = [key] if isinstance(key, str) else list(key)
    c = F.col(col) if isinstance(col, str) else col
    return df.groupBy(*keys).agg(F.sum(c).cast("bigint").alias(name))


def top_k(df: DataFrame, metric: str, key: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest ``metric``, ties by ``key`` ascending, nulls last.

    ``orderBy`` followed by ``limit`` plans as a single take-ordered step:
    each task keeps its own best ``k`` and only those reach the final merge.
    """
    return df.orderBy(F.desc(metric), F.asc_nulls_last(key)).limit(k)


def top_k_per_group(df: DataFrame, group, metric: str, key: str, k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` best rows within each group, numbered 1..k in order.

    The input is already aggregated to one row per group and key, so a window
    partition holds one group's keys, never its raw plays.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.desc(metric), F.asc_nulls_last(key))
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def share_of_total(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add each row's part of the sum of ``value`` over its ``group``; null groups are one group.

    The totals are joined back, so a group with most of the rows isn't gathered in one task.
    """
    totals = df.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias("_total"))
    joined = df.join(totals, F.col(group).eqNullSafe(F.col("_group")))
    return joined.select(*df.columns, (F.col(value) / F.col("_total")).alias(name))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
