"""Join helpers with an explicit size check before broadcasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task. A resolved
# lookup row is a couple of short strings, so this stays in the tens of MB.
BROADCAST_MAX_ROWS = 500_000


def small_enough_to_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A plain distributed count: each task counts its part and only the counts
    meet, so the check never gathers rows in one task. Callers that know a
    cheaper upper bound (such as the row count of the table a lookup is
    resolved from) pass their decision instead; see :func:`join_lookup`.
    """
    return df.count() <= max_rows


def join_lookup(
    big: DataFrame,
    lookup: DataFrame,
    on,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Join a fact DataFrame to a lookup with unique keys.

    The lookup is broadcast only when it is known to be small: ``broadcast``
    is the caller's decision from a checked bound, and when it is None the
    lookup's rows are counted against ``max_rows`` here. Beyond that Spark
    plans a shuffle join, and adaptive query execution splits skewed keys of
    the fact side.
    """
    if broadcast is None:
        broadcast = small_enough_to_broadcast(lookup, max_rows)
    return big.join(F.broadcast(lookup) if broadcast else lookup, on=on, how=how)
