"""Mixing sources to target weights by drawing how often each document is repeated.

A document of a source that should make up more of the mix than it does is
repeated more often than one of a source with too much text. The number of
copies follows a Poisson distribution whose mean is the source's rate, and is
read off the distribution at a point given by a hash of the document. So a
rerun, a retried task or another partitioning gives the same mix, no counter is
shared between tasks, and a source that holds most rows needs no special care.
"""

from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A higher mean is drawn as the sum of several smaller ones, which keeps the distribution's table short.
LARGEST_MEAN = 16.0


def text_by_source(docs: DataFrame) -> dict[str | None, int]:
    """Characters of text in each source that has any."""
    totals = docs.groupBy("source").agg(F.sum(F.length("text")).alias("size"))
    return {row["source"]: row["size"] for row in totals.collect() if row["size"]}


def flattened_weights(sizes: dict[str | None, int], power: float = 0.7) -> dict[str | None, float]:
    """Weights in proportion to a power of each source's size: below 1, small sources gain on large ones."""
    total = sum(size**power for size in sizes.values())
    return {source: size**power / total for source, size in sizes.items()}


def _cumulative(mean: float) -> list[float]:
    """Probabilities of at most 0, 1, 2, ... until the rest is beyond double precision."""
    term = total = exp(-mean)
    table = [total]
    while len(table) < mean or term > 1e-17:
        term *= mean / len(table)
        total += term
        table.append(total)
    return table


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the parts alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float], sizes: dict[str | None, int], epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Documents repeated so that each source's expected share of the text is its weight, in random order.

    ``sizes`` gives the text each source has, and the mix holds about
    ``epochs`` times their sum. Each row returned has the columns of ``docs``
    and ``copy``, counting from 1, which replaces a column of that name. A
    source without a weight is left out; a null source is a source of its own.
    Rows with the same ``doc_id`` and text are repeated equally often.
    """
    whole, total = sum(sizes.values()) * epochs, sum(weights.values())
    rates = []
    for source, weight in weights.items():
        rate = whole * weight / total / sizes[source] if sizes.get(source) else 0.0
        draws = max(1, -int(-rate // LARGEST_MEAN))
        rates.append((source, draws, _cumulative(rate / draws)))
    table = docs.sparkSession.createDataFrame(rates, "of string, draws int, cumulative array<double>")
    rows = docs.select(F.struct("*").alias("doc"))
    drawn = rows.join(F.broadcast(table), F.col("doc.source").eqNullSafe(F.col("of")))  # one row for each weight
    copies = F.aggregate(
        F.sequence(F.lit(1), "draws"),
        F.lit(0),
        lambda n, draw: n + _copies(_uniform(F.col("doc.doc_id"), F.col("doc.text"), F.lit(seed), draw)),
    )
    repeated = drawn.select("doc", copies.alias("copies")).filter("copies > 0")
    repeated = repeated.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    place = F.xxhash64("doc.doc_id", "doc.text", "copy", F.lit(seed + 1))
    shuffled = repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() != "copy"]
    return shuffled.select(*kept, "copy")


def _copies(point: Column) -> Column:
    """The number of copies at a point of the cumulative distribution."""
    return F.size(F.filter("cumulative", lambda reached: reached <= point))
