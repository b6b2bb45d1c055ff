"""Bounded samples of labelled documents, and models trained on them in one task."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == HELD_OUT, F.lit(False))


def bounded_sample(rows: DataFrame, available: int, bound: int) -> DataFrame:
    """About ``bound`` of the ``available`` rows, or all if they are fewer, chosen by a hash of ``doc_id``.

    The choice is the same at every run and for any partitioning.
    """
    if available <= bound:
        return rows
    return rows.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(bound / available * (1 << 30)))


def sample_by_label(rows: DataFrame, bound: int) -> DataFrame:
    """About ``bound`` rows, an equal number of each ``label``, or all those of a label that has fewer.

    The choice is the same at every run and for any partitioning. There is one
    count for each label, so labels must be few.
    """
    counts = rows.groupBy("label").count().collect()
    shares = [(label, bound / len(counts) / count) for label, count in counts]
    shares = rows.sparkSession.createDataFrame(shares, f"of {rows.schema['label'].dataType.simpleString()}, share double")
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(shares), F.col("label") == F.col("of")).filter(place < F.col("share")).select(*rows.columns)


def train_in_one_task(sample: DataFrame, fit: Callable[[pa.Table], pa.Table], schema: str) -> pa.Table:
    """Brings a bounded sample to one executor task, in a fixed order, and returns what ``fit`` learns from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            yield from fit(pa.Table.from_batches(rows)).to_batches()

    order = F.xxhash64("doc_id", F.lit("order"))
    ordered = sample.withColumn("order", order).repartition(1).sortWithinPartitions("order", "doc_id").drop("order")
    return ordered.mapInArrow(run, schema).toArrow()
