"""Batch reruns replace only their own delivery; report CSV round trips."""

import os

from pyspark.sql import functions as F

from playlytics.plans import base, batch
from playlytics.sources.tables import read_feed
from tests.compare import spark_rows
from tests.conftest import tables_dir


def _inputs(spark, d):
    return dict(
        web_raw=read_feed(spark, d, "web"),
        mobile_raw=read_feed(spark, d, "mobile"),
        songs=base.songs(spark, d),
        stations=base.stations(spark, d),
        subs=base.subscriptions(spark, d),
        pairs=base.follow_pairs(spark, d),
    )


def test_rerun_replaces_only_its_batch(spark, scratch):
    d = tables_dir("sf0.001")
    inputs = _inputs(spark, d)
    out = os.path.join(scratch, "out")
    first = spark_rows(batch.run_batch(spark, **inputs, out=out, batch_id=1))
    second = spark_rows(batch.run_batch(spark, **inputs, out=out, batch_id=2))
    assert first and second
    enriched = spark.read.parquet(f"{out}/enriched")
    n1 = enriched.filter(F.col("batch_id") == 1).count()
    n2 = enriched.filter(F.col("batch_id") == 2).count()
    want1 = base.enriched_plays(spark, d).filter(F.col("batch_id") == 1).count()
    assert n1 == want1 and n2 > 0
    # A rerun of the same batch changes nothing.
    again = spark_rows(batch.run_batch(spark, **inputs, out=out, batch_id=2))
    assert sorted(again, key=str) == sorted(second, key=str)
    assert spark.read.parquet(f"{out}/enriched").filter(F.col("batch_id") == 2).count() == n2
    # A rerun of batch 2 with no rows leaves it empty and batch 1 intact.
    empty = {k: (v.limit(0) if k.endswith("_raw") else v) for k, v in inputs.items()}
    rerun = spark_rows(batch.run_batch(spark, **empty, out=out, batch_id=2))
    assert [r for r in rerun if r[0] != "duration_by_user_type"] == []
    enriched = spark.read.parquet(f"{out}/enriched")
    assert enriched.filter(F.col("batch_id") == 2).count() == 0
    assert enriched.filter(F.col("batch_id") == 1).count() == n1


def test_single_batch_matches_all_batch_run(spark, scratch):
    d = tables_dir("sf0.001")
    inputs = _inputs(spark, d)
    one = spark_rows(batch.run_batch(spark, **inputs, out=os.path.join(scratch, "one"), batch_id=5))
    every = batch.rebuild_all_batches(spark, d, os.path.join(scratch, "all"))
    five = spark_rows(every.filter(F.col("batch_id") == 5).drop("batch_id"))
    assert sorted(one, key=str) == sorted(five, key=str)


def test_rerun_after_a_full_rebuild(spark, scratch):
    d = tables_dir("sf0.001")
    inputs, out = _inputs(spark, d), os.path.join(scratch, "out")
    before = {tuple(r) for r in batch.rebuild_all_batches(spark, d, out).collect()}
    empty = {k: (v.limit(0) if k.endswith("_raw") else v) for k, v in inputs.items()}
    batch.run_batch(spark, **empty, out=out, batch_id=5)
    after = {tuple(r) for r in batch.read_delivery_reports(spark, f"{out}/reports").collect()}
    assert {r for r in after if r[0] != 5} == {r for r in before if r[0] != 5}
    assert all(r[1] == "duration_by_user_type" for r in after if r[0] == 5)


def test_report_csv_with_and_without_header(spark, scratch):
    d = tables_dir("sf0.001")
    with_header = batch.export_reports(spark, d, os.path.join(scratch, "h"), {n: True for n, *_ in batch.REPORTS})
    without = batch.export_reports(spark, d, os.path.join(scratch, "n"), {n: False for n, *_ in batch.REPORTS})
    a, b = spark_rows(with_header), spark_rows(without)
    assert a and sorted(a, key=str) == sorted(b, key=str)
    # The null status group reads back as null, not as text.
    assert any(r[0] == "duration_by_user_type" and r[2] is None for r in a)
