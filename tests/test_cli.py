"""The command line: list jobs, run one, rebuild one delivery."""

import os

from pyspark.sql import functions as F

from playlytics import catalog
from playlytics.__main__ import main
from playlytics.plans import base, reports
from playlytics.plans.batch import read_delivery_reports
from tests.compare import spark_rows
from tests.conftest import tables_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(catalog.JOBS)


def test_job_stores_its_rows(spark, scratch):
    d = tables_dir("sf0.001")
    out = os.path.join(scratch, "royalty")
    assert main(["job", "top_royalty_songs", d, "--out", out]) == 0
    got = sorted(spark_rows(spark.read.parquet(out)))
    assert got == sorted(spark_rows(reports.top_royalty_songs_from(base.enriched_plays(spark, d))))


def test_batch_rebuilds_one_delivery(spark, scratch, capsys):
    d = tables_dir("sf0.001")
    out = os.path.join(scratch, "out")
    assert main(["batch", d, out, "9"]) == 0
    stored = spark.read.parquet(os.path.join(out, "enriched"))
    assert stored.select("batch_id").distinct().collect()[0][0] == 9
    assert stored.count() == base.enriched_plays(spark, d).filter(F.col("batch_id") == 9).count()
    assert {r.report for r in read_delivery_reports(spark, os.path.join(out, "reports")).collect()} == {
        "top_stations", "duration_by_user_type", "top_connected_artists", "top_royalty_songs", "top_unsubscribed_users"
    }
