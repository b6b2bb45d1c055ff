"""The daily run over whatever plain feed files have landed."""

import os

import pytest
from pyspark.errors import PySparkException

from playlytics.plans import batch, play_store
from playlytics.streaming import intake


@pytest.fixture
def job(spark, scratch):
    """Made-up lookups and two landing folders, with a way to land a mobile file and to run the job."""
    folders = [os.path.join(scratch, feed) for feed in ("web", "mobile")]
    for folder in folders:
        os.makedirs(folder)
    songs = spark.createDataFrame([("S1", "A1")], "song_id string, artist_id string")
    stations = spark.createDataFrame([("ST1", "EU")], "station_id string, geo_cd string")
    subs = spark.createDataFrame([("U1", 9)], "user_id string, sub_end long")
    pairs = spark.createDataFrame([("U1", "A1")], "user_id string, artist_id string")
    root = os.path.join(scratch, "store")

    def land(name, *users, folder=folders[1], age=0):
        path = os.path.join(folder, name)
        with open(path, "w") as file:
            file.writelines(f"{user},S1,,1,2,3,,ST1,0,1,0\n" for user in users)
        os.utime(path, (os.path.getmtime(path) - age,) * 2)

    def run():
        return intake.take_new_files(spark, *folders, songs, stations, subs, pairs, root)

    def plays():
        return sorted((p.batch_id, p.user_id) for p in play_store.read_plays(spark, f"{root}/plays").collect())

    return land, run, plays, root


def test_each_run_takes_what_has_landed_since(spark, job):
    land, run, plays, root = job
    assert run() == []
    land("a.csv", "U1", "U2")
    land("b.csv", "U1", "")
    assert run() == [1]
    assert run() == []
    land("late.csv", "U3", age=90 * 86400)
    assert run() == [2]
    assert plays() == [(1, "U1"), (1, "U1"), (1, "U2"), (2, "U3")]
    logged = [tuple(r)[:4] for r in intake.read_runs(spark, root).orderBy("batch_id").collect()]
    assert logged == [(1, 2, 4, False), (2, 1, 1, False)]
    reports = batch.read_delivery_reports(spark, f"{root}/reports")
    assert {r.batch_id for r in reports.collect()} == {1, 2}


def test_a_stopped_run_is_finished_under_its_number(spark, job, monkeypatch):
    land, run, plays, root = job
    land("a.csv", "U1", "U2")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(batch, "store_reports", stop)
        with pytest.raises(PySparkException):
            run()
    land("b.csv", "U3")
    assert run() == [1, 2]
    assert plays() == [(1, "U1"), (1, "U2"), (2, "U3")]
    logged = sorted((r.batch_id, r.failed) for r in intake.read_runs(spark, root).collect())
    assert logged == [(1, False), (1, True), (2, False)]
