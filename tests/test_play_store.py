"""Stored plays after reruns, from plain files, and after lookup loads."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playlytics.operators import lookups
from playlytics.plans import base, play_store
from playlytics.sources.tables import read_lookup
from tests.compare import spark_rows
from tests.conftest import tables_dir

RECORD = "user_id string, song_id string, artist_id string, timestamp string, start_ts string, end_ts string, geo_cd string, station_id string, song_end_type string, like string, dislike string"
# Made-up ids that a feed client could deliver.
AWKWARD = ['a "quoted" id', "two\nlines", "comma, inside", " outer spaces ", "<b>&amp;</b>", 'back\\slash"', "#1", '""', "'"]


def _songs(spark, *rows):
    return spark.createDataFrame(rows, "song_id string, artist_id string")


def _stations(spark, *rows):
    return spark.createDataFrame(rows, "station_id string, geo_cd string")


def _files(path):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet"))


def test_a_delivery_needs_a_number_and_replaces_only_itself(spark, scratch):
    store, songs, stations = os.path.join(scratch, "plays"), _songs(spark), _stations(spark)
    for name, user in (("a", "U1"), ("b", "U2")):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as file:
            file.write(f"{user},S1,A1,1,2,3,EU,ST1,0,1,0\n")
    first, second = (os.path.join(scratch, f"{name}.csv") for name in "ab")
    play_store.run_delivery(spark, None, first, songs, stations, store, 1)
    play_store.run_delivery(spark, None, first, songs, stations, store, 2)
    before = _files(f"{store}/batch_id=1")
    with pytest.raises(ValueError):
        play_store.run_delivery(spark, None, second, songs, stations, store, None)
    play_store.run_delivery(spark, None, second, songs, stations, store, 2)
    plays = play_store.read_plays(spark, store)
    assert sorted((r.batch_id, r.user_id) for r in plays.collect()) == [(1, "U1"), (2, "U2")]
    play_store.run_delivery(spark, None, None, songs, stations, store, 2)
    assert [r.batch_id for r in play_store.read_plays(spark, store).collect()] == [1]
    assert _files(f"{store}/batch_id=1") == before


def test_refresh_corrects_only_what_lookups_changed(spark, scratch):
    # Made-up plays: artist and region reported, one of them missing, or both.
    with open(os.path.join(scratch, "1.csv"), "w") as file:
        file.write("U1,S1,,1,2,3,,ST1,0,1,0\nU2,S1,A0,1,2,3,,ST2,0,1,0\nU3,S2,,1,2,3,EU,ST1,0,1,0\n")
    with open(os.path.join(scratch, "2.csv"), "w") as file:
        file.write("U4,S2,A2,1,2,3,EU,ST1,0,1,0\n")
    store = os.path.join(scratch, "plays")
    old = _songs(spark, ("S2", "A2")), _stations(spark, ("ST2", "NA"))
    new = _songs(spark, ("S1", "A1"), ("S2", "A9")), _stations(spark, ("ST2", None))
    for batch in (1, 2):
        play_store.run_delivery(spark, None, os.path.join(scratch, f"{batch}.csv"), *old, store, batch)
    untouched, stale = _files(f"{store}/batch_id=2"), _files(f"{store}/batch_id=1")
    changes = [play_store.changed_values(old[0], new[0], "song_id", "artist_id"), play_store.changed_values(old[1], new[1], "station_id", "geo_cd")]
    assert spark_rows(play_store.refresh_plays(spark, store, *changes)) == [(1, 2, 3, 1, 0, 1, 1)]
    plays = play_store.read_plays(spark, store).select("user_id", "artist_id", "geo_cd").collect()
    assert sorted(map(tuple, plays)) == [("U1", "A1", "invalid"), ("U2", "A0", "invalid"), ("U3", "A9", "EU"), ("U4", "A2", "EU")]
    assert _files(f"{store}/batch_id=2") == untouched and _files(f"{store}/batch_id=1") != stale
    assert play_store.refresh_plays(spark, store, changes[0].limit(0), changes[1].limit(0)).collect() == []


def test_refreshed_store_equals_enrichment_with_all_lookups(spark, scratch):
    tables, store = tables_dir("odd"), os.path.join(scratch, "plays")
    late = F.col("loaded_at") >= F.percentile_approx("loaded_at", 0.5).over(Window.partitionBy())
    songs, stations = (read_lookup(spark, tables, name).withColumn("late", late) for name in ("song_artist", "station_geo"))
    early = lookups.load_song_artist(songs.filter("not late")), lookups.load_station_geo(stations.filter("not late"))
    every = lookups.load_song_artist(songs), lookups.load_station_geo(stations)
    play_store.store_plays(play_store.resolve_plays(base.typed_plays(spark, tables), *early), store)
    changes = [
        play_store.changed_values(old, new, key, value)
        for old, new, (key, value) in zip(early, every, (("song_id", "artist_id"), ("station_id", "geo_cd")), strict=True)
    ]
    report = play_store.refresh_plays(spark, store, *changes)
    assert all(r.plays_after == r.plays_before + r.added - r.removed for r in report.collect())
    stored, wanted = play_store.read_plays(spark, store), base.enriched_plays(spark, tables)
    assert stored.exceptAll(wanted).count() == 0 and wanted.exceptAll(stored).count() == 0
