"""Approximate jobs stay within their stated error of exact answers."""

import pytest
from pyspark.sql import functions as F

from playlytics.functions import utc_date
from playlytics.plans import base, sketches
from tests.conftest import tables_dir


def _within(approx, exact, tolerance):
    return abs(approx - exact) <= tolerance * exact


def _check_distinct(got, exact):
    assert set(got) == set(exact)
    close = sum(_within(got[k], exact[k], 0.05) for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(_within(got[k], exact[k], 0.15) for k in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listeners_per_station_error(spark, scale):
    d = tables_dir(scale)
    got = {r[0]: r[1] for r in sketches.approx_listeners_per_station(spark, d).collect()}
    plays = base.enriched_plays(spark, d)
    exact = {r[0]: r[1] for r in plays.groupBy("station_id").agg(F.count_distinct("user_id")).collect()}
    _check_distinct(got, exact)


def test_listeners_per_artist_day_error(spark):
    d = tables_dir("sf0.01")
    got = {(r[0], r[1]): r[2] for r in sketches.approx_listeners_per_artist_day(spark, d).collect()}
    plays = base.enriched_plays(spark, d).filter(F.col("timestamp").isNotNull())
    exact = {
        (r[0], r[1]): r[2]
        for r in plays.groupBy("artist_id", utc_date().alias("d")).agg(F.count_distinct("user_id")).collect()
    }
    _check_distinct(got, exact)


def test_duration_quantiles_rank_error(spark):
    d = tables_dir("sf0.01")
    got = {r[0]: r for r in sketches.approx_duration_quantiles(spark, d).collect()}
    status = base.status_plays(spark, d).select("type_of_user", "duration").collect()
    groups = {}
    for t, dur in status:
        groups.setdefault(t, []).append(dur)
    assert set(got) == set(groups)
    for t, values in groups.items():
        values.sort()
        n = len(values)
        row = got[t]
        assert row["plays"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank in [lo, hi) lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_complete_and_exact(spark, scale):
    d = tables_dir(scale)
    got = {r[0]: r[1] for r in sketches.heavy_hitter_songs(spark, d).collect()}
    plays = base.enriched_plays(spark, d)
    n = plays.count()
    exact = {r[0]: r[1] for r in plays.groupBy("song_id").count().collect()}
    assert got
    for song, count in exact.items():
        if count >= 0.005 * n:
            assert song in got
        if count < 0.004 * n:
            assert song not in got
    for song, count in got.items():
        assert abs(count - exact[song]) <= 0.0005 * n


def test_heavy_hitters_on_skewed_rows(spark):
    # Made-up rows: one key holds a third of all rows, with a null key too.
    rows = [("hot",)] * 300 + [(f"k{i}",) for i in range(600)] + [(None,)] * 5 + [("warm",)] * 10
    df = spark.createDataFrame(rows, "song_id string")
    got = {r[0]: r[1] for r in sketches.heavy_hitters(df, "song_id", 0.01).collect()}
    assert got == {"hot": 300, "warm": 10}
