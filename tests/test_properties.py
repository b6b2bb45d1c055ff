"""Properties of typing and enrichment on generated feed rows.

Rows are generated, so ids, times and junk values are made up.
"""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlytics import schemas
from playlytics.operators import conform, enrich, lookups
from tests.compare import assert_same_rows, spark_rows

LOADED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T0 = 1704067200

ids = st.sampled_from(["U1", "U2", " U3", "u1", None, "", "  ", "\t"])
songs_ = st.sampled_from(["S1", "S2", "S3", None, ""])
artists = st.sampled_from(["A1", "A2", None, " "])
regions = st.sampled_from(["EU", "NA", None, ""])
stations_ = st.sampled_from(["ST1", "ST2", "ST9", " ST1", None])
numbers = st.one_of(
    st.integers(min_value=T0 - 10**6, max_value=T0 + 10**7).map(str),
    st.sampled_from(["x", "n/a", "", " ", "1.5", None, "--", " 42 "]),
)
flags = st.sampled_from(["0", "1", "2", "", "x", "yes", None, " 1 "])
row = st.tuples(ids, songs_, artists, numbers, numbers, numbers, regions, stations_, flags, flags, flags,
                st.integers(min_value=1, max_value=5))

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _raw(spark, rows):
    return spark.createDataFrame([(*r[:11], r[11], f"f{r[11]}") for r in rows], schemas.RAW_FEED)


def _lookups(spark):
    songs = lookups.load_song_artist(
        spark.createDataFrame([("S1", "A1", LOADED), ("S2", None, LOADED)], schemas.SONG_ARTIST)
    )
    stations = lookups.load_station_geo(
        spark.createDataFrame([("ST1", "EU", LOADED), ("ST2", None, LOADED)], schemas.STATION_GEO)
    )
    return songs, stations


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_enrichment_accounts_for_every_row(spark, rows):
    typed = conform.union_feeds(conform.conform_web_plays(_raw(spark, [])), conform.conform_mobile_plays(_raw(spark, rows)))
    songs, stations = _lookups(spark)
    annotated = enrich.annotate_plays(typed, songs, stations).collect()
    kept = enrich.enrich(typed, songs, stations).collect()
    strict = enrich.enrich(typed, songs, stations, strict=True).collect()
    assert len(annotated) == len(rows)
    assert len(kept) == sum(1 for r in annotated if r["reason"] is None)
    assert len(strict) <= len(kept)
    for r in kept:
        assert r["user_id"] and r["song_id"] and r["start_ts"] is not None and r["end_ts"] is not None
        assert r["user_id"].strip() and r["like"] is not None and r["dislike"] is not None
        assert not (r["artist_id"] == "invalid" and r["geo_cd"] == "invalid")
    # Enrichment never changes the listener, song, station or times of a row.
    typed_keys = {(r["user_id"], r["song_id"], r["station_id"], r["start_ts"]) for r in typed.collect()}
    for r in kept:
        assert (r["user_id"], r["song_id"], r["station_id"], r["start_ts"]) in typed_keys


@SETTINGS
@given(st.lists(row, min_size=1, max_size=30))
def test_partitioning_does_not_change_enrichment(spark, rows):
    songs, stations = _lookups(spark)
    raw = _raw(spark, rows)
    one = conform.union_feeds(conform.conform_web_plays(_raw(spark, [])), conform.conform_mobile_plays(raw.coalesce(1)))
    many = conform.union_feeds(
        conform.conform_web_plays(_raw(spark, [])), conform.conform_mobile_plays(raw.repartition(5, F.rand(seed=1)))
    )
    assert_same_rows(spark_rows(enrich.enrich(one, songs, stations)), spark_rows(enrich.enrich(many, songs, stations)))
