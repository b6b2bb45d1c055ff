"""Readers and writers: feed files, stored lookups and versioned tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from playlytics import schemas
from playlytics.operators import conform, lookups
from playlytics.plans import base, lookup_jobs
from playlytics.sources import bucketed, sinks
from playlytics.sources.tables import read_feed, read_lookup
from tests.compare import spark_rows
from tests.conftest import tables_dir


def _typed(df, feed):
    return (conform.conform_web_plays if feed == "web" else conform.conform_mobile_plays)(df)


def test_report_csv_keeps_nulls_and_spaces(spark, scratch):
    df = spark.createDataFrame([(1, None, 5), (2, "ST1", 6), (3, " ST1 ", 7)], "rank int, item string, value bigint")
    for header in (True, False):
        path = os.path.join(scratch, f"r{header}")
        sinks.write_report_csv(df, path, header)
        back = sinks.read_report_csv(spark, path, df.schema, header)
        assert sorted(spark_rows(back)) == sorted(spark_rows(df))


def test_stored_lookup_upserts_later_loads(spark, scratch):
    d = tables_dir("odd")
    for name in ("song_artist", "station_geo", "user_follows", "subscriptions"):
        key, values = lookup_jobs.LOOKUP_COLUMNS[name]
        table = read_lookup(spark, d, name)
        cut = table.agg(F.percentile_approx(F.col("loaded_at").cast("long"), 0.5)).first()[0]
        early = table.filter(F.col("loaded_at").cast("long") <= cut)
        late = table.filter(F.col("loaded_at").cast("long") > cut)
        root = os.path.join(scratch, name)
        lookup_jobs.store_lookup(spark, early, name, root, 1)
        stored = lookup_jobs.store_lookup(spark, late, name, root, 2)
        first = sorted(spark_rows(stored), key=str)
        assert stored.count() == stored.select(key).distinct().count()
        whole = lookups.latest_per_key(table, key, values)
        assert first == sorted(spark_rows(whole), key=str)
        # Rerunning a load changes nothing.
        again = lookup_jobs.store_lookup(spark, late, name, root, 2)
        assert sorted(spark_rows(again), key=str) == first


def test_lookup_loads_in_any_order_and_again(spark, scratch):
    def load(*rows):
        return spark.createDataFrame(rows, "song_id string, artist_id string, day string").selectExpr(
            "song_id", "artist_id", "timestamp(day) AS loaded_at"
        )

    first = load(("S1", "A1", "2024-01-01"), ("S2", "A2", "2024-01-02"), ("S2", "A2", "2024-01-02"))
    second = load(("S1", None, "2024-02-01"), ("S3", "A3", "2024-02-01"))
    root = os.path.join(scratch, "songs")
    lookup_jobs.store_lookup(spark, second, "song_artist", root, 2)
    current = lookup_jobs.store_lookup(spark, first, "song_artist", root, 1)
    assert sorted(tuple(r)[:2] for r in current.collect()) == [("S1", None), ("S2", "A2"), ("S3", "A3")]
    assert sorted(spark_rows(lookup_jobs.load_changes(spark, "song_artist", root))) == [(1, 3, 2, 0, 1), (2, 2, 1, 1, 2)]
    # The first load again, with one more song and without another.
    current = lookup_jobs.store_lookup(spark, load(("S1", "A1", "2024-01-01"), ("S4", "A4", "2024-01-05")), "song_artist", root, 1)
    assert sorted(tuple(r)[:2] for r in current.collect()) == [("S1", None), ("S3", "A3"), ("S4", "A4")]


def test_resolved_lookups_are_unique_per_key(spark):
    d = tables_dir("odd")
    for df, key in ((base.songs(spark, d), "song_id"), (base.stations(spark, d), "station_id"),
                    (base.profiles(spark, d), "user_id"), (base.subscriptions(spark, d), "user_id")):
        assert df.count() == df.select(key).distinct().count()


def test_versioned_table_reads_newest(spark, scratch):
    root = os.path.join(scratch, "t")
    assert bucketed.read_totals(spark, root) is None
    a = spark.createDataFrame([("k", 1)], "key string, n bigint")
    bucketed.merge_sums(spark, root, 0, a, ["key"], ["n"])
    bucketed.merge_sums(spark, root, 1, a, ["key"], ["n"])
    bucketed.merge_sums(spark, root, 1, a, ["key"], ["n"])
    assert spark_rows(bucketed.read_totals(spark, root)) == [("k", 2)]
    assert spark_rows(bucketed.read_totals(spark, root, before=1)) == [("k", 1)]


def test_a_merge_writes_only_the_buckets_it_changes(spark, scratch):
    root, kind = os.path.join(scratch, "t"), "user string, state string, n bigint"
    many = spark.createDataFrame([(f"U{i}", None, i) for i in range(500)], kind)
    bucketed.merge_sums(spark, root, 0, many, ["user", "state"], ["n"], buckets=16)
    one = spark.createDataFrame([("U7", None, 100), ("U7", None, 1)], kind)
    for _ in range(2):
        bucketed.merge_sums(spark, root, 1, one, ["user", "state"], ["n"], buckets=16)
        totals = {(r.user, r.state): r.n for r in bucketed.read_totals(spark, root).collect()}
        assert totals == {(f"U{i}", None): i + 101 * (i == 7) for i in range(500)}
    assert len([name for name in os.listdir(f"{root}/merge=0") if name.startswith("bucket=")]) == 16
    assert len([name for name in os.listdir(f"{root}/merge=1") if name.startswith("bucket=")]) == 1
    bucketed.merge_sums(spark, root, 2, one.limit(0), ["user", "state"], ["n"], buckets=16)
    assert bucketed.read_totals(spark, root).count() == 500


def test_declared_feed_schema(spark):
    df = read_feed(spark, tables_dir("sf0.001"), "web")
    assert df.schema == schemas.RAW_FEED


def test_lookup_text_files_load_with_file_time(spark, scratch):
    # Made-up lookup lines, with an empty value and a later file that
    # replaces one song's artist.
    os.makedirs(os.path.join(scratch, "songs"))
    first = os.path.join(scratch, "songs", "a.txt")
    later = os.path.join(scratch, "songs", "b.txt")
    with open(first, "w") as fh:
        fh.write("S1,A1\nS2,\nS3,A3\n")
    with open(later, "w") as fh:
        fh.write("S1,A9\n")
    os.utime(first, (1_700_000_000, 1_700_000_000))
    os.utime(later, (1_700_086_400, 1_700_086_400))
    from playlytics.sources.lookup_files import read_lookup_file

    rows = read_lookup_file(spark, os.path.join(scratch, "songs"), "song_artist")
    assert rows.columns == ["song_id", "artist_id", "loaded_at"]
    resolved = {r["song_id"]: r["artist_id"] for r in lookups.load_song_artist(rows).collect()}
    assert resolved == {"S1": "A9", "S2": None, "S3": "A3"}

    subs_path = os.path.join(scratch, "subs.txt")
    with open(subs_path, "w") as fh:
        fh.write("U1,100,200\nU2,x,\n")
    subs = read_lookup_file(spark, subs_path, "subscriptions", dt.datetime(2024, 1, 1))
    typed = {r["user_id"]: (r["sub_start"], r["sub_end"]) for r in lookups.resolve_subscriptions(subs).collect()}
    assert typed == {"U1": (100, 200), "U2": (None, None)}
