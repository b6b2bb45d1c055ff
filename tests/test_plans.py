"""Physical plans: built-in expressions only, pruned scans, bounded top-k."""

import pytest

from playlytics.plans import analytics, base, lookup_jobs, quality, reports, sketches
from tests.conftest import tables_dir

def _report(build, source):
    def job(spark, d):
        return build(source(spark, d))

    job.__name__ = build.__name__
    return job


def _followed_report(build):
    def job(spark, d):
        return build(base.enriched_plays(spark, d), base.follow_pairs(spark, d))

    job.__name__ = build.__name__
    return job


BATCH_JOBS = [
    base.enriched_plays,
    base.play_subscription_status,
    _report(reports.top_stations_from, base.enriched_plays),
    _report(reports.duration_by_user_type_from, base.status_plays),
    _followed_report(reports.top_connected_artists_from),
    _report(reports.top_royalty_songs_from, base.enriched_plays),
    _report(reports.top_unsubscribed_users_from, base.status_plays),
    quality.feed_quality_by_batch,
    quality.cross_feed_duplicates,
    analytics.user_listening_summary,
    analytics.song_daily_trend,
    analytics.active_subscribers_by_day,
    analytics.top_songs_per_station,
    lookup_jobs.load_user_profiles,
    lookup_jobs.lookup_version_conflicts,
    sketches.approx_listeners_per_station,
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation_or_pairwise_joins(spark, job):
    plan = executed_plan(job(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_top_k_is_take_ordered(spark):
    d = tables_dir("sf0.001")
    for df in (
        reports.top_stations_from(base.enriched_plays(spark, d)),
        reports.top_royalty_songs_from(base.enriched_plays(spark, d)),
        reports.top_unsubscribed_users_from(base.status_plays(spark, d)),
    ):
        assert "TakeOrderedAndProject(limit=10" in executed_plan(df)


def test_per_group_top_k_is_limited_before_the_shuffle(spark):
    plan = executed_plan(analytics.top_songs_per_station(spark, tables_dir("sf0.001")))
    lines = plan.splitlines()
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    final = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Final" in line)
    between = lines[final:partial]
    assert any("Exchange hashpartitioning" in line for line in between)


def test_feed_scans_read_only_needed_columns(spark):
    plan = executed_plan(reports.top_royalty_songs_from(base.enriched_plays(spark, tables_dir("sf0.001"))))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "like" in line]
    assert len(scans) >= 2
    for scan in scans:
        columns = scan.split("[", 1)[1].split("]", 1)[0]
        for unused in ("timestamp", "dislike", "file_name", "batch_id"):
            assert unused not in columns


def test_station_lookup_is_broadcast_after_check(spark):
    plan = executed_plan(base.enriched_plays(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_large_catalog_path_gives_same_rows(spark):
    from playlytics.operators import enrich
    from tests.compare import assert_same_rows, spark_rows

    d = tables_dir("odd")
    typed, songs, stations = base.typed_plays(spark, d), base.songs(spark, d), base.stations(spark, d)
    broadcast = spark_rows(enrich.enrich(typed, songs, stations))
    annotated_broadcast = spark_rows(enrich.annotate_plays(typed, songs, stations))
    # Without Spark's own size-based broadcast, the catalog join must shuffle.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = enrich.enrich(typed, songs, stations, max_broadcast_rows=0)
        assert "SortMergeJoin" in executed_plan(shuffled) or "ShuffledHashJoin" in executed_plan(shuffled)
        # Each feed is read once for plays with an artist, which aren't shuffled, and once for those to look up.
        assert executed_plan(shuffled).count("FileScan parquet [user_id") == 4
        assert executed_plan(shuffled).count("Exchange hashpartitioning(song_id") == 2 * executed_plan(shuffled).count("SortMergeJoin")
        assert_same_rows(spark_rows(shuffled), broadcast)
        annotated = enrich.annotate_plays(typed, songs, stations, max_broadcast_rows=0)
        assert_same_rows(spark_rows(annotated), annotated_broadcast)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_plays_without_an_artist_are_shuffled_to_a_large_catalog(spark):
    from pyspark.sql import functions as F

    from playlytics.operators import enrich

    rows = [(f"U{i}", f"S{i % 5}", None if i % 10 == 0 else f"A{i}") for i in range(200)]
    plays = spark.createDataFrame(rows, "user_id string, song_id string, artist_id string").withColumn("was", F.spark_partition_id())
    songs = spark.createDataFrame([("S0", "A")], "song_id string, artist_id string")
    found = enrich.fill_artist(plays, songs, broadcast=False).withColumn("now", F.spark_partition_id()).collect()
    assert len(found) == 200 and all(r.was == r.now for r in found if not r.artist_filled)
    assert {(r.song_id, r.artist_id) for r in found if r.artist_filled} == {("S0", "A")}


def test_single_delivery_reads_push_down_and_prune(spark, scratch):
    from pyspark.sql import functions as F

    from playlytics.sources import sinks
    from playlytics.sources.tables import read_feed

    d = tables_dir("sf0.001")
    raw = read_feed(spark, d, "web").filter(F.col("batch_id") == 7)
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,7)]" in executed_plan(raw)
    path = f"{scratch}/fact"
    sinks.write_enriched(base.enriched_plays(spark, d), path, mode="overwrite")
    one = sinks.read_enriched(spark, path).filter(F.col("batch_id") == 7)
    plan = executed_plan(one)
    assert "PartitionFilters: [isnotnull(batch_id" in plan and "(batch_id" in plan
    assert one.count() == base.enriched_plays(spark, d).filter(F.col("batch_id") == 7).count()


def test_follow_join_runs_on_aggregates_not_plays(spark):
    d = tables_dir("sf0.001")
    df = reports.top_connected_artists_from(base.enriched_plays(spark, d), base.follow_pairs(spark, d))
    lines = executed_plan(df).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join [user_id" in line and "artist_id" in line)
    counted = next(i for i, line in enumerate(lines) if "HashAggregate(keys=[user_id" in line and "count(1)" in line)
    # The plan prints parents first: the join is above the per-pair count.
    assert join < counted
    assert "LeftSemi" not in lines[join]


def test_marking_followed_plays_leaves_them_with_their_listener(spark):
    from playlytics.operators import subscription

    plays = spark.createDataFrame([("U1", "A1", 5), ("U1", "A10", 5), ("U2", "A1", 5)], "user_id string, artist_id string, timestamp bigint")
    subs = spark.createDataFrame([("U1", 9)], "user_id string, sub_end bigint")
    pairs = spark.createDataFrame([("U1", "A1"), ("U3", "A1")], "user_id string, artist_id string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tagged = subscription.with_subscription(plays, subs, broadcast=False)
        marked = subscription.mark_followed(tagged, pairs)
        exchanges = [line for line in executed_plan(marked).splitlines() if "Exchange hashpartitioning" in line]
        assert len(exchanges) == 3  # plays, subscriptions and follow lists, each once
        assert sorted((r.user_id, r.artist_id, r.followed) for r in marked.collect()) == [
            ("U1", "A1", True), ("U1", "A10", False), ("U2", "A1", False)
        ]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
