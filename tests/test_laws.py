"""Laws that tie the jobs together, checked on the odd tables."""

from pyspark.sql import functions as F

from playlytics.plans import analytics, base, quality, reports
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir

D = "odd"


def test_quarantine_plus_kept_is_every_feed_row(spark):
    d = tables_dir(D)
    typed = base.typed_plays(spark, d)
    kept = base.enriched(spark, d).count()
    dropped = quality.quarantined(spark, d).count()
    assert kept + dropped == typed.count()
    reasons = {r[0] for r in quality.quarantined(spark, d).select("reason").distinct().collect()}
    assert reasons == {"incomplete", "unresolved"}


def test_feed_quality_adds_up(spark):
    rows = quality.feed_quality_by_batch(spark, tables_dir(D)).collect()
    assert rows
    for r in rows:
        assert r["raw_rows"] == r["incomplete_rows"] + r["unresolved_rows"] + r["kept_rows"]
        assert r["artist_filled"] <= r["kept_rows"] and r["region_filled"] <= r["kept_rows"]


def test_strict_is_a_subset(spark):
    d = tables_dir(D)
    strict = base.enriched(spark, d, strict=True).select(*base.schemas.ENRICHED_FIELDS)
    default = base.enriched_plays(spark, d)
    assert strict.exceptAll(default).count() == 0
    only_default = default.exceptAll(strict)
    assert only_default.filter((F.col("artist_id") != "invalid") & (F.col("geo_cd") != "invalid")).count() == 0


def test_copies_sum_to_plays(spark):
    d = tables_dir(D)
    total = quality.distinct_plays(spark, d).agg(F.sum("copies")).first()[0]
    assert total == base.enriched_plays(spark, d).count()


def test_status_groups_sum_to_total_duration(spark):
    d = tables_dir(D)
    by_type = {r[0]: r[1] for r in reports.duration_by_user_type_from(base.status_plays(spark, d)).collect()}
    total = base.status_plays(spark, d).agg(F.sum("duration")).first()[0]
    assert sum(by_type.values()) == total
    by_region = analytics.listening_time_by_region(spark, d).groupBy("type_of_user").agg(
        F.sum("total_duration").cast("bigint")
    )
    assert_same_rows(spark_rows(by_region), list(by_type.items()))


def test_new_listeners_sum_to_timed_listeners(spark):
    d = tables_dir(D)
    new = analytics.new_listeners_per_day(spark, d).agg(F.sum("new_listeners")).first()[0]
    timed = base.enriched_plays(spark, d).filter(F.col("timestamp").isNotNull()).select("user_id").distinct().count()
    assert new == timed


def test_results_ignore_partitioning(spark):
    d = tables_dir(D)
    plays = base.enriched_plays(spark, d)
    shuffled = plays.repartition(7, F.rand(seed=5))
    assert_same_rows(
        spark_rows(reports.top_stations_from(shuffled)), spark_rows(reports.top_stations_from(plays))
    )
    assert_same_rows(
        spark_rows(reports.top_royalty_songs_from(shuffled.coalesce(1))),
        spark_rows(reports.top_royalty_songs_from(plays)),
    )
