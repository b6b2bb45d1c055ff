"""Results do not depend on the session time zone or on ANSI mode."""

import pytest

from playlytics.plans import analytics, base, quality
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir

JOBS = [
    quality.conform_web_plays,
    analytics.plays_by_day_and_user_type,
    analytics.hourly_listening_profile,
    analytics.active_subscribers_by_day,
    analytics.new_listeners_per_day,
    quality.late_plays_by_batch,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_another_session_time_zone(spark, job):
    d = tables_dir("sf0.001")
    utc = spark_rows(job(spark, d))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        shifted = spark_rows(job(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(shifted, utc)


def test_enriched_plays_same_in_another_time_zone(spark):
    d = tables_dir("sf0.001")
    utc = spark_rows(base.enriched_plays(spark, d))
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        shifted = spark_rows(base.enriched_plays(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(shifted, utc)


def test_same_rows_without_ansi_mode(spark, duck):
    from playlytics.plans import reports
    from tests.compare import duck_rows

    d = tables_dir("sf0.01")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        plays = spark_rows(base.enriched_plays(spark, d))
        royalty = spark_rows(reports.top_royalty_songs_from(base.enriched_plays(spark, d)))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert_same_rows(plays, duck_rows(duck, base.ENRICH_PLAYS_SQL))
    assert royalty == duck_rows(duck, reports.TOP_ROYALTY_SONGS_SQL)
