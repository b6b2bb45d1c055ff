"""Each job equals its DuckDB statement over the same tables.

sf0.01 is the regular check; the odd tables add nulls, repeated rows and
repeated keys.
"""

import pytest

from playlytics.plans import analytics, base, batch, lookup_jobs, nightly, programming, publishing, quality, reports, royalties
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import tables_dir

# (job, statement, compare in order)
CASES = [
    (base.enrich_plays, base.ENRICH_PLAYS_SQL, False),
    (base.play_subscription_status, base.PLAY_SUBSCRIPTION_STATUS_SQL, False),
    (reports.top_stations, reports.TOP_STATIONS_SQL, True),
    (reports.top_stations_by_listeners, reports.TOP_STATIONS_BY_LISTENERS_SQL, True),
    (reports.duration_by_user_type, reports.DURATION_BY_USER_TYPE_SQL, False),
    (reports.duration_by_user_type_no_expiry, reports.DURATION_BY_USER_TYPE_NO_EXPIRY_SQL, False),
    (reports.top_connected_artists, reports.TOP_CONNECTED_ARTISTS_SQL, True),
    (reports.top_artists_by_followers, reports.TOP_ARTISTS_BY_FOLLOWERS_SQL, True),
    (reports.top_royalty_songs, reports.TOP_ROYALTY_SONGS_SQL, True),
    (reports.top_unsubscribed_users, reports.TOP_UNSUBSCRIBED_USERS_SQL, True),
    (reports.top_unsubscribed_users_no_expiry, reports.TOP_UNSUBSCRIBED_USERS_NO_EXPIRY_SQL, True),
    (quality.conform_web_plays, quality.CONFORM_WEB_PLAYS_SQL, False),
    (quality.conform_mobile_plays, quality.CONFORM_MOBILE_PLAYS_SQL, False),
    (quality.enrich_plays_strict, quality.ENRICH_PLAYS_STRICT_SQL, False),
    (quality.quarantine_bad_plays, quality.QUARANTINE_BAD_PLAYS_SQL, False),
    (quality.feed_quality_by_batch, quality.FEED_QUALITY_BY_BATCH_SQL, False),
    (quality.distinct_plays, quality.DISTINCT_PLAYS_SQL, False),
    (quality.delivery_file_inventory, quality.DELIVERY_FILE_INVENTORY_SQL, False),
    (quality.duplicate_play_reports, quality.DUPLICATE_PLAY_REPORTS_SQL, False),
    (quality.cross_feed_duplicates, quality.CROSS_FEED_DUPLICATES_SQL, False),
    (quality.lookup_coverage_gaps, quality.LOOKUP_COVERAGE_GAPS_SQL, False),
    (quality.artist_mismatches, quality.ARTIST_MISMATCHES_SQL, False),
    (quality.region_mismatches, quality.REGION_MISMATCHES_SQL, False),
    (quality.station_region_drift, quality.STATION_REGION_DRIFT_SQL, False),
    (quality.illogical_durations, quality.ILLOGICAL_DURATIONS_SQL, False),
    (quality.late_plays_by_batch, quality.LATE_PLAYS_BY_BATCH_SQL, False),
    (analytics.expired_listener_activity, analytics.EXPIRED_LISTENER_ACTIVITY_SQL, False),
    (analytics.plays_by_day_and_user_type, analytics.PLAYS_BY_DAY_AND_USER_TYPE_SQL, False),
    (analytics.station_user_type_mix, analytics.STATION_USER_TYPE_MIX_SQL, False),
    (analytics.followed_share_by_user, analytics.FOLLOWED_SHARE_BY_USER_SQL, False),
    (analytics.artist_daily_followed_plays, analytics.ARTIST_DAILY_FOLLOWED_PLAYS_SQL, False),
    (analytics.user_listening_summary, analytics.USER_LISTENING_SUMMARY_SQL, False),
    (analytics.hourly_listening_profile, analytics.HOURLY_LISTENING_PROFILE_SQL, False),
    (analytics.song_daily_trend, analytics.SONG_DAILY_TREND_SQL, False),
    (analytics.active_subscribers_by_day, analytics.ACTIVE_SUBSCRIBERS_BY_DAY_SQL, False),
    (analytics.user_artist_affinity, analytics.USER_ARTIST_AFFINITY_SQL, False),
    (analytics.daily_plays_by_station, analytics.DAILY_PLAYS_BY_STATION_SQL, False),
    (analytics.listening_time_by_region, analytics.LISTENING_TIME_BY_REGION_SQL, False),
    (analytics.top_songs_per_station, analytics.TOP_SONGS_PER_STATION_SQL, False),
    (analytics.top_stations_per_region, analytics.TOP_STATIONS_PER_REGION_SQL, False),
    (analytics.royalty_counts_by_artist, analytics.ROYALTY_COUNTS_BY_ARTIST_SQL, False),
    (analytics.song_completion_rates, analytics.SONG_COMPLETION_RATES_SQL, False),
    (analytics.artist_like_dislike, analytics.ARTIST_LIKE_DISLIKE_SQL, False),
    (analytics.user_daily_listening, analytics.USER_DAILY_LISTENING_SQL, False),
    (analytics.new_listeners_per_day, analytics.NEW_LISTENERS_PER_DAY_SQL, False),
    (analytics.follower_reach_by_artist, analytics.FOLLOWER_REACH_BY_ARTIST_SQL, False),
    (analytics.listener_weekly_retention, analytics.LISTENER_WEEKLY_RETENTION_SQL, False),
    (analytics.station_churn_by_week, analytics.STATION_CHURN_BY_WEEK_SQL, False),
    (analytics.listening_sessions, analytics.LISTENING_SESSIONS_SQL, False),
    (lookup_jobs.load_song_artist, lookup_jobs.LOAD_SONG_ARTIST_SQL, False),
    (lookup_jobs.load_station_geo, lookup_jobs.LOAD_STATION_GEO_SQL, False),
    (lookup_jobs.load_user_profiles, lookup_jobs.LOAD_USER_PROFILES_SQL, False),
    (lookup_jobs.user_follow_pairs, lookup_jobs.USER_FOLLOW_PAIRS_SQL, False),
    (lookup_jobs.subscription_anomalies, lookup_jobs.SUBSCRIPTION_ANOMALIES_SQL, False),
    (lookup_jobs.lookup_version_conflicts, lookup_jobs.LOOKUP_VERSION_CONFLICTS_SQL, False),
    (batch.daily_batch_run, batch.DAILY_BATCH_RUN_SQL, False),
    (batch.export_reports_csv, batch.EXPORT_REPORTS_CSV_SQL, False),
    (programming.royalty_statements, programming.ROYALTY_STATEMENTS_SQL, False),
    (programming.follow_after_play, programming.FOLLOW_AFTER_PLAY_SQL, False),
    (programming.station_audience_ratings, programming.STATION_AUDIENCE_RATINGS_SQL, False),
    (programming.song_appeal, programming.SONG_APPEAL_SQL, False),
    (programming.weekly_song_chart, programming.WEEKLY_SONG_CHART_SQL, False),
    (lookup_jobs.lookup_history, lookup_jobs.LOOKUP_HISTORY_SQL, False),
    (nightly.nightly_analysis_run, nightly.NIGHTLY_ANALYSIS_RUN_SQL, False),
    (publishing.publish_checked_deliveries, publishing.PUBLISH_CHECKED_DELIVERIES_SQL, False),
    (royalties.royalties_of_moved_songs, royalties.ROYALTIES_OF_MOVED_SONGS_SQL, False),
    (royalties.user_centric_royalties, royalties.USER_CENTRIC_ROYALTIES_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, ducks, job, sql, ordered, scale):
    got = spark_rows(job(spark, tables_dir(scale)))
    want = duck_rows(ducks(scale), sql)
    assert len(want) > 0
    assert_same_rows(got, want, ordered=ordered)
