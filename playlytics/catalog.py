"""Jobs by name, for the command line.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from playlytics.plans import (
    analytics,
    base,
    batch,
    graph_jobs,
    lookup_jobs,
    models,
    nightly,
    programming,
    publishing,
    quality,
    reports,
    royalties,
    sketches,
)

JOBS = {
    # the fact table and the five reports
    "enrich_plays": base.enrich_plays,
    "play_subscription_status": base.play_subscription_status,
    "top_stations": reports.top_stations,
    "top_stations_by_listeners": reports.top_stations_by_listeners,
    "duration_by_user_type": reports.duration_by_user_type,
    "duration_by_user_type_no_expiry": reports.duration_by_user_type_no_expiry,
    "top_connected_artists": reports.top_connected_artists,
    "top_artists_by_followers": reports.top_artists_by_followers,
    "top_royalty_songs": reports.top_royalty_songs,
    "top_unsubscribed_users": reports.top_unsubscribed_users,
    "top_unsubscribed_users_no_expiry": reports.top_unsubscribed_users_no_expiry,
    # batch runs
    "daily_batch_run": batch.daily_batch_run,
    "export_reports_csv": batch.export_reports_csv,
    # feeds and data quality
    "conform_web_plays": quality.conform_web_plays,
    "conform_mobile_plays": quality.conform_mobile_plays,
    "enrich_plays_strict": quality.enrich_plays_strict,
    "quarantine_bad_plays": quality.quarantine_bad_plays,
    "feed_quality_by_batch": quality.feed_quality_by_batch,
    "distinct_plays": quality.distinct_plays,
    "delivery_file_inventory": quality.delivery_file_inventory,
    "duplicate_play_reports": quality.duplicate_play_reports,
    "cross_feed_duplicates": quality.cross_feed_duplicates,
    "lookup_coverage_gaps": quality.lookup_coverage_gaps,
    "artist_mismatches": quality.artist_mismatches,
    "region_mismatches": quality.region_mismatches,
    "station_region_drift": quality.station_region_drift,
    "illogical_durations": quality.illogical_durations,
    "late_plays_by_batch": quality.late_plays_by_batch,
    # lookups
    "load_song_artist": lookup_jobs.load_song_artist,
    "load_station_geo": lookup_jobs.load_station_geo,
    "load_user_profiles": lookup_jobs.load_user_profiles,
    "user_follow_pairs": lookup_jobs.user_follow_pairs,
    "subscription_anomalies": lookup_jobs.subscription_anomalies,
    "lookup_version_conflicts": lookup_jobs.lookup_version_conflicts,
    # listening analytics
    "expired_listener_activity": analytics.expired_listener_activity,
    "plays_by_day_and_user_type": analytics.plays_by_day_and_user_type,
    "station_user_type_mix": analytics.station_user_type_mix,
    "followed_share_by_user": analytics.followed_share_by_user,
    "artist_daily_followed_plays": analytics.artist_daily_followed_plays,
    "user_listening_summary": analytics.user_listening_summary,
    "hourly_listening_profile": analytics.hourly_listening_profile,
    "song_daily_trend": analytics.song_daily_trend,
    "active_subscribers_by_day": analytics.active_subscribers_by_day,
    "user_artist_affinity": analytics.user_artist_affinity,
    "daily_plays_by_station": analytics.daily_plays_by_station,
    "listening_time_by_region": analytics.listening_time_by_region,
    "top_songs_per_station": analytics.top_songs_per_station,
    "top_stations_per_region": analytics.top_stations_per_region,
    "royalty_counts_by_artist": analytics.royalty_counts_by_artist,
    "song_completion_rates": analytics.song_completion_rates,
    "artist_like_dislike": analytics.artist_like_dislike,
    "user_daily_listening": analytics.user_daily_listening,
    "new_listeners_per_day": analytics.new_listeners_per_day,
    "follower_reach_by_artist": analytics.follower_reach_by_artist,
    "listener_weekly_retention": analytics.listener_weekly_retention,
    "station_churn_by_week": analytics.station_churn_by_week,
    "listening_sessions": analytics.listening_sessions,
    # sketches, graphs and models
    "approx_listeners_per_station": sketches.approx_listeners_per_station,
    "approx_listeners_per_artist_day": sketches.approx_listeners_per_artist_day,
    "approx_duration_quantiles": sketches.approx_duration_quantiles,
    "heavy_hitter_songs": sketches.heavy_hitter_songs,
    "follower_communities": graph_jobs.follower_communities,
    "artist_coplay_rank": graph_jobs.artist_coplay_rank,
    "like_propensity_model": models.like_propensity_model,
    "artist_recommendations": models.artist_recommendations,
    # charts, ratings, royalties and the nightly run
    "royalty_statements": programming.royalty_statements,
    "follow_after_play": programming.follow_after_play,
    "station_audience_ratings": programming.station_audience_ratings,
    "simultaneous_listening": programming.simultaneous_listening,
    "song_appeal": programming.song_appeal,
    "weekly_song_chart": programming.weekly_song_chart,
    "lookup_history": lookup_jobs.lookup_history,
    "nightly_analysis_run": nightly.nightly_analysis_run,
    "publish_checked_deliveries": publishing.publish_checked_deliveries,
    "royalties_of_moved_songs": royalties.royalties_of_moved_songs,
    "user_centric_royalties": royalties.user_centric_royalties,
}
