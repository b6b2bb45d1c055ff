"""Semantics on small hand-built rows, one case per rule.

All ids, times and flags below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from playlytics.functions import parsing, plays
from playlytics import schemas
from playlytics.functions import web_time_to_epoch
from playlytics.operators import conform, enrich, lookups, subscription
from playlytics.plans import analytics, reports

T0 = 1709251200  # 2024-03-01 00:00:00 UTC
LOADED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def raw(spark, rows):
    """Raw feed rows from dicts; unspecified fields take plausible text."""
    base_row = {
        "user_id": "U1",
        "song_id": "S1",
        "artist_id": "A1",
        "timestamp": str(T0),
        "start_ts": str(T0),
        "end_ts": str(T0 + 100),
        "geo_cd": "EU",
        "station_id": "ST1",
        "song_end_type": "0",
        "like": "0",
        "dislike": "0",
        "batch_id": 1,
        "file_name": "f",
    }
    full = [{**base_row, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schemas.RAW_FEED.fieldNames()) for r in full], schemas.RAW_FEED)


def songs_df(spark, rows):
    return lookups.load_song_artist(
        spark.createDataFrame([(s, a, LOADED) for s, a in rows], schemas.SONG_ARTIST)
    )


def stations_df(spark, rows):
    return lookups.load_station_geo(
        spark.createDataFrame([(s, g, LOADED) for s, g in rows], schemas.STATION_GEO)
    )


def subs_df(spark, rows):
    return lookups.resolve_subscriptions(
        spark.createDataFrame([(u, s, e, LOADED) for u, s, e in rows], schemas.SUBSCRIPTIONS)
    )


def mobile_enriched(spark, rows, songs=(), stations=(), strict=False):
    typed = conform.union_feeds(conform.conform_web_plays(raw(spark, [])), conform.conform_mobile_plays(raw(spark, rows)))
    return enrich.enrich(typed, songs_df(spark, list(songs)), stations_df(spark, list(stations)), strict)


def test_expiry_and_no_expiry(spark):
    plays = mobile_enriched(spark, [{"timestamp": str(T0 + 1)}])
    subs = subs_df(spark, [("U1", str(T0 - 100), str(T0))])
    assert subscription.tag_subscription_status(plays, subs).first()["type_of_user"] == "unsubscribed"
    assert subscription.tag_subscription_status_no_expiry(plays, subs).first()["type_of_user"] == "subscribed"


def test_unresolved_rule_and_strict(spark):
    rows = [
        {"artist_id": None, "song_id": "S9"},  # artist unresolved
        {"geo_cd": "", "station_id": "ST9"},  # region unresolved
        {"artist_id": " ", "song_id": "S9", "geo_cd": None, "station_id": None},  # both
    ]
    kept = mobile_enriched(spark, rows).collect()
    assert len(kept) == 2
    assert {(r["artist_id"], r["geo_cd"]) for r in kept} == {("invalid", "EU"), ("A1", "invalid")}
    assert mobile_enriched(spark, rows, strict=True).count() == 0


def test_flags_default_to_zero(spark):
    rows = [{"like": ""}, {"like": "x"}, {"like": None, "dislike": "yes"}, {"like": " 1 "}]
    got = sorted((r["like"], r["dislike"]) for r in mobile_enriched(spark, rows).collect())
    assert got == [(0, 0), (0, 0), (0, 0), (1, 0)]


def test_follow_membership_is_exact(spark):
    follows = spark.createDataFrame([("U1", "A10&A2", LOADED)], schemas.USER_FOLLOWS)
    pairs = lookups.follow_pairs_from_follows(follows)
    plays = mobile_enriched(spark, [{"artist_id": "A1"}, {"artist_id": "A10"}, {"artist_id": "A2"}])
    got = sorted(r["artist_id"] for r in subscription.followed_only(plays, pairs).collect())
    assert got == ["A10", "A2"]


def test_follows_column_is_whole_item_membership(spark):
    from playlytics.functions import follows

    df = spark.createDataFrame(
        [(["A10", "A2"], "A1"), (["A10", "A2"], "A10"), ([], "A1"), (None, "A1")], "artists array<string>, artist_id string"
    )
    assert [r[0] for r in df.select(follows()).collect()] == [False, True, False, False]


def test_web_time_is_utc_text(spark):
    df = spark.createDataFrame(
        [("2020-03-04 05:06:07",), ("2024/02/30 25:61:00",), ("2024-02-30 10:00:00",), (" ",), (None,)], "t string"
    )
    got = [r[0] for r in df.select(web_time_to_epoch("t")).collect()]
    assert got == [1583298367, None, None, None, None]


def test_junk_start_is_dropped_not_fatal(spark):
    rows = [{"start_ts": "x"}, {"start_ts": "1.5"}, {"end_ts": "n/a"}, {"start_ts": " 42 "}]
    kept = mobile_enriched(spark, rows).collect()
    assert [r["start_ts"] for r in kept] == [42]


def test_status_boundaries(spark):
    plays = mobile_enriched(
        spark,
        [
            {"user_id": "U1", "timestamp": str(T0)},  # exactly at sub_end
            {"user_id": "U2", "timestamp": str(T0 - 10_000)},  # before sub_start
            {"user_id": "U3", "timestamp": None},  # no timestamp
            {"user_id": "U4", "timestamp": str(T0)},  # no subscription
        ],
    )
    subs = subs_df(spark, [("U1", str(T0 - 100), str(T0)), ("U2", str(T0), str(T0 + 100)), ("U3", "1", "2")])
    got = {r["user_id"]: r["type_of_user"] for r in subscription.tag_subscription_status(plays, subs).collect()}
    assert got == {"U1": "subscribed", "U2": "subscribed", "U3": None, "U4": "unsubscribed"}


def test_liked_play_with_unknown_end_earns_royalty(spark):
    plays = mobile_enriched(
        spark, [{"song_id": "S1", "like": "1", "song_end_type": None}, {"song_id": "S2", "song_end_type": "1"},
                {"song_id": "S3", "song_end_type": "2"}]
    )
    got = {r["song_id"]: r["count"] for r in reports.top_royalty_songs_from(plays).collect()}
    assert got == {"S1": 1, "S2": 1}


def test_negative_durations_are_summed(spark):
    plays = mobile_enriched(spark, [{"end_ts": str(T0 - 50)}, {"end_ts": str(T0 + 20)}])
    status = subscription.tag_subscription_status(plays, subs_df(spark, []))
    assert reports.duration_by_user_type_from(status).first()["total_duration"] == -30


def test_ties_go_to_smallest_keys(spark):
    rows = [{"station_id": f"ST{i:02d}", "like": "1"} for i in range(11)] + [{"station_id": None, "like": "1"}]
    got = [r["station_id"] for r in reports.top_stations_from(mobile_enriched(spark, rows)).collect()]
    assert got == [f"ST{i:02d}" for i in range(10)]


def test_profile_from_one_side_only(spark):
    follows = spark.createDataFrame([("U1", "A1&&A2&", LOADED)], schemas.USER_FOLLOWS)
    subs = spark.createDataFrame([("U2", "10", "x", LOADED)], schemas.SUBSCRIPTIONS)
    got = {r["user_id"]: (r["artists"], r["sub_start"], r["sub_end"]) for r in lookups.load_user_profiles(follows, subs).collect()}
    assert got == {"U1": (["A1", "A2"], None, None), "U2": ([], 10, None)}


def test_later_version_wins_and_join_does_not_multiply(spark):
    later = LOADED + dt.timedelta(days=1)
    catalog = spark.createDataFrame(
        [("S1", "A1", LOADED), ("S1", "A2", later), ("S1", "A2", later), ("S2", None, later), ("S2", "A9", LOADED)],
        schemas.SONG_ARTIST,
    )
    resolved = {r["song_id"]: r["artist_id"] for r in lookups.load_song_artist(catalog).collect()}
    assert resolved == {"S1": "A2", "S2": None}
    typed = conform.conform_mobile_plays(raw(spark, [{"artist_id": None}, {"artist_id": None, "song_id": "S2"}]))
    kept = enrich.enrich(typed, lookups.load_song_artist(catalog), stations_df(spark, [])).collect()
    assert sorted(r["artist_id"] for r in kept) == ["A2", "invalid"]


def test_ties_on_loaded_at_go_to_greatest_value_nulls_lowest(spark):
    catalog = spark.createDataFrame(
        [("S1", "A1", LOADED), ("S1", "A3", LOADED), ("S1", None, LOADED)], schemas.SONG_ARTIST
    )
    assert lookups.load_song_artist(catalog).first()["artist_id"] == "A3"


def test_same_play_in_both_feeds_gives_two_rows(spark):
    row = {"timestamp": "2024-03-01 00:00:00", "start_ts": "2024-03-01 00:00:00", "end_ts": "2024-03-01 00:01:40"}
    web = conform.conform_web_plays(raw(spark, [row]))
    mobile = conform.conform_mobile_plays(raw(spark, [{}]))
    kept = enrich.enrich(conform.union_feeds(web, mobile), songs_df(spark, []), stations_df(spark, [])).collect()
    assert len(kept) == 2
    assert len({tuple(r[c] for c in schemas.PLAY_FIELDS) for r in kept}) == 1


def test_ids_are_kept_exactly(spark):
    kept = mobile_enriched(spark, [{"station_id": " st0117 "}], stations=[("ST0117", "EU")]).first()
    assert kept["station_id"] == " st0117 "


def test_quarantine_keeps_every_dropped_row(spark):
    rows = [{"user_id": None}, {"artist_id": None, "song_id": "S9", "geo_cd": None, "station_id": None}, {}]
    typed = conform.union_feeds(conform.conform_web_plays(raw(spark, [])), conform.conform_mobile_plays(raw(spark, rows)))
    annotated = enrich.annotate_plays(typed, songs_df(spark, []), stations_df(spark, []))
    reasons = sorted(str(r["reason"]) for r in annotated.collect())
    assert reasons == ["None", "incomplete", "unresolved"]
    dropped = enrich.quarantine(annotated).filter(F.col("reason") == "incomplete").first()
    assert dropped["artist_id"] == "A1" and dropped["user_id"] is None


def test_session_gap_boundaries(spark, monkeypatch):
    from playlytics.plans import analytics, base

    plays = mobile_enriched(
        spark,
        [
            {"user_id": "U1", "timestamp": str(T0)},
            {"user_id": "U1", "timestamp": str(T0)},  # repeat in the same second
            {"user_id": "U1", "timestamp": str(T0 + 1800)},  # exactly the gap: same session
            {"user_id": "U1", "timestamp": str(T0 + 3601)},  # gap + 1 s: new session
            {"user_id": "U1", "timestamp": None},  # untimed: no session
            {"user_id": "U2", "timestamp": str(T0 + 59)},
            {"user_id": "U2", "timestamp": str(T0 + 61)},  # next minute, same session
        ],
    ).select(*schemas.ENRICHED_FIELDS)
    monkeypatch.setattr(base, "enriched_plays", lambda spark, d: plays)
    got = sorted((r["user_id"], r["session_start"], r["session_end"], r["plays"], r["listened_seconds"])
                 for r in analytics.listening_sessions(spark, "unused").collect())
    assert got == [("U1", T0, T0 + 1800, 3, 300), ("U1", T0 + 3601, T0 + 3601, 1, 100), ("U2", T0 + 59, T0 + 61, 2, 200)]


def test_distinct_songs_listeners_and_plays_differ(spark):
    follows = spark.createDataFrame([("U1", "A1", LOADED)], schemas.USER_FOLLOWS)
    pairs = lookups.follow_pairs_from_follows(follows)
    rows = [{"song_id": s, "like": "1", "artist_id": "A1", "station_id": "ST1"} for s in ("S1", "S2", "S1", "S2")]
    plays = mobile_enriched(spark, rows)
    assert [tuple(r) for r in reports.top_stations_from(plays).collect()] == [("ST1", 2)]
    assert [tuple(r) for r in reports.top_stations_by_listeners_from(plays).collect()] == [("ST1", 1)]
    assert [tuple(r) for r in reports.top_connected_artists_from(plays, pairs).collect()] == [("A1", 4)]
    assert [tuple(r) for r in reports.top_artists_by_followers_from(plays, pairs).collect()] == [("A1", 1)]


def test_out_of_range_numbers_give_null(spark):
    # Made-up values: a time in microseconds, the smallest 64-bit number and a five-digit year.
    rows = [(1704067200000000, -(2**63), 5, "+12024-01-01 00:00:00"), (86400, 1, 3, "1970-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "timestamp long, start_ts long, end_ts long, web string")
    got = df.select(plays.utc_date(), plays.utc_week_number(), plays.duration(), parsing.web_time_to_epoch("web")).collect()
    assert tuple(got[0]) == (None,) * 4 and got[1][0].isoformat() == "1970-01-02" and tuple(got[1])[2:] == (2, 86400)


def test_subscriptions_outside_the_span_count_on_no_day(spark, scratch):
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(91)]
    start = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    spans = [(start * 10**6, start * 10**6 + 5), (-(2**63), 2**63 - 1), (start - 9, start - 1), (start - 1, start), (start + 86399, start + 86400)]
    spans += [(start + 91 * 86400, start + 92 * 86400), (-(2**63), -5 * 10**12), (0, start + 90 * 86400)]
    rows = [(f"U{i}", str(a), str(b), LOADED) for i, (a, b) in enumerate(spans)]
    spark.createDataFrame(rows, schemas.SUBSCRIPTIONS).write.parquet(f"{scratch}/subscriptions.parquet")
    lows = {day: start + n * 86400 for n, day in enumerate(days)}
    wanted = {day: sum(a < low + 86400 and b >= low for a, b in spans) for day, low in lows.items()}
    assert {r.play_date: r.subscribers for r in analytics.active_subscribers_by_day(spark, scratch).collect()} == wanted
