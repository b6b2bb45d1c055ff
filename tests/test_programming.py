"""Charts, ratings, appeal, follows and royalties on made-up plays whose results are worked out by hand."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from playlytics import schemas
from playlytics.plans import lookup_jobs, programming
from tests.compare import spark_rows

MONDAY = 1_704_067_200  # 2024-01-01
DAY = 86400


@pytest.fixture
def plays(spark):
    """Makes plays from the fields that matter to a test; the rest is the same for all."""

    def make(*given):
        base = dict(user_id="U1", song_id="S1", artist_id="A1", timestamp=MONDAY, start_ts=MONDAY, end_ts=MONDAY + 60,
                    geo_cd="E", station_id="ST1", song_end_type=0, like=0, dislike=0, batch_id=1)
        rows = [tuple((base | one)[name] for name in schemas.ENRICHED_FIELDS) for one in given]
        return spark.createDataFrame(rows, schemas.ENRICHED_PLAYS)

    return make


def test_chart_keeps_last_and_best_position(plays):
    weeks = {0: "AAB", 1: "BBA", 3: "A"}  # the third week has no plays
    given = [dict(song_id=s, timestamp=MONDAY + w * 7 * DAY) for w, songs in weeks.items() for s in songs]
    given += [dict(timestamp=None), dict(timestamp=MONDAY * 1_000_000)]
    first, second, last = dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 22)
    assert sorted(spark_rows(programming.weekly_chart_from(plays(*given)))) == [
        (first, 1, "A", 2, None, 1, 1), (first, 2, "B", 1, None, 2, 1),
        (second, 1, "B", 2, 2, 1, 2), (second, 2, "A", 1, 1, 1, 2), (last, 1, "A", 1, None, 1, 3),
    ]


def test_audience_of_quarter_hours(plays):
    midnight = MONDAY + DAY
    given = [
        dict(start_ts=midnight - 900, end_ts=midnight + 1),  # one quarter-hour before midnight, one after
        dict(start_ts=midnight - 10, end_ts=midnight, user_id="U2"),
        dict(start_ts=midnight - 10, end_ts=midnight, user_id="U2"),
        dict(start_ts=midnight, end_ts=midnight + 5, station_id="ST2"),
        dict(start_ts=midnight, end_ts=midnight), dict(start_ts=midnight, end_ts=midnight + DAY + 1),
    ]
    assert sorted(spark_rows(programming.audience_ratings_from(plays(*given)))) == [
        ("ST1", dt.date(2024, 1, 1), round(2 / 96, 6), 2, 1.0),
        ("ST1", dt.date(2024, 1, 2), round(1 / 96, 6), 1, 0.5),
        ("ST2", dt.date(2024, 1, 2), round(1 / 96, 6), 1, 0.5),
    ]


def test_simultaneous_listening_equals_a_count_of_seconds(plays):
    pick, given = random.Random(1), []
    for _ in range(150):
        start = MONDAY + pick.randrange(3 * 3600)
        given.append(dict(user_id=f"U{pick.randrange(8)}", station_id=pick.choice(["ST1", "ST2", "ST3", None]),
                          start_ts=start, end_ts=start + pick.choice([-5, 0, 1, 300, 900, 5000])))
    given += [dict(user_id="V", start_ts=MONDAY, end_ts=MONDAY + 9), dict(user_id="V", station_id="ST2", start_ts=MONDAY + 9, end_ts=MONDAY + 20)]
    given += [dict(user_id="W", start_ts=-(2**63), end_ts=2**63 - 1), dict(user_id="W", start_ts=2**63 - 9, end_ts=2**63 - 1)]
    playing = defaultdict(set)
    for play in given[:-2]:
        if play.get("station_id", "ST1"):
            for second in range(play["start_ts"], play["end_ts"]):
                playing[play["user_id"], second].add(play.get("station_id", "ST1"))
    want = defaultdict(lambda: [0, 0])
    for (user, _), stations in playing.items():
        if len(stations) > 1:
            want[user] = [want[user][0] + 1, max(want[user][1], len(stations))]
    found = spark_rows(programming.simultaneous_from(plays(*given)))
    assert want and {row[0]: list(row[1:]) for row in found} == dict(want)


def test_appeal_compares_with_habits(plays):
    given = [dict(song_id="X", like=1), dict(song_id="Y", like=1), dict(song_id="Y"), dict(song_id="X", user_id="U2", like=1)]
    assert sorted(spark_rows(programming.song_appeal_from(plays(*given)))) == [("X", 1, 1, 0.5, 2.0), ("Y", 2, 1, 2.0, 0.5)]


def test_follows_count_from_the_first_list_after_the_play(spark, plays):
    at = dt.datetime.fromtimestamp(MONDAY, dt.timezone.utc)
    lists = [("U1", "A1", at), ("U2", "A9&A1", at + dt.timedelta(microseconds=1)), ("U2", "A9", at + dt.timedelta(1))]
    follows = spark.createDataFrame(lists, schemas.USER_FOLLOWS)
    given = [dict(user_id="U1"), dict(user_id="U2"), dict(user_id="U3"), dict(artist_id="A2"), dict(artist_id="invalid")]
    assert sorted(spark_rows(programming.follow_after_play_from(plays(*given), follows))) == [("A1", 2, 1, 0.5), ("A2", 1, 0, 0.0)]


def test_royalties_are_paid_once(plays):
    given = [dict(like=1, batch_id=31), dict(like=1, batch_id=32), dict(like=1, batch_id=33, user_id="U2"), dict(),
             dict(song_end_type=1, timestamp=None, batch_id=33, artist_id="invalid")]
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert sorted(spark_rows(programming.royalty_statements_from(plays(*given)))) == [
        ("A1", january, january, 1, 1.0, False), ("A1", february, january, 1, 0.5, True),
        ("invalid", february, None, 1, 0.5, False),
    ]


def test_history_extended_by_a_later_load(spark):
    days = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3, 4)]
    rows = [("S", "A", days[0]), ("S", "A", days[1]), ("S", None, days[2]), ("S", "B", days[2]), ("S", None, days[3])]
    early, late = (spark.createDataFrame(part, schemas.SONG_ARTIST) for part in (rows[:2], rows[2:]))
    history = lookup_jobs.value_history(lookup_jobs.values_loaded(early, "song_artist"))
    found = lookup_jobs.extend_history(history, late, "song_artist").orderBy("valid_from").collect()
    whole = lookup_jobs.value_history(lookup_jobs.values_loaded(early.union(late), "song_artist"))
    assert [row["value"] for row in found] == ["A", "B", None] and found[-1]["valid_to"] is None
    assert found == whole.orderBy("valid_from").collect()
