"""Held and released deliveries, and royalties of songs that changed hands, on made-up plays."""

from datetime import datetime

import pytest

from playlytics.plans import lookup_jobs, publishing, royalties

PLAY = "user_id string, song_id string, artist_id string, timestamp long, start_ts long, end_ts long, geo_cd string, station_id string, song_end_type int, like int, dislike int"


def _delivered(spark, counts):
    """Enriched plays with as many of each feed as ``counts`` says for each delivery."""
    rows = [
        (f"U{i}", "S", "A", i, 1, 2, "EU", "ST", 0, 1, 0, batch, feed)
        for batch, sizes in counts.items()
        for feed, size in zip(("web", "mobile"), sizes, strict=True)
        for i in range(size)
    ]
    return spark.createDataFrame(rows, f"{PLAY}, batch_id long, feed string")


def _batches(spark, *numbers):
    return spark.createDataFrame([(n,) for n in numbers], "batch_id long")


def test_short_deliveries_are_held_until_they_are_whole(spark, scratch):
    counts = {1: (4, 4), 2: (4, 3), 3: (1, 4), 4: (4, 4)}

    def publish():
        listed = publishing.publish(spark, _delivered(spark, counts), _batches(spark, 1, 2, 3, 4, 5, None), scratch)
        return {r.batch_id: r.status for r in listed.collect()}

    def stored(status):
        return {r.batch_id: r["count"] for r in publishing.read_plays(spark, scratch, status).groupBy("batch_id").count().collect()}

    assert publish() == {1: "published", 2: "published", 3: "held", 4: "published", 5: "held"}
    assert publish() == {1: "published", 2: "published", 3: "held", 4: "published", 5: "held"}
    assert (stored("published"), stored("held")) == ({1: 8, 2: 7, 4: 8}, {3: 5})
    counts[3] = (4, 4)
    assert publish()[3] == "published"
    assert (stored("published"), stored("held")) == ({1: 8, 2: 7, 3: 8, 4: 8}, {})
    counts[3] = (1, 1)
    publish()
    del counts[3]
    assert publish()[3] == "held"
    assert (stored("published"), stored("held")) == ({1: 8, 2: 7, 4: 8}, {})


def test_earlier_artists_are_owed_for_their_time_only(spark):
    def load(song, artist, second):
        return song, artist, datetime.fromtimestamp(second)

    catalog = [
        load("moved", "A", 100), load("moved", "A", 150), load("moved", "B", 200), load("moved", "C", 300),
        load("back", "A", 100), load("back", "B", 200), load("back", "A", 300),
        load("blank", " ", 100), load("blank", "B", 200),
    ]
    loaded = spark.createDataFrame(catalog, "song_id string, artist_id string, loaded_at timestamp")
    history = lookup_jobs.value_history(lookup_jobs.values_loaded(loaded, "song_artist"))
    times = [("moved", t) for t in (5, 199, 199, 200, 299, 300)] + [("back", 50), ("back", 250), ("blank", 50), ("new", 50)]
    plays = [("U", song, "X", t, 1, 2, "EU", "ST", 1, 0, 0) for song, t in times] + [("U", "moved", "X", 6, 1, 2, "EU", "ST", 0, 0, 0)]
    found = royalties.royalties_of_moved_from(spark.createDataFrame(plays, PLAY), history)
    assert sorted(map(tuple, found.collect())) == [("back", "B", "A", 1), ("moved", "A", "C", 2), ("moved", "B", "C", 2)]


def test_a_listener_who_plays_more_takes_nothing_from_others(spark):
    def shares(extra):
        rows = [("U1", "A", t) for t in range(1, 2 + extra)] + [("U2", "A", 1), ("U2", "B", 2), ("U2", "B", 2)]
        plays = [(user, f"S{artist}", artist, t, 1, 2, "EU", "ST", 1, 0, 0) for user, artist, t in rows]
        found = royalties.user_centric_from(spark.createDataFrame(plays, PLAY)).collect()
        return {r.artist_id: (r.royalty_plays, r.pooled_share, r.listener_share) for r in found}

    assert shares(0) == {"A": (2, pytest.approx(2 / 3), 0.75), "B": (1, pytest.approx(1 / 3), 0.25)}
    assert shares(7) == {"A": (9, 0.9, 0.75), "B": (1, 0.1, 0.25)}
