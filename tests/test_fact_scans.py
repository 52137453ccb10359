"""Joining plays to a large catalogue needs few scans and matches the broadcast join result."""

from __future__ import annotations

import math

import pytest

from playmart import star
from playmart.model import CATALOGUE, EVENTS, SONGPLAYS
from playmart.operators import repeats
from playmart.plans import facts
from playmart.sources.scratch import materialize
from tests.support import bag, create_df, measured, play, settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_load_scans_events_once_to_count_and_five_times_to_join(spark, warehouse):
    song = {"song": "T", "artist": "A", "length": 1.0}
    plays = [play("2024-01-01", user, **song) for user in range(1000)]
    events = materialize(create_df(spark, EVENTS, plays + plays[:10]))
    record = {"song_id": "S", "title": "T", "artist_name": "A", "duration": 1.0}
    warehouse.create(SONGPLAYS)
    with settings(spark, NO_BROADCASTS), measured(spark) as metrics:
        written, _ = facts.load_new_plays(
            warehouse, events, create_df(spark, CATALOGUE, [record])
        )

    assert bag(written.rows.select("user_id", "song_id")) == bag(
        (n, "S") for n in range(1000)
    )
    # The written rows are also scanned once to compute the new high-water mark.
    assert metrics.read < 7.5 * 1010


@pytest.mark.parametrize("most_repeats", [0, 100])
def test_edge_case_and_duplicate_plays_match_broadcast_join(
    spark, monkeypatch, most_repeats
):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_KEYS", most_repeats)
    song_keys = (
        ("one", 0.0),
        ("alias", -0.0),
        ("two ids", math.nan),
        ("one", None),
        (None, 0.0),
    )
    songs = [
        {"song": song, "artist": "A", "length": length} for song, length in song_keys
    ]
    base_events = [
        play("2024-01-01"),
        play("0001-01-01", sessionid=None),
        play("2024-01-01", level="far too long"),
        play("2024-01-01", None),
        play(None),
        play(None) | {"ts": 2**62},
        play(None) | {"ts": play("0001-01-01")["ts"] - 1},
    ]
    events = [event | song for event in base_events for song in songs] * 2
    events += [event | songs[0] | {"location": ""} for event in base_events]
    ids = zip([*song_keys, song_keys[2]], ["S1", "S1", "S2", "S3", "S4", None])
    records = [
        {"title": t, "artist_name": "A", "duration": d, "song_id": s}
        for (t, d), s in ids
    ]
    staging = create_df(spark, EVENTS, events), materialize(
        create_df(spark, CATALOGUE, records * 2)
    )

    expected = bag(star.fact_rows(*staging))
    with settings(spark, NO_BROADCASTS):
        assert bag(star.fact_rows(*staging)) == expected
        assert star.fact_rows(create_df(spark, EVENTS, []), staging[1]).isEmpty()
