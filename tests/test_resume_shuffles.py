"""Tests that a resumed build shuffles plays once for the catalogue join and once for the write."""

from __future__ import annotations

from playmart.model import ARTISTS, CATALOGUE, EVENTS, SONGPLAYS, STAR_TABLES
from playmart.plans.full_load import build_star
from tests.support import (
    NOISE_BYTES,
    create_df,
    measured,
    generate_incompressible_text,
    play,
    settings,
)


def test_resume_with_large_catalogue_shuffles_plays_twice(spark, warehouse):
    song = {"song": "T", "artist": "A", "length": 1.0}
    events = [
        play("2024-01-01", user, useragent=generate_incompressible_text(user), **song)
        for user in range(1000)
    ]
    record = {"title": "T", "artist_name": "A", "duration": 1.0}
    staging = create_df(spark, EVENTS, events + events[:10]), create_df(
        spark, CATALOGUE, [record]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        build_star(warehouse, *staging, load_id="first", stop_after=ARTISTS)
        with measured(spark) as metrics:
            load = build_star(warehouse, *staging, load_id="first")

    assert list(map(load.finished_in, STAR_TABLES)) == [1, 1, 1, 2, 2]
    ids = [row.songplay_id for row in warehouse.read(SONGPLAYS).collect()]
    assert len(ids) == len(set(ids)) == 1000
    assert metrics.shuffled_bytes < 2.5 * 1000 * NOISE_BYTES
