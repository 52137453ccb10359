"""Tests that building and querying the star schema minimizes shuffles of full play rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from playmart import star
from playmart.analytics.history import enrich_plays
from playmart.model import CATALOGUE, EVENTS, SONGPLAYS, STAR_TABLES, TIME
from playmart.sources.scratch import materialize
from tests.support import (
    NOISE_BYTES,
    bag,
    create_df,
    measured,
    generate_incompressible_text,
    play,
    settings,
)

START = datetime(2024, 1, 1)


def create_play_details_df(spark, plays, time_rows):
    rows_by_table = {SONGPLAYS: plays, TIME: time_rows}
    tables = {
        table.name: create_df(spark, table, rows_by_table.get(table, []))
        for table in STAR_TABLES
    }
    return enrich_plays({name: materialize(df) for name, df in tables.items()})


def test_large_catalogue_join_shuffles_plays_once(spark):
    events = [
        play(str(START), user, useragent=generate_incompressible_text(user))
        for user in range(1000)
    ]
    songs = "one", "alias", "two ids", "two ids", "unknown", "unheard of"
    events += [
        play(str(START), -1, song=song, artist="A", length=1.0) for song in songs
    ]
    events += [play(str(START), -2, song="two ids", artist="A", length=1.0)]
    events += [play(None), play(None), play(str(START), None)]
    title_id_pairs = (
        ("one", "S1"),
        ("alias", "S1"),
        ("two ids", "S2"),
        ("two ids", "S3"),
    )
    records = [
        {"title": t, "song_id": s, "artist_name": "A", "duration": 1.0}
        for t, s in title_id_pairs
    ]
    staging = create_df(spark, EVENTS, events), materialize(
        create_df(spark, CATALOGUE, records * 2)
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), measured(
        spark
    ) as metrics:
        rows = bag(star.fact_rows(*staging))
    assert rows.total() == 1000 + 4 + 2 + 2 and rows == bag(star.fact_rows(*staging))
    assert metrics.shuffled_bytes < 1.5 * 1000 * NOISE_BYTES


def test_large_time_dimension_join_does_not_shuffle_plays(spark):
    times = [START + timedelta(seconds=7 * step) for step in range(10_000)]
    time_rows = [{"start_time": time, "week": 1, "weekday": 1} for time in times]
    plays = [
        {"start_time": times[n], "user_agent": generate_incompressible_text(n)}
        for n in range(1000)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}), measured(
        spark
    ) as metrics:
        rows = create_play_details_df(spark, plays, time_rows).collect()
    assert [(row.week, row.weekday) for row in rows] == [(1, 1)] * 1000
    assert metrics.shuffled_bytes < 0.5 * 1000 * NOISE_BYTES


def test_plays_join_time_dimension_on_exact_start_time(spark):
    calendar_values = [(1, 1), (1, 1), (9, 0), (None, 1), (None, None)]
    times = [
        START + timedelta(seconds=offset) for offset in (0, 1, 2, 3, 4, 5, 0.5, 90_000)
    ]
    time_rows = [
        {"start_time": t, "week": w, "weekday": d}
        for t, (w, d) in zip(times, calendar_values)
    ]
    enriched_df = create_play_details_df(
        spark, [{"start_time": time} for time in [*times, None]], time_rows
    )
    assert bag(enriched_df.select("start_time", "week", "weekday")) == bag(
        (time, *fields)
        for time, fields in zip([*times, None], calendar_values + [(None, None)] * 4)
    )
