"""Tests that backlog plays are not repeatedly shuffled for each of their four sliding windows."""

from __future__ import annotations

from datetime import datetime, timedelta

from playmart.model import EVENTS
from playmart.streaming.queries import stream_trending_songs
from tests.support import bag, create_df, measured, play


def test_backlog_shuffles_few_rows_per_play(spark, tmp_path):
    events = [
        play("2024-01-02 07:00", user, song=f"{user:04}", artist="A")
        for user in range(2000)
    ]
    create_df(spark, EVENTS, events).write.parquet(f"{tmp_path}/events_data.parquet")
    with measured(spark) as metrics:
        rankings = bag(stream_trending_songs(spark, str(tmp_path)))
    window_starts = [
        datetime(2024, 1, 1, 12) + timedelta(hours=6 * step) for step in range(4)
    ]
    assert rankings == bag(
        (start, n + 1, f"{n:04}", "A", 1) for start in window_starts for n in range(10)
    )
    assert metrics.shuffled < 12 * len(events)
