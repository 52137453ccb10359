"""Test that counting distinct rows in a compacted table shuffles only candidate duplicates."""

from __future__ import annotations

from playmart.model import EVENTS, SONGPLAYS
from playmart.upkeep.queries import compact_warehouse
from tests.support import (
    NOISE_BYTES,
    bag,
    create_df,
    measured,
    generate_incompressible_text,
    play,
)


def test_unique_events_are_counted_without_shuffling_full_rows(spark, tmp_path):
    events = [
        play("2024-01-01", user, useragent=generate_incompressible_text(user))
        for user in range(1000)
    ]
    events += [events[0], events[0], events[1] | {"song": ""}, play(None), play(None)]
    create_df(spark, EVENTS, events).write.parquet(f"{tmp_path}/events_data.parquet")
    create_df(spark, SONGPLAYS, []).write.parquet(
        f"{tmp_path}/stored_songplays.parquet"
    )
    with measured(spark) as metrics:
        actual = bag(
            row[:3] for row in compact_warehouse(spark, str(tmp_path)).collect()
        )
    expected = (
        ("events_data", 1005, 1002),
        ("songplays", 0, 0),
        ("rejected_plays", 2, 1),
    )
    assert actual == bag(expected)
    assert metrics.shuffled_bytes < 0.2 * 1000 * NOISE_BYTES
