"""Merges skip the join shuffle for new plays and insert the same rows under any query plan."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from playmart.functions.times import to_epoch_millis
from playmart.model import CATALOGUE, EVENTS, SONGPLAYS
from playmart.plans import facts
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

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def write_songplays(warehouse, *plays):
    rows = [dict(zip(facts.PLAY_KEY, values)) for values in plays]
    warehouse.replace(SONGPLAYS, create_df(warehouse.spark, SONGPLAYS, rows))


def test_plays_after_high_water_mark_are_shuffled_only_on_write(spark, warehouse):
    write_songplays(warehouse, (datetime(2024, 1, 2), 1, 1))
    events = [
        play("2024-01-03", user, useragent=generate_incompressible_text(user))
        for user in range(1000)
    ]
    events += [play("2024-01-01"), play("2024-01-02")]
    staging = create_df(spark, EVENTS, events), create_df(spark, CATALOGUE, [])
    with settings(spark, NO_BROADCASTS), measured(spark) as metrics:
        inserted = facts.merge_plays(warehouse, *staging)

    assert bag(inserted.select("is_late")) == {(False,): 1000, (True,): 1}
    assert metrics.shuffled_bytes < 1.5 * 1000 * NOISE_BYTES


def test_replayed_batch_is_shuffled_once(spark, warehouse):
    write_songplays(
        warehouse, *((datetime(2024, 1, 2), user, 1) for user in range(1000))
    )
    events = [
        play("2024-01-02", user, useragent=generate_incompressible_text(user))
        for user in range(1000)
    ]
    staging = create_df(spark, EVENTS, events), create_df(spark, CATALOGUE, [])
    with settings(spark, NO_BROADCASTS), measured(spark) as metrics:
        inserted = facts.merge_plays(warehouse, *staging)
    assert inserted.isEmpty() and metrics.shuffled_bytes < 1.5 * 1000 * NOISE_BYTES


@pytest.mark.parametrize(("limits", "late_share"), [({}, 0), (NO_BROADCASTS, 1)])
@pytest.mark.parametrize("mark", [datetime(2024, 1, 2), datetime(1960, 1, 2)])
def test_edge_cases_around_high_water_mark(
    spark, warehouse, monkeypatch, mark, limits, late_share
):
    monkeypatch.setattr(facts, "MAX_LATE_SHARE", late_share)
    write_songplays(
        warehouse, (mark, 1, 1), (mark, 1, 1), (mark, 2, None), (datetime.min, 1, 1)
    )
    now, second = str(mark), timedelta(seconds=1)
    # Timestamps truncate toward zero, so before 1970 the offset must be negative to map
    # to the same second.
    same_second = to_epoch_millis(mark) + (999 if mark.year > 1970 else -999)
    duplicates = [
        play(now),
        play(now) | {"ts": same_second},
        play(now, 2, sessionid=None),
    ]
    song = {"song": "T", "artist": "A", "length": 1.0}
    new_plays = [
        play(str(mark - second)),
        play(str(mark + second)),
        play(now, sessionid=None),
    ]
    new_plays += [play(now, 2), play(now, 2, **song)]
    invalid = [play(now, level="far too long"), play(now, None), play(None)]
    invalid += [play(None) | {"ts": to_epoch_millis(datetime.min) - 1}]
    records = [
        {"song_id": id_, "title": "T", "artist_name": "A", "duration": 1.0}
        for id_ in "ST"
    ]
    events = create_df(spark, EVENTS, (duplicates + new_plays + invalid) * 2)
    catalogue = materialize(create_df(spark, CATALOGUE, records))

    with settings(spark, limits):
        inserted = facts.merge_plays(warehouse, events, catalogue)
    assert bag(inserted.select(*facts.PLAY_KEY, "song_id", "is_late")) == bag(
        [
            (mark - second, 1, 1, None, True),
            (mark + second, 1, 1, None, False),
            (mark, 1, None, None, True),
            *((mark, 2, 1, id_, True) for id_ in (None, "S", "T")),
        ]
    )
    rejected = warehouse.read_folders(
        SONGPLAYS, warehouse.version(SONGPLAYS).quarantine
    )
    assert bag(rejected.select("rejection.bad_column", "rejection.copies")) == bag(
        (column, 2) for column in ("level", "user_id", "start_time", "ts")
    )


def test_empty_batch_inserts_nothing(spark, warehouse):
    write_songplays(warehouse, (datetime(2024, 1, 2), 1, 1))
    staging = create_df(spark, EVENTS, []), materialize(create_df(spark, CATALOGUE, []))
    assert facts.merge_plays(warehouse, *staging).isEmpty()
