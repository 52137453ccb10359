"""Tests that refresh steps reuse intermediate results instead of recomputing them."""

from __future__ import annotations

from datetime import datetime, timedelta

from playmart import star
from playmart.model import ARTISTS, CATALOGUE, SONGPLAYS, TIME
from playmart.plans import dimensions, repairs
from playmart.sources.scratch import materialize
from tests.support import bag, create_df, measured


def test_missing_time_rows_are_shuffled_once_to_detect_and_once_to_write(
    spark, warehouse, tmp_path
):
    times = [datetime(2024, 1, 1) + timedelta(seconds=offset) for offset in range(1000)]
    valid_row, duplicate_row, invalid_row = (
        (time, 0, 1, 1, 1, 2024, 1) for time in times[:3]
    )
    unreferenced_times = [None, datetime(2023, 5, 5)]
    rows_by_table = {
        TIME: [
            valid_row,
            duplicate_row,
            duplicate_row,
            invalid_row[:-1],
            *((time,) for time in unreferenced_times),
        ],
        SONGPLAYS: [(0, time, 1) for time in times + times[:10]],
    }
    for table, rows in rows_by_table.items():
        create_df(spark, table, rows).write.parquet(str(tmp_path / table.name))
        warehouse.create(table, adopt=str(tmp_path / table.name))
    with measured(spark) as metrics:
        repaired = repairs.repair_time(warehouse, confirm=False)

    assert bag(repaired.select("repair")) == {
        ("added",): 997,
        ("corrected",): 2,
        ("deduplicated",): 1,
    }
    timestamps_df = create_df(
        spark, TIME, [(time,) for time in times + unreferenced_times]
    )
    assert bag(warehouse.read(TIME)) == bag(star.time_rows(timestamps_df))
    assert metrics.shuffled < 2.5 * 1000


def test_artist_sync_reads_catalogue_once(spark, warehouse):
    artist_ids = ["withdrawn", "renamed", "renamed", "blank", "rejected"]
    warehouse.replace(
        ARTISTS, create_df(spark, ARTISTS, [(id_, "old") for id_ in artist_ids])
    )
    source_names = {
        "renamed": "new",
        "blank": None,
        "rejected": "n" * 256,
        "first": "new",
        None: "new",
    }
    records = [
        {"artist_id": id_, "artist_name": name} for id_, name in source_names.items()
    ]
    catalogue = materialize(create_df(spark, CATALOGUE, records * 200))
    with measured(spark) as metrics:
        synced = dimensions.sync_artists(warehouse, catalogue, used_by=[])

    assert bag(synced.select("artist_id", "name", "change")) == bag(
        [
            ("withdrawn", "old", "deleted"),
            ("renamed", "new", "updated"),
            ("blank", None, "updated"),
            ("rejected", "old", "unchanged"),
            ("first", "new", "inserted"),
        ]
    )
    assert metrics.read < 1.5 * 1000
