"""Tests that maintenance jobs change only the affected rows and files, and recover from crashes."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.model import CATALOGUE, EVENTS, SONGPLAYS, STAR_TABLES, USERS
from playmart.plans import dimensions
from playmart.plans.full_load import stage_events
from playmart.sources.compaction import compact_small_files
from playmart.sources.raw_json import RECORD_SCHEMA
from playmart.upkeep.comparison import DIFFERENCES, compare_star_schemas
from playmart.upkeep.erasure import erase_users
from playmart.upkeep.rematching import rematch_plays
from tests.support import SimulatedCrash, CrashingWarehouse, bag, create_df, play

ERASED, KEPT = 987_654_321, 9_876_543_210


def read_column_from_disk(warehouse, table, column):
    files = Path(warehouse.data_path(table).removeprefix("file:")).rglob(
        "part-*.parquet"
    )
    return [
        value
        for path in files
        for value in pq.ParquetFile(path).read()[column].to_pylist()
    ]


def test_erasure_removes_user_from_all_files_and_keeps_unaffected_partitions(
    spark, warehouse
):
    plays = [
        (0, datetime(2024, 1, day), user)
        for day, user in ((1, KEPT), (2, KEPT), (2, ERASED))
    ]
    warehouse.replace(SONGPLAYS, create_df(spark, SONGPLAYS, plays))
    warehouse.draft(SONGPLAYS, create_df(spark, SONGPLAYS, plays))
    warehouse.replace(USERS, create_df(spark, USERS, [(KEPT,)]))
    dimensions.advance_users(
        warehouse, create_df(spark, EVENTS, [play("2024-01-02", ERASED)])
    )
    # The truncated and concatenated JSON records are synthetic test data.
    lines = [f'{{"userId": "{KEPT}"', f'{{"userId":{KEPT}}}{{"userId":  {ERASED}}}']
    stage_events(
        warehouse, create_df(spark, RECORD_SCHEMA, [("a", 1, line) for line in lines])
    )
    unaffected_partition = warehouse.version(SONGPLAYS).folders[0]
    requests = create_df(
        spark, "user_id bigint", [(ERASED,), (ERASED,), (None,), (404,)]
    )

    assert erase_users(warehouse, requests) == []
    assert read_column_from_disk(warehouse, SONGPLAYS, "user_id") == [KEPT, KEPT]
    assert read_column_from_disk(warehouse, USERS, "user_id") == [KEPT]
    assert [
        row["record"] for row in read_column_from_disk(warehouse, EVENTS, "rejection")
    ] == lines[:1]
    assert unaffected_partition in warehouse.version(SONGPLAYS).folders

    versions_before = [warehouse.version(table).number for table in warehouse.tables()]
    erase_users(warehouse, requests)
    assert [
        warehouse.version(table).number for table in warehouse.tables()
    ] == versions_before


def test_erasure_recovers_from_crash_and_reports_undeletable_paths(
    spark, warehouse, tmp_path
):
    create_df(spark, USERS, [(KEPT,), (ERASED,)]).write.parquet(
        str(tmp_path / "outside")
    )
    warehouse.create(USERS, adopt=str(tmp_path / "outside"))
    requests = create_df(spark, "user_id bigint", [(ERASED,)])
    with pytest.raises(SimulatedCrash):
        erase_users(CrashingWarehouse(warehouse, USERS), requests)
    assert warehouse.read(USERS).count() == 2

    orphaned_folders = warehouse.unused_folders(USERS)
    assert erase_users(warehouse, requests) == [
        f"file:{tmp_path}/outside",
        *orphaned_folders,
    ]
    assert [row.user_id for row in warehouse.read(USERS).collect()] == [KEPT]


def test_compaction_is_idempotent_and_skips_large_files(spark, warehouse):
    events = [play(None, user, song=str(hash((user, 1)))) for user in range(5000)]
    [large_file] = warehouse.append(
        EVENTS, create_df(spark, EVENTS, events).coalesce(1)
    ).rows.inputFiles()
    for _ in range(3):
        warehouse.append(EVENTS, create_df(spark, EVENTS, events[:2]))
    rows_before = bag(warehouse.read(EVENTS))
    with pytest.raises(SimulatedCrash):
        compact_small_files(CrashingWarehouse(warehouse, EVENTS), EVENTS, 100_000)
    orphaned_folders = warehouse.unused_folders(EVENTS)

    for _ in range(2):
        compact_small_files(warehouse, EVENTS, 100_000)
        files = warehouse.read(EVENTS).inputFiles()
        assert len(files) == 2 and large_file in files
        assert warehouse.version(EVENTS).number == 5
    assert bag(warehouse.read(EVENTS)) == rows_before
    assert warehouse.unused_folders(EVENTS) == orphaned_folders


def test_rematching_is_idempotent_and_updates_only_unmatched_rows(spark, warehouse):
    noon = datetime(2024, 1, 1, 12)
    existing_plays = [(1, noon, 1, None, None, None, 1)] * 2 + [
        (2, noon, 1, None, "Old", None, 1)
    ]
    warehouse.replace(SONGPLAYS, create_df(spark, SONGPLAYS, existing_plays))
    events = create_df(
        spark, EVENTS, [play("2024-01-01 12:00:00.5", song="T", artist="A", length=9.0)]
    )
    record = {"song_id": "S", "title": "T", "artist_name": "A", "duration": 9.0}
    catalogue = create_df(spark, CATALOGUE, [record, record])

    outcomes = [
        rematch_plays(warehouse, events, catalogue).select("outcome") for _ in range(2)
    ]
    assert list(map(bag, outcomes)) == [{("filled",): 2}, {}]
    updated_plays = warehouse.read(SONGPLAYS).select("songplay_id", "song_id")
    assert bag(updated_plays) == {(1, "S"): 2, (2, "Old"): 1}


def test_comparison_writes_both_sides_of_each_differing_key(spark, warehouse):
    empty_tables = {table.name: create_df(spark, table, []) for table in STAR_TABLES}
    users_by_side = [(1, "Ann"), (2, "Bo"), (2, "Bo")], [(1, "Ann"), (2, "bo")]
    compare_star_schemas(
        *(
            empty_tables | {"users": create_df(spark, USERS, rows)}
            for rows in users_by_side
        ),
        warehouse,
    )
    differences = sorted(warehouse.read(DIFFERENCES).collect())
    assert [
        (row.status, json.loads(row.row)["first_name"], *row[-2:])
        for row in differences
    ] == [
        ("changed", "Bo", 2, 0),
        ("changed", "bo", 0, 1),
    ]
