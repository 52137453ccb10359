"""Loads, merges and repairs are idempotent and can resume after a failure at any step."""

from __future__ import annotations

import json
import re
from datetime import date, datetime
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from playmart import star
from playmart.model import (
    ARTISTS,
    CATALOGUE,
    EVENTS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.plans import daily_summary, dimensions, facts, lifecycle, repairs
from playmart.plans.full_load import build_star
from playmart.plans.incremental import run_increment
from playmart.plans.refresh import refresh_star
from playmart.plans.sampling import sample_listeners
from playmart.quality import checks
from playmart.sources.dataset import Dataset
from playmart.sources.layout import write_slices
from playmart.sources.warehouse import RejectedRowsError, Warehouse
from tests.support import (
    SimulatedCrash,
    CrashingWarehouse,
    assert_matches_sql,
    bag,
    get_expected_rows,
    create_df,
    measured,
    play,
)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def get_table_versions(warehouse):
    return [warehouse.version(table).number for table in STAR_TABLES]


def test_build_recovers_from_crash_before_each_commit(data, warehouse):
    for table in STAR_TABLES:
        with pytest.raises(SimulatedCrash):
            build_star(
                CrashingWarehouse(warehouse, table), *data.staging(), load_id="first"
            )
        assert not warehouse.exists(table)
        assert not any(map(warehouse.unused_folders, STAR_TABLES))
    load = build_star(warehouse, *data.staging(), load_id="first")

    assert [load.finished_in(table) for table in STAR_TABLES] == [1, 2, 3, 4, 5]
    for table in STAR_TABLES:
        name = "fact_songplays" if table == SONGPLAYS else f"dim_{table.name}"
        assert_matches_sql(warehouse.read(table), name, data.folder)

    build_star(Warehouse(data.spark, warehouse.root), *data.staging(), load_id="first")
    assert get_table_versions(warehouse) == [1] * 5


def test_refresh_resumes_after_crash_and_is_idempotent(data):
    warehouse = data.warehouse(*STAR_TABLES)
    for table in (ARTISTS, TIME):
        with pytest.raises(SimulatedCrash):
            refresh_star(
                CrashingWarehouse(warehouse, table), *data.staging(), load_id="first"
            )
    report = refresh_star(warehouse, *data.staging(), load_id="first", enforce=False)
    assert_matches_sql(report, "incremental_star_refresh", data.folder)
    assert get_table_versions(warehouse) == [2] * 5
    merges = {USERS: "upsert_users", SONGS: "upsert_songs"}
    for table, name in merges.items():
        assert bag(warehouse.read(table)) == bag(
            get_expected_rows(name, data.folder, table)
        )

    before = {table: bag(warehouse.read(table)) for table in STAR_TABLES}
    quarantined = bag(warehouse.quarantine(SONGPLAYS))
    with pytest.raises(checks.QualityError):
        refresh_star(warehouse, *data.staging())
    assert {table: bag(warehouse.read(table)) for table in STAR_TABLES} == before
    assert quarantined and bag(warehouse.quarantine(SONGPLAYS)) == quarantined


def test_refresh_writes_merges_concurrently_and_commits_sequentially(data, monkeypatch):
    warehouse = data.warehouse(*STAR_TABLES)
    write_barrier = Barrier(4, timeout=120)

    def write_after_barrier(*args):
        write_barrier.wait()
        write_slices(*args)

    monkeypatch.setattr("playmart.sources.warehouse.write_slices", write_after_barrier)
    with pytest.raises(SimulatedCrash):
        refresh_star(CrashingWarehouse(warehouse, ARTISTS), *data.staging())
    assert get_table_versions(warehouse) == [2, 2, 1, 1, 1]
    assert not any(warehouse.unused_folders(table) for table in STAR_TABLES)


def test_sync_deletes_only_unreferenced_artists(spark, warehouse):
    names = ["withdrawn", "has song", "has play", "rejected"]
    warehouse.replace(
        ARTISTS, create_df(spark, ARTISTS, [(name, "old") for name in names])
    )
    warehouse.replace(
        SONGS, create_df(spark, SONGS, [{"song_id": "S", "artist_id": "has song"}])
    )
    songplay = {
        "start_time": datetime(2024, 1, 1),
        "user_id": 1,
        "artist_id": "has play",
    }
    warehouse.replace(SONGPLAYS, create_df(spark, SONGPLAYS, [songplay]))
    catalogue = create_df(
        spark, CATALOGUE, [{"artist_id": "rejected", "artist_name": "n" * 256}]
    )

    with pytest.raises(RejectedRowsError):
        dimensions.sync_artists(warehouse, catalogue, strict=True)
    assert warehouse.read(ARTISTS).count() == 4

    dimensions.sync_artists(warehouse, catalogue)
    remaining = warehouse.read(ARTISTS).select("artist_id", "name")
    assert dict(remaining.collect()) == dict.fromkeys(names[1:], "old")
    assert warehouse.quarantine(ARTISTS).first().reason == "too_long"


def test_high_water_mark_is_committed_atomically_with_rows(spark, warehouse):
    catalogue = create_df(spark, CATALOGUE, [])
    warehouse.create(SONGPLAYS)
    facts.load_new_plays(
        warehouse, create_df(spark, EVENTS, [play("2024-01-02")]), catalogue
    )
    times = ["2024-01-01", "2024-01-02 00:00:00.999", "2024-01-02 00:00:01", None]
    events = create_df(spark, EVENTS, [play(time, userid=2) for time in times])

    with pytest.raises(SimulatedCrash):
        facts.load_new_plays(CrashingWarehouse(warehouse, SONGPLAYS), events, catalogue)
    written, stats = facts.load_new_plays(warehouse, events, catalogue)
    assert stats == facts.IncrementStats(
        "2024-01-02 00:00:00",
        "2024-01-02 00:00:01",
        new_plays=1,
        passed_over=2,
        rejected=1,
    )
    assert written.rejected.first()[:2] == ("missing_value", "start_time")

    facts.load_new_plays(warehouse, events, catalogue)
    assert warehouse.read(SONGPLAYS).count() == 2


def test_merged_plays_get_unique_ids_above_existing_max(data):
    inserted = facts.merge_plays(data.warehouse(SONGPLAYS), *data.staging())
    ids = [row.songplay_id for row in inserted.collect()]
    assert len(ids) == len(set(ids))
    assert min(ids) > data.read(SONGPLAYS).agg(F.max("songplay_id")).first()[0]


def test_reload_is_repeatable_and_avoids_id_collisions(data, warehouse):
    warehouse.replace(SONGPLAYS, data.read(SONGPLAYS))
    days = date(2024, 10, 21), date(2024, 11, 3)
    results = []
    for _ in range(2):
        facts.reload_days(warehouse, *data.staging(), *days)
        results.append(bag(warehouse.read(SONGPLAYS).drop("songplay_id")))
    assert results[0] == results[1]

    rows = warehouse.read(SONGPLAYS).collect()
    new_ids = [
        row.songplay_id for row in rows if days[0] <= row.start_time.date() <= days[1]
    ]
    all_ids = [row.songplay_id for row in rows]
    assert new_ids and all(all_ids.count(id_) == 1 for id_ in new_ids)
    with pytest.raises(ValueError, match="reload"):
        facts.reload_days(warehouse, *data.staging(), *reversed(days))


def test_rewrites_preserve_other_adopted_partitions_and_overlong_values(
    spark, warehouse, tmp_path
):
    level = "sixteen letters!"
    days = [datetime(2020, 1, 1), *[datetime(2021, 1, 1)] * 2]
    existing_rows = {
        SONGPLAYS: [
            (n, day, 1, level) for n, day in enumerate([*days, datetime(2024, 1, 2)])
        ],
        USERS: [{"user_id": 1, "level": level}],
    }
    for table, rows in existing_rows.items():
        create_df(spark, table, rows).write.parquet(str(tmp_path / table.name))
        warehouse.create(table, adopt=str(tmp_path / table.name))
    events = create_df(spark, EVENTS, [play("2024-01-02", 2)])
    catalogue = create_df(spark, CATALOGUE, [])

    facts.reload_days(warehouse, events, catalogue, date(2024, 1, 1), date(2024, 1, 3))
    repairs.remove_duplicate_plays(warehouse)
    dimensions.upsert_users(warehouse, events)
    written_partitions = [
        folder[-10:] for folder in warehouse.version(SONGPLAYS).folders
    ]
    assert sorted(written_partitions) == ["2021-01-01", "2024-01-02"]
    for _ in range(2):
        assert bag(warehouse.read(SONGPLAYS).select("level")) == {
            (level,): 2,
            (None,): 1,
        }
        assert bag(warehouse.read(USERS).select("level")) == {(level,): 1, (None,): 1}
        lifecycle.compact(warehouse, list(existing_rows))


def test_days_in_earliest_partition_can_be_reloaded_independently(spark, warehouse):
    old_plays = [(n, datetime(year, 1, 1), 1) for n, year in enumerate((1800, 1850))]
    warehouse.replace(SONGPLAYS, create_df(spark, SONGPLAYS, old_plays))
    events = create_df(spark, EVENTS, [play("1850-01-01", 2)])
    catalogue = create_df(spark, CATALOGUE, [])
    facts.reload_days(warehouse, events, catalogue, date(1850, 1, 1), date(1850, 1, 1))
    after = warehouse.read(SONGPLAYS).select(F.year("start_time"), "user_id")
    assert bag(after) == bag([(1800, 1), (1850, 2)])


def test_time_filters_are_pushed_down_to_staged_events_scan(data):
    warehouse = data.warehouse(SONGPLAYS)
    day = date(2024, 10, 22)
    for load, days in ((facts.load_new_plays, ()), (facts.reload_days, (day, day))):
        with measured(data.spark) as metrics:
            load(warehouse, *data.staging(), *days)
        assert re.search(r"PushedFilters: [^\n]*GreaterThan\(ts,\d+\)", metrics.plans)


def test_rejected_plays_preserve_staged_values(spark, warehouse):
    events = [play(None, song="A"), play(None, song="B"), play(None) | {"ts": 2**62}]
    fact_df = star.fact_rows(
        create_df(spark, EVENTS, [*events, events[0]]), create_df(spark, CATALOGUE, [])
    )
    rejected = (
        warehouse.replace(SONGPLAYS, fact_df).rejected.orderBy("record").collect()
    )
    assert [
        (r.reason, {"ts": None} | json.loads(r.record), r.copies) for r in rejected
    ] == [
        ("missing_value", events[0], 2),
        ("missing_value", events[1], 1),
        ("bad_value", events[2], 1),
    ]


def test_resumed_build_discards_only_its_own_uncommitted_write(data, warehouse):
    plays = star.fact_rows(*data.staging())
    warehouse.draft(SONGPLAYS, plays)
    other_draft = Warehouse(data.spark, warehouse.root, warehouse.layout).draft(
        SONGPLAYS, plays
    )
    build_star(warehouse, *data.staging(), stop_after=SONGPLAYS)
    assert warehouse.unused_folders(SONGPLAYS) == [str(other_draft.folder)]


def test_incremental_load_ingests_each_file_exactly_once_despite_crashes(
    warehouse, tmp_path
):
    logs = tmp_path / "logs"
    logs.mkdir()
    lifecycle.create_tables(warehouse)
    line = '{"page": "NextSong", "userId": 1, "ts": %d, "level": "%s"}'
    (logs / "a [1].json").write_text(line % (5000, "paid"))
    for table in (EVENTS, SONGPLAYS, USERS, TIME):
        with pytest.raises(SimulatedCrash):
            run_increment(CrashingWarehouse(warehouse, table), str(logs))
    (logs / "b.json").write_text(line % (1000, "free"))
    assert run_increment(warehouse, str(logs), enforce=False).events.count() == 2

    assert [warehouse.read(table).count() for table in (EVENTS, SONGPLAYS, TIME)] == [
        2,
        1,
        1,
    ]
    assert warehouse.read(USERS).first().level == "paid"
    before = get_table_versions(warehouse)
    with pytest.raises(checks.QualityError, match="songs is not empty"):
        run_increment(warehouse, str(logs))
    assert get_table_versions(warehouse) == before


def test_rerunning_repairs_is_a_no_op(data, warehouse):
    for table in (SONGPLAYS, TIME):
        warehouse.replace(table, data.read(table))
    repaired = repairs.remove_duplicate_plays(warehouse)
    assert_matches_sql(repaired, "remove_double_loaded_plays", data.folder)
    assert_matches_sql(
        repairs.repair_time(warehouse), "repair_time_dimension", data.folder
    )

    before = get_table_versions(warehouse)
    assert (
        repairs.remove_duplicate_plays(warehouse).filter("removed_rows > 0").isEmpty()
    )
    assert repairs.repair_time(warehouse).isEmpty()
    assert get_table_versions(warehouse) == before


def test_repair_keeps_distinct_plays_and_upsert_overwrites_placeholders(
    spark, warehouse
):
    lifecycle.create_tables(warehouse)
    plays = [(5, datetime(2024, 1, day), 1, None, "S", "A") for day in (1, 2, 2)]
    warehouse.append(SONGPLAYS, create_df(spark, SONGPLAYS, plays))
    repairs.repair_star(warehouse)
    first, second = warehouse.read(SONGPLAYS).orderBy("start_time").collect()
    assert first.songplay_id == 5 < second.songplay_id

    catalogue = create_df(
        spark, CATALOGUE, [{"song_id": "S", "title": "Tide", "year": 0}]
    )
    assert dimensions.upsert_songs(warehouse, catalogue).first().title == "Tide"


def test_daily_summary_handles_overlapping_batches(data, warehouse):
    warehouse.replace(SONGPLAYS, data.read(SONGPLAYS))
    daily_summary.build_summary(warehouse)
    events = data.read(EVENTS)
    for batch_filter in ("userid < 9", "userid > 3"):
        daily_summary.update_summary(warehouse, events.filter(batch_filter))

    rerun_df = daily_summary.update_summary(warehouse, events)
    assert rerun_df.filter("changed").isEmpty()
    expected = get_expected_rows(
        "refresh_daily_summary", data.folder, daily_summary.DAILY_SUMMARY
    )
    assert bag(rerun_df.drop("changed")) == bag(expected)


def test_listener_sample_includes_all_their_plays_and_referenced_dimension_rows(
    data, warehouse
):
    sample = sample_listeners(data.star(), warehouse, fraction=0.3).collect()
    source = {name: df.collect() for name, df in data.star().items()}
    plays = [
        row
        for row in source["songplays"]
        if row.user_id in {user.user_id for user in sample}
    ]
    assert plays and bag(warehouse.read(SONGPLAYS)) == bag(plays)
    for user in sample:
        levels = [row.level for row in plays if row.user_id == user.user_id]
        assert user[1:] == ("paid" if "paid" in levels else "free", len(levels))

    songs = [
        row for row in source["songs"] if row.song_id in {row.song_id for row in plays}
    ]
    for table in (USERS, SONGS, ARTISTS, TIME):
        referenced_keys = {
            row[table.key] for row in (plays + songs if table == ARTISTS else plays)
        }
        expected = [
            row for row in source[table.name] if row[table.key] in referenced_keys
        ]
        assert bag(warehouse.read(table)) == bag(expected)


def test_sampling_is_deterministic_and_unbiased_for_patterned_ids(spark, warehouse):
    empty = {table.name: create_df(spark, table, []) for table in STAR_TABLES}
    rows = [(n, datetime(2024, 1, 1), n * 1000) for n in range(10_000)]
    samples = [
        bag(
            sample_listeners(
                {**empty, "songplays": create_df(spark, SONGPLAYS, plays)}, warehouse
            )
        )
        for plays in (rows, rows[::-1])
    ]
    assert samples[0] == samples[1]
    assert abs(len(samples[0]) - 1000) <= 120
