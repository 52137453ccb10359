"""Tests that streams match batch results regardless of micro-batch boundaries or crashes."""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart import star
from playmart.model import CATALOGUE, EVENTS, SONGPLAYS, TIME, USERS
from playmart.plans import dimensions, lifecycle
from playmart.sources.dataset import Dataset
from playmart.sources.layout import collect_partition_days
from playmart.sources.raw_json import RECORD_SCHEMA
from playmart.sources.streams import read_parquet_stream
from playmart.streaming import loads
from playmart.streaming.activity import ERRORS_AFTER_PLAYS, HOURLY_PLAYS, TRENDING_SONGS
from playmart.streaming.monitor import PLAY_QUALITY, monitor_plays
from playmart.streaming.sessions import LISTENING_SESSIONS, PLAY_TIMES, track_sessions
from tests.support import (
    CrashingWarehouse,
    assert_matches_sql,
    bag,
    create_df,
    measured,
    play,
)


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def catalogue(spark, awkward_dir):
    return Dataset(spark, awkward_dir).read(CATALOGUE)


@pytest.fixture
def replay(spark, warehouse, inbox, awkward_dir):
    """Return a function that streams a table in three out-of-order batches.

    The second batch crashes once before publishing each given table, then succeeds on restart.
    """

    def run(start_query, *crash_tables, source="events_data", schema=EVENTS.schema):
        rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
        for batch_index in range(3):
            row_indices = pa.array(range(batch_index, len(rows), 3))
            pq.write_table(rows.take(row_indices), inbox / f"{batch_index}.parquet")
            stream = read_parquet_stream(spark, str(inbox), schema)
            for table in crash_tables if batch_index == 1 else ():
                with pytest.raises(
                    StreamingQueryException, match="stopped before publishing"
                ):
                    start_query(
                        CrashingWarehouse(warehouse, table), stream
                    ).awaitTermination()
            start_query(warehouse, stream).awaitTermination()

    return run


@pytest.fixture
def deliver(spark, warehouse, inbox):
    """Return a function that appends one event file and processes all available input."""

    def run(start_query, *events):
        create_df(spark, EVENTS, events).coalesce(1).write.mode("append").parquet(
            str(inbox)
        )
        start_query(
            warehouse, read_parquet_stream(spark, str(inbox), EVENTS.schema)
        ).awaitTermination()

    return run


@pytest.mark.parametrize(
    "live",
    [HOURLY_PLAYS, TRENDING_SONGS, ERRORS_AFTER_PLAYS],
    ids=lambda live: live.result.name,
)
def test_live_tables(replay, warehouse, awkward_dir, live):
    replay(live.start, live.result, *live.helpers, live.ledger)
    result = warehouse.read(live.result).drop("day")
    assert_matches_sql(result, f"stream_{live.result.name}", awkward_dir)


def test_listening_sessions(replay, warehouse, awkward_dir):
    replay(track_sessions, LISTENING_SESSIONS, PLAY_TIMES)
    result = warehouse.read(LISTENING_SESSIONS)
    assert_matches_sql(result, "stream_listening_sessions", awkward_dir)


def test_quality_monitor(replay, warehouse, awkward_dir, catalogue):
    replay(
        lambda target, events: monitor_plays(target, events, catalogue), PLAY_QUALITY
    )
    assert_matches_sql(
        warehouse.read(PLAY_QUALITY), "stream_quality_monitor", awkward_dir
    )


def test_fact_table(replay, warehouse, awkward_dir, catalogue):
    replay(
        lambda target, events: loads.load_plays(target, events, catalogue), SONGPLAYS
    )
    plays = warehouse.read(SONGPLAYS)
    assert_matches_sql(plays, "stream_fact_songplays", awkward_dir)
    assert plays.select("songplay_id").distinct().count() == plays.count()
    rejected = warehouse.quarantine(SONGPLAYS).collect()
    assert {row.bad_column for row in rejected} == {"start_time", "user_id", "level"}


def test_time_dimension_with_compaction(replay, warehouse, awkward_dir, monkeypatch):
    monkeypatch.setattr("playmart.streaming.runner.COMPACT_AT_FOLDERS", 2)
    replay(loads.load_time, TIME)
    assert len(warehouse.version(TIME).folders) == len(
        collect_partition_days(warehouse.read(TIME), TIME.key)
    )
    assert_matches_sql(warehouse.read(TIME), "stream_dim_time", awkward_dir)


def test_user_dimension(replay, warehouse, awkward_dir):
    replay(loads.upsert_users, USERS)
    users_with_ts = warehouse.read(USERS.with_hidden).selectExpr(
        *USERS.columns, "last_play.ts AS last_ts"
    )
    assert_matches_sql(users_with_ts, "stream_user_upserts", awkward_dir)
    assert_matches_sql(warehouse.read(USERS), "dim_users", awkward_dir)


def test_log_lines(replay, spark, warehouse, awkward_dir, monkeypatch):
    monkeypatch.setattr("playmart.streaming.runner.COMPACT_AT_FOLDERS", 2)

    def start_query(target, lines):
        return loads.stage_log_lines(
            target, lines, Dataset(spark, awkward_dir).log_paths()
        )

    replay(
        start_query, EVENTS, loads.BLANK_LINES, source="log_lines", schema=RECORD_SCHEMA
    )
    assert_matches_sql(
        loads.summarise_staged_files(warehouse), "stream_stage_logs", awkward_dir
    )
    assert_matches_sql(warehouse.read(EVENTS), "stage_event_logs", awkward_dir)
    assert (
        len(warehouse.version(EVENTS).folders)
        == len(warehouse.version(EVENTS).quarantine)
        == 1
    )


def test_new_json_files_are_staged_exactly_once(warehouse, inbox):
    (inbox / "01").mkdir()
    for name in ("01/a.json", "b [1] 100%.json"):
        # The truncated third line is synthetic test data.
        (inbox / name).write_text('{"page": "NextSong", "ts": 5}\n\n{"page":\n')
        loads.stage_log_lines(warehouse, str(inbox)).awaitTermination()
    assert bag(loads.summarise_staged_files(warehouse).drop("file_path")) == bag(
        [(1, 1, 1, 1, 5)] * 2
    )
    assert [row.line_no for row in warehouse.quarantine(EVENTS).collect()] == [3, 3]


def test_late_play_merges_sessions_across_midnight(deliver, warehouse):
    deliver(track_sessions, play("2024-01-01 23:45"), play("2024-01-02 00:15"))
    assert warehouse.read(LISTENING_SESSIONS).count() == 2
    deliver(track_sessions, play("2024-01-02 00:01"), play("2024-01-02 00:15"))
    assert [row.play_count for row in warehouse.read(LISTENING_SESSIONS).collect()] == [
        3
    ]


def test_late_play_is_added_to_multi_day_session(deliver, warehouse):
    times = (datetime(2024, 1, 1) + timedelta(minutes=20 * step) for step in range(500))
    deliver(track_sessions, *(play(str(time)) for time in times))
    deliver(track_sessions, play("2024-01-03 00:01"))
    assert [row.play_count for row in warehouse.read(LISTENING_SESSIONS).collect()] == [
        501
    ]


def test_late_play_is_matched_to_next_day_error(deliver, warehouse):
    deliver(ERRORS_AFTER_PLAYS.start, play("2024-01-02 00:05", page="Error"))
    assert warehouse.read(ERRORS_AFTER_PLAYS.result).first().song is None
    deliver(ERRORS_AFTER_PLAYS.start, play("2024-01-01 23:55", song="Late"))
    assert [
        row.song for row in warehouse.read(ERRORS_AFTER_PLAYS.result).collect()
    ] == ["Late"]


def test_batch_does_not_rewrite_unaffected_day_partitions(deliver, warehouse):
    deliver(HOURLY_PLAYS.start, play("2024-01-01"), play("2024-01-05"))
    files_before = set(warehouse.read(HOURLY_PLAYS.result).inputFiles())
    deliver(HOURLY_PLAYS.start, play("2024-01-05", userid=2))
    [unchanged_file] = files_before & set(
        warehouse.read(HOURLY_PLAYS.result).inputFiles()
    )
    assert "2024-01-01" in unchanged_file


def test_older_event_does_not_restore_rejected_user(deliver, warehouse):
    deliver(loads.upsert_users, play("2024-01-02", level="free"))
    deliver(loads.upsert_users, play("2024-01-04", level="eleven long"))
    deliver(loads.upsert_users, play("2024-01-03", level="paid"))
    assert warehouse.read(USERS).isEmpty()
    assert warehouse.quarantine(USERS).count() == 1


def test_older_streamed_play_does_not_overwrite_loaded_or_upserted_users(
    spark, deliver, warehouse
):
    june_events = create_df(
        spark, EVENTS, [play("2024-06-01", user, level="paid") for user in (1, 2, 3)]
    )
    warehouse.replace(USERS, star.user_rows(june_events.filter("userid != 2")))
    dimensions.upsert_users(warehouse, june_events.filter("userid = 2"))
    folders_before = warehouse.version(USERS).folders
    play_dates = {1: "2024-01-01", 2: "2024-01-01", 3: "2024-07-01"}
    deliver(
        loads.upsert_users,
        *(play(day, user, level="free") for user, day in play_dates.items()),
    )

    levels = dict(warehouse.read(USERS).select("user_id", "level").collect())
    assert levels == {1: "paid", 2: "paid", 3: "free"}
    assert warehouse.version(USERS).folders == folders_before
    assert warehouse.read_folders(USERS, warehouse.version(USERS).patches).count() == 1


def test_stream_repopulates_table_after_reset(deliver, warehouse):
    deliver(loads.load_time, play("2024-01-01"))
    lifecycle.reset(warehouse)
    deliver(loads.load_time, play("2024-01-02"))
    assert warehouse.read(TIME).count() == 2


@pytest.mark.parametrize(
    ("start", "ledger"),
    [(track_sessions, PLAY_TIMES), (HOURLY_PLAYS.start, HOURLY_PLAYS.ledger)],
)
def test_timestamp_in_microseconds_is_quarantined(deliver, warehouse, start, ledger):
    deliver(start, play(None) | {"ts": 1_730_000_000_000_000})
    [rejected] = warehouse.quarantine(ledger).collect()
    assert rejected[:2] == ("bad_value", "ts") and "1730000000000000" in rejected.record
    assert warehouse.read(ledger).isEmpty()


@pytest.mark.parametrize("job", ["hourly", "trending", "errors", "sessions", "plays"])
def test_late_event_in_large_partition_shuffles_and_writes_few_rows(
    spark, deliver, catalogue, job
):
    start_query = {
        "hourly": HOURLY_PLAYS.start,
        "trending": TRENDING_SONGS.start,
        "errors": ERRORS_AFTER_PLAYS.start,
        "sessions": track_sessions,
        "plays": lambda target, events: loads.load_plays(
            target, events, catalogue.limit(0)
        ),
    }[job]

    plays = [
        play("2024-01-01 12:00", user, song=str(user), artist="A")
        for user in range(3000)
    ]
    deliver(start_query, *plays, *(event | {"page": "Error"} for event in plays))
    with measured(spark) as metrics:
        deliver(start_query, play("2024-01-01 11:59", song="Late", artist="A"))
    assert 0 < metrics.shuffled < 300 and 0 < metrics.written < 100


def test_running_stream_processes_backlog_in_bounded_batches(spark, warehouse, inbox):
    events = [play(f"2024-01-01 00:0{minute}", userid=minute) for minute in range(3)]
    create_df(spark, EVENTS, events).write.option("maxRecordsPerFile", 1).parquet(
        str(inbox / "new")
    )
    stream = read_parquet_stream(spark, str(inbox), EVENTS.schema, batch_bytes=1)
    query = HOURLY_PLAYS.start(warehouse, stream, every="1 second")
    try:
        query.processAllAvailable()
        assert query.lastProgress.batchId >= 2
    finally:
        query.stop()
    assert warehouse.read(HOURLY_PLAYS.result).first()[2:] == (3, 3)
