"""Incrementally sessionise a stream of play events using an inactivity timeout."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart import star
from playmart.functions.times import (
    MINUTE_MS,
    millis_to_date,
    floor_to_interval,
    millis_to_timestamp,
)
from playmart.model import Table, nullable_fields
from playmart.operators.joins import new_rows, union_all
from playmart.operators.lookups import build_key_filter
from playmart.operators.sequences import merge_spans
from playmart.sources.layout import (
    collect_partition_days,
    partition_day,
    is_in_partition_days,
)
from playmart.sources.scratch import checkpoint
from playmart.streaming.runner import MicroBatch, start_stream

SESSION_TIMEOUT_MS = 30 * MINUTE_MS

PLAY_TIMES = Table(
    "listening_sessions_ledger",
    nullable_fields(day="date", user_id="bigint", ts="bigint"),
    dated_by="day",
)

# Partitioned by end time: however long a session is, only plays up to one timeout after its end
# can be merged into it.
LISTENING_SESSIONS = Table(
    "listening_sessions",
    nullable_fields(
        user_id="bigint",
        started_at="timestamp_ntz",
        ended_at="timestamp_ntz",
        play_count="bigint",
    ),
    sort_by="ended_at",
    dated_by="ended_at",
    identity=("user_id", "ended_at"),
)


def track_sessions(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start grouping each user's plays into sessions. A late play can merge two sessions.

    New plays are merged with their users' stored sessions, and only changed sessions are written.
    Earlier plays are only re-read for deduplication, within the batch's own partitions. Plays
    with an out-of-range ``ts`` go to the ledger's quarantine.
    """
    warehouse.create(PLAY_TIMES)
    warehouse.create(LISTENING_SESSIONS)
    ledger_columns = (
        millis_to_date(F.col("ts")).alias("day"),
        F.col("userid").alias("user_id"),
        "ts",
    )
    plays = star.plays(events, "userid", "ts").select(
        *ledger_columns, star.timestamp_rejection(events)
    )
    return start_stream(
        warehouse, LISTENING_SESSIONS.name, PLAY_TIMES, plays, _apply, every
    )


def _apply(batch: MicroBatch) -> None:
    warehouse = batch.warehouse
    valid_rows, rejected_rows = batch.split()
    days = collect_partition_days(valid_rows, "day")
    stored_plays = build_key_filter(valid_rows, ["user_id", "ts"])(
        warehouse.read(PLAY_TIMES, days)
    )
    new_plays = checkpoint(new_rows(valid_rows, stored_plays))
    if days:
        _extend_sessions(batch, new_plays, days)
    # Write the ledger last, so that a replayed batch identifies the same plays as new.
    batch.step(
        PLAY_TIMES, warehouse.append, PLAY_TIMES, union_all([new_plays, rejected_rows])
    )


def _extend_sessions(batch: MicroBatch, new_plays: DataFrame, days: set[date]) -> None:
    warehouse = batch.warehouse
    table = LISTENING_SESSIONS
    # Plays in one timeout-sized bucket always share a session, giving at most 48 spans per user-day.
    new_spans = new_plays.groupBy(
        "user_id", floor_to_interval(F.col("ts"), SESSION_TIMEOUT_MS).alias("spell")
    ).agg(
        millis_to_timestamp(F.min("ts")).alias("first"),
        millis_to_timestamp(F.max("ts")).alias("last"),
        F.count("*").alias("weight"),
    )
    user_filter = build_key_filter(new_plays, ["user_id"])
    candidates = warehouse.read_since(table, min(days) - timedelta(days=1), user_filter)
    stored = checkpoint(
        warehouse.read(
            table, _find_nearby_session_end_days(candidates, days), related=user_filter
        )
    )
    spans = stored.toDF("user_id", "first", "last", "weight").unionByName(
        new_spans.drop("spell")
    )
    max_gap = F.expr(f"INTERVAL {SESSION_TIMEOUT_MS} MILLISECONDS")
    merged = checkpoint(merge_spans(spans, "user_id", max_gap).toDF(*table.columns))
    batch.step(
        table,
        warehouse.patch,
        table,
        new_rows(merged, stored),
        new_rows(stored, merged),
    )


def _find_nearby_session_end_days(sessions: DataFrame, days: set[date]) -> set[date]:
    """Return the end dates of stored sessions that overlap any of ``days`` or an adjacent day."""
    date_bounds = partition_day("started_at").alias("first"), partition_day(
        "ended_at"
    ).alias("last")
    nearby_day = F.explode(F.sequence(F.date_sub("first", 1), F.date_add("last", 1)))
    spans = sessions.select(*date_bounds).distinct().withColumn("near", nearby_day)
    return collect_partition_days(
        spans.filter(is_in_partition_days("near", days)), "last"
    )
