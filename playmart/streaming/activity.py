"""Live tables of listening activity: hourly metrics, trending songs and errors after plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart import star
from playmart.functions.compare import ascending, fingerprint
from playmart.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    millis_to_date,
    floor_to_interval,
    millis_to_timestamp,
)
from playmart.model import EVENTS, Table, nullable_fields
from playmart.operators.joins import new_rows, skewed_join, union_all
from playmart.operators.lookups import build_key_filter
from playmart.operators.ranking import first_per_group, top_per_group
from playmart.operators.sequences import as_of_join
from playmart.sources.layout import collect_partition_days, is_in_partition_days
from playmart.sources.scratch import checkpoint
from playmart.streaming.ledger import LedgerChange, LiveTable, sum_metrics, expand_days
from playmart.streaming.runner import MicroBatch

# Trends use a one-day window that slides every six hours.
TREND_STEP_MS = 6 * HOUR_MS
TREND_TOP_N = 10

# An error is only attributed to a song that started within this lookback interval.
ERROR_LOOKBACK_MS = 10 * MINUTE_MS

_LISTEN_KEY = ("song", "artist", "userid")
_TREND_KEY = ["window_start", "song", "artist"]
_SESSION_KEY = ("user_id", "session_id")

# One row per batch that increased a song's listener count in a window. Sum them to get the total.
TREND_DELTAS = Table(
    "trending_songs_gains",
    nullable_fields(
        window_start="timestamp_ntz", song="string", artist="string", listeners="bigint"
    ),
    dated_by="window_start",
)


def _extract_hourly_plays(events: DataFrame) -> DataFrame:
    hour_start = millis_to_timestamp(floor_to_interval(F.col("ts"), HOUR_MS)).alias(
        "hour_start"
    )
    dedup_columns = "userid", "ts", fingerprint(*EVENTS.columns)
    plays = star.plays(events, "ts")
    return plays.select(
        hour_start, "level", *dedup_columns, star.timestamp_rejection(events)
    )


def _aggregate_hourly_plays(plays: DataFrame) -> DataFrame:
    return plays.groupBy("hour_start", "level").agg(
        F.count("*").alias("play_count"), F.count_distinct("userid").alias("listeners")
    )


def _update_hourly_plays(batch: MicroBatch, change: LedgerChange) -> None:
    warehouse = batch.warehouse
    table = HOURLY_PLAYS.result
    metrics = ("play_count", "listeners")
    combined = warehouse.read(table, change.days).unionByName(
        change.gain(_aggregate_hourly_plays, *metrics)
    )
    batch.step(
        table, warehouse.rewrite, table, sum_metrics(combined, *metrics), change.days
    )


# Distinct play and listener counts per hour and subscription level.
HOURLY_PLAYS = LiveTable(
    ledger=Table(
        "hourly_plays_ledger",
        nullable_fields(
            hour_start="timestamp_ntz",
            level="string",
            userid="bigint",
            ts="bigint",
            fingerprint="bigint",
        ),
        dated_by="hour_start",
    ),
    result=Table(
        "hourly_plays",
        nullable_fields(
            hour_start="timestamp_ntz",
            level="string",
            play_count="bigint",
            listeners="bigint",
        ),
        sort_by="hour_start",
        dated_by="hour_start",
    ),
    entries=_extract_hourly_plays,
    unit=("hour_start", "level", "userid"),
    update=_update_hourly_plays,
)


def _extract_listens(events: DataFrame) -> DataFrame:
    ts = F.col("ts")
    time_columns = millis_to_date(ts).alias("day"), floor_to_interval(
        ts, TREND_STEP_MS
    ).alias("step")
    return star.plays(events, "ts", *_LISTEN_KEY).select(
        *time_columns, *_LISTEN_KEY, star.timestamp_rejection(events)
    )


def _compute_listener_deltas(change: LedgerChange) -> DataFrame:
    """Compute the batch's increase in ``listeners`` per song and window.

    A listen only counts in those of its windows that start after the user's previous listen. Each
    day's windows are aggregated in one row, so song and artist names are shuffled once for them all.
    """
    signed_entries = change.after.selectExpr(
        "*", "1 AS sign"
    ), change.before.selectExpr("*", "-1 AS sign")
    step, midnight = F.col("step"), F.col("midnight")
    previous_step = F.lag(step).over(
        Window.partitionBy(*_LISTEN_KEY, "sign").orderBy(step)
    )
    day_starts = F.sequence(
        floor_to_interval(F.col("earliest"), DAY_MS), step, F.lit(DAY_MS)
    )
    window_sums = [
        F.sum(
            F.when((midnight + offset).between(F.col("earliest"), step), F.col("sign"))
        )
        for offset in range(0, DAY_MS, TREND_STEP_MS)
    ]
    return (
        union_all(signed_entries)
        .withColumn(
            "earliest", F.greatest(previous_step, step - DAY_MS) + TREND_STEP_MS
        )
        .withColumn("midnight", F.explode(day_starts))
        .groupBy("song", "artist", midnight)
        .agg(F.array(*window_sums).alias("sums"))
        .select("*", F.posexplode("sums").alias("place", "listeners"))
        .filter("listeners > 0")
        .withColumn(
            "window_start",
            millis_to_timestamp(midnight + F.col("place") * TREND_STEP_MS),
        )
        .select(*_TREND_KEY, "listeners")
    )


def _rank_top_songs(totals: DataFrame) -> DataFrame:
    order_by = [F.desc("listeners"), *ascending("song", "artist")]
    return top_per_group(totals, ["window_start"], order_by, TREND_TOP_N, "trend_rank")


def _update_trends(batch: MicroBatch, change: LedgerChange) -> None:
    """Re-rank only the current top songs and those with new listeners, as counts never decrease."""
    warehouse = batch.warehouse
    table = TRENDING_SONGS.result
    days = expand_days(change.days, -1)
    deltas = checkpoint(_compute_listener_deltas(change))
    stored_deltas = warehouse.read(TREND_DELTAS, days)
    # For days with no stored deltas, the new deltas are already the totals and need no shuffle.
    has_stored_deltas = is_in_partition_days(
        "window_start", collect_partition_days(stored_deltas, "window_start")
    )
    deltas_to_merge = deltas.filter(has_stored_deltas)
    totals = sum_metrics(
        build_key_filter(deltas_to_merge, _TREND_KEY)(stored_deltas).unionByName(
            deltas_to_merge
        ),
        "listeners",
    )
    totals = totals.unionByName(deltas.filter(~has_stored_deltas))
    candidates = warehouse.read(table, days).unionByName(_rank_top_songs(totals))
    candidates = candidates.groupBy(*_TREND_KEY).agg(
        F.max("listeners").alias("listeners")
    )
    batch.step(table, warehouse.rewrite, table, _rank_top_songs(candidates), days)
    batch.step(TREND_DELTAS, warehouse.append, TREND_DELTAS, deltas)


# Top songs by listeners per sliding window. A play also falls in windows starting the previous day.
TRENDING_SONGS = LiveTable(
    ledger=Table(
        "trending_songs_ledger",
        nullable_fields(
            day="date", step="bigint", song="string", artist="string", userid="bigint"
        ),
        dated_by="day",
    ),
    result=Table(
        "trending_songs",
        nullable_fields(
            window_start="timestamp_ntz",
            trend_rank="int",
            song="string",
            artist="string",
            listeners="bigint",
        ),
        sort_by="window_start",
        dated_by="window_start",
    ),
    entries=_extract_listens,
    unit=_LISTEN_KEY,
    update=_update_trends,
    reach=1,
    helpers=(TREND_DELTAS,),
)


def _extract_plays_and_errors(events: DataFrame) -> DataFrame:
    plays_and_errors = events.filter(
        F.col("page").isin(star.PLAY_PAGE, star.ERROR_PAGE)
    )
    return star.session_events(plays_and_errors).select(
        millis_to_date(F.col("ts")).alias("day"),
        F.col("userid").alias("user_id"),
        F.col("sessionid").alias("session_id"),
        "ts",
        star.is_play().alias("is_play"),
        "song",
        "artist",
    )


def _join_errors_to_plays(entries: DataFrame) -> DataFrame:
    session_key = list(_SESSION_KEY)
    errors = (
        entries.filter(~F.col("is_play")).select(*session_key, "ts", "day").distinct()
    )
    # Errors are rare, so a semi join filters out most sessions' plays early.
    error_sessions = errors.select(*session_key).distinct()
    plays = skewed_join(
        entries.filter("is_play"), error_sessions, session_key, "left_semi"
    )
    plays = first_per_group(plays, [*session_key, "ts"], ascending("song", "artist"))
    plays = plays.select(*session_key, "ts", "song", "artist")
    return as_of_join(errors, plays, session_key, "ts", ERROR_LOOKBACK_MS).selectExpr(
        *session_key,
        "ts AS error_ts",
        "match.ts AS play_ts",
        "match.song",
        "match.artist",
        "day",
    )


def _update_errors(batch: MicroBatch, change: LedgerChange) -> None:
    warehouse = batch.warehouse
    table = ERRORS_AFTER_PLAYS.result
    days = expand_days(change.days, 1)
    errors = _join_errors_to_plays(change.after).filter(
        is_in_partition_days("day", days)
    )
    upserts = new_rows(errors, warehouse.read(table, days, related=change.related))
    batch.step(table, warehouse.patch, table, upserts)


# Each error with the latest preceding play in its session, which may be from the previous day.
ERRORS_AFTER_PLAYS = LiveTable(
    ledger=Table(
        "errors_after_plays_ledger",
        nullable_fields(
            day="date",
            user_id="bigint",
            session_id="bigint",
            ts="bigint",
            is_play="boolean",
            song="string",
            artist="string",
        ),
        dated_by="day",
    ),
    result=Table(
        "errors_after_plays",
        nullable_fields(
            user_id="bigint",
            session_id="bigint",
            error_ts="bigint",
            play_ts="bigint",
            song="string",
            artist="string",
            day="date",
        ),
        sort_by="error_ts",
        dated_by="day",
        identity=(*_SESSION_KEY, "error_ts"),
    ),
    entries=_extract_plays_and_errors,
    unit=_SESSION_KEY,
    update=_update_errors,
    reach=1,
)
