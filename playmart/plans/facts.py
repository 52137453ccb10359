"""Incrementally load staged plays into the fact table, at a cost that scales with the batch size.

New rows get ids greater than all existing ones. Jobs are atomic (an interrupted job commits
everything or nothing) and idempotent (rerunning with the same input adds no rows).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import star
from playmart.functions.times import (
    DAY_MS,
    SECOND_MS,
    to_epoch_millis,
    to_epoch_seconds,
    is_in_timestamp_range,
)
from playmart.model import SONGPLAYS
from playmart.operators.conform import REJECTION_COLUMN, carried, fits
from playmart.operators.joins import anti_join, union_all
from playmart.operators.lookups import is_broadcastable, build_key_filter
from playmart.operators.numbering import number_rows
from playmart.sources.layout import (
    FIRST_DAY,
    LAST_DAY,
    partition_days_between,
    collect_partition_days,
)
from playmart.sources.scratch import checkpoint, materialize
from playmart.sources.warehouse import CommitMetadata, Warehouse, WriteResult

log = logging.getLogger(__name__)

# A redelivered play may have gained a song id, so only these columns identify it.
PLAY_KEY = ("start_time", "user_id", "session_id")

# Letting on-time plays skip the merge's join means shuffling late ones twice and materializing them
# as full events. Above this fraction of late plays, as in a backfill, one full shuffle is cheaper.
MAX_LATE_SHARE = 0.1


@dataclass(frozen=True)
class IncrementStats:
    """Watermarks and staged play counts from :func:`load_new_plays`, including duplicates."""

    mark_before: str | None
    mark_after: str | None
    new_plays: int
    passed_over: int
    rejected: int


def load_new_plays(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    *,
    strict: bool = False,
    notes: CommitMetadata | None = None,
) -> tuple[WriteResult, IncrementStats]:
    """Append the plays after the table's watermark, its maximum ``start_time``.

    This reads no stored plays, but skips late arrivals; use :func:`merge_plays` to load those. The
    watermark advances in the same commit as the rows. For staged plays before the watermark, only
    time, user and level are read, unless some of them have to be quarantined.
    """
    watermark = warehouse.marks(SONGPLAYS)["start_time"]
    is_recent = _may_be_after_watermark(watermark)
    staged = star.play_rows(events, F.col("ts"))
    is_valid = fits(staged, SONGPLAYS)
    is_new = is_after_watermark(watermark)
    conditions = (
        is_valid & is_new,
        is_valid & ~is_new,
        ~is_valid,
        ~is_valid & ~is_recent,
    )
    *counts, old_invalid_count = staged.agg(*map(F.count_if, conditions)).first()

    incoming = star.fact_rows(events.filter(is_recent), catalogue).filter(
        is_new | ~is_valid
    )
    if old_invalid_count:
        incoming = incoming.unionByName(star.rejected_plays(events.filter(~is_recent)))
    write_result = warehouse.append(SONGPLAYS, incoming, strict=strict, notes=notes)
    stats = IncrementStats(watermark, warehouse.marks(SONGPLAYS)["start_time"], *counts)
    log.info("%s", stats)
    return write_result, stats


def merge_plays(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    identity: Sequence[str] = PLAY_KEY,
    *,
    strict: bool = False,
    notes: CommitMetadata | None = None,
) -> DataFrame:
    """Insert every play, regardless of age, unless a stored row has the same ``identity`` key.

    Only plays up to the watermark can already exist. Only their date partitions are read, filtered
    to their users and timestamps, so ``identity`` must include ``start_time`` and ``user_id``.
    Returns the inserted rows; ``is_late`` flags those at or before the previous watermark.
    """
    watermark = warehouse.marks(SONGPLAYS)["start_time"]
    staged = star.play_rows(events, F.col("ts"))
    late = checkpoint(
        staged.filter(_may_be_late(watermark)).select("start_time", "user_id")
    )
    stored = build_key_filter(late, late.columns)(
        warehouse.read(SONGPLAYS, collect_partition_days(late, "start_time"))
    )
    # Without size statistics, Spark would shuffle the plays before discovering this side is small.
    stored = materialize(stored.select(*identity)).withColumn("is_valid", F.lit(True))

    if (
        not is_broadcastable(stored)
        and set(identity) <= set(staged.columns)
        and late.count() <= MAX_LATE_SHARE * staged.count()
    ):
        missing = star.fact_rows(
            _exclude_stored_events(events, stored, identity, watermark), catalogue
        )
    else:
        # Invalid plays must reach quarantine, so they must never match a stored row.
        candidates = star.fact_rows(events, catalogue).withColumn(
            "is_valid", F.isnull(REJECTION_COLUMN)
        )
        missing = anti_join(candidates, stored, [*identity, "is_valid"]).drop(
            "is_valid"
        )
    write_result = warehouse.append(SONGPLAYS, missing, strict=strict, notes=notes)
    return write_result.rows.withColumn("is_late", ~is_after_watermark(watermark))


def reload_days(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    first_day: date,
    last_day: date,
    *,
    strict: bool = False,
) -> WriteResult:
    """Overwrite the plays from ``first_day`` to ``last_day`` with the staged plays for those days.

    A day without staged plays becomes empty. Plays without a valid timestamp might belong to any
    day, so they are quarantined as well.
    """
    if first_day > last_day:
        raise ValueError(f"Can't reload the days from {first_day} to {last_day}")
    days = partition_days_between(first_day, last_day)
    in_range = F.col("start_time").cast("date").between(str(first_day), str(last_day))

    # Prefilter on a slightly wider range of the raw column to allow predicate pushdown.
    first_ms, last_ms = (
        to_epoch_millis(datetime.combine(day, time())) for day in (first_day, last_day)
    )
    ts = F.col("ts")
    prefilter = (
        ((ts > first_ms - SECOND_MS) & (ts < last_ms + DAY_MS))
        | ts.isNull()
        | ~is_in_timestamp_range(ts)
    )
    plays = star.fact_rows(events.filter(prefilter), catalogue).filter(
        in_range | F.isnull("start_time")
    )
    if boundary_days := days & {FIRST_DAY, LAST_DAY}:
        plays = union_all(
            [plays, carried(warehouse.read(SONGPLAYS, boundary_days).filter(~in_range))]
        )
    return warehouse.rewrite(SONGPLAYS, plays, days, strict=strict)


def build_id_mapping(songplays: DataFrame, start: int = 0, step: int = 1) -> DataFrame:
    """Map each play's ``old_id`` to a gapless ``new_id``, assigned in time order.

    The ids don't depend on the table's partitioning or row order, so rebuilds are deterministic.
    """
    plays = songplays.select(
        F.col("songplay_id").alias("old_id"), "start_time", "user_id"
    )
    order_by = [F.asc("start_time"), F.asc("user_id"), F.asc("old_id")]
    return number_rows(plays, order_by, "new_id", start, step).select(
        "new_id", *plays.columns
    )


def compare_by_day(old_plays: DataFrame, new_plays: DataFrame) -> DataFrame:
    """Count old and new rows per ``play_date``, plus the new rows' song matches and listeners."""
    tagged_dfs = (
        df.select(
            F.to_date("start_time").alias("play_date"),
            F.lit(is_new).alias("is_new"),
            *(("user_id", "song_id") if is_new else ()),
        )
        for is_new, df in ((False, old_plays), (True, new_plays))
    )
    return (
        union_all(tagged_dfs)
        .groupBy("play_date")
        .agg(
            F.count_if(~F.col("is_new")).alias("old_rows"),
            F.count_if("is_new").alias("new_rows"),
            F.count("song_id").alias("new_matched"),
            F.count_distinct("user_id").alias("new_listeners"),
        )
    )


def is_after_watermark(watermark: str | None) -> Column:
    """Check whether a play starts after the watermark. Always true if there is no watermark."""
    if watermark is None:
        return F.lit(True)
    return F.col("start_time") > F.lit(watermark).cast("timestamp_ntz")


def _may_be_after_watermark(watermark: str | None) -> Column:
    """Return a prefilter on the raw ``ts`` that keeps every play after the watermark. Never null."""
    if watermark is None:
        return F.lit(True)
    lower_bound_ms = (
        to_epoch_seconds(F.lit(watermark).cast("timestamp_ntz")) - 1
    ) * SECOND_MS
    return F.isnotnull("ts") & (F.col("ts") > lower_bound_ms)


def _may_be_late(watermark: str | None) -> Column:
    """Return a prefilter on the raw ``ts`` that keeps every play up to the watermark. Never null."""
    if watermark is None:
        return F.lit(False)
    upper_bound_ms = (
        to_epoch_seconds(F.lit(watermark).cast("timestamp_ntz")) + 1
    ) * SECOND_MS
    return F.isnotnull("ts") & (F.col("ts") < upper_bound_ms)


def _exclude_stored_events(
    events: DataFrame, stored: DataFrame, identity: Sequence[str], watermark: str | None
) -> DataFrame:
    """Return play events except the valid ones already in ``stored``, shuffling only late events."""
    staged = star.play_rows(
        events, F.col("ts"), F.struct(*events.columns).alias("event")
    )
    may_be_stored = (
        _may_be_late(watermark)
        & is_in_timestamp_range(F.col("ts"))
        & fits(staged, SONGPLAYS)
    )
    # Deduplicate first, or all copies of an event would land in one task and skew the join.
    late = staged.filter(may_be_stored).select(*identity, "event").distinct()
    missing = materialize(anti_join(late, stored, identity).select("event.*"))
    return staged.filter(~may_be_stored).select("event.*").unionByName(missing)
