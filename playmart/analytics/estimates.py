"""Approximate aggregates from mergeable sketches, which shuffle only a few kilobytes per group."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import star
from playmart.functions.times import millis_to_date, period_start
from playmart.model import SONGPLAYS, Table, nullable_fields
from playmart.sources.warehouse import Warehouse

# A HyperLogLog sketch with 2**14 registers uses at most 8 KB, with about 0.8% relative error.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Number of tasks that pre-merge frequent-item sketches before the final single-task merge.
MERGE_TASKS = 256

DAILY_LISTENER_SKETCHES = Table(
    "daily_listener_sketches",
    nullable_fields(play_date="date", play_count="bigint", listeners="binary"),
    sort_by="play_date",
    dated_by="play_date",
)


def estimate_artist_listeners(events: DataFrame) -> DataFrame:
    """Return the exact play count and approximate distinct listener count for each artist."""
    listeners = F.hll_sketch_estimate(F.hll_sketch_agg("userid", SKETCH_BITS))
    per_artist = star.plays(events, "artist", "userid").groupBy("artist")
    return per_artist.agg(
        F.count("*").alias("play_count"), listeners.alias("approx_listeners")
    )


def write_daily_sketches(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> None:
    """Write daily play counts and listener sketches, overwriting only ``days`` if given."""
    per_day = warehouse.read(SONGPLAYS, days).groupBy(
        F.to_date("start_time").alias("play_date")
    )
    sketches = per_day.agg(
        F.count("*").alias("play_count"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("listeners"),
    )
    warehouse.rewrite(DAILY_LISTENER_SKETCHES, sketches, days)


def estimate_listener_rollups(
    warehouse: Warehouse, grains: Sequence[str] = ("day", "week", "month", "year")
) -> DataFrame:
    """Roll up :func:`write_daily_sketches` output into plays and estimated listeners per period."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(F.col("play_date"), grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        warehouse.read(DAILY_LISTENER_SKETCHES)
        .select(F.inline(F.array(*periods)), "play_count", "listeners")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("play_count").alias("play_count"),
            F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias(
                "approx_listeners"
            ),
        )
    )


def estimate_session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return session counts and approximate duration percentiles by session start week."""
    sessions = (
        star.session_events(events)
        .groupBy(*star.SESSION_KEY)
        .agg(F.min("ts").alias("began"), (F.max("ts") - F.min("ts")).alias("length_ms"))
    )
    fractions = [percent / 100 for percent in percentiles]
    quantiles = F.percentile_approx("length_ms", fractions, QUANTILE_ACCURACY)
    return sessions.groupBy(
        period_start(millis_to_date(F.col("began")), "week").alias("week_start")
    ).agg(
        F.count("*").alias("session_count"),
        *(
            quantiles[i].alias(f"p{percent}_ms")
            for i, percent in enumerate(percentiles)
        ),
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of the rows, in one pass and bounded memory.

    Every such value is reported, and none with a share below ``min_share / 2``. A sketch tracking
    ``m`` values has a count error of at most ``3.5 / m`` of the rows, which here is less than
    ``min_share / 5``, so a threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    max_tracked = math.ceil(20 / min_share)
    k = math.ceil(2 / min_share) + 1
    partial_sketches = df.withColumn(
        "_task", F.spark_partition_id() % MERGE_TASKS
    ).groupBy("_task")
    partial_sketches = partial_sketches.agg(
        F.count("*").alias("_rows"),
        *(
            F.expr(f"approx_top_k_accumulate(`{name}`, {max_tracked}) AS `{name}`")
            for name in columns
        ),
    )
    top_k_per_column = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(`{name}`, {max_tracked}), {k})"
            )
            .cast("array<struct<key_value:string,approx_count:bigint>>")
            .alias("counts"),
        )
        for name in columns
    ]
    # Group by a constant: on empty input, a global aggregate would try to estimate with no sketch.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(F.sum("_rows").alias("total"), F.array(*top_k_per_column).alias("found"))
        .select("total", F.inline("found"))
        .select("total", "column_name", F.inline("counts"))
        .filter(
            F.isnotnull("key_value")
            & (F.col("approx_count") >= 0.75 * min_share * F.col("total"))
        )
        .drop("total")
    )
