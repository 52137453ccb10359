"""Operators on time-ordered rows per key, partitioned into time buckets to handle skew.

One account or session can hold a large share of all rows. Instead of a key's full history, each
task therefore processes either a single bucket or just the boundary rows of every bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column],
    value_col: str,
) -> DataFrame:
    """Add ``previous_<value_col>``, equivalent to ``lag`` partitioned by ``keys``.

    ``bucket`` must be non-decreasing along ``order_by``, which must have no ties within a key.
    """
    lagged = _with_lags(df, keys, bucket, order_by, value_col, [1])
    return lagged.select(*df.columns, F.col("_lags")[0].alias(f"previous_{value_col}"))


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column],
    value_col: str,
) -> DataFrame:
    """Add ``next_<value_col>``, equivalent to ``lead``. See :func:`with_previous`."""
    lagged = _with_lags(df, keys, bucket, order_by, value_col, [-1])
    return lagged.select(*df.columns, F.col("_lags")[0].alias(f"next_{value_col}"))


def with_recent(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column],
    value_col: str,
    count: int,
) -> DataFrame:
    """Add ``recent_<value_col>``: the ``count`` previous values, latest first, padded with nulls."""
    lagged = _with_lags(df, keys, bucket, order_by, value_col, range(1, count + 1))
    return lagged.select(*df.columns, F.col("_lags").alias(f"recent_{value_col}"))


def _with_lags(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column],
    value_col: str,
    offsets: Sequence[int],
) -> DataFrame:
    """Compute lags within each bucket, then across buckets for boundary rows only."""
    bucket_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)

    def build_lags(window: WindowSpec) -> Column:
        return F.array(*(F.lag(value_col, offset).over(window) for offset in offsets))

    max_offset = max(offsets, key=abs)
    flagged = df.withColumn("_chunk", bucket).withColumns(
        {
            "_lags": build_lags(bucket_window),
            "_needs": F.lag(F.lit(False), max_offset, True).over(bucket_window),
            "_gives": F.lag(F.lit(False), -max_offset, True).over(bucket_window),
        }
    )
    boundary_rows = flagged.filter(F.col("_needs") | F.col("_gives")).withColumn(
        "_lags", build_lags(key_window)
    )
    return flagged.filter(~F.col("_needs")).unionByName(boundary_rows.filter("_needs"))


def first_event_after(
    starts: DataFrame, events: DataFrame, key: str, time_col: str, bucket_width: int
) -> DataFrame:
    """Return each key's earliest event strictly after its start, as ``key`` and ``time_col``.

    ``starts`` must have one row per key, and times must be integers. The event is either in the
    same time bucket as the start, or is the first event of a later bucket.
    """
    bucket = F.floor(F.col(time_col) / bucket_width).alias("_chunk")
    starts = starts.select(key, bucket, F.col(time_col).alias("_start"))
    events = events.select(key, bucket, time_col)
    first_events = (
        events.groupBy(key, "_chunk")
        .agg(F.min(time_col).alias(time_col))
        .drop("_chunk")
    )
    candidates = events.join(starts, [key, "_chunk"]).unionByName(
        first_events.join(starts, key)
    )
    return (
        candidates.filter(F.col(time_col) > F.col("_start"))
        .groupBy(key)
        .agg(F.min(time_col).alias(time_col))
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: float,
) -> DataFrame:
    """Join each probe row to the latest event at most ``tolerance`` before it, as ``match``.

    ``match`` is a struct of the event's non-key columns, or null. ``events`` must have one row per
    key and time, and times must be numeric. Buckets are ``tolerance`` wide, so a probe needs only
    its own bucket and the last event of the previous one.
    """
    bucket = F.floor(F.col(time_col) / tolerance).alias("_chunk")
    value_cols = [name for name in events.columns if name not in (*keys, time_col)]
    bucketed_events = events.select(
        *keys, bucket, time_col, F.struct(time_col, *value_cols).alias("match")
    )
    carried_forward = bucketed_events.groupBy(
        *keys, F.try_add("_chunk", F.lit(1)).alias("_chunk")
    ).agg(F.max(time_col).alias(time_col), F.max("match").alias("match"))
    bucketed_probes = probes.select("*", bucket, F.lit(True).alias("_is_probe"))
    timeline = bucketed_probes.unionByName(
        bucketed_events.unionByName(carried_forward), allowMissingColumns=True
    )

    window = Window.partitionBy(*keys, "_chunk").orderBy(
        time_col, F.asc_nulls_first("_is_probe")
    )
    latest_event = F.last("match", ignorenulls=True).over(window)
    matched = timeline.withColumn("match", latest_event).filter("_is_probe")
    within_tolerance = F.col(time_col) - F.col("match")[time_col] <= tolerance
    return matched.select(
        *probes.columns, F.when(within_tolerance, F.col("match")).alias("match")
    )


def merge_spans(spans: DataFrame, key: str, gap: Column) -> DataFrame:
    """Merge each key's intervals that are less than ``gap`` apart, summing their weights.

    ``spans`` has the columns ``key``, ``first``, ``last`` and ``weight``. One task processes all of
    a key's spans, so pre-aggregate individual events into one span per time bucket of width ``gap``.
    """
    window = Window.partitionBy(key).orderBy("first", "last")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", F.col("first") >= previous_max_end + gap)
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(key, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("weight").alias("weight"),
        )
        .drop("_run")
    )
