"""Monitor incoming plays for missing user ids and a low catalogue match rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart import star
from playmart.functions.times import HOUR_MS, floor_to_interval, millis_to_timestamp
from playmart.model import Table, nullable_fields
from playmart.operators.joins import union_all
from playmart.sources.layout import collect_partition_days
from playmart.sources.warehouse import Warehouse
from playmart.star import RECORDING_KEY
from playmart.streaming.runner import MicroBatch, start_stream

# Alert when more than this percentage of an hour's plays have no catalogue match.
MAX_UNMATCHED_PERCENT = 30

PLAY_QUALITY = Table(
    "hourly_play_quality",
    nullable_fields(
        hour_start="timestamp_ntz",
        play_count="bigint",
        missing_user="bigint",
        unmatched="bigint",
        alert="boolean",
    ),
    sort_by="hour_start",
    dated_by="hour_start",
)

_COUNTS = ("play_count", "missing_user", "unmatched")


def monitor_plays(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains hourly counts and an ``alert`` flag. Alerts are non-blocking.

    Plays with a null ``ts`` are grouped under a null hour, which always alerts; those with an
    out-of-range ``ts`` are quarantined. Counts are additive, so each batch is added to the stored
    totals for its days.
    """
    warehouse.create(PLAY_QUALITY)
    recordings = (
        star.catalogue_recordings(catalogue)
        .select(*RECORDING_KEY, F.lit(True).alias("known"))
        .distinct()
    )

    def process_batch(batch: MicroBatch) -> None:
        valid_rows, rejected_rows = batch.split()
        # Aggregate before the join to avoid skew: even a popular song has one row per hour.
        batch_counts = (
            valid_rows.groupBy("hour_start", *RECORDING_KEY)
            .agg(
                F.count("*").alias("play_count"),
                F.count_if("no_user").alias("missing_user"),
            )
            .join(recordings, RECORDING_KEY, "left")
            .withColumn(
                "unmatched", F.when(F.col("known"), 0).otherwise(F.col("play_count"))
            )
        )
        days = collect_partition_days(valid_rows, "hour_start")
        hourly_metrics = (
            union_all([warehouse.read(PLAY_QUALITY, days), batch_counts])
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in _COUNTS))
            .withColumn("alert", _should_alert())
        )
        rows = union_all([hourly_metrics, rejected_rows])
        batch.step(PLAY_QUALITY, warehouse.rewrite, PLAY_QUALITY, rows, days)

    plays = star.plays(events).select(
        millis_to_timestamp(floor_to_interval(F.col("ts"), HOUR_MS)).alias(
            "hour_start"
        ),
        F.isnull("userid").alias("no_user"),
        *RECORDING_KEY,
        star.timestamp_rejection(events.select("ts", *RECORDING_KEY)),
    )
    return start_stream(
        warehouse, PLAY_QUALITY.name, PLAY_QUALITY, plays, process_batch, every
    )


def _should_alert() -> Column:
    exceeds_threshold = 100 * F.col("unmatched") > MAX_UNMATCHED_PERCENT * F.col(
        "play_count"
    )
    return F.isnull("hour_start") | (F.col("missing_user") > 0) | exceeds_threshold
