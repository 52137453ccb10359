"""An incrementally maintained summary of plays and listeners per day and level.

Distinct listener counts are not additive across batches, so every day a batch touches is recomputed.
To support this, plays from all batches are retained, whether or not they reach the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import star
from playmart.model import SONGPLAYS, Table, nullable_fields
from playmart.operators.conform import filter_valid_rows
from playmart.operators.joins import null_safe_join, new_rows
from playmart.sources.layout import collect_partition_days
from playmart.sources.warehouse import Warehouse

DAILY_SUMMARY = Table(
    "daily_summary",
    nullable_fields(
        play_date="date", level="string", play_count="bigint", listeners="bigint"
    ),
    sort_by="play_date",
    dated_by="play_date",
)

# These four columns form the deduplication key for a play.
DELIVERED_PLAYS = Table(
    "daily_summary_plays",
    nullable_fields(
        start_time="timestamp_ntz",
        user_id="bigint",
        session_id="bigint",
        level="string",
    ),
    dated_by="start_time",
)


def summarise_plays(plays: DataFrame) -> DataFrame:
    """Count distinct plays and listeners per day and level."""
    return (
        plays.select(*DELIVERED_PLAYS.columns)
        .distinct()
        .groupBy(F.to_date("start_time").alias("play_date"), "level")
        .agg(
            F.count("*").alias("play_count"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )


def build_summary(warehouse: Warehouse) -> DataFrame:
    """Fully rebuild the summary from the fact table."""
    warehouse.drop(DELIVERED_PLAYS)
    warehouse.create(DELIVERED_PLAYS)
    return warehouse.replace(
        DAILY_SUMMARY, summarise_plays(warehouse.read(SONGPLAYS))
    ).rows


def update_summary(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Recompute the days that have staged plays, reading plays from only those partitions.

    Returns the full summary, with ``changed`` set on new or updated rows.
    """
    columns = DELIVERED_PLAYS.columns
    old_summary = warehouse.read(DAILY_SUMMARY).withColumn("changed", F.lit(False))
    staged = filter_valid_rows(star.play_rows(events), SONGPLAYS).select(*columns)
    days = collect_partition_days(staged, "start_time")

    warehouse.append(
        DELIVERED_PLAYS, new_rows(staged, warehouse.read(DELIVERED_PLAYS, days))
    )
    stored = warehouse.read(SONGPLAYS, days).select(*columns)
    aggregates = summarise_plays(
        stored.unionByName(warehouse.read(DELIVERED_PLAYS, days))
    )
    warehouse.rewrite(DAILY_SUMMARY, aggregates, days)

    new_summary = null_safe_join(
        warehouse.read(DAILY_SUMMARY), old_summary, DAILY_SUMMARY.columns, "left"
    )
    return new_summary.fillna({"changed": True})
