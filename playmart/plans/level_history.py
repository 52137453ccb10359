"""Subscription level history (SCD Type 2). The user dimension keeps only the latest level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import HOUR_MS, floor_to_interval, millis_to_timestamp
from playmart.model import Table, nullable_fields
from playmart.operators.numbering import number_rows_per_group
from playmart.operators.sequences import with_next, with_previous
from playmart.sources.scratch import checkpoint
from playmart.sources.warehouse import Warehouse
from playmart.star import plays

LEVEL_HISTORY = Table(
    "user_level_history",
    nullable_fields(
        user_id="bigint",
        version="int",
        level="string",
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
        is_current="boolean",
    ),
    sort_by="user_id",
)


def build_level_periods(events: DataFrame) -> DataFrame:
    """Return one row per period of a user's consecutive plays at the same level.

    Each period is valid until the next one starts. Timestamp ties resolve to the minimum level.
    """
    keys = ["user_id"]
    hour = floor_to_interval(F.col("ts"), HOUR_MS)
    order_by = [F.asc("ts")]
    levels = (
        plays(events, "userid", "ts", "level")
        .groupBy(F.col("userid").alias("user_id"), "ts")
        .agg(F.min("level").alias("level"))
    )
    levels = with_previous(levels, keys, hour, order_by, "level")
    changes = checkpoint(
        levels.filter(~F.col("level").eqNullSafe(F.col("previous_level")))
    )
    periods = with_next(
        number_rows_per_group(changes, keys, order_by, "version"),
        keys,
        hour,
        order_by,
        "ts",
    )
    return periods.select(
        "user_id",
        "version",
        "level",
        millis_to_timestamp(F.col("ts")).alias("valid_from"),
        millis_to_timestamp(F.col("next_ts")).alias("valid_to"),
        F.isnull("next_ts").alias("is_current"),
    )


def write_level_history(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Overwrite the history table with :func:`build_level_periods` and return the written rows."""
    return warehouse.replace(
        LEVEL_HISTORY, build_level_periods(events), strict=True
    ).rows
