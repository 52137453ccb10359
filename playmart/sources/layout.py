"""Physical table layout: partitioning, bucketing and file sizing."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.model import Table
from playmart.operators.conform import REJECTION_COLUMN

# The partition column for all writes, and its special values. Others are periods like "2024-10".
PARTITION_COLUMN = "slice"
UNDATED_PARTITION = "all"
REJECTED_PARTITION = "rejected"

# Partition days are clamped to this range, and null dates map to the lower bound. This limits a
# table to at most 110,000 partition days, even if its timestamps are corrupt.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2200, 1, 1)

MAX_ROWS_PER_FILE = 20_000_000

_MIB, _GIB, _TIB = 1 << 20, 1 << 30, 1 << 40
_LAYOUT_BY_SIZE = (
    (64 * _MIB, ("year", 4)),
    (16 * _GIB, ("month", 8)),
    (_TIB, ("month", 32)),
    (16 * _TIB, ("day", 64)),
    (math.inf, ("day", 1024)),
)
_PERIOD_NAME_LENGTH = {
    "year": len("2024"),
    "month": len("2024-10"),
    "day": len("2024-10-28"),
}


@dataclass(frozen=True)
class Layout:
    """The partition granularity (day, month or year) and the bucket count for bucketed tables."""

    period: str = "day"
    buckets: int = 64

    def __post_init__(self) -> None:
        if self.period not in _PERIOD_NAME_LENGTH or self.buckets < 1:
            raise ValueError(
                f"{self} needs a day, month or year and at least one bucket"
            )

    @classmethod
    def for_size(cls, fact_bytes: int) -> Layout:
        """Choose a layout for a fact table of this size that prunes well and avoids small files."""
        return next(cls(*args) for limit, args in _LAYOUT_BY_SIZE if fact_bytes < limit)


def bucket_number(column: str, num_buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to a row on write."""
    return F.pmod(F.hash(column), F.lit(num_buckets))


def partition_day(column: str) -> Column:
    """Return a row's partition day, derived from the date or timestamp in ``column``."""
    return F.expr(_partition_day_sql(column))


def is_in_partition_days(column: str, days: Collection[date]) -> Column:
    """Return whether a row's partition day is in ``days``. The result is never null."""
    if not days:
        return F.lit(False)
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    conditions = [f"{_partition_day_sql(column)} IN ({date_literals})"]
    # The range predicates are redundant, but unlike the IN filter they can be pushed down.
    if min(days) > FIRST_DAY:
        conditions.append(f"`{column}` >= '{min(days)}'")
        if max(days) < LAST_DAY:
            conditions.append(f"`{column}` < '{max(days) + timedelta(days=1)}'")
    return F.expr(" AND ".join(conditions))


def collect_partition_days(df: DataFrame, column: str) -> set[date]:
    """Collect the distinct partition days in ``df``."""
    return {day for (day,) in df.select(partition_day(column)).distinct().collect()}


def partition_days_between(start: date, end: date) -> set[date]:
    """Return the partition days for the dates from ``start`` to ``end``, inclusive."""
    start, end = (min(max(day, FIRST_DAY), LAST_DAY) for day in (start, end))
    return {start + timedelta(days=offset) for offset in range((end - start).days + 1)}


def periods_for_days(days: Iterable[date]) -> set[str]:
    """Return the partition values that cover ``days``, at every granularity."""
    lengths = _PERIOD_NAME_LENGTH.values()
    return {day.isoformat()[:length] for day in days for length in lengths}


def period_name(table: Table, layout: Layout) -> Column:
    """Return the partition value for a row of ``table``."""
    if not table.dated_by:
        return F.lit(UNDATED_PARTITION)
    day = partition_day(table.dated_by).cast("string")
    return F.substring(day, 1, _PERIOD_NAME_LENGTH[layout.period])


def write_slices(
    df: DataFrame,
    table: Table,
    layout: Layout,
    path: str,
    first_key: int,
    max_rows_per_file: int,
) -> None:
    """Write validated rows in one pass, with a partition per period and one for rejected rows.

    If the table has a surrogate key, null keys are assigned values from ``first_key`` upward.
    """
    df = _rebalance_for_write(
        df.withColumn(PARTITION_COLUMN, _partition_name(table, layout)), table, layout
    )
    if table.generated_key:
        # No shuffle follows, so a retried task renumbers only its own rows, in its own ID range.
        surrogate_key = F.monotonically_increasing_id() + first_key
        df = df.withColumn(table.key, F.coalesce(table.key, surrogate_key))
    if table.sort_by and not table.bucket_by:
        df = df.sortWithinPartitions(PARTITION_COLUMN, table.sort_by)

    writer = df.write.format("parquet").partitionBy(PARTITION_COLUMN)
    writer = writer.options(path=path, maxRecordsPerFile=max_rows_per_file)
    if not table.bucket_by:
        writer.save()
        return
    # Bucketed writes must go through the catalog. Dropping an external table keeps its files.
    temp_table = f"playmart_write_{uuid4().hex}"
    writer = writer.bucketBy(layout.buckets, table.bucket_by)
    try:
        writer.sortBy(table.sort_by or table.bucket_by).saveAsTable(temp_table)
    finally:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {temp_table}")


def _partition_day_sql(column: str) -> str:
    return f"least(greatest(CAST(`{column}` AS date), DATE '{FIRST_DAY}'), DATE '{LAST_DAY}')"


def _partition_name(table: Table, layout: Layout) -> Column:
    return F.when(F.isnull(REJECTION_COLUMN), period_name(table, layout)).otherwise(
        REJECTED_PARTITION
    )


def _rebalance_for_write(df: DataFrame, table: Table, layout: Layout) -> DataFrame:
    """Colocate rows by output file. Unlike repartitioning, rebalancing splits skewed buckets."""
    if not (table.bucket_by or table.dated_by):
        return df
    if not table.bucket_by and layout.period == "day":
        return df.hint("rebalance", PARTITION_COLUMN)
    # Months or years alone give too little parallelism, so split them even in unbucketed tables.
    bucket = bucket_number(table.bucket_by or table.dated_by, layout.buckets)
    return (
        df.withColumn("_part", bucket)
        .hint("rebalance", PARTITION_COLUMN, "_part")
        .drop("_part")
    )
