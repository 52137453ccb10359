"""Distributed row numbering over a whole table, or within groups of any size.

Avoids the bottleneck of a plain ``row_number``, which runs each group or table in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import null_safe_join
from playmart.sources.scratch import checkpoint, materialize

# Groups with more rows than this are numbered across multiple tasks.
LARGE_GROUP_ROWS = 200_000
# Only this many of the largest groups qualify. Any other holds under 1/100,000 of the table.
MAX_LARGE_GROUPS = 100_000

# Low bits that ``monotonically_increasing_id`` uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    start: int = 0,
    step: int = 1,
) -> DataFrame:
    """Number all rows ``start``, ``start + step`` and so on, sorted by ``order_by``.

    Rows are range-partitioned and materialized, which keeps their offsets within each partition
    stable across task retries. A row's index is its offset plus the sizes of preceding partitions.
    """
    # Break ties by input partition, so that even identical rows can span several range partitions.
    ordered = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    indexed = materialize(
        ordered.withColumn(output_col, F.monotonically_increasing_id()).drop("_origin")
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    row_offset = F.col(output_col).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)

    sizes = dict(indexed.groupBy(partition_id).count().collect())
    partition_offsets = np.cumsum(
        [0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    )
    return indexed.withColumn(
        output_col,
        (F.get(F.lit(partition_offsets), partition_id) + row_offset) * step + start,
    )


def number_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    crowded_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Number each group's rows from 1, sorted by ``order_by``.

    Regular groups use a window. Groups larger than ``crowded_rows`` are numbered together by
    :func:`number_rows`, then offset so that each starts at 1.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    large_groups = df.groupBy(*keys).count().filter(F.col("count") > crowded_rows)
    hot_keys = checkpoint(
        large_groups.orderBy(F.desc("count")).limit(MAX_LARGE_GROUPS).select(*keys)
    )
    if hot_keys.isEmpty():
        return df.withColumn(output_col, row_number)

    regular = null_safe_join(df, F.broadcast(hot_keys), keys, "left_anti")
    skewed = null_safe_join(df, F.broadcast(hot_keys), keys, "left_semi")
    skewed = number_rows(skewed, [*map(F.col, keys), *order_by], output_col)
    group_offsets = skewed.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    skewed = null_safe_join(skewed, F.broadcast(group_offsets), keys, "inner")
    skewed = skewed.withColumn(
        output_col, F.col(output_col) - F.col("_first") + 1
    ).drop("_first")
    return regular.withColumn(output_col, row_number).unionByName(skewed)
