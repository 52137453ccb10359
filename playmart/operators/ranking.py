"""Select the top N rows per group without shuffling entire groups.

Spark optimizes a filter on ``row_number`` into a window group limit that runs both before and after
the shuffle. Each task emits only its local top rows per group, regardless of the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group. ``order_by`` should break all ties between distinct rows."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")
