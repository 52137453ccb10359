"""Skew-aware joins, null-safe joins and set operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.compare import all_of


def skewed_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct rows with arbitrarily skewed keys to a ``lookup`` with few rows per key.

    Spark broadcasts a small lookup; otherwise AQE splits skewed partitions by their runtime size.
    However, it silently skips the split when the lookup comes directly from an aggregation on
    ``keys``, or when the next operator would reuse the join's partitioning. This function hides
    the partitioning from the planner in both places.
    """

    def hide_partitioning(side: DataFrame) -> DataFrame:
        return side.withColumn(keys[0], F.explode(F.array(keys[0])))

    return hide_partitioning(df.join(hide_partitioning(lookup), list(keys), how))


def shuffled_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`skewed_join` as a sort-merge join to avoid broadcasts in jobs with many joins.

    Every broadcast goes through the driver. Spark limits each by its compressed size on disk,
    but does not limit their total, and rebroadcasts a table for each job that joins it.
    """
    return skewed_join(df, lookup.hint("merge"), keys, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def anti_join(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose ``keys`` are not in ``existing``, deduplicating it before the shuffle."""
    return null_safe_join(df, existing.select(*keys).distinct(), keys, "left_anti")


def new_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return distinct rows not in ``existing`` (SQL ``EXCEPT``), using one shuffle and no join."""
    tagged = df.selectExpr("*", "true AS _is_new"), existing.selectExpr(
        "*", "false AS _is_new"
    )
    grouped = (
        union_all(tagged).groupBy(*df.columns).agg(F.every("_is_new").alias("_is_new"))
    )
    return grouped.filter("_is_new").drop("_is_new")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
