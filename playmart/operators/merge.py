"""Compute the result of a ``MERGE`` into a table as a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.compare import all_of
from playmart.model import Table
from playmart.operators.conform import REJECTION_COLUMN, judged


def upsert(
    target: DataFrame,
    source: DataFrame,
    table: Table,
    prefer_stored: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Return each key's merged row, ``change``, source row (``offered``) and its ``rejection``.

    Both inputs must have one row per key. A valid source row is ``inserted``, or replaces the
    entire target row, which is marked ``updated`` or ``unchanged``. A target row is ``kept`` if
    there is no valid source row, or if ``prefer_stored(stored, incoming)`` is true. A key with
    only a rejected row has a null ``change``.
    """
    values = F.struct(*table.with_hidden.value_columns)
    validated = judged(source, table).select(
        table.key, values.alias("offered"), REJECTION_COLUMN
    )
    joined = target.select(table.key, values.alias("stored")).join(
        validated, table.key, "full"
    )
    stored = F.col("stored")
    incoming = F.when(F.isnull(REJECTION_COLUMN), F.col("offered"))
    keep_stored = incoming.isNull()
    if prefer_stored:
        keep_stored |= stored.isNotNull() & prefer_stored(stored, incoming)
    is_unchanged = all_of(
        stored[name].eqNullSafe(incoming[name]) for name in table.value_columns
    )
    change = (
        F.when(stored.isNull(), F.when(incoming.isNotNull(), "inserted"))
        .when(keep_stored, "kept")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn(
        "result", F.when(keep_stored, stored).otherwise(incoming)
    ).select(table.key, "result.*", change.alias("change"), "offered", REJECTION_COLUMN)
