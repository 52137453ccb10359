"""Comparison and sort expressions with explicit null and NaN handling."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last; Spark defaults to nulls first."""
    return [F.asc_nulls_last(name) for name in columns]


def nulls_last_fields(*columns: str) -> list[Column]:
    """Return fields for a struct whose ``min`` is the first row in :func:`ascending` order."""
    return [
        field
        for name in columns
        for field in (F.isnull(name).alias(f"{name}_is_null"), F.col(name))
    ]


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of ``columns``, to shuffle in their place when detecting duplicates.

    Combine it with a nearly unique key, such as user and millisecond. Collisions then only affect
    rows with the same key, with a probability of one in 2**64 per pair.
    """
    # xxhash64 skips nulls, so without the null flags (x, null) and (null, x) would collide.
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return F.expr(f"xxhash64({hash_args}) AS fingerprint")


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine zero or more conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine zero or more conditions with OR."""
    return reduce(operator.or_, conditions, F.lit(False))
