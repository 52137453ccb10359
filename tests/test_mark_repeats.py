"""Duplicate rows are always flagged, even when hashes collide or exceed the broadcast limit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart.operators import repeats
from tests.support import bag, create_df

DUPLICATE_ROWS = [("a", "b"), (None, None)] * 2
UNIQUE_ROWS = [("a", None), (None, "a"), ("A", "b")]


def marks(spark):
    df = create_df(spark, "x string, y string", DUPLICATE_ROWS + UNIQUE_ROWS)
    return bag(repeats.flag_possible_duplicates(df, ["x", "y"], "may_repeat"))


def test_flags_only_duplicate_rows(spark):
    assert marks(spark) == bag(
        (*row, row in DUPLICATE_ROWS) for row in DUPLICATE_ROWS + UNIQUE_ROWS
    )


@pytest.mark.parametrize(
    ("name", "value"),
    [("MAX_BROADCAST_KEYS", 1), ("fingerprint", lambda *columns: F.lit(0))],
)
def test_flags_all_rows_when_hashes_collide_or_exceed_limit(
    spark, monkeypatch, name, value
):
    monkeypatch.setattr(repeats, name, value)
    assert marks(spark) == bag((*row, True) for row in DUPLICATE_ROWS + UNIQUE_ROWS)
