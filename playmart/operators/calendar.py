"""Gap filling for daily metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import union_all
from playmart.sources.scratch import checkpoint


def fill_missing_days(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the first to the last ``date_col``, zero-filling missing days."""
    df = checkpoint(df)
    date_range = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days"))
    filled = union_all([df, date_range.select(F.explode("days").alias(date_col))])
    totals = [
        F.zeroifnull(F.sum(name)).alias(name) for name in df.columns if name != date_col
    ]
    return filled.groupBy(date_col).agg(*totals)
