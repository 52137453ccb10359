"""Forecast a week of hourly plays.

Each hourly forecast is the weekly total multiplied by a day-of-week share and an hour-of-day share.
This is the closed-form fit of a Poisson regression on weekday and hour. Its 31 shares are far less
noisy than the previous week's 168 hourly counts.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from playmart import star
from playmart.functions.times import HOUR_MS, to_epoch_millis, millis_to_timestamp
from playmart.operators.joins import union_all
from playmart.sources.scratch import checkpoint

HOURS_PER_WEEK = 7 * 24

# Exponential decay factors per week. Total volume drifts faster than the seasonal pattern.
TOTAL_DECAY = 0.5
SHAPE_DECAY = 0.9


def hourly_plays(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Count plays per ``hour``, indexed from 0 at ``cutoff``. Hours with no plays are omitted."""
    hour = F.floor(F.try_subtract("ts", F.lit(to_epoch_millis(cutoff))) / HOUR_MS)
    return star.plays(events, "ts").groupBy(hour.alias("hour")).count()


def fit_weekly_profile(counts: DataFrame) -> np.ndarray:
    """Estimate plays for hours 0 to 167 from the :func:`hourly_plays` counts before hour 0."""
    age_weeks = F.floor((-1 - F.col("hour")) / HOURS_PER_WEEK)
    slot_stats = (
        counts.filter(F.col("hour") < 0)
        .groupBy(F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("slot"))
        .agg(
            F.sum(F.col("count") * F.pow(TOTAL_DECAY, age_weeks)).alias("recent"),
            F.sum(F.col("count") * F.pow(SHAPE_DECAY, age_weeks)).alias("usual"),
            (F.max(age_weeks) + 1).alias("weeks"),
        )
        .collect()
    )
    profile = np.zeros((7, 24))
    for row in slot_stats:
        profile[divmod(row.slot, 24)] = row.usual
    if not profile.any():
        return profile.ravel()

    num_weeks = max(row.weeks for row in slot_stats)
    total = (
        sum(row.recent for row in slot_stats)
        * (1 - TOTAL_DECAY)
        / (1 - TOTAL_DECAY**num_weeks)
    )
    profile /= profile.sum()
    return total * np.outer(profile.sum(axis=1), profile.sum(axis=0)).ravel()


def forecast_week(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return forecast, previous-week and actual plays for the 168 hours from ``cutoff``."""
    counts = checkpoint(hourly_plays(events, cutoff))
    expected_plays = F.lit(fit_weekly_profile(counts))

    hour, slot = F.col("hour"), F.col("slot")
    hour_spine = events.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).toDF("hour")
    return (
        union_all(
            [
                hour_spine,
                counts.filter(hour.between(-HOURS_PER_WEEK, HOURS_PER_WEEK - 1)),
            ]
        )
        .groupBy(F.pmod(hour, F.lit(HOURS_PER_WEEK)).alias("slot"))
        .agg(
            millis_to_timestamp(slot * HOUR_MS + to_epoch_millis(cutoff)).alias(
                "hour_start"
            ),
            F.get(expected_plays, slot.cast("int")).alias("forecast_plays"),
            F.zeroifnull(F.sum(F.when(hour < 0, F.col("count")))).alias(
                "last_week_plays"
            ),
            F.zeroifnull(F.sum(F.when(hour >= 0, F.col("count")))).alias(
                "actual_plays"
            ),
        )
        .drop("slot")
    )


def compute_forecast_errors(weekly_forecast: DataFrame) -> Row:
    """Compute the mean absolute error of :func:`forecast_week` and a previous-week baseline."""
    actual = F.col("actual_plays")
    return weekly_forecast.agg(
        F.avg(F.abs(F.col("forecast_plays") - actual)).alias("forecast"),
        F.avg(F.abs(F.col("last_week_plays") - actual)).alias("last_week"),
    ).first()
