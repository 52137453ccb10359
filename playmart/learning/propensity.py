"""Predict listener churn and upgrades in the four weeks after a cutoff.

A logistic regression is trained on earlier snapshots whose four-week label windows end by the
cutoff. Scoring uses only events before the cutoff, which prevents data leakage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import star
from playmart.functions.times import DAY_MS, to_epoch_millis
from playmart.sources.scratch import checkpoint

HORIZON_DAYS = 28

# Training snapshot dates, in days relative to the scoring cutoff.
TRAINING_OFFSETS = (-HORIZON_DAYS, -HORIZON_DAYS - 7)

# Pages whose visit counts may indicate user satisfaction or dissatisfaction.
SIGNAL_PAGES = (star.PLANS_PAGE, "Advert", "Like", "Dislike", star.ERROR_PAGE)

REG_PARAM = 0.05

# Task completion order affects a score's low-order bits; rounding keeps results reproducible.
SCORE_DECIMALS = 6


@dataclass(frozen=True)
class Outcome:
    """A binary prediction target, observed per user after a cutoff.

    Attributes:
        applies: builds the eligibility filter from ``last_play`` and ``last_free_play``, which are
            negative millisecond offsets from the cutoff.
        happened: builds the label from the ``later_plays`` and ``later_upgrades`` counts.
    """

    applies: Callable[[], Column]
    happened: Callable[[], Column]


CHURN = Outcome(
    applies=lambda: F.col("last_play") >= -HORIZON_DAYS * DAY_MS,
    happened=lambda: F.col("later_plays") == 0,
)

UPGRADE = Outcome(
    applies=lambda: F.col("last_free_play") == F.col("last_play"),
    happened=lambda: F.col("later_upgrades") > 0,
)


def score_users(events: DataFrame, outcome: Outcome, cutoff: datetime) -> DataFrame:
    """Return the outcome probability as ``score`` for each ``user_id`` eligible at ``cutoff``."""
    history = _aggregate_daily_activity(
        events.filter(F.col("ts") < to_epoch_millis(cutoff)), cutoff
    )
    examples = checkpoint(
        _build_feature_snapshots(history, (0, *TRAINING_OFFSETS))
        .filter(outcome.applies())
        .select(
            "user_id",
            "offset",
            "features",
            outcome.happened().cast("double").alias("label"),
        )
    ).withColumn("features", array_to_vector("features"))
    training_df = examples.filter("offset < 0")
    scoring_df = examples.filter("offset = 0")

    total, positives = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        # Fall back to the smoothed base rate when the training set has fewer than two classes.
        return scoring_df.select(
            "user_id", F.lit((positives + 1) / (total + 2)).alias("score")
        )
    model = LogisticRegression(regParam=REG_PARAM).fit(training_df)
    score = F.round(vector_to_array("probability")[1], SCORE_DECIMALS)
    return model.transform(scoring_df).select("user_id", score.alias("score"))


def backtest(events: DataFrame, outcome: Outcome, cutoff: datetime) -> DataFrame:
    """Run :func:`score_users` at a past ``cutoff`` and add the observed label as ``happened``."""
    cutoff_ms = to_epoch_millis(cutoff)
    holdout_counts = (
        events.filter(
            F.col("ts").between(cutoff_ms, cutoff_ms + HORIZON_DAYS * DAY_MS - 1)
        )
        .groupBy(F.col("userid").alias("user_id"))
        .agg(
            F.count_if(star.is_play()).alias("later_plays"),
            F.count_if(F.col("page") == star.UPGRADE_PAGE).alias("later_upgrades"),
        )
    )
    scored = (
        score_users(events, outcome, cutoff)
        .join(holdout_counts, "user_id", "left")
        .fillna(0)
    )
    return checkpoint(
        scored.select("user_id", "score", outcome.happened().alias("happened"))
    )


def compute_roc_auc(predictions: DataFrame) -> float | None:
    """Compute the area under the ROC curve for a :func:`backtest` result.

    Tied scores get half credit. Returns ``None`` unless both classes are present.
    """
    if predictions.select("happened").distinct().count() < 2:
        return None
    labelled = predictions.withColumn("label", F.col("happened").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )


def _aggregate_daily_activity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate events by user and day, with days and timestamps relative to the cutoff."""
    relative_ms = F.try_subtract("ts", F.lit(to_epoch_millis(cutoff)))
    pages = (star.PLAY_PAGE, star.UPGRADE_PAGE, *SIGNAL_PAGES)
    return (
        events.filter(F.isnotnull("userid"))
        .groupBy(
            F.col("userid").alias("user_id"), F.floor(relative_ms / DAY_MS).alias("day")
        )
        .agg(
            *(F.count_if(F.col("page") == page).alias(page) for page in pages),
            F.max(F.when(star.is_play(), relative_ms)).alias("last_play"),
            F.max(F.when(star.is_play() & star.is_free(), relative_ms)).alias(
                "last_free_play"
            ),
        )
    )


def _build_feature_snapshots(
    daily_activity: DataFrame, offsets: tuple[int, ...]
) -> DataFrame:
    """Build lookback ``features`` and label-window counts for each user and snapshot offset."""
    relative_day = F.col("day") - F.col("offset")

    def sum_over_days(values: Column, first_day: int, last_day: int = -1) -> Column:
        return F.zeroifnull(
            F.sum(F.when(relative_day.between(first_day, last_day), values))
        )

    def get_latest_time(name: str) -> Column:
        return F.max(
            F.when(
                relative_day < 0, F.col(name) - F.col("offset").cast("bigint") * DAY_MS
            )
        )

    plays = F.col(star.PLAY_PAGE)
    active_flag = F.lit(1)
    idle_days = -get_latest_time("last_play") / DAY_MS
    raw_features = [
        idle_days,
        # Expected active days since the last play, given the user's recent activity rate.
        idle_days * sum_over_days(active_flag, -HORIZON_DAYS) / HORIZON_DAYS,
        *(
            sum_over_days(values, -days)
            for values in (plays, active_flag)
            for days in (7, HORIZON_DAYS)
        ),
        *(sum_over_days(F.col(page), -HORIZON_DAYS) for page in SIGNAL_PAGES),
    ]
    return (
        daily_activity.withColumn("offset", F.explode(F.lit(list(offsets))))
        .groupBy("user_id", "offset")
        .agg(
            F.array(*map(F.log1p, raw_features)).alias("features"),
            get_latest_time("last_play").alias("last_play"),
            get_latest_time("last_free_play").alias("last_free_play"),
            sum_over_days(plays, 0, HORIZON_DAYS - 1).alias("later_plays"),
            sum_over_days(F.col(star.UPGRADE_PAGE), 0, HORIZON_DAYS - 1).alias(
                "later_upgrades"
            ),
        )
    )
