"""Run the models on a directory of exported tables and log their evaluation metrics."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.times import to_epoch_millis, millis_to_timestamp
from playmart.learning import embeddings, forecast, propensity, recommend, segments
from playmart.model import EVENTS, SONGPLAYS
from playmart.sources.dataset import Dataset
from playmart.sources.scratch import materialize

log = logging.getLogger(__name__)


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Recommend ten unheard songs per listener, based on stored plays before ``cutoff``."""
    plays = Dataset(spark, data_dir).read(SONGPLAYS)
    is_training = F.col("start_time") < millis_to_timestamp(
        F.lit(to_epoch_millis(cutoff))
    )
    interactions = recommend.get_user_song_interactions(plays.filter(is_training))
    recs = materialize(recommend.recommend(interactions))
    log.info(
        "Later plays give %s",
        recommend.compute_hit_rates(interactions, recs, plays.filter(~is_training)),
    )
    return recs


def predict_listener_churn(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 12, 23)
) -> DataFrame:
    """Return each recently active listener's four-week churn probability and observed outcome."""
    predictions = propensity.backtest(
        Dataset(spark, data_dir).read(EVENTS), propensity.CHURN, cutoff
    )
    log.info(
        "Ranking quality of the churn scores: %s",
        propensity.compute_roc_auc(predictions),
    )
    return predictions.toDF("user_id", "churn_score", "churned")


def predict_upgrades(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 12, 23)
) -> DataFrame:
    """Return each free-tier listener's four-week upgrade probability and observed outcome."""
    predictions = propensity.backtest(
        Dataset(spark, data_dir).read(EVENTS), propensity.UPGRADE, cutoff
    )
    log.info(
        "Ranking quality of the upgrade scores: %s",
        propensity.compute_roc_auc(predictions),
    )
    return predictions.toDF("user_id", "upgrade_score", "upgraded")


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular listeners into four segments by the time of day they listen."""
    assignments = segments.segment_listeners(Dataset(spark, data_dir).read(SONGPLAYS))
    for centroid in sorted(segments.compute_segment_centroids(assignments).collect()):
        log.info("Segment centre: %s", centroid.asDict())
    return assignments


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 1, 13)
) -> DataFrame:
    """Return forecast and actual hourly plays for the week starting at ``cutoff``."""
    weekly_forecast = forecast.forecast_week(
        Dataset(spark, data_dir).read(EVENTS), cutoff
    )
    log.info(
        "Mean absolute errors: %s",
        forecast.compute_forecast_errors(weekly_forecast).asDict(),
    )
    return weekly_forecast


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train song embeddings on the sequence of stored plays in each session."""
    return embeddings.train_song_embeddings(Dataset(spark, data_dir).read(SONGPLAYS))
