"""Segment listeners by the time of day they listen."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import map_jobs
from playmart.sources.scratch import checkpoint

# Six-hour intervals, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
KMEANS_RUNS = 3


def segment_listeners(
    songplays: DataFrame, num_segments: int = 4, min_plays: int = 10
) -> DataFrame:
    """Return each listener's share of plays per day part and their k-means ``segment``.

    Listeners with fewer than ``min_plays`` plays are excluded; the rest are weighted equally.
    Segments are numbered from 0 in order of mean listening time of day.
    """
    day_part = F.floor(F.hour("start_time") / 6)
    shares = checkpoint(
        songplays.groupBy("user_id")
        .agg(
            F.count("*").alias("plays"),
            *(
                F.avg((day_part == i).cast("double")).alias(name)
                for i, name in enumerate(DAY_PARTS)
            ),
        )
        .filter(F.col("plays") >= min_plays)
        .drop("plays")
    )
    if shares.isEmpty():
        return shares.withColumn("segment", F.lit(0))
    features_df = shares.withColumn("features", array_to_vector(F.array(*DAY_PARTS)))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than segments.
        return KMeans(k=num_segments, seed=seed, maxIter=100, solver="row").fit(
            features_df
        )

    models = map_jobs(songplays.sparkSession, fit, range(KMEANS_RUNS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    mean_day_parts = np.array(best_model.clusterCenters()) @ np.arange(len(DAY_PARTS))
    segment = F.get(F.lit(mean_day_parts.argsort().argsort().tolist()), "prediction")
    return best_model.transform(features_df).select(
        *shares.columns, segment.alias("segment")
    )


def compute_segment_centroids(segments: DataFrame) -> DataFrame:
    """Compute the size and mean day-part shares of each segment from :func:`segment_listeners`."""
    means = (F.avg(name).alias(name) for name in DAY_PARTS)
    return segments.groupBy("segment").agg(F.count("*").alias("listeners"), *means)
