"""Song embeddings, in which songs played in similar contexts have similar vectors.

The embeddings factorise the song co-occurrence matrix, as skip-gram models do implicitly (Levy and
Goldberg, "Neural Word Embedding as Implicit Matrix Factorization", 2014). ALS is used because it
distributes the vectors across the cluster, whereas Spark's Word2Vec keeps them all on one machine.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.discovery.flow import build_play_sequences
from playmart.operators.joins import skewed_join
from playmart.operators.numbering import number_rows
from playmart.sources.scratch import checkpoint, materialize

CONFIDENCE = 20.0
REG_PARAM = 0.1
PAIRS_PER_BLOCK = 2_000_000


def compute_cooccurrence_weights(songplays: DataFrame, window_size: int) -> DataFrame:
    """Compute the co-occurrence ``weight`` of each ``song`` and ``neighbour``, in both directions.

    Plays ``d`` positions apart in a session contribute ``1 / (d + 1)``. Each play is also paired
    with itself, so a song that is only ever played alone still gets an embedding.
    """
    context = F.posexplode(F.array_prepend("recent_song_id", F.col("song_id")))
    pairs = build_play_sequences(songplays, window_size).select(
        "song_id", context.alias("apart", "other")
    )
    symmetric_pairs = F.array(
        F.struct(F.col("song_id").alias("song"), F.col("other").alias("neighbour")),
        F.struct(F.col("other").alias("song"), F.col("song_id").alias("neighbour")),
    )
    return (
        pairs.filter(F.isnotnull("other"))
        .select(F.inline(F.array_distinct(symmetric_pairs)), "apart")
        .groupBy("song", "neighbour")
        .agg(F.sum(1 / (F.col("apart") + 1)).alias("weight"))
    )


def train_song_embeddings(
    songplays: DataFrame,
    size: int = 16,
    window_size: int = 3,
    iterations: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Train a ``size``-dimensional ``embedding`` for each ``song_id`` played in a session.

    Embeddings are L2-normalised, so the dot product of two is their cosine similarity.
    """
    weights = materialize(compute_cooccurrence_weights(songplays, window_size))
    songs = weights.filter(F.col("song") == F.col("neighbour")).selectExpr(
        "song AS song_id"
    )
    pair_count = weights.count()
    if not pair_count:
        return songs.withColumn("embedding", F.lit(None).cast("array<float>"))

    song_index = number_rows(songs, [F.asc("song_id")], "id")
    ratings = skewed_join(weights, song_index.toDF("song", "item"), ["song"])
    ratings = skewed_join(ratings, song_index.toDF("neighbour", "user"), ["neighbour"])
    ratings = ratings.select("user", "item", F.log1p("weight").alias("rating"))
    cores = songplays.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=size, maxIter=iterations, regParam=REG_PARAM, alpha=CONFIDENCE, seed=seed
    )
    als.setImplicitPrefs(True).setNumBlocks(
        max(cores, math.ceil(pair_count / PAIRS_PER_BLOCK))
    )
    # Checkpoint to keep the row order deterministic if blocks are recomputed after executor loss.
    factors = als.fit(checkpoint(ratings)).itemFactors

    l2_norm = F.sqrt(
        F.aggregate("features", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )
    unit_vector = F.transform(
        "features", lambda x: F.zeroifnull(F.try_divide(x, "length")).cast("float")
    )
    return (
        factors.withColumn("length", l2_norm)
        .join(song_index, "id")
        .select("song_id", unit_vector.alias("embedding"))
    )


def build_playlist(embeddings: DataFrame, song_id: str, length: int = 20) -> DataFrame:
    """Return the ``length`` other songs closest to ``song_id``, by descending ``similarity``."""
    seed_song = embeddings.filter(F.col("song_id") == song_id).first()
    if seed_song is None:
        raise LookupError(f"No embedding of {song_id}")
    products = F.zip_with("embedding", F.lit(seed_song.embedding), lambda x, y: x * y)
    similarity = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    candidates = embeddings.filter(F.col("song_id") != song_id)
    scored = candidates.select("song_id", similarity.alias("similarity"))
    return scored.orderBy(F.desc("similarity"), "song_id").limit(length)
