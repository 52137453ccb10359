"""Song-to-song transitions within listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.compare import all_of, ascending
from playmart.functions.times import to_epoch_hour
from playmart.operators.graphs import pagerank
from playmart.operators.sequences import with_recent
from playmart.sources.scratch import materialize


def build_play_sequences(songplays: DataFrame, look_back: int) -> DataFrame:
    """Return ``song_id`` and ``recent_song_id`` for each distinct matched play.

    ``recent_song_id`` lists the previous ``look_back`` songs in the session, most recent first.
    """
    session_keys = ["user_id", "session_id"]
    plays = songplays.select(*session_keys, "start_time", "song_id")
    plays = plays.filter(all_of(map(F.isnotnull, plays.columns))).distinct()
    hour = to_epoch_hour(F.col("start_time"))
    order_by = ascending("start_time", "song_id")
    sequences = with_recent(plays, session_keys, hour, order_by, "song_id", look_back)
    return sequences.select("song_id", "recent_song_id")


def compute_song_pagerank(songplays: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each song's PageRank, weighting edges by transition count and ignoring self-loops."""
    transitions = materialize(
        build_play_sequences(songplays, look_back=1)
        .groupBy(
            F.col("recent_song_id")[0].alias("source"), F.col("song_id").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    nodes = transitions.select(F.col("target").alias("node")).distinct()
    edges = transitions.filter(F.col("source") != F.col("target"))
    return pagerank(nodes, edges, iterations).withColumnRenamed("node", "song_id")
