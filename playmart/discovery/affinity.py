"""Song and artist co-occurrence within sessions, and listener similarity by shared artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import star
from playmart.operators.baskets import find_frequent_itemsets, find_nearest_items
from playmart.operators.set_similarity import find_similar_sets


def find_similar_songs(songplays: DataFrame, k: int = 10) -> DataFrame:
    """Return each song's top ``k`` neighbours by session overlap (at least two shared sessions)."""
    return find_nearest_items(
        _build_session_baskets(songplays, "song_id"), k
    ).selectExpr(
        "item AS song_id",
        "rank AS similar_rank",
        "other AS other_song_id",
        "shared AS shared_sessions",
        "similarity",
    )


def find_frequent_artist_sets(
    songplays: DataFrame, min_sessions: int = 5, max_size: int = 4
) -> DataFrame:
    """Return sets of up to ``max_size`` artists co-occurring in at least ``min_sessions`` sessions.

    ``support`` is the fraction of sessions containing the set, among those with a known artist.
    The result grows quickly with the input size, so increase ``min_sessions`` accordingly.
    """
    baskets = _build_session_baskets(songplays, "artist_id")
    total_sessions = baskets.select("basket").distinct().agg(F.count("*")).scalar()
    return find_frequent_itemsets(baskets, min_sessions, max_size).select(
        F.col("items").alias("artist_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("session_count"),
        (F.col("baskets") / total_sessions).alias("support"),
    )


def find_similar_listeners(
    events: DataFrame, threshold: float = 0.3, min_artists: int = 5
) -> DataFrame:
    """Return user pairs whose artist sets have a Jaccard similarity of at least ``threshold``."""
    user_artists = star.plays(events, "userid", "artist").selectExpr(
        "userid AS owner", "artist AS member"
    )
    pairs = find_similar_sets(user_artists, threshold, min_artists)
    return pairs.toDF("user_a", "user_b", "shared_artists", "similarity")


def _build_session_baskets(songplays: DataFrame, item_col: str) -> DataFrame:
    """Return one ``(basket, item)`` row per session and distinct non-null value of ``item_col``."""
    valid_plays = songplays.filter(F.isnotnull("session_id") & F.isnotnull(item_col))
    items = valid_plays.select(
        "user_id", "session_id", F.col(item_col).alias("item")
    ).distinct()
    return items.select(F.struct("user_id", "session_id").alias("basket"), "item")
