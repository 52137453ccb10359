"""Similarity and clustering queries that run on a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.discovery import affinity, communities, duplicates, flow
from playmart.model import CATALOGUE, EVENTS, SONGPLAYS
from playmart.sources.dataset import Dataset


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staged artist ids that refer to the same artist."""
    return duplicates.cluster_duplicate_artists(
        Dataset(spark, data_dir).read(CATALOGUE)
    )


def duplicate_recording_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staged song ids that refer to the same recording, with total plays per cluster."""
    dataset = Dataset(spark, data_dir)
    return duplicates.cluster_duplicate_recordings(
        dataset.read(CATALOGUE), dataset.read(SONGPLAYS)
    )


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each song's ten most similar songs by session overlap."""
    return affinity.find_similar_songs(Dataset(spark, data_dir).read(SONGPLAYS))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four artists that co-occur in at least five sessions."""
    return affinity.find_frequent_artist_sets(Dataset(spark, data_dir).read(SONGPLAYS))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who listen to similar sets of artists."""
    return affinity.find_similar_listeners(Dataset(spark, data_dir).read(EVENTS))


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's PageRank in the song-to-song transition graph."""
    return flow.compute_song_pagerank(Dataset(spark, data_dir).read(SONGPLAYS))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into communities based on shared listeners."""
    return communities.find_artist_communities(Dataset(spark, data_dir).read(SONGPLAYS))
