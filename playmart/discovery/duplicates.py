"""Entity resolution for catalogue ids that refer to the same artist or recording.

Ids that share a match key are linked to their minimum id rather than pairwise, so a name shared
by thousands of ids produces thousands of edges instead of millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.compare import is_finite
from playmart.functions.text import normalise_text
from playmart.operators.graphs import components
from playmart.operators.joins import skewed_join


def cluster_duplicate_artists(catalogue: DataFrame) -> DataFrame:
    """Transitively cluster artist ids that share a song or a normalised name.

    Return every id with the minimum id of its cluster and the cluster size.
    """
    records = catalogue.filter(F.isnotnull("artist_id"))
    key_values = F.array("song_id", F.nullif(normalise_text("artist_name"), F.lit("")))
    match_keys = records.select(
        "artist_id", F.posexplode(key_values).alias("kind", "trait")
    )
    match_keys = match_keys.filter(F.isnotnull("trait")).distinct()
    min_ids = match_keys.groupBy("kind", "trait").agg(
        F.min("artist_id").alias("smallest")
    )
    edges = skewed_join(match_keys, min_ids, ["kind", "trait"]).select(
        "artist_id", "smallest"
    )

    clusters = components(edges).toDF("artist_id", "cluster_id")
    clusters = skewed_join(
        clusters, clusters.groupBy("cluster_id").count(), ["cluster_id"]
    )
    return (
        records.select("artist_id")
        .distinct()
        .join(clusters, "artist_id", "left")
        .select(
            "artist_id",
            F.coalesce("cluster_id", "artist_id").alias("cluster_id"),
            F.coalesce("count", F.lit(1)).alias("cluster_size"),
        )
    )


def cluster_duplicate_recordings(
    catalogue: DataFrame, songplays: DataFrame, max_seconds: float = 2.0
) -> DataFrame:
    """Transitively cluster song ids matching on title, artist and duration within ``max_seconds``.

    Return only ids that have a duplicate, with their cluster's size and total play count.
    """
    duration = F.col("duration")
    records = (
        catalogue.filter(is_finite(duration))
        .select(
            normalise_text("title").alias("title"),
            normalise_text("artist_name").alias("name"),
            (duration - F.pmod(duration, F.lit(max_seconds))).alias("band"),
            duration,
            "song_id",
        )
        .dropna()
        .distinct()
    )
    # Durations within a band always match; adjacent bands match if their closest durations do.
    band_keys = ["title", "name", "band"]
    bands = records.groupBy(*band_keys).agg(
        F.min("song_id").alias("smallest"),
        F.min(duration).alias("shortest"),
        F.max(duration).alias("longest"),
    )
    intra_band_edges = skewed_join(records, bands, band_keys).select(
        "song_id", "smallest"
    )
    lower_bands = bands.select(
        "title",
        "name",
        (F.col("band") + max_seconds).alias("band"),
        F.col("smallest").alias("song_id"),
        F.col("longest").alias("duration"),
    )
    cross_band_edges = lower_bands.join(bands, band_keys).filter(
        F.col("shortest") - duration <= max_seconds
    )

    edges = intra_band_edges.unionByName(
        cross_band_edges.select(*intra_band_edges.columns)
    )
    clusters = components(edges).toDF("song_id", "cluster_id")
    totals = (
        clusters.join(songplays.groupBy("song_id").count(), "song_id", "left")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("cluster_size"),
            F.zeroifnull(F.sum("count")).alias("cluster_plays"),
        )
    )
    return skewed_join(clusters, totals, ["cluster_id"]).select(
        "song_id", "cluster_id", "cluster_size", "cluster_plays"
    )
