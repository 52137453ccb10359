"""Community detection on the listener-artist graph, as a proxy for the catalogue's missing genres.

Each artist starts in its own community. Label propagation alternates between listeners and artists,
assigning each node to the community where its edge count most exceeds the expected count.
Communities then merge into larger ones with which they share more edges than expected. Both steps
increase modularity (Liu and Murata, "An efficient algorithm for optimizing bipartite modularity in
bipartite networks", 2010). Only listener-artist edges are needed; artist pairs are never generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import shuffled_join
from playmart.operators.ranking import first_per_group
from playmart.sources.scratch import materialize

# Stop when an iteration improves modularity (which is at most 1) by less than this.
CONVERGENCE_TOLERANCE = 1e-4


def find_communities(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the listener and artist ``community`` assignments for deduplicated ``edges``.

    ``links`` is a node's degree, and ``loyalty`` is the fraction of its edges within its community.
    The number of communities is determined by the data.
    """
    edges = materialize(edges.select("user_id", "artist_id"))
    edge_count = max(edges.count(), 1)
    listeners, artists = (
        materialize(edges.groupBy(node_col).agg(F.count("*").alias("links")))
        for node_col in edges.columns
    )
    # Attach both endpoint degrees to each edge to save two joins per iteration.
    for node_col, degrees in (("user_id", listeners), ("artist_id", artists)):
        edges = shuffled_join(
            edges, degrees.withColumnRenamed("links", f"{node_col}_links"), [node_col]
        )
    edges = materialize(edges)
    artist_labels = artists.withColumn("community", F.col("artist_id"))
    best_assignments, best_modularity = None, -1.0
    while True:
        listeners = _reassign_communities(
            edges, "user_id", artist_labels, "artist_id", edge_count
        )
        artists = _reassign_communities(
            edges, "artist_id", listeners, "user_id", edge_count
        )
        modularity = (artists.agg(F.sum("gain")).first()[0] or 0) / edge_count
        if modularity > best_modularity:
            best_assignments = listeners, artists
        if modularity < best_modularity + CONVERGENCE_TOLERANCE:
            return best_assignments
        best_modularity = modularity
        artist_labels = _merged(edges, listeners, artists, edge_count)


def find_artist_communities(songplays: DataFrame) -> DataFrame:
    """Return each played artist's community, identified by its artist with the most listeners."""
    user_artists = songplays.filter(F.isnotnull("artist_id")).select(
        "user_id", "artist_id"
    )
    _, artists = find_communities(user_artists.distinct())
    top_artist = F.min(F.struct(-F.col("links"), "artist_id"))["artist_id"].alias(
        "community_id"
    )
    summary = artists.groupBy("community").agg(
        top_artist, F.count("*").alias("community_size")
    )
    return shuffled_join(artists, summary, ["community"]).selectExpr(
        "artist_id", "community_id", "community_size", "links AS listeners", "loyalty"
    )


def _reassign_communities(
    edges: DataFrame,
    node_col: str,
    neighbours: DataFrame,
    neighbour_col: str,
    edge_count: int,
) -> DataFrame:
    """Assign each ``node_col`` node to the adjacent community with the highest modularity gain."""
    labels = shuffled_join(
        neighbours.select(neighbour_col, "community"),
        _compute_community_volumes(neighbours),
        ["community"],
    )
    labelled_edges = shuffled_join(
        edges.withColumnRenamed(f"{node_col}_links", "links"), labels, [neighbour_col]
    )
    votes = labelled_edges.groupBy(node_col, "links", "community", "volume").agg(
        F.count("*").alias("votes")
    )
    votes = votes.withColumn(
        "gain", F.col("votes") - F.col("links") * (F.col("volume") / edge_count)
    )
    assignments = first_per_group(
        votes, [node_col], [F.desc("gain"), F.asc("community")]
    )
    loyalty = (F.col("votes") / F.col("links")).alias("loyalty")
    return materialize(
        assignments.select(node_col, "links", "community", "gain", loyalty)
    )


def _merged(
    edges: DataFrame, listeners: DataFrame, artists: DataFrame, edge_count: int
) -> DataFrame:
    """Merge communities and return the relabelled artists.

    A community merges into the neighbour with the highest positive modularity gain, provided that
    neighbour is larger and has no proposed merge of its own.
    """
    labelled_edges = shuffled_join(
        edges, listeners.selectExpr("user_id", "community AS one"), ["user_id"]
    )
    labelled_edges = shuffled_join(
        labelled_edges,
        artists.selectExpr("artist_id", "community AS two"),
        ["artist_id"],
    )
    symmetric_pairs = (
        "inline(array((one, two), (two AS one, one AS two))) AS (community, partner)"
    )
    community_edges = (
        labelled_edges.filter("one != two")
        .selectExpr(symmetric_pairs)
        .groupBy("community", "partner")
        .count()
    )

    artist_volumes = _compute_community_volumes(artists).withColumnRenamed(
        "volume", "heard"
    )
    volumes = _compute_community_volumes(listeners).join(
        artist_volumes.hint("merge"), "community"
    )
    community_edges = shuffled_join(community_edges, volumes, ["community"])
    community_edges = shuffled_join(
        community_edges, volumes.toDF("partner", "its_volume", "its_heard"), ["partner"]
    )
    gain = F.expr(
        f"count - volume * (its_heard / {edge_count}) - its_volume * (heard / {edge_count})"
    )
    best_partners = first_per_group(
        community_edges.filter(gain > 0), ["community"], [gain.desc(), F.asc("partner")]
    )
    is_larger = (
        "(its_volume + its_heard AS size, community AS id) > (volume + heard, partner)"
    )
    proposed_merges = materialize(
        best_partners.filter(is_larger).select("community", "partner")
    )

    merge_sources = proposed_merges.selectExpr("community AS partner")
    accepted_merges = shuffled_join(
        proposed_merges, merge_sources, ["partner"], "left_anti"
    )
    joined = shuffled_join(artists, accepted_merges, ["community"], "left")
    return joined.select(
        "artist_id", "links", F.coalesce("partner", "community").alias("community")
    )


def _compute_community_volumes(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("community").agg(F.sum("links").alias("volume"))
