"""Connected components and PageRank as iterative joins and aggregations.

Each iteration is checkpointed to shared storage, which truncates lineage and limits recomputation
after an executor failure to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skewed_join, union_all
from playmart.sources.scratch import checkpoint, materialize

# Target number of edges per task. Nodes with more edges are salted across several tasks.
EDGES_PER_TASK = 50_000


def components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. Self-loops are ignored.

    ``edges`` has two columns of the same orderable type. Alternating large-star and small-star
    steps reduces every component to a star in a number of iterations logarithmic in its size,
    even if it is one long chain (Kiveris et al., "Connected Components in MapReduce and Beyond",
    SoCC 2014). A node's adjacency list is never collected in one place.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    links = materialize(links.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    roots = links.selectExpr("low AS high", "low").distinct()
    return links.unionByName(roots).toDF("node", "component")


def _smallest_neighbours(links: DataFrame, key_alias: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    joined = skewed_join(links, _smallest_neighbours(links, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skewed_join(links, _smallest_neighbours(links, "high"), ["high"])
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    endpoints = union_all(
        [links.selectExpr("high AS node", "low"), links.selectExpr("low AS node")]
    )
    is_inner = (F.count("low") > 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` after ``iterations`` iterations.

    ``nodes`` must be unique by ``node``, and ``edges`` by ``source`` and ``target``, with a
    ``weight``. Scores start uniform. Dangling nodes (no outgoing edges) redistribute their score
    evenly across all nodes, so the scores always sum to 1.
    """
    edges = edges.withColumnRenamed("source", "node")
    source_stats = edges.groupBy("node").agg(
        F.sum("weight").alias("outflow"),
        F.count("*").alias("degree"),
        F.ceil(F.count("*") / edges_per_task).alias("salts"),
    )
    nodes = materialize(nodes.join(source_stats, "node", "left"))
    totals = nodes.selectExpr(
        "count(*)", "count_if(salts IS NULL)", "zeroifnull(sum(degree))"
    )
    num_nodes, num_dangling, num_edges = totals.first()
    uniform = 1 / max(num_nodes, 1)
    scores = nodes.withColumn("score", F.lit(uniform))
    dangling_mass = num_dangling * uniform

    links = skewed_join(edges, nodes, ["node"]).selectExpr(
        "node",
        "pmod(hash(target), salts) AS salt",
        "target",
        "weight / outflow AS share",
    )
    # Partition and sort the edges once, so each iteration's join only shuffles the scores.
    join_keys = ["node", "salt"]
    shuffle_partitions = int(
        edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(shuffle_partitions, 1 + num_edges // edges_per_task)
    links = (
        links.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        for _ in range(iterations):
            salted = scores.selectExpr(
                "node", "explode(sequence(0, salts - 1)) AS salt", "score"
            )
            contribs = links.join(salted, join_keys).selectExpr(
                "target AS node", "score * share AS got"
            )
            inflow = F.zeroifnull(F.sum("got")) + dangling_mass * uniform
            score = (1 - damping) * uniform + damping * inflow
            per_node = union_all([nodes, contribs]).groupBy("node")
            scores = checkpoint(
                per_node.agg(F.max("salts").alias("salts"), score.alias("score"))
            )
            dangling_mass = (
                scores.filter(F.isnull("salts")).agg(F.sum("score")).first()[0] or 0.0
            )
    finally:
        links.unpersist()
    return scores.select("node", "score")
