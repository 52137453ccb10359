"""Connected components of a graph of document ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.graphs import components
from playmart.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def find_connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the first two columns of ``links`` to the smallest id in its component.

    The edges are first hashed into buckets of bounded size and each bucket is contracted to star
    graphs, which eliminates most of the subsequent join iterations.
    """
    links = materialize(links.select(*links.columns[:2]).toDF("one", "other"))
    num_buckets = 1 + links.count() // links_per_task
    bucketed_df = links.withColumn(
        "share", F.pmod(F.xxhash64("one", "other"), F.lit(num_buckets))
    )
    return components(
        bucketed_df.groupBy("share").applyInArrow(
            _contract_to_stars, "node bigint, root bigint"
        )
    )


def _contract_to_stars(links: pa.Table) -> pa.Table:
    ids = np.stack([links["one"].to_numpy(), links["other"].to_numpy()])
    nodes, endpoints = np.unique(ids, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return pa.table({"node": nodes, "root": nodes[root]})
