"""Exact top-k inner-product search over quantised vectors, with a bit-sliced index."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from playmart.llm.arrays import flatten_list_array, owners, positions_in_lists
from playmart.llm.bit_slices import (
    WORD_DTYPE,
    BitSlicedIndex,
    build_bit_sliced_index,
    find_top_k_rows,
)
from playmart.llm.frames import ddl_to_arrow_schema, deduplicate_by_key

ROWS_PER_BLOCK = 32_768
QUERIES_PER_BLOCK = 8192

# Approximate bitmap size of a query batch, in 64-bit words, chosen to fit in the CPU cache.
_WORDS_PER_BATCH = 4096

_INDEX_SCHEMA = "block int, ids binary, least binary, slices binary"
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(vectors: DataFrame, scale: float = 64) -> DataFrame:
    """Quantise each ``embedding`` to an integer ``vector`` using ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped. A scaled component
    that overflows 64 bits raises an error. Rows with a null id are dropped, and duplicate ids keep
    the maximum vector. Only ``vec_id`` and ``vector`` are returned.
    """
    overflow_message = F.format_string(
        "A scaled component of vector %s exceeds 64 bits", "vec_id"
    )

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return F.when(in_range, F.floor(scaled)).otherwise(
            F.raise_error(overflow_message)
        )

    # Spark orders NaN above infinity.
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < inf)
    valid_vectors = deduplicate_by_key(vectors, "vec_id", "embedding").filter(is_finite)
    vector = F.transform("embedding", quantise_component)
    return valid_vectors.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    rows_per_block: int = ROWS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs must come from :func:`quantise`. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Ties go to the smaller id and shorter vectors are zero-padded. A query
    gets fewer than ``k`` rows only if there are too few candidates. Empty input returns an empty
    result. Ranking is exact for vectors of any norm, but the search fails if any of a query's top
    ``k`` scores within a block overflows 64 bits.

    Vectors are indexed once, in blocks. A task searches one index block for one query block and
    emits ``k`` rows per query, so its memory use is independent of table sizes and duplicates.
    """
    num_blocks = _block_count(vectors, rows_per_block)
    return _search_blocks(
        _index_blocks(vectors, num_blocks), num_blocks, queries, k, queries_per_block
    )


def build_index(vectors: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Build a bit-sliced index of quantised vectors, one row per block, for :func:`search_index`."""
    return _index_blocks(vectors, _block_count(vectors, rows_per_block))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Search a stored index like :func:`search_top_k`, without needing the original vectors."""
    num_blocks = 1 + index.agg(F.zeroifnull(F.max("block"))).first()[0]
    return _search_blocks(index, num_blocks, queries, k, queries_per_block)


def _block_count(vectors: DataFrame, rows_per_block: int) -> int:
    return max(1, ceil(vectors.count() / rows_per_block))


def _index_blocks(vectors: DataFrame, num_blocks: int) -> DataFrame:
    index_schema = ddl_to_arrow_schema(_INDEX_SCHEMA)

    def index_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        min_values, slices = build_bit_sliced_index(_to_matrix(table["vector"]))
        arrays = [
            [array.tobytes()]
            for array in (table["vec_id"].to_numpy(), min_values, slices)
        ]
        return pa.table([table["block"][:1], *arrays], schema=index_schema)

    return (
        _assign_hash_blocks(vectors, "block", num_blocks)
        .groupBy("block")
        .applyInArrow(index_block, _INDEX_SCHEMA)
    )


def _search_blocks(
    index: DataFrame,
    num_blocks: int,
    queries: DataFrame,
    k: int,
    queries_per_block: int,
) -> DataFrame:
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = max(
        ceil(queries.count() / queries_per_block), ceil(parallelism / num_blocks)
    )
    hits_schema = ddl_to_arrow_schema(_HITS_SCHEMA)

    def search_tile(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        results = (
            _search_tile(index_table.to_pylist()[0], query_table, k)
            if len(index_table)
            else []
        )
        hits = [pa.record_batch(list(arrays), schema=hits_schema) for arrays in results]
        return pa.Table.from_batches(hits, hits_schema)

    index = _replicate_rows(index, "query_block", num_query_blocks)
    replicated_queries = _replicate_rows(
        _assign_hash_blocks(queries, "query_block", num_query_blocks),
        "block",
        num_blocks,
    )
    hits = (
        _group_by_tile(index, num_blocks)
        .cogroup(_group_by_tile(replicated_queries, num_blocks))
        .applyInArrow(search_tile, _HITS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_hash_blocks(df: DataFrame, col_name: str, num_blocks: int) -> DataFrame:
    return df.withColumn(
        col_name, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    )


def _replicate_rows(df: DataFrame, col_name: str, num_copies: int) -> DataFrame:
    return df.withColumn(
        col_name, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
    )


def _group_by_tile(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group by block pair, partitioning round-robin because byte size is a poor proxy for cost."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_id = F.col("query_block").cast("bigint") * num_blocks + F.col("block")
    partitioned = df.withColumn(
        "task", (tile_id % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")
    return partitioned.groupBy("task", "block", "query_block")


def _search_tile(
    index_row: dict, query_table: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    ids, min_values = (
        np.frombuffer(index_row[name], np.int64) for name in ("ids", "least")
    )
    num_words = ceil(len(ids) / 64)
    slices = np.frombuffer(index_row["slices"], WORD_DTYPE).reshape(
        -1, len(min_values), num_words
    )
    index = BitSlicedIndex(min_values, slices)
    batch_size = max(1, _WORDS_PER_BATCH // num_words)
    for start in range(0, len(query_table), batch_size):
        batch = query_table[start : start + batch_size]
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_matrix(batch["vector"], len(min_values))
        query_idx, row_idx, scores = find_top_k_rows(
            index, queries, query_ids[:, None] != ids, k
        )
        overflows = (scores < -(2**63)) | (scores >= 2**63)
        if overflows.any():
            pair = f"query {query_ids[query_idx[overflows][0]]} and vector {ids[row_idx[overflows][0]]}"
            raise OverflowError(f"The score of {pair} exceeds 64 bits")
        yield query_ids[query_idx], ids[row_idx], scores.astype(np.int64)


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as rows of a zero-padded matrix, truncated to ``width`` columns if given."""
    values, offsets = flatten_list_array(vectors.combine_chunks())
    matrix = np.zeros((len(vectors), max(np.diff(offsets).max(), width or 1)), np.int64)
    matrix[owners(offsets), positions_in_lists(offsets)] = values
    return matrix[:, :width]
