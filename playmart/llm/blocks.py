"""Compute corpus-wide aggregates for each document's hashes without creating a row per hash.

Documents are hash-partitioned by id into blocks of a few megabytes. Each block pre-aggregates its
hashes and sends them as packed arrays to hash buckets, which respond with corpus-wide totals.
The text is shuffled only once regardless of the number of aggregation rounds, and even a hot key
adds at most one entry per block to its bucket. If there are too many blocks for one task, their
requests are partially aggregated first.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.arrays import (
    to_binary_array,
    to_large_string_array,
    sizes_to_offsets,
    find_run_offsets,
    get_text_buffers,
)
from playmart.llm.frames import (
    ddl_to_arrow_schema,
    column,
    deduplicate_by_key,
    valid_utf8_text,
)
from playmart.operators.joins import union_all

# Target bytes of text per block. Processing a block takes about 40 times as much memory.
BLOCK_BYTES = 2 << 20

# Minimum block size when splitting a small corpus for parallelism.
_MIN_BLOCK_BYTES = 256 << 10

# Maximum number of blocks (2 TB of text) whose requests to a bucket are handled by one task.
BLOCKS_PER_PART = 1_000_000

_REQUEST_SCHEMA = "block int, bucket int, tags binary, values binary"
_RESPONSE_SCHEMA = "block int, bucket int, totals binary"


class AggregateRequest(NamedTuple):
    """A block's request to aggregate ``values`` by key across the corpus.

    ``keys`` are 64-bit hashes, and ``values`` default to ones. A key's upper 32 bits select its
    bucket and its lower 32 bits identify it there. About one key in 5,000 collides, which is
    acceptable for filters. For exact results, pass a second 64-bit hash as ``tags``. Buckets don't
    grow with the corpus, so the collision probability is then below 1e-13 per key at any scale.
    """

    keys: np.ndarray
    values: np.ndarray | None = None
    tags: np.ndarray | None = None


# Takes a block's ids in ascending order and their texts. Yields aggregate requests, receives the
# total for each requested key, and returns one array per output column.
BlockProcessor = Callable[
    [np.ndarray, pa.LargeStringArray], Generator[AggregateRequest, np.ndarray, Sequence]
]


def flag_repeated_keys(
    keys: np.ndarray, doc_ids: np.ndarray, tags: np.ndarray
) -> Generator[AggregateRequest, np.ndarray, np.ndarray]:
    """Flag keys that also occur earlier in the same document or in one with a smaller id.

    ``keys`` are in document order, and ``doc_ids`` gives each key's document. Yields one request,
    which must be reduced with ``np.minimum``.
    """
    min_doc_ids = yield AggregateRequest(keys, doc_ids, tags)
    # Blocks are sorted by id, so a key's first occurrence overall is also the first in its block.
    is_block_duplicate = np.ones(len(keys), bool)
    is_block_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_block_duplicate | (doc_ids != min_doc_ids)


def with_corpus_aggregates(
    docs: DataFrame,
    processor: BlockProcessor,
    reducers: Sequence[np.ufunc],
    columns_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply :func:`deduplicate_by_key`, then add the output of ``processor`` as ``columns_ddl``.

    ``reducers`` specifies ``np.add`` or ``np.minimum`` for each request that ``processor`` yields.
    Tasks share no state: ``processor`` is replayed for each round, so it must be deterministic.
    """
    docs = deduplicate_by_key(docs)
    num_blocks = _block_count(docs, block_bytes)
    blocks_df = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).cast("int").alias("block"),
        F.col("doc_id").cast("bigint"),
        valid_utf8_text().alias("text"),
        F.struct(*(column(name) for name in docs.columns if name != "text")).alias(
            "carried"
        ),
    )
    responses: list[DataFrame] = []
    for round_idx, reducer in enumerate(reducers):
        requests = _map_blocks(
            blocks_df,
            responses,
            _make_request_step(processor, reducer, num_blocks),
            _REQUEST_SCHEMA,
        )
        responses.append(
            _aggregate_requests(requests, reducer, num_blocks).withColumn(
                "tally", F.lit(round_idx)
            )
        )

    added_schema = StructType.fromDDL(columns_ddl)
    result_schema = StructType(
        [*added_schema, blocks_df.schema["carried"]]
    ).toNullable()
    arrow_schema = to_arrow_schema(result_schema)

    def finalize_block(block: pa.Table, prior_totals: list[np.ndarray]) -> pa.Table:
        return pa.table(
            [
                *_replay_processor(processor, block, prior_totals, num_blocks),
                block["carried"],
            ],
            schema=arrow_schema,
        )

    passthrough = {
        name: F.col("carried")[name] for name in docs.columns if name != "text"
    }
    passthrough = {
        name: expr
        for name, expr in passthrough.items()
        if name.lower() not in added_schema.names
    }
    output_cols = passthrough | {name: F.col(name) for name in added_schema.names}
    output_names = [
        name
        for name in dict.fromkeys([*docs.columns, *added_schema.names])
        if name in output_cols
    ]
    result_df = _map_blocks(blocks_df, responses, finalize_block, result_schema)
    return result_df.select(*(output_cols[name].alias(name) for name in output_names))


def _block_count(docs: DataFrame, block_bytes: int) -> int:
    row_bytes = F.zeroifnull(F.octet_length("text")) + 16
    total_bytes = docs.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        ceil(total_bytes / block_bytes),
        min(2 * cores, total_bytes // _MIN_BLOCK_BYTES),
    )


def _map_blocks(
    df: DataFrame,
    responses: Sequence[DataFrame],
    step: Callable[[pa.Table, list[np.ndarray]], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``step`` to each block and its totals from previous aggregation rounds."""
    blocks = _realias_columns(df).groupBy("block")
    if not responses:
        return blocks.applyInArrow(
            lambda block: step(block.sort_by("doc_id"), []), schema
        )
    rounds = range(len(responses))

    def apply_step(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        by_round = [
            block_responses.filter(pc.equal(block_responses["tally"], i)).sort_by(
                "bucket"
            )
            for i in rounds
        ]
        return step(
            block.sort_by("doc_id"),
            [_unpack_payloads(table["totals"], np.int64) for table in by_round],
        )

    return blocks.cogroup(union_all(responses).groupBy("block")).applyInArrow(
        apply_step, schema
    )


def _replay_processor(
    processor: BlockProcessor,
    block: pa.Table,
    prior_totals: list[np.ndarray],
    num_buckets: int,
):
    """Replay ``processor`` through completed rounds and return its next request or final result."""
    # Workers are reused, and Arrow's allocator retains memory freed by earlier tasks.
    pa.default_memory_pool().release_unused()
    generator = processor(
        block["doc_id"].to_numpy(), to_large_string_array(block["text"])
    )
    try:
        request = next(generator)
        for totals in prior_totals:
            order, run_offsets, bucket_order, _ = _bucket_keys(
                request.keys, num_buckets
            )
            run_totals = np.empty(len(bucket_order), np.int64)
            run_totals[bucket_order] = totals
            request = generator.send(_expand_run_values(run_totals, order, run_offsets))
    except StopIteration as stop:
        return stop.value
    return request


def _bucket_keys(keys: np.ndarray, num_buckets: int) -> tuple[np.ndarray, ...]:
    """Return key sort order, equal-key run offsets, run indices by bucket, and their bucket ids."""
    order = np.argsort(keys)
    run_offsets = find_run_offsets(keys[order])
    bucket_ids = ((keys[order[run_offsets[:-1]]] >> 32) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    bucket_order = np.argsort(bucket_ids, kind="stable")
    return order, run_offsets, bucket_order, bucket_ids[bucket_order]


def _make_request_step(
    processor: BlockProcessor, reducer: np.ufunc, num_buckets: int
) -> Callable:
    schema = ddl_to_arrow_schema(_REQUEST_SCHEMA)

    def build_requests(block: pa.Table, prior_totals: list[np.ndarray]) -> pa.Table:
        keys, values, tags = _replay_processor(
            processor, block, prior_totals, num_buckets
        )
        values = np.ones(len(keys), np.int64) if values is None else values
        tags = keys.astype(np.uint32) if tags is None else tags
        order, run_offsets, bucket_order, bucket_ids = _bucket_keys(keys, num_buckets)
        payload_offsets = find_run_offsets(bucket_ids)
        arrays = [
            np.full(len(payload_offsets) - 1, block["block"][0].as_py()),
            bucket_ids[payload_offsets[:-1]],
            to_binary_array(tags[order[run_offsets[bucket_order]]], payload_offsets),
            to_binary_array(
                reducer.reduceat(values[order], run_offsets[:-1])[bucket_order],
                payload_offsets,
            ),
        ]
        return pa.table(arrays, schema=schema)

    return build_requests


def _aggregate_requests(
    requests: DataFrame, reducer: np.ufunc, num_blocks: int
) -> DataFrame:
    """Return one response per request, with totals packed in the same order as its tags."""
    request_schema = ddl_to_arrow_schema(_REQUEST_SCHEMA)
    response_schema = ddl_to_arrow_schema(_RESPONSE_SCHEMA)

    def build_responses(group: pa.Table, global_totals: pa.Table | None) -> pa.Table:
        _, totals, order, run_offsets = _reduce_by_tag(group, reducer)
        totals = (
            totals
            if global_totals is None
            else _unpack_payloads(global_totals["totals"], np.int64)
        )
        payload_offsets = sizes_to_offsets(
            pc.binary_length(group["values"]).to_numpy() // totals.itemsize
        )
        payloads = to_binary_array(
            _expand_run_values(totals, order, run_offsets), payload_offsets
        )
        return pa.table(
            [group["block"], group["bucket"], payloads], schema=response_schema
        )

    def merge_requests(group: pa.Table) -> pa.Table:
        payloads = [[array.tobytes()] for array in _reduce_by_tag(group, reducer)[:2]]
        return pa.table(
            [group["part"][:1], group["bucket"][:1], *payloads], schema=request_schema
        )

    if num_blocks <= BLOCKS_PER_PART:
        return requests.groupBy("bucket").applyInArrow(
            lambda group: build_responses(group, None), _RESPONSE_SCHEMA
        )
    num_parts = ceil(num_blocks / BLOCKS_PER_PART)
    salted = requests.withColumn("part", F.col("block") % num_parts)
    partial_totals = (
        _realias_columns(salted)
        .groupBy("bucket", "part")
        .applyInArrow(merge_requests, _REQUEST_SCHEMA)
    )
    global_totals = _aggregate_requests(partial_totals, reducer, num_parts).groupBy(
        "bucket", "block"
    )
    return (
        _realias_columns(salted)
        .groupBy("bucket", "part")
        .cogroup(global_totals)
        .applyInArrow(build_responses, _RESPONSE_SCHEMA)
    )


def _reduce_by_tag(requests: pa.Table, reducer: np.ufunc) -> tuple[np.ndarray, ...]:
    """Return sorted distinct tags, their totals, the tag sort order, and equal-tag run offsets."""
    values = _unpack_payloads(requests["values"], np.int64)
    tags = _unpack_payloads(requests["tags"], np.uint8)
    tags = tags.view(f"u{len(tags) // len(values)}")
    order = np.argsort(tags)
    run_offsets = find_run_offsets(tags[order])
    return (
        tags[order[run_offsets[:-1]]],
        reducer.reduceat(values[order], run_offsets[:-1]),
        order,
        run_offsets,
    )


def _realias_columns(df: DataFrame) -> DataFrame:
    """Re-alias all columns to avoid an ambiguous self-join while still reusing the shuffle."""
    return df.select(*(F.col(name).alias(name) for name in df.columns))


def _expand_run_values(
    run_values: np.ndarray, order: np.ndarray, run_offsets: np.ndarray
) -> np.ndarray:
    """Expand per-run values to one value per element, undoing the sort given by ``order``."""
    values = np.empty(len(order), run_values.dtype)
    values[order] = np.repeat(run_values, np.diff(run_offsets))
    return values


def _unpack_payloads(payloads: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return get_text_buffers(payloads.cast(pa.large_binary()).combine_chunks())[0].view(
        dtype
    )
