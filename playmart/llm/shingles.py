"""Compute each document's word shingle set and its prefixes under several global token orderings."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playmart.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    owners,
    positions_in_lists,
    splitmix64,
)
from playmart.llm.blocks import AggregateRequest, with_corpus_aggregates
from playmart.llm.units import TextUnits

PARITY_WORDS = 8


def build_ordered_shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    orders: int,
    block_bytes: int,
) -> DataFrame:
    """Return one row per document with the columns needed for a similarity join at ``threshold``.

    * ``size``: the number of distinct shingles, called tokens here and stored as 64-bit hashes.
    * ``original``: the smallest id with an identical set, or the document's own id if it is empty.
    * ``parity``: a bitmap in which each token flips one bit. The Hamming distance between two
      bitmaps is a lower bound on the size of the sets' symmetric difference.
    * ``shared``: the tokens that also occur in another set. Only these can be in an intersection.
    * ``prefix_0``, ``prefix_1``, ...: the shared prefix tokens under each of ``orders`` orderings.

    The prefix of a set is its first ``size - ceil(threshold * size) + 1`` tokens; under any given
    ordering, two similar sets share a prefix token. Every ordering starts with the tokens unique
    to one set. Ordering 0 sorts the rest by ascending frequency, and each other ordering by a
    differently seeded hash. The arrays are empty for duplicates and for sets with no shared token
    in their prefix, which is the common case.
    """

    def process_block(doc_ids: np.ndarray, texts: pa.LargeStringArray):
        tokens, offsets = _build_shingle_sets(texts, shingle_size)
        sizes, doc_idx = np.diff(offsets), owners(offsets)
        keys, tags = (_hash_sets(tokens, offsets, seed) for seed in (1, 2))
        canonical_ids = np.where(
            sizes > 0, (yield AggregateRequest(keys, doc_ids, tags)), doc_ids
        )

        is_canonical = (canonical_ids == doc_ids)[doc_idx]
        tokens, doc_idx = tokens[is_canonical], doc_idx[is_canonical]
        frequency = yield AggregateRequest(tokens)

        n_shared = np.bincount(doc_idx[frequency > 1], minlength=len(sizes))
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        n_shared[n_shared < min_overlap] = 0
        n_prefix = np.where(n_shared > 0, n_shared - min_overlap + 1, 0)
        parity = _compute_parity_bitmaps(tokens, doc_idx, n_shared > 0)
        shared_mask = (frequency > 1) & (n_shared > 0)[doc_idx]
        tokens, doc_idx, frequency = (
            tokens[shared_mask],
            doc_idx[shared_mask],
            frequency[shared_mask],
        )

        in_prefix = positions_in_lists(sizes_to_offsets(n_shared)) < n_prefix[doc_idx]
        ranks = [frequency, *(splitmix64(tokens, seed) for seed in range(1, orders))]
        prefixes = [
            tokens[np.lexsort((tokens, rank, doc_idx))][in_prefix] for rank in ranks
        ]
        prefixes = [
            to_list_array(prefix.view(np.int64), sizes_to_offsets(n_prefix))
            for prefix in prefixes
        ]
        shared = to_list_array(tokens.view(np.int64), sizes_to_offsets(n_shared))
        return sizes, canonical_ids, parity, shared, *prefixes

    array_columns = [
        "parity",
        "shared",
        *(f"prefix_{order}" for order in range(orders)),
    ]
    output_schema = "size bigint, original bigint, " + ", ".join(
        f"{name} array<bigint>" for name in array_columns
    )
    texts = docs.select("doc_id", "text")
    return with_corpus_aggregates(
        texts, process_block, (np.minimum, np.add), output_schema, block_bytes
    )


def _build_shingle_sets(
    texts: pa.LargeStringArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
    words = TextUnits(pc.ascii_lower(texts))
    starts = np.flatnonzero(words.fits(shingle_size) | (words.place == 0))
    doc_idx = words.owner[starts]
    tokens = words.window_hashes(starts, np.minimum(words.sizes, shingle_size)[doc_idx])
    # Arrow assigns dictionary codes in order of appearance, so a new value raises the running max.
    codes = (
        pa.array(tokens + splitmix64(doc_idx)).dictionary_encode().indices.to_numpy()
    )
    is_new = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return tokens[is_new], sizes_to_offsets(
        np.bincount(doc_idx[is_new], minlength=len(texts))
    )


def _hash_sets(tokens: np.ndarray, offsets: np.ndarray, seed: int) -> np.ndarray:
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(splitmix64(tokens, seed), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def _compute_parity_bitmaps(
    tokens: np.ndarray, doc_idx: np.ndarray, doc_mask: np.ndarray
) -> pa.ListArray:
    tokens = tokens[doc_mask[doc_idx]]
    row_idx = (np.cumsum(doc_mask) - 1)[doc_idx[doc_mask[doc_idx]]]
    bitmaps = np.zeros((doc_mask.sum(), PARITY_WORDS), np.uint64)
    np.bitwise_xor.at(
        bitmaps, (row_idx, (tokens >> 6) % PARITY_WORDS), 1 << (tokens & 63)
    )
    return to_list_array(
        bitmaps.ravel().view(np.int64), sizes_to_offsets(doc_mask * PARITY_WORDS)
    )
