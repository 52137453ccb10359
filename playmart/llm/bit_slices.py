"""Arithmetic on a bit-sliced index (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

A *slice* is a bitmap that holds one bit of one attribute for every row in a block. Adding
slices with AND and XOR processes 64 rows per machine word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from playmart.llm.arrays import positions_in_lists, find_run_offsets

WORD_DTYPE = np.dtype("<u8")


class BitSlicedIndex(NamedTuple):
    """A block of integer vectors, with each attribute stored as a delta from its block minimum."""

    least: np.ndarray  # shape: (attributes,)
    slices: np.ndarray  # shape: (bits, attributes, words)


def build_bit_sliced_index(vectors: np.ndarray) -> BitSlicedIndex:
    """Build a bit-sliced index over the rows of a matrix."""
    minima = vectors.min(axis=0)
    deltas = (vectors - minima).astype(WORD_DTYPE).T
    num_bits = max(1, int(deltas.max()).bit_length())
    return BitSlicedIndex(
        minima, np.stack([_pack_bits(deltas >> bit & 1) for bit in range(num_bits)])
    )


def find_top_k_rows(
    index: BitSlicedIndex, queries: np.ndarray, candidate_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, row indices and inner products for each query's top ``k`` candidates.

    Scans the sum slices from the most significant bit down, tracking selected rows and rows tied
    for the remaining slots. Rows still tied at the end have exactly the k-th score, and ties are
    broken by row order. Scores are exact: Python integers are used if int64 could overflow.
    """
    sum_slices = _weighted_sums(index, queries)
    tied = _pack_bits(candidate_mask)
    selected = np.zeros_like(tied)
    for bit_slice in reversed(sum_slices):
        higher = tied & bit_slice
        exceeds_k = (_popcount(selected | higher) > k)[:, None]
        selected = np.where(exceeds_k, selected, selected | higher)
        tied = np.where(exceeds_k, higher, tied ^ higher)

    tied_query_idx, tied_row_idx = _members(tied)
    keep_tied = (
        positions_in_lists(find_run_offsets(tied_query_idx))
        < (k - _popcount(selected))[tied_query_idx]
    )
    query_idx, row_idx = map(
        np.append,
        _members(selected),
        (tied_query_idx[keep_tied], tied_row_idx[keep_tied]),
    )

    max_delta = (1 << len(index.slices)) - 1
    magnitude_bounds = np.abs(index.least.astype(float)) + float(max_delta)
    score_bound = (
        ((np.abs(queries.astype(float)) + 1) * magnitude_bounds).sum(axis=1).max()
    )
    dtype = np.int64 if score_bound < 2.0**62 else object
    weights = queries.astype(dtype)
    minima = index.least.astype(dtype)
    scores = (weights @ minima + np.minimum(weights, 0).sum(axis=1) * max_delta)[
        query_idx
    ]
    for bit, bit_slice in enumerate(sum_slices):
        scores += (
            bit_slice[query_idx, row_idx // 64] >> (row_idx % 64).astype(WORD_DTYPE) & 1
        ).astype(dtype) << bit
    return query_idx, row_idx, scores


def _weighted_sums(index: BitSlicedIndex, queries: np.ndarray) -> list[np.ndarray]:
    """Compute query-row inner products as bit slices (LSB first), up to a per-query constant.

    Each set bit of a weight adds its attribute's slices, shifted by that bit. A negative weight
    adds their complements instead, which keeps all sums non-negative.
    """
    num_bits, num_attrs, num_words = index.slices.shape
    zero_slices = np.zeros((num_bits, 1, num_words), WORD_DTYPE)
    addends = np.concatenate([index.slices, ~index.slices, zero_slices], axis=1)
    addend_idx = np.arange(num_attrs) + num_attrs * (queries < 0)
    weights = np.abs(queries).astype(WORD_DTYPE)
    accumulator = _CarrySaveAccumulator()
    for weight_bit in range(int(weights.max()).bit_length()):
        is_set = weights >> weight_bit & 1
        active_idx = np.sort(np.where(is_set, addend_idx, 2 * num_attrs))[
            :, : is_set.sum(axis=1).max()
        ]
        for value_bit in range(num_bits):
            for indices in active_idx.T:
                accumulator.add(
                    weight_bit + value_bit, addends[value_bit].take(indices, axis=0)
                )
    return accumulator.slices(np.zeros((len(queries), num_words), WORD_DTYPE))


class _CarrySaveAccumulator:
    """Accumulator that buffers up to two bitmaps per bit, costing one full adder per addend."""

    def __init__(self) -> None:
        self._held: list[list[np.ndarray]] = []

    def add(self, bit: int, bitmap: np.ndarray) -> None:
        self._held += [[] for _ in range(bit + 1 - len(self._held))]
        pending = self._held[bit]
        if len(pending) < 2:
            pending.append(bitmap)
            return
        a, b = pending
        partial_sum = a ^ b
        pending[:] = [partial_sum ^ bitmap]
        self.add(bit + 1, (a & b) | (partial_sum & bitmap))

    def slices(self, zeros: np.ndarray) -> list[np.ndarray]:
        for bit, pending in enumerate(self._held):
            if len(pending) != 1:
                self.add(bit, zeros)
        return [pending[0] for pending in self._held]


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(bool), [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        WORD_DTYPE
    )


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _members(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and row index of each set bit, in ascending order."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    set_bits = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little")
    )
    return bitmap_idx[set_bits // 64], word_idx[set_bits // 64] * 64 + set_bits % 64
