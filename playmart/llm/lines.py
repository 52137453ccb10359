"""Deduplicate lines across a corpus, using winnowing for long runs and exact lookup for the rest.

Winnowing keeps the minimum hash of each window as a fingerprint (Schleimer, Wilkerson and Aiken,
SIGMOD 2003). Identical runs at least one window long are guaranteed to share a fingerprint.
Shorter duplicates may not, so lines outside the long duplicate runs are looked up individually.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.arrays import coverage_mask
from playmart.llm.blocks import (
    BLOCK_BYTES,
    AggregateRequest,
    flag_repeated_keys,
    with_corpus_aggregates,
)
from playmart.llm.units import SPANS_TYPE, TextUnits

# Minimum run length, in lines, that is detected by fingerprinting.
WINDOW_LINES = 3


def winnow(hashes: np.ndarray, starts: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the rightmost minimum hash in each window beginning at ``starts``."""
    min_idx = starts
    for offset in range(1, window_size):
        min_idx = np.where(
            hashes[starts + offset] <= hashes[min_idx], starts + offset, min_idx
        )
    return min_idx


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 1, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove duplicate lines across the corpus, keeping the first occurrence.

    Occurrences are ordered by document id, then by position. Lines are compared without leading or
    trailing whitespace; blank lines are not counted and do not break a run. Only duplicate runs of
    at least ``min_run`` lines are removed. Returns the documents with the deduplicated ``text``,
    plus ``n_lines`` (before removal), ``n_removed`` and ``removed`` (the ``start`` and ``length``
    of each removed run, in lines).

    Positions are bucketed by fingerprint. A match extends in both directions to every window that
    selected the fingerprint, and overlapping windows merge into runs. Each is compared only with
    its first occurrence, so a footer on a million pages needs no pairwise comparisons. The same
    applies to duplicates shorter than a window, which are found by a final aggregation.

    Null texts become empty strings, and texts are never truncated. Rows with a null id are
    dropped, and duplicate ids keep the maximum text. Other columns pass through unless an output
    column overwrites them. Empty input returns an empty result.
    """
    if min_run < 1:
        raise ValueError("A run holds at least one line")
    window_size = max(min_run, WINDOW_LINES)

    def deduplicate_block(doc_ids: np.ndarray, texts: pa.LargeStringArray):
        lines = TextUnits(texts, lines=True)

        def find_duplicate_runs(starts: np.ndarray, length: int):
            keys, tags = (lines.window_hashes(starts, length, seed) for seed in (1, 2))
            is_duplicate = yield from flag_repeated_keys(
                keys, doc_ids[lines.owner[starts]], tags
            )
            return starts[is_duplicate]

        starts = np.flatnonzero(lines.fits(window_size))
        fingerprint_positions, inverse = np.unique(
            winnow(lines.hashes, starts, window_size), return_inverse=True
        )
        fingerprint_counts = yield AggregateRequest(lines.hashes[fingerprint_positions])

        long_starts = yield from find_duplicate_runs(
            starts[fingerprint_counts[inverse] > 1], window_size
        )
        removal_mask = coverage_mask(long_starts, window_size, len(lines))
        if min_run < window_size:
            # A run inside a duplicate window cannot be a first occurrence, so it is safe to skip.
            is_covered = coverage_mask(
                long_starts, window_size - min_run + 1, len(lines)
            )
            short_starts = yield from find_duplicate_runs(
                np.flatnonzero(lines.fits(min_run) & ~is_covered), min_run
            )
            removal_mask |= coverage_mask(short_starts, min_run, len(lines))
        return lines.without(removal_mask)

    reducers = (
        (np.add, np.minimum, np.minimum)
        if min_run < window_size
        else (np.add, np.minimum)
    )
    output_schema = (
        f"text string, n_lines bigint, n_removed bigint, removed {SPANS_TYPE}"
    )
    return with_corpus_aggregates(
        docs, deduplicate_block, reducers, output_schema, block_bytes
    )
