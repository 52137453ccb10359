"""Exact substring deduplication using difference-cover anchors.

A difference cover modulo ``v`` is a set of about ``sqrt(v)`` residues whose differences take every
value modulo ``v``. For any two positions, some common shift smaller than ``v`` therefore puts both
on the cover (Burkhardt and Kärkkäinen, CPM 2003). Short *anchors* are hashed only at cover
positions, yet any two occurrences of a window still share an anchor at the same offset.
"""

from __future__ import annotations

from itertools import combinations, count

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

# These periods, q*q + q + 1, have perfect covers of q + 1 residues, the sparsest possible.
_PERIODS = (1, 3, 7, 13, 21, 31)


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences take every value modulo ``period``."""
    # Two members must differ by one, and a shifted cover is still a cover, so fix 0 and 1.
    fixed = tuple(range(min(period, 2)))
    for n_extra in count():
        for extra_residues in combinations(range(2, period), n_extra):
            cover = fixed + extra_residues
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    keep_first: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within a document, and duplicates are detected
    on the original input. Returns the documents with the remaining ``text``, plus ``n_words``
    (before removal), ``n_removed`` and ``removed``: each removed span's ``start`` and ``length`` in
    words. With ``keep_first``, a window is removed only if it has an earlier occurrence, either in
    a document with a smaller id or earlier in the same document.

    Anchors are counted across the corpus, and repeated ones are expanded in both directions to
    their enclosing windows. These are compared by counting hashes, so even a passage found in a
    million documents generates no candidate pairs.

    Null texts become empty, and texts shorter than ``window`` words are unchanged even if
    duplicated. Texts are never truncated. Rows with a null id are dropped, and rows with the same
    id are deduplicated to the greatest text. Other columns pass through unless an output column
    replaces them. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    # Keep anchors longer than a third of the window so that few repeat by chance.
    period = max(
        period for period in _PERIODS if period == 1 or 3 * period <= 2 * window
    )
    anchor_size = window - period + 1
    on_cover = np.isin(np.arange(period), difference_cover(period))

    def process_block(doc_ids: np.ndarray, texts: pa.LargeStringArray):
        words = TextUnits(texts)
        anchor_starts = np.flatnonzero(
            on_cover[words.place % period] & words.fits(anchor_size)
        )
        anchor_counts = yield AggregateRequest(
            words.window_hashes(anchor_starts, anchor_size)
        )

        candidate_mask = coverage_mask(
            anchor_starts[anchor_counts > 1] - (period - 1), period, len(words)
        )
        starts = np.flatnonzero(candidate_mask & words.fits(window))
        keys, tags = (words.window_hashes(starts, window, seed) for seed in (1, 2))
        if keep_first:
            is_duplicate = yield from flag_repeated_keys(
                keys, doc_ids[words.owner[starts]], tags
            )
        else:
            is_duplicate = (yield AggregateRequest(keys, tags=tags)) > 1
        return words.without(coverage_mask(starts[is_duplicate], window, len(words)))

    output_schema = (
        f"text string, n_words bigint, n_removed bigint, removed {SPANS_TYPE}"
    )
    reducers = np.add, np.minimum if keep_first else np.add
    return with_corpus_aggregates(
        docs, process_block, reducers, output_schema, block_bytes
    )
