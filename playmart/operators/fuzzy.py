"""An exact edit distance join that avoids all-pairs comparison within large blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skewed_join

# In blocks up to this size, each probe is compared with every entry.
SMALL_BLOCK_ROWS = 32

_SEGMENTS_TYPE = "array<bigint>"


def edit_distance_join(
    probes: DataFrame,
    entries: DataFrame,
    blocking_keys: Sequence[str],
    probe_col: str,
    entry_col: str,
    max_edits: int,
    small_block_rows: int = SMALL_BLOCK_ROWS,
) -> DataFrame:
    """Join probes to entries on ``blocking_keys`` where the edit distance is at most ``max_edits``.

    Adds the distance as ``edits``. Returns every matching pair, possibly with duplicates.

    In a large block, each entry is split into ``max_edits + 1`` segments. At least one segment is
    unaffected by the edits, so a probe is only compared with entries that have a matching segment
    near the same position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    is_large = F.count("*") > small_block_rows
    blocks = entries.groupBy(*blocking_keys).agg(is_large.alias("_is_large"))

    def add_segment_keys(df: DataFrame, segments: Column) -> DataFrame:
        keys = F.when(F.col("_is_large"), segments).otherwise(
            F.lit([0]).cast(_SEGMENTS_TYPE)
        )
        flagged = skewed_join(df, blocks, blocking_keys)
        return flagged.withColumn("_piece", F.explode(keys)).drop("_is_large")

    candidates = add_segment_keys(
        probes, _probe_segments(F.col(probe_col), max_edits)
    ).join(
        add_segment_keys(entries, _index_segments(F.col(entry_col), max_edits)),
        [*blocking_keys, "_piece"],
    )
    distance = F.levenshtein(probe_col, entry_col, max_edits)
    return (
        candidates.withColumn("edits", distance)
        .filter(F.col("edits") >= 0)
        .drop("_piece")
    )


def _index_segments(text: Column, max_edits: int) -> Column:
    indices = F.sequence(F.lit(0), F.lit(max_edits))
    return F.transform(
        indices,
        lambda index: _piece(text, F.length(text), index, F.lit(0), max_edits + 1),
    )


def _probe_segments(text: Column, max_edits: int) -> Column:
    """Return segment hashes for each feasible length difference (``longer``) and ``shift``.

    A shift requires that many edits before the segment, and the remaining length difference
    requires edits after it.
    """
    deltas = range(-max_edits, max_edits + 1)
    alignments = [
        f"struct({length_diff} AS longer, {index} AS number, {shift} AS shift)"
        for length_diff in deltas
        for index in range(max_edits + 1)
        for shift in deltas
        if abs(shift) + abs(length_diff + shift) <= max_edits
    ]

    def hash_segment(alignment: Column) -> Column:
        length = F.length(text) + alignment["longer"]
        return _piece(
            text, length, alignment["number"], alignment["shift"], max_edits + 1
        )

    return F.array_distinct(
        F.transform(F.expr(f"array({', '.join(alignments)})"), hash_segment)
    )


def _piece(
    text: Column, length: Column, index: Column, shift: Column, num_segments: int
) -> Column:
    """Hash the substring of ``text`` at an entry's segment ``index``, offset by ``shift``."""
    start = F.floor(length * index / num_segments).cast("int")
    end = F.floor(length * (index + 1) / num_segments).cast("int")
    return F.xxhash64(length, index, F.substr(text, start + shift + 1, end - start))
