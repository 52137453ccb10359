"""Locate, hash and remove words or lines in a batch of texts."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from playmart.llm.arrays import (
    to_binary_array,
    owners,
    positions_in_lists,
    splitmix64,
    get_text_buffers,
)

SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"

_LEADING_WHITESPACE = re.compile(rb"\s*\n|\s*")


class TextUnits:
    """The words or non-blank lines of a batch of texts, indexed across the whole batch.

    A line spans its first word to its last, excluding indentation and trailing whitespace.
    """

    def __init__(self, texts: pa.LargeStringArray, lines: bool = False) -> None:
        self._data, self._edges = get_text_buffers(texts)
        self._starts, self._ends = self._find_lines() if lines else self._find_words()
        self.bounds = np.searchsorted(self._starts, self._edges)
        self.sizes = np.diff(self.bounds)
        self.owner = owners(self.bounds)
        self.place = positions_in_lists(self.bounds)
        self.hashes = self._hash()

    def __len__(self) -> int:
        return len(self.hashes)

    def fits(self, width: int) -> np.ndarray:
        """Return, for each unit, whether a ``width``-unit window starting there fits its text."""
        return self.place + width <= self.sizes[self.owner]

    def window_hashes(
        self, starts: np.ndarray, width: int | np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Compute each ``width``-unit window's polynomial hash; seeds give independent hashes."""
        base = int(splitmix64(np.zeros(1, np.uint64), seed)[0]) & ~7 | 5
        powers = np.cumprod(np.full(len(self), base, np.uint64))
        inverses = np.cumprod(np.full(len(self), pow(base, -1, 1 << 64), np.uint64))
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(splitmix64(self.hashes, seed) * powers, out=prefix_sums[1:])
        return splitmix64(
            (prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts]
        )

    def without(
        self, removed: np.ndarray
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]:
        """Drop the units flagged in ``removed`` from each text.

        Returns the cleaned texts, original unit counts, removed unit counts and removed spans.
        Whitespace before a removed unit is dropped too; everything else is preserved byte for byte.
        """
        continues_span = removed & np.roll(removed, 1) & (self.place > 0)
        first_units = np.flatnonzero(removed & ~continues_span)
        last_units = np.flatnonzero(removed & ~np.roll(continues_span, -1))
        text_starts = self._edges[self.owner[first_units]]
        byte_starts = np.where(
            self.place[first_units] > 0, self._ends[first_units - 1], text_starts
        )
        byte_ranges = np.column_stack([byte_starts, self._ends[last_units]])
        span_offsets = np.searchsorted(first_units, self.bounds)

        data = self._data.tobytes()
        texts = [
            _remove_spans(data, [start, *byte_ranges[first:last].ravel().tolist(), end])
            for (start, end), (first, last) in zip(
                pairwise(self._edges), pairwise(span_offsets)
            )
        ]
        spans = pa.StructArray.from_arrays(
            [self.place[first_units], last_units - first_units + 1], ["start", "length"]
        )
        return (
            pa.array(texts, pa.string()),
            self.sizes,
            np.bincount(self.owner[removed], minlength=len(self.sizes)),
            pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans),
        )

    def _find_words(self) -> tuple[np.ndarray, np.ndarray]:
        data = self._data
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        same_word = np.zeros(len(data) + 1, bool)
        same_word[1:-1] = in_word[1:] & in_word[:-1]
        same_word[self._edges] = False
        return (
            np.flatnonzero(in_word & ~same_word[:-1]),
            np.flatnonzero(in_word & ~same_word[1:]) + 1,
        )

    def _find_lines(self) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = self._find_words()
        line_breaks = np.concatenate(
            [np.flatnonzero(self._data == ord("\n")), self._edges]
        )
        word_offsets = np.unique(np.searchsorted(starts, line_breaks))
        return starts[word_offsets[:-1]], ends[word_offsets[1:] - 1]

    def _hash(self) -> np.ndarray:
        # Build one array of alternating units and separators, backed by the original text buffer.
        offsets = np.append(
            np.column_stack([self._starts, self._ends]).ravel(), len(self._data)
        )
        units = to_binary_array(self._data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )
        encoded = units.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]


def _remove_spans(data: bytes, offsets: list[int]) -> bytes:
    """Join alternate ranges between ``offsets``, stripping whitespace left by a removed prefix."""
    text = b"".join(data[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
    is_prefix_removed = len(offsets) > 2 and offsets[0] == offsets[1]
    return text[_LEADING_WHITESPACE.match(text).end() :] if is_prefix_removed else text
