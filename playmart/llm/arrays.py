"""NumPy views of Arrow batches, for use inside tasks.

Lists are stored as a flat array plus *offsets*: list ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at once, regardless of Spark's batch size.
BATCH_BYTES = 4 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_lists(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any ``[start, start + width)``."""
    start_counts = np.bincount(starts.clip(0, size), minlength=size + 1)
    end_counts = np.bincount((starts + width).clip(0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def splitmix64(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective for a given seed."""
    step = np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)
    mixed = values.astype(np.uint64) + step * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def to_large_string_array(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Convert to a single array with 64-bit offsets, replacing nulls with empty strings."""
    texts = column.cast(pa.large_string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def get_text_buffers(
    texts: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes and each text's offsets into it."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap each list's raw bytes as an Arrow binary value, without copying contiguous input."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def iter_slices_by_size(
    sizes: np.ndarray, target_size: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_size``, exceeding it by less than the last row's size."""
    for start, end in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    ):
        yield slice(start, end)


def iter_text_slices(texts: pa.LargeStringArray) -> Iterator[slice]:
    """Yield slices that each cover about :data:`BATCH_BYTES` of text."""
    return iter_slices_by_size(pc.binary_length(texts).to_numpy())
