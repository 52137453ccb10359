"""Minimal perfect hashing of 64-bit keys using hash and displace (Belazzougui et al., ESA 2009).

Keys are hashed into cells (buckets) of two keys on average. Each cell stores a *pilot*: a seed that
hashes its keys to free slots or, if negative, the bitwise complement of its only key's slot. ``n``
keys map to exactly the slots 0 to ``n - 1``, and a lookup reads a single pilot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from playmart.llm.arrays import splitmix64

PILOT_DTYPE = np.dtype("<i4")


def cell_count(num_keys: int) -> int:
    """Return the number of cells, and therefore pilots, for ``num_keys`` keys."""
    return (num_keys + 1) // 2


def hash_to_cells(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's cell, which is its index into the pilot table."""
    return (splitmix64(keys) % cell_count(num_keys)).astype(np.int64)


def hash_to_slots(
    keys: np.ndarray, pilots: np.ndarray | int, num_keys: int
) -> np.ndarray:
    """Return each key's slot given its pilot. Unknown keys map to an arbitrary slot."""
    hashed = (splitmix64(keys, np.maximum(pilots, 0)) % num_keys).astype(np.int64)
    return np.where(pilots < 0, ~pilots, hashed)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map each key to a unique slot. The keys must be distinct."""
    num_keys = len(keys)
    if len(np.unique(keys)) < num_keys:
        raise ValueError("A perfect hash needs distinct keys")
    cells = hash_to_cells(keys, num_keys)
    order = np.argsort(cells)
    keys, cells = keys[order], cells[order]
    cell_sizes = np.bincount(cells)[cells]
    pilots = np.zeros(cell_count(num_keys), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)

    # Place the largest cells first, while most slots are free. Same-size cells try each seed as a batch.
    for cell_size in range(cell_sizes.max(), 1, -1):
        pending_keys = keys[cell_sizes == cell_size].reshape(-1, cell_size)
        pending_cells = cells[cell_sizes == cell_size][::cell_size]
        seeds = count(1)
        while len(pending_keys):
            seed = next(seeds)
            slots = hash_to_slots(pending_keys, seed, num_keys)
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            is_first_in_slot = np.zeros(len(candidates) * cell_size, bool)
            is_first_in_slot[np.unique(slots[candidates], return_index=True)[1]] = True
            placed = candidates[is_first_in_slot.reshape(-1, cell_size).all(axis=1)]
            occupied[slots[placed]], pilots[pending_cells[placed]] = True, seed
            pending_keys = np.delete(pending_keys, placed, 0)
            pending_cells = np.delete(pending_cells, placed)

    pilots[cells[cell_sizes == 1]] = ~np.flatnonzero(~occupied)
    return pilots
