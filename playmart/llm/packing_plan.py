"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, Combinatorica 1981).

The plan is built from the length histogram and run-length encodes sequences with the same layout.
Its size and cost therefore depend on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from playmart.llm.arrays import sizes_to_offsets

# The LP solver stops within this tolerance of the optimum, or at the iteration limit per size.
# The solution is feasible at every iteration, so stopping early still packs every piece.
_TOLERANCE = 1e-6
_STEPS_PER_SIZE = 30


class Placement(NamedTuple):
    """Sequence assignment for ``pieces`` pieces of one ``length``, starting at rank ``first_piece``.

    Pieces are ranked from 0 by descending length. Starting at ``first_sequence``, every sequence
    receives ``each`` pieces, laid out contiguously from ``first_offset``.
    """

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    each: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """``count`` consecutive sequences starting at id ``first``, each with ``room`` tokens free."""

    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, small_fraction: float, num_groups: int
) -> list[Placement]:
    """Pack ``histogram[length]`` pieces of each length into sequences of ``capacity`` tokens.

    Pieces longer than ``small_fraction * capacity`` are split into ``num_groups`` equal-count
    groups and rounded up to their group's maximum length. The configuration LP is solved for the
    rounded sizes and its slots are filled with the actual pieces. Remaining pieces are placed by
    best-fit decreasing.
    """
    state = _PackingState(histogram, capacity)
    large_histogram = {
        length: n
        for length, n in histogram.items()
        if small_fraction * capacity < length
    }
    groups_by_size = group_lengths_linearly(large_histogram, num_groups)
    groups = list(groups_by_size.values())
    demands = np.array([group.total() for group in groups], float)
    for slots, num_copies in solve_configuration_lp(
        np.array(list(groups_by_size), int), demands, capacity
    ):
        state.substitute([groups[slot] for slot in slots], num_copies)
    for length in sorted(histogram, reverse=True):
        state.best_fit(length)
    return state.placements


def sequences_used(placements: list[Placement]) -> int:
    """Return the number of sequences a plan uses."""
    return sum(p.pieces // p.each for p in placements if p.first_offset == 0)


def group_lengths_linearly(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, Counter[int]]:
    """Split sorted pieces into equal-count groups and return their histograms, keyed by max length."""
    lengths = sorted(histogram)
    offsets = sizes_to_offsets([histogram[length] for length in lengths])
    groups_by_size: dict[int, Counter[int]] = {}
    for start, end in pairwise(
        int(offsets[-1]) * group // num_groups for group in range(num_groups + 1)
    ):
        counts = np.diff(offsets.clip(start, end))
        if group_histogram := {
            lengths[index]: int(counts[index]) for index in np.flatnonzero(counts)
        }:
            groups_by_size.setdefault(max(group_histogram), Counter()).update(
                group_histogram
            )
    return groups_by_size


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return (configuration, count) pairs, where a configuration indexes the ascending ``sizes``.

    Minimises the number of sequences needed to meet ``demands`` using the simplex method with
    column generation (Gilmore and Gomory, 1961), then rounds the solution down.
    """
    if not len(sizes):
        return []
    basis = [[index] * (capacity // size) for index, size in enumerate(sizes.tolist())]
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly so that ties do not stall the solver on degenerate pivots.
    solution = basis_inv @ (
        demands + np.random.default_rng(0).random(len(sizes)) * 1e-4
    )
    for _ in range(_STEPS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        slots = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices[slots].sum() <= 1 + _TOLERANCE:
            break
        direction = basis_inv[:, slots].sum(axis=1)
        candidates = np.flatnonzero(direction > 1e-9)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step_size = solution[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(direction)
        basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        solution -= direction * step_size
        basis[leaving], basis_inv[leaving], solution[leaving] = (
            slots,
            pivot_row,
            step_size,
        )
    counts = np.floor(solution + 0.01).astype(int).tolist()
    return [
        (slots, num_copies)
        for slots, num_copies in zip(basis, counts)
        if num_copies > 0
    ]


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> list[int]:
    """Solve the unbounded knapsack problem and return the selected indices into ``sizes``."""
    is_undominated = values > np.maximum.accumulate(np.append(0, values[:-1])) + 1e-12
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index in np.flatnonzero(is_undominated).tolist():
        size = int(sizes[index])
        for start in range(size, capacity + 1, size):
            end = min(start + size, capacity + 1)
            candidate_value = best_value[start - size : end - size] + values[index]
            np.putmask(
                last_item[start:end], candidate_value > best_value[start:end], index
            )
            np.maximum(
                best_value[start:end], candidate_value, out=best_value[start:end]
            )
    selected, remaining = [], capacity
    while last_item[remaining] >= 0:
        selected.append(int(last_item[remaining]))
        remaining -= sizes[last_item[remaining]]
    return selected


class _PackingState:
    """Tracks placements, pending piece counts and open runs sorted by remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        lengths = sorted(histogram, reverse=True)
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._waiting = dict(histogram)
        self._next_piece = dict(
            zip(lengths, sizes_to_offsets([histogram[n] for n in lengths]).tolist())
        )
        self._open: list[_SequenceRun] = []
        self._sequences = 0

    def substitute(self, slots: list[Counter[int]], num_copies: int) -> None:
        """Open ``num_copies`` sequences and fill each slot with an actual piece from its group."""
        runs = [self._start(num_copies)]
        for group in slots:
            filled_runs = []
            while runs and group:
                run, length = runs.pop(), max(group)
                count = min(run.count, group[length])
                group -= {length: count}
                filled_run, *remainder = self._place(run, length, count, 1)
                filled_runs.append(filled_run)
                runs += remainder
            runs += filled_runs
        for run in runs:
            insort(self._open, run)

    def best_fit(self, length: int) -> None:
        """Place each pending piece of this length in the fullest sequence that can hold it."""
        while num_pending := self._waiting[length]:
            best_idx = bisect_left(self._open, (length,))
            if best_idx < len(self._open):
                run = self._open.pop(best_idx)
            else:
                run = self._start(max(1, num_pending // (self._capacity // length)))
            per_sequence = min(run.room // length, num_pending)
            for sub_run in self._place(
                run, length, min(run.count, num_pending // per_sequence), per_sequence
            ):
                insort(self._open, sub_run)

    def _start(self, count: int) -> _SequenceRun:
        self._sequences += count
        return _SequenceRun(self._capacity, self._sequences - count, count)

    def _place(
        self, run: _SequenceRun, length: int, count: int, per_sequence: int
    ) -> list[_SequenceRun]:
        """Add ``per_sequence`` pieces to a run's first ``count`` sequences and return the sub-runs."""
        num_pieces = count * per_sequence
        offset = self._capacity - run.room
        first_piece = self._next_piece[length]
        self.placements.append(
            Placement(length, first_piece, num_pieces, run.first, per_sequence, offset)
        )
        self._next_piece[length] += num_pieces
        self._waiting[length] -= num_pieces
        filled_run = _SequenceRun(run.room - per_sequence * length, run.first, count)
        remainder = _SequenceRun(run.room, run.first + count, run.count - count)
        return [filled_run, remainder] if remainder.count else [filled_run]
