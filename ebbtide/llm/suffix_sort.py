"""Task-local suffix merge sort that uses polynomial hashes for comparisons.

A binary search over precomputed prefix hashes (Karp and Rabin, 1987) finds the longest common prefix (LCP) of two
suffixes, and the next byte determines their order. A hash collision can only overestimate the LCP. The final order
is verified once against the raw bytes and the sort is retried with another base on failure, so the result is exact
regardless of collisions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np

from ebbtide.llm.blocks import positions_within_groups, run_start_mask

_PRIME = (1 << 31) - 1


def sort_suffixes(
    suffixes: np.ndarray, groups: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the rows of a byte matrix within each run of equal ``groups``.

    Returns the sort order and the LCP array: the number of leading bytes each sorted row shares with the previous
    row, or -1 at the start of a group.
    """
    is_group_start = run_start_mask(groups)
    for base in _hash_bases() if bases is None else bases:
        order = _merge_sort(_HashedRows(suffixes, base), is_group_start)
        lcp = _compute_lcp_if_sorted(suffixes[order], is_group_start)
        if lcp is not None:
            return order, lcp
    raise ValueError("Every base had a hash collision")


def _hash_bases() -> Iterator[int]:
    return (
        int(np.random.default_rng(attempt).integers(256, _PRIME)) for attempt in count()
    )


class _HashedRows:
    """Byte rows with a precomputed polynomial hash for every prefix.

    The powers are taken modulo a prime and their sums modulo 2^32, so that no text collides under every base.
    """

    def __init__(self, rows: np.ndarray, base: int):
        self._width = rows.shape[1]
        self._bytes = rows.ravel()
        powers = np.array(
            [pow(base, position + 1, _PRIME) for position in range(self._width)],
            np.uint32,
        )
        self._hashes = np.cumsum(rows * powers, axis=1, dtype=np.uint32).ravel()

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether each row in ``a`` sorts strictly before the corresponding row in ``b``, in O(log width)."""
        a, b = a * self._width, b * self._width
        lcp = np.zeros(len(a), np.int64)
        max_lcp = self._width - 1
        for bit in reversed(range(max_lcp.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            lcp = np.where(
                self._hashes[a + candidate - 1] == self._hashes[b + candidate - 1],
                candidate,
                lcp,
            )
        return self._bytes[a + lcp] < self._bytes[b + lcp]


def _merge_sort(rows: _HashedRows, is_group_start: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, vectorising each level's merges across all groups."""
    order = np.arange(len(is_group_start))
    group_sizes = np.diff(np.flatnonzero(is_group_start), append=len(is_group_start))
    positions = positions_within_groups(group_sizes)
    remaining = np.repeat(group_sizes, group_sizes) - positions
    run_length = 1
    while run_length < group_sizes.max(initial=0):
        midpoints = np.flatnonzero(positions & (2 * run_length - 1) == run_length)
        midpoints = midpoints[rows.precedes(order[midpoints], order[midpoints - 1])]
        _merge(
            rows,
            order,
            midpoints,
            run_length,
            np.minimum(remaining[midpoints], run_length),
        )
        run_length *= 2
    return order


def _merge(
    rows: _HashedRows,
    order: np.ndarray,
    midpoints: np.ndarray,
    run_length: int,
    right_sizes: np.ndarray,
) -> None:
    """Merge adjacent sorted runs of ``order`` in place.

    Each right-run row is positioned by binary search in the left run. Left-run rows fill the remaining positions.
    """
    rank = positions_within_groups(right_sizes)
    starts = np.repeat(midpoints - run_length, right_sizes)
    right_positions = starts + run_length + rank
    left_positions = (midpoints[:, None] + np.arange(-run_length, 0)).ravel()
    right = order[right_positions]
    left = order[left_positions]

    low, high = starts, starts + run_length
    for _ in range(run_length.bit_length()):
        mid = (low + high) >> 1
        search_left = rows.precedes(right, order[mid]) | (low == high)
        low = np.where(search_left, low, mid + 1)
        high = np.where(search_left, mid, high)

    # Insertion points only decrease after a hash collision. The running maximum keeps ``order`` a valid permutation
    # until it is verified.
    targets = np.maximum.accumulate(low) + rank
    is_free = np.zeros(len(order), bool)
    is_free[left_positions] = is_free[right_positions] = True
    is_free[targets] = False
    order[targets], order[is_free] = right, left


def _compute_lcp_if_sorted(
    sorted_rows: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray | None:
    """Return the LCP array, or None if any rows within a group are out of order."""
    differs = sorted_rows[1:] != sorted_rows[:-1]
    first_diff = differs.argmax(axis=1)
    prev_row = np.arange(len(differs))
    if np.any(
        (sorted_rows[prev_row + 1, first_diff] < sorted_rows[prev_row, first_diff])
        & ~is_group_start[1:]
    ):
        return None
    lcp = np.zeros(len(sorted_rows), np.int64)
    lcp[1:] = np.where(differs[prev_row, first_diff], first_diff, sorted_rows.shape[1])
    return np.where(is_group_start, -1, lcp)
