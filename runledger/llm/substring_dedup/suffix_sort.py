"""Hash-based suffix sorting.

Polynomial prefix hashes give the hash of any substring in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes, and the next byte determines their order. A vectorized merge sort uses this comparison
to sort many groups of suffixes at once. Hashes can collide, so each result is verified against the raw bytes and the
sort is retried with a different base on failure.
"""

from __future__ import annotations

import random
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from runledger.llm.arrays import run_offsets

# Arithmetic modulo 2 ** 64 needs no explicit reduction, but some strings collide under it for every base. Only the
# first sort attempt uses it; retries use the prime modulus.
WRAPAROUND, PRIME = 1 << 64, (1 << 31) - 1

_VERIFY_BATCH_BYTES = 256 << 10


class HashedText:
    """A byte array with prefix hashes, where entry i is the sum of `data[j] * base ** j` for all j < i."""

    def __init__(self, data: np.ndarray, base: int, modulus: int):
        self._data, self._modulus = data, modulus
        self._powers, self._prefixes = np.empty((2, len(data) + 1), np.uint64)
        self._powers[0], self._prefixes[0] = 1, 0
        for num_computed in (1 << bit for bit in range(len(data).bit_length())):
            next_powers = self._powers[num_computed : 2 * num_computed]
            self._reduce(
                np.multiply(
                    self._powers[: len(next_powers)],
                    pow(base, num_computed, modulus),
                    out=next_powers,
                )
            )
        np.multiply(self._powers[:-1], data, out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP length of the suffixes at `left` and `right`, capped at `limit`."""
        low = np.where(self._match(left, right, limit), limit, 0)
        high = limit - 1
        active = np.flatnonzero(low < high)
        while len(active):
            length = (low[active] + high[active] + 1) // 2
            matches = self._match(left[active], right[active], length)
            low[active[matches]], high[active[~matches]] = (
                length[matches],
                length[~matches] - 1,
            )
            active = active[low[active] < high[active]]
        return low

    def compare(
        self,
        left: np.ndarray,
        left_depth: np.ndarray,
        right: np.ndarray,
        right_depth: np.ndarray,
    ) -> np.ndarray:
        """Compare suffixes truncated to their depths: negative if `left` sorts first, zero if equal, else positive."""
        limit = np.minimum(left_depth, right_depth)
        lcp = self.common_extension(left, right, limit)
        next_bytes = [
            self._data.take(start + lcp, mode="clip").astype(np.int64)
            for start in (left, right)
        ]
        return np.where(
            lcp < limit, next_bytes[0] - next_bytes[1], left_depth - right_depth
        )

    def _match(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Check whether substring hashes match. Each sum includes a factor of `base ** start`, so cross-multiply."""
        sums = [
            self._reduce(self._prefixes[start + length] - self._prefixes[start])
            for start in (left, right)
        ]
        return self._reduce(sums[0] * self._powers[right]) == self._reduce(
            sums[1] * self._powers[left]
        )

    def _reduce(self, values: np.ndarray) -> np.ndarray:
        return (
            values
            if self._modulus == WRAPAROUND
            else np.remainder(values, self._modulus, out=values)
        )


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    depths: np.ndarray,
    groups: np.ndarray,
    first_modulus: int = WRAPAROUND,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts`, truncated to `depths`, within each run of equal `groups`.

    Returns the sort order, as indices into `starts`, and a mask marking each sorted suffix that equals the previous
    one in its group. The sort is stable, and the result is exact even if hashes collide.
    """
    group_offsets = run_offsets(groups)
    non_first_indices = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    for attempt in count():
        text = HashedText(
            data,
            random.Random(attempt).getrandbits(64) | 1,
            PRIME if attempt else first_modulus,
        )
        order = _merge_sort(text, starts, depths, group_offsets)
        if np.bincount(order, minlength=len(order)).all():
            previous = order[non_first_indices - 1]
            current = order[non_first_indices]
            signs = _compare_bytes(
                data,
                starts[previous],
                depths[previous],
                starts[current],
                depths[current],
            )
            if ((signs < 0) | (signs == 0) & (previous < current)).all():
                is_duplicate = np.zeros(len(order), bool)
                is_duplicate[non_first_indices] = signs == 0
                return order, is_duplicate


def _merge_sort(
    text: HashedText, starts: np.ndarray, depths: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    """Run a bottom-up merge sort, vectorized per level, ranking each suffix in the other half by binary search."""
    order = np.arange(len(starts))
    sizes = np.diff(group_offsets)
    positions = order.copy()
    group_starts = np.repeat(group_offsets[:-1], sizes)
    group_ends = np.repeat(group_offsets[1:], sizes)

    def compare(left_pos: np.ndarray, right_pos: np.ndarray) -> np.ndarray:
        left, right = order[left_pos], order[right_pos]
        return text.compare(starts[left], depths[left], starts[right], depths[right])

    for width in (
        1 << level for level in range(int(sizes.max(initial=1) - 1).bit_length())
    ):
        is_unfinished = group_ends - group_starts > width
        positions = positions[is_unfinished]
        group_starts = group_starts[is_unfinished]
        group_ends = group_ends[is_unfinished]
        splits = group_starts + ((positions - group_starts) // width | 1) * width
        # Halves that are already in order, such as runs of duplicates, need only one comparison.
        is_unsorted = np.zeros(len(order), bool)
        unique_splits = positions[positions == splits]
        is_unsorted[unique_splits] = compare(unique_splits - 1, unique_splits) > 0
        needs_merge = (splits < group_ends) & is_unsorted.take(splits, mode="clip")

        merge_positions = positions[needs_merge]
        splits = splits[needs_merge]
        is_left = merge_positions < splits
        low = np.where(is_left, splits, splits - width)
        high = np.where(
            is_left, np.minimum(splits + width, group_ends[needs_merge]), splits
        )
        active = np.arange(len(merge_positions))
        while len(active):
            mid = (low[active] + high[active]) // 2
            signs = compare(mid, merge_positions[active])
            mid_precedes = (signs < 0) | (signs == 0) & ~is_left[active]
            low[active[mid_precedes]], high[active[~mid_precedes]] = (
                mid[mid_precedes] + 1,
                mid[~mid_precedes],
            )
            active = active[low[active] < high[active]]
        order[merge_positions + low - splits] = order[merge_positions]
    return order


def _compare_bytes(
    data: np.ndarray,
    left: np.ndarray,
    left_depth: np.ndarray,
    right: np.ndarray,
    right_depth: np.ndarray,
) -> np.ndarray:
    """Compare suffixes like `HashedText.compare`, but using the raw bytes so the result is exact."""
    limit = np.minimum(left_depth, right_depth)
    signs = left_depth - right_depth
    max_length = int(limit.max(initial=1))
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(max_length, np.uint8)]), max_length
    )
    for pairs in np.array_split(
        np.arange(len(left)), len(left) * max_length // _VERIFY_BATCH_BYTES + 1
    ):
        first_mismatch = (windows[left[pairs]] != windows[right[pairs]]).argmax(axis=1)
        difference = (
            windows[left[pairs], first_mismatch].astype(np.int64)
            - windows[right[pairs], first_mismatch]
        )
        signs[pairs] = np.where(
            (difference != 0) & (first_mismatch < limit[pairs]),
            difference,
            signs[pairs],
        )
    return signs
