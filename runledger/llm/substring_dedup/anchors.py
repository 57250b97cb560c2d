"""Compute the anchors that assign suffixes to sort buckets.

A window is a fixed-length prefix of a suffix. Its anchor is its minimizer (Roberts et al., 2004), the short substring
with the smallest hash. Identical windows have the same anchor, so they go to the same bucket. Adjacent windows usually
share an anchor, so they are shuffled as a single run instead of sending each byte once per window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from runledger.llm.arrays import splitmix64

MIN_WINDOW_BYTES = 8

_BATCH_WINDOWS = 32_768


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Every window of every text belongs to exactly one run."""

    text: np.ndarray
    start: np.ndarray  # byte offset of the first window in the concatenated texts
    windows: np.ndarray
    lead: np.ndarray  # byte offset of the anchor relative to `start`
    key: np.ndarray  # the anchor's hash

    def take(self, indices: np.ndarray | slice) -> AnchorRuns:
        return AnchorRuns(*(values[indices] for values in self))


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> AnchorRuns:
    """Return the runs of the texts delimited by `offsets` in `data`, in order. Runs depend only on their own text."""
    # Anchors of about a quarter window rarely match by chance and still allow long runs.
    anchor_length = max(MIN_WINDOW_BYTES, 1 << (window // 3).bit_length() - 1)
    n_windows = max(len(data) - window + 1, 0)
    boundaries = np.sort(np.concatenate([offsets[:-1], offsets[1:] - window + 1]))
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    prev_anchor = -1
    for batch_start in range(0, n_windows, _BATCH_WINDOWS):
        minimizers = _find_minimizers(
            data[batch_start : batch_start + _BATCH_WINDOWS + window - 1],
            window,
            anchor_length,
        )
        is_run_start = np.concatenate(
            [
                [batch_start + int(minimizers[0]) != prev_anchor],
                minimizers[1:] != minimizers[:-1],
            ]
        )
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [batch_start, batch_start + len(minimizers)]
                    )
                )
            ]
            - batch_start
        ] = True
        local_starts = np.flatnonzero(is_run_start)
        starts.append(batch_start + local_starts)
        anchors.append(batch_start + minimizers[local_starts].astype(np.int64))
        prev_anchor = batch_start + int(minimizers[-1])

    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    run_lengths = np.diff(starts, append=n_windows)
    in_bounds = starts + window <= offsets[text_indices + 1]
    starts = starts[in_bounds]
    anchors = anchors[in_bounds]
    return AnchorRuns(
        text_indices[in_bounds],
        starts,
        run_lengths[in_bounds],
        anchors - starts,
        hash_strings(data, anchors, anchor_length),
    )


def hash_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a signed 64-bit hash of the `length` bytes at each start offset. `length` must be at least 8."""
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = splitmix64(hashes + words[starts + offset])
    return hashes.view(np.int64)


def _find_minimizers(data: np.ndarray, window: int, anchor_length: int) -> np.ndarray:
    """Return the start offset of each window's minimizer, taking the leftmost on ties.

    Both the hashes and the sliding minima are computed by doubling their span at each step.
    """
    hashes = data.astype(np.uint32)
    n_levels = anchor_length.bit_length() - 1
    multipliers = splitmix64(np.arange(1, n_levels + 2, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    for level in range(n_levels):
        hashes = hashes[: -(1 << level)] * multipliers[level] + hashes[1 << level :]
    entries = np.arange(len(hashes), dtype="<u8")
    entries.view("<u4")[1::2] = hashes * multipliers[-1]
    span, n_candidates = 1, window - anchor_length + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        entries = np.minimum(entries[:-step], entries[step:])
        span = span + step
    return entries.astype(np.uint32)
