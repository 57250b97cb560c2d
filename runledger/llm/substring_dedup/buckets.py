"""Find duplicate windows among excerpts that share an anchor by sorting their suffixes.

An excerpt holds the bytes of one run of windows. Excerpt tables contain the anchor's `key`, the position (`id`,
`variant`, `start`), the anchor's offset `lead` and the bytes in `excerpt`. Span tables contain a position and an `end`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runledger.llm.arrays import (
    split_batches_by_size,
    enumerate_runs,
    flatten_bytes,
    run_offsets,
    splitmix64,
)
from runledger.llm.substring_dedup.anchors import MIN_WINDOW_BYTES, hash_strings
from runledger.llm.substring_dedup.suffix_sort import sort_suffixes

POSITION_COLUMNS = ["id", "variant", "start"]

_SORT_BATCH_BYTES = 512 << 10


class BucketSorter:
    """Consume excerpts sorted by key and yield the spans of all windows that have an earlier occurrence.

    Only the distinct excerpts of an incomplete bucket are buffered, so duplicates do not accumulate in memory.
    """

    def __init__(self, window: int):
        self._window = window
        self._held: list[pa.Table] = []

    def add(self, excerpts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size([excerpts], "excerpt", _SORT_BATCH_BYTES):
            distinct, spans = _sort_excerpts(
                pa.concat_tables([*self._held, pa.table(batch)])
            )
            last_bucket_start = run_offsets(distinct["key"].to_numpy())[-2]
            self._held = [distinct.slice(last_bucket_start)]
            yield from spans.to_batches()
            yield from _find_duplicate_windows(
                distinct.slice(0, last_bucket_start), self._window
            ).to_batches()

    def finish(self) -> Iterator[pa.RecordBatch]:
        while self._held:
            yield from _find_duplicate_windows(
                self._held.pop(), self._window
            ).to_batches()


def deduplicate_excerpts(excerpts: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return each excerpt's earliest occurrence and its duplicates' spans, to avoid shuffling duplicate excerpts."""
    content_ids = (
        excerpts["excerpt"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    positions = _get_positions(excerpts)
    order = np.lexsort([*positions[::-1], content_ids])
    order = order[_is_new_position(positions[:, order])]
    group_starts = run_offsets(content_ids[order])[:-1]
    duplicates = np.delete(order, group_starts)
    lengths = pc.binary_length(excerpts["excerpt"]).to_numpy()
    return excerpts.take(order[group_starts]), _merge_spans(
        positions[:, duplicates], lengths[duplicates]
    )


def _sort_excerpts(excerpts: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return each excerpt's earliest occurrence, sorted by key and position, and the spans of its duplicates.

    Only each excerpt's first suffix is sorted, over its full length: if it is a duplicate, so are all its windows.
    """
    order = np.lexsort([*_get_positions(excerpts)[::-1], excerpts["key"].to_numpy()])
    excerpts = excerpts.take(
        order[_is_new_position(_get_positions(excerpts)[:, order])]
    )
    data, offsets = flatten_bytes(excerpts["excerpt"])
    lengths = np.diff(offsets)
    is_duplicate = _mark_duplicate_suffixes(
        data, offsets[:-1], lengths, excerpts["key"].to_numpy()
    )
    return excerpts.filter(~is_duplicate), _merge_spans(
        _get_positions(excerpts)[:, is_duplicate], lengths[is_duplicate]
    )


def _find_duplicate_windows(excerpts: pa.Table, window: int) -> pa.Table:
    """Find duplicate window spans by suffix sorting. Identical windows have their anchor at the same offset."""
    excerpts = excerpts.filter(_in_non_singleton_group(excerpts["key"].to_numpy()))
    data, offsets = flatten_bytes(excerpts["excerpt"])
    rows, window_offsets = enumerate_runs(np.diff(offsets) - window + 1)
    anchor_keys = (excerpts["key"].to_numpy() + excerpts["lead"].to_numpy())[
        rows
    ] - window_offsets
    is_duplicate = _mark_duplicate_suffixes(
        data, offsets[rows] + window_offsets, np.full(len(rows), window), anchor_keys
    )
    positions = _get_positions(excerpts)[:, rows[is_duplicate]]
    positions[2] += window_offsets[is_duplicate]
    return _merge_spans(positions, window)


def _mark_duplicate_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, anchor_keys: np.ndarray
) -> np.ndarray:
    """Flag suffixes that duplicate an earlier one, bucketing them by their first and last bytes before sorting."""
    head_hashes, tail_hashes = (
        hash_strings(data, offsets, MIN_WINDOW_BYTES)
        for offsets in (starts, starts + lengths - MIN_WINDOW_BYTES)
    )
    groups = (
        splitmix64(
            ((anchor_keys ^ head_hashes) + tail_hashes + lengths).view(np.uint64)
        )
        >> 32
    )
    rows = np.sort(groups << 32 | np.arange(len(starts), dtype=np.uint64)).astype(
        np.uint32
    )
    rows = rows[_in_non_singleton_group(groups[rows])]
    order, equals_previous = sort_suffixes(
        data, starts[rows], lengths[rows], groups[rows]
    )
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[rows[order]] = equals_previous
    return is_duplicate


def _get_positions(excerpts: pa.Table) -> np.ndarray:
    return np.array([excerpts[name].to_numpy() for name in POSITION_COLUMNS], np.int64)


def _in_non_singleton_group(groups: np.ndarray) -> np.ndarray:
    sizes = np.diff(run_offsets(groups))
    return np.repeat(sizes > 1, sizes)


def _is_new_position(positions: np.ndarray) -> np.ndarray:
    """Flag positions that differ from the previous one.

    Duplicate input rows produce the same position twice, which must not count as an earlier occurrence.
    """
    is_new = np.ones(positions.shape[1], bool)
    is_new[1:] = (positions[:, 1:] != positions[:, :-1]).any(axis=0)
    return is_new


def _merge_spans(positions: np.ndarray, lengths: np.ndarray | int) -> pa.Table:
    """Merge overlapping or adjacent spans. Spans cover different windows, so a later start implies a later end."""
    order = np.lexsort(positions[::-1])
    (ids, variants, starts), ends = positions[:, order], (positions[2] + lengths)[order]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (
        (ids[1:] != ids[:-1])
        | (variants[1:] != variants[:-1])
        | (starts[1:] > ends[:-1])
    )
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return pa.table(
        {
            "id": ids[is_first],
            "variant": variants[is_first],
            "start": starts[is_first],
            "end": ends[is_last],
        }
    )
