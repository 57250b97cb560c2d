"""Test suffix sorting against Python's sort and substring deduplication against a brute-force reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runledger.llm.arrays import lengths_to_offsets
from runledger.llm.substring_dedup import suffix_sort
from runledger.llm.substring_dedup.anchors import find_anchor_runs
from runledger.llm.substring_dedup.remove import remove_duplicate_substrings
from tests.compare import sorted_rows
from tests.llm.samples import (
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)


def brute_force_substring_dedup(texts, window):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    seen = set()
    for data in (text.encode() for text in texts):
        is_removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                is_removed[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        ranges = [match.span() for match in re.finditer(b"\1+", is_removed)]
        yield ranges, bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )


def assert_matches_python_sort(data, depth, group_size, **options):
    starts = np.arange(len(data))
    order, is_duplicate = suffix_sort.sort_suffixes(
        np.frombuffer(data, np.uint8),
        starts,
        np.minimum(len(data) - starts, depth),
        starts // group_size,
        **options,
    )
    keys = [
        (start // group_size, data[start : start + depth]) for start in range(len(data))
    ]
    assert order.tolist() == sorted(range(len(data)), key=keys.__getitem__)
    assert is_duplicate.tolist() == [keys[start] in keys[:start] for start in order]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=90).map(bytes),
    st.integers(1, 100),
    st.integers(1, 100),
)
def test_suffix_sort_is_stable_within_groups(data, depth, group_size):
    assert_matches_python_sort(data, depth, group_size)


def test_suffix_sort_retries_on_hash_collision(monkeypatch):
    bases, original_cls = [], suffix_sort.HashedText
    monkeypatch.setattr(
        suffix_sort,
        "HashedText",
        lambda *args: bases.append(args[1]) or original_cls(*args),
    )
    for seed in range(5):
        assert_matches_python_sort(
            bytes(random.Random(seed).choices(b"abc", k=24)), 24, 24, first_modulus=11
        )
    assert len(bases) > 5


def test_anchor_runs_cover_each_window_once_and_equal_windows_share_anchor():
    texts = [
        prose(1, 9000).encode(),
        b"",
        b"short",
        prose(1, 9000).encode()[777:],
        b"ab" * 200,
    ]
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    anchor_by_window, starts = {}, []
    for run in zip(*find_anchor_runs(np.frombuffer(data, np.uint8), offsets, 100)):
        _, run_start, window_count, anchor_offset, key = map(int, run)
        for start in range(run_start, run_start + window_count):
            starts.append(start)
            anchor = (key, run_start + anchor_offset - start)
            assert (
                anchor_by_window.setdefault(data[start : start + 100], anchor) == anchor
            )
    assert starts == [
        start
        for begin, end in zip(offsets, offsets[1:])
        for start in range(begin, end - 99)
    ]


@pytest.mark.parametrize(
    ("window", "bucket_excerpts"), [(100, 1024), (100, 3), (8, 20), (37, 1024)]
)
def test_dedup_matches_brute_force(configure, window, bucket_excerpts):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    passage = prose("passage", 60, "south")
    rng = random.Random(window)
    texts = [
        *(f"{prose(n, 30)}{passage[n : 95 + 4 * n]}{prose(-n, 5)}" for n in range(30)),
        *(
            replace_random_words(prose("family", 300, "east"), n % 4, n)
            for n in range(10)
        ),
        *("".join(rng.choices("ab", [30, 1], k=900)) for _ in range(4)),
        *("x" * length for length in (99, 100, 100, 101)),
        *(passage[:60], passage[60:120], "", prose("echo", 25) * 7),
    ]
    rng.shuffle(texts)
    rows = (
        remove_duplicate_substrings(
            documents(texts).repartition(3), window, bucket_excerpts
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.removed, row.kept_bytes) for row in rows] == list(
        brute_force_substring_dedup(texts, window)
    )


def test_dedup_handles_nulls_duplicate_ids_and_long_texts(spark):
    long_text = prose("long", 150_000)
    short_text = prose("other", 50)
    rows = [
        (None, short_text),
        (5, short_text),
        (5, short_text),
        (1, None),
        (2, long_text),
        (3, f"#{long_text[-500:]}"),
    ]
    deduped_df = remove_duplicate_substrings(with_clashing_columns(documents(rows)))
    assert sorted_rows(
        deduped_df.selectExpr("doc_id", "string(kept_bytes)", "start")
    ) == [
        (doc_id, text, "own")
        for doc_id, text in [
            (None, ""),
            (1, ""),
            (2, long_text),
            (3, "#"),
            (5, short_text),
            (5, short_text),
        ]
    ]


def test_dedup_reduces_repeated_character_to_first_occurrence(spark):
    row = remove_duplicate_substrings(documents(["a" * 1_000_000])).first()
    assert (row.removed, row.kept_bytes) == ([(1, 1_000_000)], b"a")


def test_dedup_handles_empty_input_and_rejects_window_below_minimum(spark):
    assert remove_duplicate_substrings(documents([])).isEmpty()
    with pytest.raises(ValueError):
        remove_duplicate_substrings(documents([]), window=7)
