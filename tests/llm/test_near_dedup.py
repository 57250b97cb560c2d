"""Test near-duplicate detection against a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from runledger.llm.near_dedup.classes import drop_near_duplicates, near_duplicates
from runledger.llm.near_dedup.sampling import band_keys, weighted_minhash
from runledger.llm.near_dedup.vectors import SimilarityConfig
from tests.compare import sorted_rows
from tests.llm.samples import (
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
    split_words,
)


def brute_force_clusters(texts):
    """Return a cluster ID for each text: the index of the first text in its near-duplicate cluster."""
    shingle_counts = {}
    for text in set(texts):
        words = split_words(text)
        shingle_counts[text] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(
        shingle for shingles in shingle_counts.values() for shingle in shingles
    )
    smoothing = 1 + len(shingle_counts) / 100
    idf = {
        shingle: 1 + math.log((len(shingle_counts) + smoothing) / (count + smoothing))
        for shingle, count in doc_freqs.items()
    }
    vectors = [
        Counter(
            {shingle: n * idf[shingle] for shingle, n in shingle_counts[text].items()}
        )
        for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(vectors), 2):
        if (intersection := (left & right).total()) and intersection >= 0.8 * (
            left | right
        ).total():
            target_id, source_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                target_id if cluster_id == source_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("shared", [0, 10, 30, 40])
def test_minhash_match_rate_approximates_weighted_jaccard(shared):
    rng = np.random.default_rng(shared)
    left, right = rng.uniform(1, 9, (2, 40))
    elements = np.concatenate(
        [np.arange(40), np.arange(shared), np.arange(100, 140 - shared)]
    ).astype(np.uint64)
    signatures = weighted_minhash(
        elements, np.concatenate([left, right]), np.array([0, 40, 80]), 4000
    )
    intersection = np.minimum(left, right)[:shared].sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        intersection / (left.sum() + right.sum() - intersection), abs=0.025
    )


def test_changing_one_signature_value_changes_one_band_key():
    signatures = np.zeros((2, 12), np.uint64)
    signatures[1, 7] = 1
    keys = band_keys(signatures, 4)
    assert (keys[0] != keys[1]).sum() == 1 and len(set(keys[0])) == 4


@pytest.mark.parametrize("tile_shingles", [1_000_000, 20_000])
def test_clusters_match_brute_force(spark, tile_shingles):
    edit_chain = [prose("drift", 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, step))
    variants = [replace_random_words(prose("family", 200), i % 5, i) for i in range(60)]
    pairs = [
        replace_random_words(prose(i, 150), num_replacements, i)
        for i in range(12)
        for num_replacements in (0, i // 2)
    ]
    boilerplate = [f"{prose('notice', 100)} {prose(f'own{i}', 12)}" for i in range(10)]
    repetitive_texts = [
        " ".join([prose("echo", 30)] * repeats) for repeats in (1, 9, 10)
    ]
    texts = [
        *edit_chain,
        *variants,
        *pairs,
        *boilerplate,
        *repetitive_texts,
        "a b",
        "a  b",
        "b a",
    ]
    expected = brute_force_clusters(texts)
    assert 20 < len(set(expected)) < 80 and len(set(expected[: len(edit_chain)])) == 1
    clusters_df = near_duplicates(
        documents(texts).repartition(3), tile_shingles=tile_shingles
    ).drop("doc")
    assert sorted_rows(clusters_df) == [
        (i, cluster_id, expected.count(cluster_id), i == cluster_id)
        for i, cluster_id in enumerate(expected)
    ]


def test_handles_edge_case_rows_and_long_texts(spark):
    text = prose("long", 100_000)
    partial_copy = f"{text[: len(text) // 2]} {prose('other', 50_000)}"
    rows = [
        (None, text),
        (7, replace_random_words(text, 500, 1)),
        (8, partial_copy),
        (1, None),
        (2, " "),
        (3, ""),
        (4, "a"),
        (4, "a"),
    ]
    docs_df = with_clashing_columns(documents([*rows, (4, "b", None, None)]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted_rows(deduplicated_df.select("doc_id", "kept")) == [
        (doc_id, "own") for doc_id in (1, 4, 4, 7, 8)
    ]


@pytest.mark.parametrize("texts", [[], ["one text alone", "and another"]])
def test_texts_without_duplicates_form_singleton_clusters(spark, texts):
    assert sorted_rows(near_duplicates(documents(texts)).drop("doc")) == [
        (n, n, 1, True) for n in range(len(texts))
    ]


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
