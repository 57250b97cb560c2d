"""Test source mixing: check targets against iterative redistribution and blocks against their input texts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from runledger.llm.mixing import (
    MixtureConfig,
    Mixture,
    permute_index,
    weights_by_name,
    weights_by_rank,
)
from tests.compare import get_physical_plan, sorted_rows
from tests.llm.samples import documents, prose, with_clashing_columns

# Sources are sorted by code point, nulls last, so their rank-based weights are 5, 2, 1, 5, 2, 1.
DOCUMENTS_BY_SOURCE = {"Z": 2, "a": 100, "b": 30, "￮": 17, "😀": 12, None: 20}
ROWS = [
    (
        100 * rank + i,
        " ".join(f"{100 * rank + i}:{word_index}" for word_index in range(i * 7 % 40)),
        "north",
        source,
    )
    for rank, (source, count) in enumerate(DOCUMENTS_BY_SOURCE.items())
    for i in range(count)
]
LAYOUT = MixtureConfig(block_words=8, shard_blocks=100)


@pytest.fixture(scope="module")
def mixture(spark):
    return Mixture(
        with_clashing_columns(documents(ROWS)),
        weights_by_rank([5, 2, 1]),
        layout=LAYOUT,
    )


@pytest.fixture(scope="module")
def usage(mixture):
    return mixture.usage().orderBy("doc_id").collect()


def reference_capped_targets(sizes, weights):
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 3 * size
            for s, size in sizes.items()
            if s not in capped and weights[s] * scale > 3 * size
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * scale) for source in sizes
            }
        capped |= newly_capped


def totals(pairs):
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_indexes_are_permuted(spark, size):
    rows = (
        spark.range(size)
        .select(
            *(permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2))
        )
        .collect()
    )
    first, second = zip(*rows)
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        sum(a == b for a, b in rows) < 7
        and sum(index == permuted for index, permuted in enumerate(first)) < 7
    )


def test_each_source_meets_target_word_count(usage):
    sizes = totals((source, len(text.split())) for _, text, _, source in ROWS)
    targets = reference_capped_targets(
        sizes, dict(zip(DOCUMENTS_BY_SOURCE, [5, 2, 1] * 2))
    )
    assert sum(targets[source] == 3 * size for source, size in sizes.items()) >= 2
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert {row.source: row.source_size for row in usage} == sizes
    assert dict(totals((row.source, row.taken) for row in usage)) == pytest.approx(
        targets, abs=0.5
    )


def test_documents_repeat_only_after_full_source_epoch(usage):
    assert len(usage) == len(ROWS)
    for row in usage:
        epochs = int(row.target // row.source_size)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


def test_blocks_match_sampled_words_and_shards_are_full_and_mixed(mixture, usage):
    blocks = mixture.word_blocks().orderBy("shard", "slot").collect()
    assert [(block.shard, block.slot) for block in blocks] == [
        divmod(i, 100) for i in range(len(blocks))
    ]
    assert (
        max(len(block.words) for block in blocks) == 8
        and sum(len(block.words) < 8 for block in blocks) <= 18
    )
    word_counts = Counter(word for block in blocks for word in block.words)
    words_per_doc = totals((row.doc_id, row.taken) for row in usage)
    assert (
        totals((int(word.split(":")[0]), count) for word, count in word_counts.items())
        == words_per_doc
    )
    assert (
        max(word_counts.values()) == 3
        and len({block.source for block in blocks[:100]}) >= 5
    )


def test_document_level_sampling_approximates_targets(mixture, usage):
    mixed_df = mixture.documents()
    rows = mixed_df.collect()
    assert mixed_df.dtypes == with_clashing_columns(documents([])).dtypes and {
        row[:4] for row in rows
    } <= set(ROWS)
    assert max(Counter(row.doc_id for row in rows).values()) == 3
    words_per_source = totals((row.source, len(row.text.split())) for row in rows)
    assert dict(words_per_source) == pytest.approx(
        {row.source: row.target for row in usage}, abs=20
    )


def test_splitting_skewed_sources_and_repartitioning_do_not_affect_usage(
    usage, tiny_tasks
):
    usage_df = Mixture(
        documents(ROWS[::-1]).repartition(5), weights_by_rank([5, 2, 1]), layout=LAYOUT
    ).usage()
    assert usage_df.orderBy("doc_id").collect() == usage
    assert not any(
        operator in get_physical_plan(usage_df)
        for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_named_weights_with_edge_case_rows(spark):
    long_doc = (None, prose(1, 50_000), None, "a")
    rows = [
        long_doc,
        long_doc,
        (1, None, None, "a"),
        (2, "x y", None, None),
        (3, "", None, "b"),
        (4, "x y", None, "c"),
    ]
    usage_df = Mixture(
        documents(rows), weights_by_name({"a": 1, "b": 1, "c": 0.5}), total_words=70_006
    ).usage()
    assert sorted_rows(usage_df.select("doc_id", "taken")) == [
        (None, 70_000),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 6),
    ]


def test_empty_input_produces_empty_usage(spark):
    assert Mixture(documents([]), weights_by_rank([1])).usage().isEmpty()
