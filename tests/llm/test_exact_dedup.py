"""Test exact deduplication against reference SQL and hand-written cases, including fingerprint collisions."""

import hashlib
import re
from unittest.mock import patch

import pytest

from runledger.llm import exact_dedup, sql
from runledger.llm.documents import document_key, select_documents
from runledger.llm.exact_dedup import (
    MODULUS,
    drop_exact_duplicates,
    find_exact_duplicates,
    fingerprints,
)
from runledger.llm.reports import exact_duplicate_groups
from runledger.workspace import materialized
from tests.compare import assert_matches_sql, get_physical_plan, sorted_rows
from tests.llm.samples import documents, prose, with_clashing_columns, split_words

pytestmark = pytest.mark.usefixtures("spark")


def duplicate_groups(rows, **options):
    return sorted_rows(find_exact_duplicates(documents(rows), **options).drop("doc"))


def count_shuffles(column, plan):
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


def test_report_matches_reference_sql(spark, typical_dir):
    assert_matches_sql(
        exact_duplicate_groups(spark, typical_dir),
        typical_dir,
        sql.EXACT_DUPLICATE_GROUPS,
    )


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 20])
def test_combined_chunk_hashes_match_full_text_hash(chunk_bytes):
    texts = [prose(1, 300, "east"), "\0\0a", "1234567", " " * 50, ""]
    fingerprints_df = fingerprints(
        documents(texts).selectExpr("doc_id AS doc", "text"), chunk_bytes
    )
    contents = ["".join(split_words(text)).encode() for text in texts]
    expected = [
        (doc_id, len(content), int.from_bytes(content) % MODULUS)
        for doc_id, content in enumerate(contents)
    ]
    assert sorted_rows(fingerprints_df.drop("n_chars")) == expected


def test_keeps_longest_text_and_breaks_ties_by_smallest_id():
    rows = [
        (5, "a b"),
        (4, "ab "),
        (3, "ab"),
        (None, " ab"),
        (6, "a b"),
        (7, "AB"),
        (8, None),
        (9, "\v\f"),
        (1, ""),
    ]
    assert duplicate_groups([*rows, (4, "ab "), (7, "other")]) == [
        (None, 4, 4, False),
        (1, 9, 3, False),
        (3, 4, 4, False),
        (4, 4, 4, True),
        (5, 4, 4, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (7, 7, 1, True),
        (8, 9, 3, False),
        (9, 9, 3, True),
    ]


def test_resolves_fingerprint_collisions_across_lanes_and_chunks():
    # With modulus 3, fingerprints are independent of byte order, so these texts collide.
    texts = [
        f"a shared opening {suffix}"
        for _ in range(70)
        for suffix in ("xyz", "zyx", "yxz")
    ]
    assert duplicate_groups(texts, chunk_bytes=8, modulus=3) == [
        (doc_id, doc_id % 3, 70, doc_id < 3) for doc_id in range(210)
    ]


def test_distinguishes_large_texts_differing_only_in_last_byte():
    text = prose(2, 200_000)
    assert duplicate_groups([f"{text}a", f"{text}b", f"{text} a"]) == [
        (0, 2, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
    ]


def test_deduplication_keeps_one_complete_row_per_group():
    rows = [
        (2, "a b", "x", "later"),
        (2, "a b", "x", "earlier"),
        (1, "ab", None, None),
        (None, None, None, None),
    ]
    docs_df = with_clashing_columns(documents(rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted_rows(deduplicated_df.select("doc_id", "source", "kept")) == [
        (None, None, "own"),
        (2, "earlier", "own"),
    ]
    assert duplicate_groups([]) == []


def test_select_documents_shuffles_text_once(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = materialized(documents(["a", "b"]), "docs")
    keys_df = materialized(docs_df.select(document_key().alias("doc")), "keys")
    plan = get_physical_plan(select_documents(docs_df, keys_df, document_key()))
    assert len(re.findall(r"\) Exchange\nInput .*text#", plan)) == 1


@pytest.mark.parametrize(("repeats", "shuffles"), [(2, 1), (100, 2)])
def test_only_duplicate_candidates_are_shuffled_for_comparison(
    configure, repeats, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = materialized(
        documents([(1, "a b"), (2, "c"), *[(3, "ab")] * repeats]), "docs"
    )
    plans = {}

    def capture_plan_and_materialize(df, label):
        plans[label] = get_physical_plan(df)
        return materialized(df, label)

    with patch.object(exact_dedup, "materialized", capture_plan_and_materialize):
        find_exact_duplicates(docs_df)
    assert re.search(
        r"\) Filter.*\nInput .*text#.*\nCondition : .*might_contain", plans["refuted"]
    )
    assert count_shuffles("text", plans["refuted"]) == shuffles


@pytest.mark.parametrize(
    ("repeats", "filter_bits"), [(2, 1 << 20), (2, 64), (100, 1 << 20)]
)
def test_duplicate_rows_and_saturated_bloom_filter_do_not_affect_groups(
    configure, repeats, filter_bits
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(filter_bits)})
    edge_cases = [
        (None, "wxy z"),
        (1, "wxyz"),
        (2, "zyxw"),
        (2, "alone"),
        (3, None),
        (None, None),
    ]
    duplicate_pairs = [(doc_id, "x" * (doc_id // 2)) for doc_id in range(20, 220)]
    assert duplicate_groups(
        [*edge_cases * repeats, *duplicate_pairs], chunk_bytes=4, modulus=3
    ) == [
        (None, None, 2, True),
        (None, 3, 2, False),
        (1, None, 2, False),
        (2, 2, 1, True),
        (2, 2, 1, True),
        (3, 3, 2, True),
        *(
            (doc_id, doc_id // 2 * 2, 2, doc_id % 2 == 0)
            for doc_id, _ in duplicate_pairs
        ),
    ]


def test_report_has_one_digest_per_document(spark, tmp_path):
    documents([(1, "a b"), (1, "a b"), (1, "c"), (None, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = exact_duplicate_groups(spark, str(tmp_path)).select(
        "doc_id", "group_size", "text_sha256"
    )
    expected = [(None, b""), (1, b"c"), (1, b"ab")]
    assert sorted_rows(report_df) == [
        (doc_id, 1, hashlib.sha256(content).hexdigest()) for doc_id, content in expected
    ]
