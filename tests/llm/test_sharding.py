"""Tests for shard write/read round trips and shuffle uniformity."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runledger.llm import sql
from runledger.llm.reports import shuffled_shards
from runledger.llm.scatter import ROWS_PER_SALT, HashedRows
from runledger.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.compare import assert_matches_sql, sorted_rows
from tests.llm.samples import documents, prose, with_clashing_columns

pytestmark = pytest.mark.usefixtures("spark")


def places(*shard_sizes):
    return [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(permutation_counts) == 6 and all(
        900 < count < 1100 for count in permutation_counts.values()
    )


def test_write_shards_writes_all_rows_in_slot_order(tmp_path):
    rows = [
        *((doc_id, prose(doc_id, 5)) for doc_id in range(96)),
        (None, None, None, None),
        (7, prose(1, 100_000)),
    ]
    docs = with_clashing_columns(documents([*rows, *[(8, "")] * 3]))
    written_df = write_shards(docs, str(tmp_path / "shards"), 3)
    assert sorted_rows(written_df.select("shard", "slot")) == places(34, 34, 33)
    assert sorted_rows(written_df.drop("shard", "slot")) == sorted_rows(
        docs.drop("shard", "slot")
    )
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(slots_per_file) >= 3 and all(
        slots == sorted(slots) for slots in slots_per_file
    )


def test_shuffle_depends_on_seed_not_input_order_or_partitioning(spark, configure):
    def get_shuffled_ids(docs, seed):
        return [
            row[2]
            for row in sorted_rows(
                shuffle_into_shards(docs, 4, seed).select("shard", "slot", "doc_id")
            )
        ]

    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    baseline_ids = get_shuffled_ids(docs, 1)
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert (
        get_shuffled_ids(docs.orderBy(F.desc("doc_id")).repartition(5), 1)
        == baseline_ids
    )
    assert (
        np.abs(
            np.corrcoef([range(9000), baseline_ids, get_shuffled_ids(docs, 2)])
            - np.eye(3)
        ).max()
        < 0.05
    )


def test_heavily_duplicated_rows_are_salted():
    docs = documents([*[(None, None)] * 2000, (1, "a")])
    hashed_rows = HashedRows(docs, 0, F.lit(2))
    counts = sorted_rows(hashed_rows.rows().groupBy("hash").count())
    assert (
        counts == sorted_rows(hashed_rows.counts())
        and max(count for _, count in counts) == ROWS_PER_SALT
    )
    assert (hashed_rows.total_rows, hashed_rows.total_size) == (2001, 4002)
    assert sorted_rows(shuffle_into_shards(docs, 2).select("shard", "slot")) == places(
        1001, 1000
    )


@pytest.mark.parametrize("texts", [[], ["a", "b"]])
def test_extra_shards_stay_empty_and_zero_shards_raises(tmp_path, texts):
    written_df = write_shards(documents(texts), str(tmp_path / "shards"), 8)
    assert sorted_rows(written_df.select("shard", "slot")) == places(*[1] * len(texts))
    with pytest.raises(ValueError):
        shuffle_into_shards(documents(texts), 0)


def test_shard_report_includes_every_written_document(spark, typical_dir):
    report = shuffled_shards(spark, typical_dir)
    assert_matches_sql(report.select("doc_id", "size"), typical_dir, sql.RECORD_SIZES)
    assert sorted_rows(report.select("shard", "slot")) == places(*[125] * 8)
