"""Tests for table storage: which partitions a write touches and table state after an interrupted write."""

from types import SimpleNamespace

import pytest

from runledger.errors import AlreadyExistsError, SchemaMismatchError
from runledger.sources.batch_table import BatchTable
from runledger.sources.folders import Folder
from runledger.sources.keyed_table import (
    KeyedTable,
    partition_by_hash,
    partition_by_id_range,
)
from runledger.sources.tables import read_table
from runledger.workspace import new_folder, require_shared, get_shared_folder
from tests.compare import sorted_rows
from tests.samples import at, day, frame, read_tree, stopped_at

DAILY_SCHEMA = "ds date, value int"
KEYED_SCHEMA = "key string, seq int"


@pytest.fixture
def keys(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "keys"),
        KEYED_SCHEMA,
        ["key"],
        partition_by_hash(["key"], 2),
        max_change_sets=2,
    )
    table.merge(frame(KEYED_SCHEMA, [("a", 1), ("a", 0), (None, 1)]), ["seq"])
    return table


def test_merges_remain_correct_across_compactions(keys):
    for seq in range(2, 7):
        keys.merge(
            frame(KEYED_SCHEMA, [("a", seq), (None, 0), (f"k{seq}", seq)]), ["seq"]
        )
        assert sorted_rows(keys.read()) == [
            (None, 1),
            ("a", seq),
            *((f"k{n}", n) for n in range(2, seq + 1)),
        ]


def test_merge_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    schema = "id long, seq int"
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["id"],
        partition_by_id_range("id", 10),
        max_change_sets=1,
    )
    table.merge(frame(schema, [(1, 0), (2, 0), (11, 0)]), ["seq"])
    [unaffected_file] = tmp_path.glob("*/rows/part=1/*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    content = unaffected_file.read_bytes()
    unaffected_file.write_bytes(bytes(len(content)))
    for seq in (1, 2):
        table.merge(frame(schema, [(1, seq)]), ["seq"])
    unaffected_file.write_bytes(content)
    assert sorted_rows(table.read()) == [(1, 2), (2, 0), (11, 0)]
    assert list(tmp_path.glob("*/*/part=1/*.parquet")) == [unaffected_file]
    assert table.superseded_folders() == sorted(
        map(str, tmp_path.glob("*/rows/part=0"))
    )
    with pytest.raises(ValueError, match="partitioned by"):
        KeyedTable(
            spark, str(tmp_path), schema, ["id"], partition_by_id_range("id", 5)
        ).read()


def test_interrupted_merge_leaves_table_unchanged(keys):
    with stopped_at(Folder, "mark"):
        keys.merge(frame(KEYED_SCHEMA, [("a", 9), ("lost", 9)]), ["seq"])
    assert sorted_rows(keys.read()) == [(None, 1), ("a", 1)]
    keys.merge(frame(KEYED_SCHEMA, [("a", 2)]), ["seq"])
    assert sorted_rows(keys.read()) == [(None, 1), ("a", 2)]


def test_insert_only_merge_raises_on_key_conflict_without_writing(keys, tmp_path):
    files_before = read_tree(tmp_path)
    with pytest.raises(AlreadyExistsError):
        keys.merge(frame(KEYED_SCHEMA, [("a", 2), ("b", 2)]), ["seq"], replace=False)
    assert read_tree(tmp_path) == files_before


def test_batch_replay_is_idempotent(spark, tmp_path):
    schema = "ts timestamp_ntz, value int"
    table = BatchTable(spark, str(tmp_path / "batches"), schema, "ts")
    for batch_id in (0, 1, 1):
        table.append(frame(schema, [(at(1), batch_id), (at(2), batch_id)]), batch_id)
    assert table.read().count() == 4
    assert sorted_rows(table.read([day(2), day(3)], before_batch=1)) == [(at(2), 0)]


def test_read_table_supports_catalog_source(spark):
    subnets = frame(
        "zone string, list_pos int, network string, subnet_id string, extra int",
        [("z", 1, "n", "s", 0)],
    )
    subnets.createOrReplaceGlobalTempView("subnets")
    assert sorted_rows(read_table(spark, "catalog:global_temp", "subnets")) == [
        ("s", "n", 1, "z")
    ]
    subnets.drop("zone").createOrReplaceGlobalTempView("subnets")
    with pytest.raises(SchemaMismatchError, match="zone is absent"):
        read_table(spark, "catalog:global_temp", "subnets")


def test_working_folders_are_unique_and_under_shared_folder(spark):
    assert new_folder(spark, "x").startswith(get_shared_folder(spark))
    assert new_folder(spark, "x") != new_folder(spark, "x")


def test_cluster_requires_configured_shared_folder():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)


def test_shared_mount_requires_writes_to_be_visible_to_tasks(
    spark, tmp_path, monkeypatch
):
    require_shared(spark, str(tmp_path / "mounted"))
    monkeypatch.setattr(
        Folder, "write_text", lambda folder, name, text: folder.mark(name)
    )
    with pytest.raises(RuntimeError, match="do not see"):
        require_shared(spark, str(tmp_path / "private"))
