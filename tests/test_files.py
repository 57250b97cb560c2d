"""Round-trip tests for ingesting, publishing and copying files on a real filesystem."""

import hashlib
import re
from io import BytesIO
from unittest.mock import patch

import pytest
from pyarrow import fs

from runledger.errors import AlreadyExistsError
from runledger.sources import objects as object_jobs
from runledger.sources.file_tree import ingest_files, list_files, read_line_blocks
from runledger.sources.objects import copy_objects, publish_objects
from tests.compare import get_physical_plan, sorted_rows
from tests.samples import frame, read_tree, write_tree

OBJECTS_SCHEMA = "bucket string, object_key string, content binary"
MANIFEST_SCHEMA = "bucket string, object_key string, source_path string"
FILES = {
    "empty": b"",
    "_hidden/.rc": b"a\r\nb",
    "odd [1]/50% {x}:y?#.txt": b"\xff\x00",
    "not really.gz": b"plain",
    "é": b"composed",
    "e\u0301": b"decomposed",
    "a/b/c/d/large": bytes(range(256)) * 10_000,
}


def size_and_sha1(content):
    return len(content), hashlib.sha1(content).hexdigest()


def test_ingest_reads_all_files_unmodified(spark, tmp_path):
    root = write_tree(tmp_path / "a root [%20]", FILES)
    expected = [(key, content, len(content)) for key, content in FILES.items()]
    assert sorted_rows(ingest_files(spark, root)) == sorted(expected)
    assert [row.object_key for row in ingest_files(spark, root, "*.gz").collect()] == [
        "not really.gz"
    ]


def test_large_directory_tree_is_listed_in_multiple_passes(spark, tmp_path):
    listing = list_files(spark, write_tree(tmp_path, FILES), entries_per_task=1)
    assert sorted_rows(listing) == sorted(
        (key, len(content)) for key, content in FILES.items()
    )


@pytest.mark.parametrize("block_bytes", [1, 4, 7, 1000])
def test_line_blocks_contain_each_line_once_with_correct_line_number(
    spark, tmp_path, block_bytes
):
    texts = {
        "a": "one\r\n\n\ntwo\ra much longer line é\nabc\nlast".encode(),
        "b": b"abc\nabc\n",
        "empty": b"",
    }
    root = write_tree(tmp_path, texts)
    blocks = read_line_blocks(list_files(spark, root), root, block_bytes).collect()
    lines = [
        (key, *line)
        for key, line_offset, content in blocks
        for line in enumerate(BytesIO(content), line_offset)
    ]
    assert sorted(lines) == [
        (key, *line) for key, text in texts.items() for line in enumerate(BytesIO(text))
    ]


def test_publish_writes_only_valid_keys(spark, tmp_path):
    rejected = dict.fromkeys(["../../escape", "/absolute", "x/./y"], "unsafe")
    rejected |= dict.fromkeys(
        ["a/b", "n" * 256, "deep/" * 1000 + "x", "nul\0"], "failed"
    )
    objects = frame(
        OBJECTS_SCHEMA,
        [
            *(("b", *item) for item in FILES.items()),
            *(("b", key, b"x") for key in rejected),
        ],
    )
    expected = [
        *(
            ("b", key, "published", *size_and_sha1(content))
            for key, content in FILES.items()
        ),
        *(("b", key, status, None, None) for key, status in rejected.items()),
    ]
    for _ in range(2):
        assert sorted_rows(publish_objects(objects, str(tmp_path / "store"))) == sorted(
            expected
        )
        assert read_tree(tmp_path) == {
            f"store/b/{key}": content for key, content in FILES.items()
        }


def test_publish_fails_for_keys_that_conflict_with_existing_paths(spark, tmp_path):
    existing_files = {"b/file": b"1", "b/folder/inner": b"2"}
    objects = frame(
        OBJECTS_SCHEMA,
        [
            ("b", "file/below", b"x"),
            ("b", "file/far/below", b"x"),
            ("b", "folder", b"x"),
        ],
    )
    assert {
        row.status
        for row in publish_objects(
            objects, write_tree(tmp_path, existing_files)
        ).collect()
    } == {"failed"}
    assert read_tree(tmp_path) == existing_files


def test_replace_false_writes_nothing_if_any_target_exists(spark, tmp_path):
    root = write_tree(tmp_path / "source", FILES)
    store = write_tree(tmp_path / "store", {"b/old": b"kept"})
    with pytest.raises(AlreadyExistsError, match="b/old"):
        publish_objects(
            frame(OBJECTS_SCHEMA, [("b", "new", b"x"), ("b", "old", b"x")]),
            store,
            replace=False,
        )
    with pytest.raises(AlreadyExistsError, match="b/old"):
        copy_objects(
            frame(MANIFEST_SCHEMA, [("b", "new", "empty"), ("b", "old", "empty")]),
            root,
            store,
            replace=False,
        )
    assert read_tree(tmp_path / "store") == {"b/old": b"kept"}


def test_publish_allows_duplicate_target_paths_only_with_identical_content(
    spark, tmp_path
):
    rows = [
        ("a/b", "c", b"1"),
        ("a", "b/c", b"1"),
        ("a/b", "d", b"1"),
        ("a", "b/d", b"2"),
    ]
    report = publish_objects(frame(OBJECTS_SCHEMA, rows), str(tmp_path)).select(
        "object_key", "status"
    )
    assert sorted_rows(report) == [
        ("b/c", "published"),
        ("b/d", "failed"),
        ("c", "published"),
        ("d", "failed"),
    ]
    assert read_tree(tmp_path) == {"a/b/c": b"1"}


def test_publish_does_not_shuffle_content_column(spark, tmp_path):
    with patch.object(
        object_jobs, "checkpointed", side_effect=object_jobs.checkpointed
    ) as checkpoint_spy:
        publish_objects(
            frame(OBJECTS_SCHEMA, [("b", "key", b"1"), ("b", "../key", b"2")]),
            str(tmp_path),
        )
    plan = get_physical_plan(checkpoint_spy.call_args.args[0])
    assert "MapInArrow" in plan and not re.search(
        r"\) Exchange\nInput .*content#", plan
    )


def test_copy_validates_manifest_and_preserves_content(spark, tmp_path):
    root = write_tree(tmp_path / "source", FILES)
    write_tree(tmp_path, {"outside": b"not to be read"})
    rejected = [
        ("../up", "absent", "unsafe"),
        ("twice", "empty", "conflict"),
        ("twice", "absent", "conflict"),
        ("gone", "absent", "missing"),
        ("folder", "a/b", "missing"),
        ("escape", "../outside", "missing"),
        ("a", "empty", "failed"),
    ]
    entries = [("b", key, key) for key in FILES] * 2 + [
        ("b", key, source) for key, source, _ in rejected
    ]
    manifest = frame(MANIFEST_SCHEMA, entries)
    expected = [
        *(
            ("b", key, key, "copied", *size_and_sha1(content))
            for key, content in FILES.items()
        ),
        *(("b", *entry, None, None) for entry in rejected),
    ]
    assert sorted_rows(copy_objects(manifest, root, str(tmp_path / "store"))) == sorted(
        expected
    )
    assert read_tree(tmp_path / "store/b") == FILES
