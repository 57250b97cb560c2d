"""Bulk object writes and copies. All paths are validated before the executors transfer any data."""

from __future__ import annotations

import errno
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.errors import AlreadyExistsError
from runledger.functions.columns import as_struct, or_default
from runledger.functions.object_keys import (
    fingerprint,
    extract_folder,
    folders_above,
    is_unsafe,
    object_path,
)
from runledger.operators.grouped import map_rows
from runledger.operators.joins import skew_aware_join
from runledger.sources.store import Store, spread_files
from runledger.workspace import checkpointed, materialized

# Maximum lengths in bytes: file name and full path on common file systems, and key in common object stores.
_MAX_NAME = 255
_MAX_PATH = 4095
_MAX_OBJECT_KEY = 1024
# Errors caused by an invalid path. Any other error fails the task so that Spark retries it.
_NAME_ERRORS = {
    errno.ENAMETOOLONG,
    errno.EISDIR,
    errno.ENOTDIR,
    errno.EEXIST,
    errno.ENOTEMPTY,
    errno.EILSEQ,
}


def publish_objects(
    objects: DataFrame, target_root: str, replace: bool = True
) -> DataFrame:
    """Write each row's `content` unchanged to `<target_root>/<bucket>/<object_key>`, treating null as empty.

    Returns the rows without `content`, adding a `status` and the `size_bytes` and `content_sha1` read back.
    The status is `published`, `unsafe` (an empty, `.` or `..` segment) or `failed` (the path is invalid for the
    store or has conflicting content). If `replace` is False, an existing object raises before any write.

    Only paths are shuffled. Content is written by the task that reads it, unless there are too many rejected
    paths for Spark to broadcast.
    """
    store = Store.at(objects.sparkSession, target_root)
    content = or_default(F.col("content").cast("binary"), b"")
    objects = objects.withColumns(
        {"_path": object_path("bucket", "object_key"), "content": content}
    )
    path_statuses = materialized(
        _mark_unstorable_failed(_check_path_conflicts(objects), store), "names"
    )
    if not replace:
        _require_absent(path_statuses, store)
    rejected_paths = materialized(
        path_statuses.filter(F.col("status").isNotNull()), "refused-names"
    )
    return _write_all(
        skew_aware_join(objects, rejected_paths, ["_path"]),
        store,
        lambda row: [row.content],
        "published",
    )


def copy_objects(
    manifest: DataFrame, source_root: str, target_root: str, replace: bool = True
) -> DataFrame:
    """Stream each manifest entry from `<source_root>/<source_path>` to `<target_root>/<bucket>/<object_key>`.

    Returns the distinct entries with the `size_bytes` and `content_sha1` read back and the first `status` that
    applies: `unsafe`, `conflict` (multiple sources), `missing` (source not found), `failed` (the path is invalid
    for the store) or `copied`. If `replace` is False, an existing destination raises before any copy.
    """
    spark = manifest.sparkSession
    source_store = Store.at(spark, source_root)
    target_store = Store.at(spark, target_root)
    entries = manifest.select("bucket", "object_key", "source_path").distinct()
    entries = checkpointed(
        entries.withColumn("_path", object_path("bucket", "object_key"))
    )
    entry_count = entries.count()

    conflict_flags = entries.groupBy("_path").agg(
        (F.min("source_path") != F.max("source_path")).alias("_is_contested")
    )
    valid_sources = entries.select("source_path").filter(
        ~is_unsafe("source_path") & ~_is_unstorable("source_path", source_store)
    )
    existing_sources = _filter_existing(
        spread_files(valid_sources.distinct(), ["source_path"], entry_count),
        source_store,
    )
    status = (
        F.when(_is_unsafe_or_null("_path"), "unsafe")
        .when(F.col("_is_contested"), "conflict")
        .when(F.col("_size").isNull(), "missing")
    )
    enriched_entries = skew_aware_join(
        skew_aware_join(entries, conflict_flags, ["_path"]),
        existing_sources,
        ["source_path"],
    )
    classified_entries = checkpointed(
        enriched_entries.select(*entries.columns, "_size", status.alias("status"))
    )
    checked_entries = _mark_unstorable_failed(
        classified_entries.drop("_size"), target_store
    )
    if not replace:
        _require_absent(checked_entries, target_store)
    total_bytes = classified_entries.agg(F.sum("_size")).first()[0] or 0
    repartitioned_entries = spread_files(
        checked_entries, ["_path"], entry_count, total_bytes
    )
    return _write_all(
        repartitioned_entries,
        target_store,
        lambda row: source_store.chunks(row.source_path),
        "copied",
    )


def _check_path_conflicts(objects: DataFrame) -> DataFrame:
    """Return each distinct `_path` with its preliminary `status`. Content is read only if there are duplicate paths."""
    path_groups = objects.groupBy("_path")
    has_conflict = F.lit(False)
    if not path_groups.count().filter("count > 1").isEmpty():
        has_conflict = F.min(fingerprint("content")) != F.max(fingerprint("content"))
    return path_groups.agg(
        F.when(_is_unsafe_or_null("_path"), "unsafe")
        .when(has_conflict, "failed")
        .alias("status")
    )


def _is_unsafe_or_null(path: str) -> Column:
    return F.col(path).isNull() | is_unsafe(path)


def _is_unstorable(path: str, store: Store) -> Column:
    full_length = F.octet_length(path) + store.prefix_bytes
    if not store.has_folders:
        return full_length > _MAX_OBJECT_KEY
    has_long_segment = F.exists(
        F.split(path, "/"), lambda segment: F.octet_length(segment) > _MAX_NAME
    )
    return has_long_segment | (full_length > _MAX_PATH) | F.col(path).contains("\0")


def _mark_unstorable_failed(entries: DataFrame, store: Store) -> DataFrame:
    """Mark pending entries `failed` if their path is invalid for the store or collides with another entry's folder."""
    entries = entries.withColumn(
        "status", F.coalesce("status", F.when(_is_unstorable("_path", store), "failed"))
    )
    if not store.has_folders:
        return entries
    parents = (
        entries.filter(F.col("status").isNull())
        .select(extract_folder("_path").alias("parent"))
        .distinct()
    )
    folders = parents.select(
        F.explode(folders_above("parent")).alias("_folder"),
        F.lit("failed").alias("_clash"),
    )
    joined_entries = skew_aware_join(
        entries.withColumn("_folder", F.concat("_path", F.lit("/"))),
        folders.distinct(),
        ["_folder"],
    )
    return joined_entries.withColumn("status", F.coalesce("status", "_clash")).select(
        *entries.columns
    )


def _filter_existing(keys: DataFrame, store: Store) -> DataFrame:
    """Filter a single-column DataFrame of keys to files that exist in the store, adding each file's `_size`."""

    def get_sizes(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, size) for (key,) in rows if (size := store.size_of(key)) is not None
        )

    return map_rows(keys, get_sizes, f"{keys.columns[0]} string, _size bigint")


def _require_absent(entries: DataFrame, store: Store) -> None:
    paths = entries.filter(F.col("status").isNull()).select("_path")
    existing_paths = _filter_existing(
        spread_files(paths, ["_path"], paths.count()), store
    )
    count, example = existing_paths.agg(F.count("*"), F.min("_path")).first()
    if count:
        raise AlreadyExistsError(
            f"{count} of the objects already exist, such as {example}"
        )


def _write_all(
    entries: DataFrame,
    store: Store,
    get_chunks: Callable[[tuple], Iterable[bytes]],
    success_status: str,
) -> DataFrame:
    """Write entries with a null status. The report is checkpointed so that later actions never repeat the writes."""
    rejected_entries = entries.filter(F.col("status").isNotNull()).drop(
        "_path", "content"
    )
    accepted_entries = entries.filter(F.col("status").isNull()).withColumnRenamed(
        "_path", "destination"
    )
    passthrough_schema = rejected_entries.drop("status").schema
    passthrough_columns = passthrough_schema.names
    report_schema = StructType(
        [
            *passthrough_schema,
            *as_struct("status string, size_bytes bigint, content_sha1 string"),
        ]
    )

    with store.drafts() as staging_dir:

        def write_object(row: tuple) -> tuple:
            try:
                store.put(row.destination, get_chunks(row), staging_dir)
            except OSError as error:
                if error.errno not in _NAME_ERRORS:
                    raise
                return "failed", None, None
            return success_status, *store.describe(row.destination)

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (
                    *(getattr(row, name) for name in passthrough_columns),
                    *write_object(row),
                )
                for row in rows
            )

        write_results = map_rows(accepted_entries, write_partition, report_schema)
        return checkpointed(
            write_results.unionByName(rejected_entries, allowMissingColumns=True)
        )
