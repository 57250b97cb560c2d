"""Recursively list and read the files in a directory tree on the executors."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.operators.grouped import map_rows
from runledger.sources.store import Store, spread_files
from runledger.workspace import checkpointed

ENTRIES_PER_TASK = 20_000
BLOCK_BYTES = 8 << 20


def list_files(
    spark: SparkSession,
    root: str,
    pattern: str | None = None,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Recursively list files whose name matches the glob `pattern`, as `(object_key, size_bytes)` rows.

    Keys are relative to `root`. After scanning `entries_per_task` entries, a task defers unvisited subfolders
    to the next pass, so a small tree takes one pass and a large one is distributed across the cluster.
    """
    store = Store.at(spark, root)

    def walk(rows: Iterator[tuple]) -> Iterator[tuple]:
        queue = deque(row.object_key for row in rows)
        assigned_count = len(queue)
        visited_count = 0
        entry_count = 0
        while queue and (
            visited_count < assigned_count or entry_count < entries_per_task
        ):
            visited_count += 1
            for key, info in store.entries(queue.popleft()):
                entry_count += 1
                if info.type.name == "Directory":
                    queue.append(f"{key}/")
                elif info.is_file and (
                    pattern is None or fnmatchcase(info.base_name, pattern)
                ):
                    yield key, info.size
        yield from ((folder, None) for folder in queue)

    pending_folders = spark.range(1).select(F.lit("").alias("object_key"))
    pending_count = 1
    listings = []
    while pending_count:
        folders = spread_files(pending_folders, ["object_key"], pending_count)
        listings.append(
            checkpointed(
                map_rows(folders, walk, "object_key string, size_bytes bigint")
            )
        )
        pending_folders = listings[-1].filter(F.col("size_bytes").isNull())
        pending_count = pending_folders.count()
    return reduce(DataFrame.unionByName, listings).filter(
        F.col("size_bytes").isNotNull()
    )


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Read every file in a listing of `root` into `(object_key, content, size_bytes)` rows."""
    store = Store.at(listing.sparkSession, root)

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            content = b"".join(store.chunks(row.object_key))
            yield row.object_key, content, len(content)

    file_count, total_bytes, _ = _get_listing_stats(listing)
    keys = spread_files(
        listing.select("object_key"), ["object_key"], file_count, total_bytes
    )
    return map_rows(
        keys,
        read_partition,
        "object_key string, content binary, size_bytes bigint",
        bytes_of=lambda row: row[2],
    )


def read_line_blocks(
    listing: DataFrame, root: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the listed text files in line-aligned blocks, as `(object_key, lines_before, content)` rows.

    Splitting lets multiple tasks read a large file in parallel. Only multi-block files are read a second time,
    to compute each block's line offset.
    """
    store = Store.at(listing.sparkSession, root)

    def read_block(block: tuple) -> bytes:
        return store.lines_starting(
            block.object_key, block.start, block.start + block_bytes
        )

    def count_lines(blocks: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (
                block.object_key,
                block.start + block_bytes,
                read_block(block).count(b"\n"),
            )
            for block in blocks
        )

    def read_partition(blocks: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (block.object_key, block.lines_before, read_block(block))
            for block in blocks
        )

    file_count, total_bytes, max_file_bytes = _get_listing_stats(listing)

    def repartition_blocks(blocks: DataFrame) -> DataFrame:
        return spread_files(
            blocks,
            ["object_key", "start"],
            file_count + total_bytes // block_bytes,
            total_bytes,
        )

    blocks = listing.select(
        "object_key", F.lit(0).alias("start"), F.lit(0).alias("lines_before")
    )
    if max_file_bytes > block_bytes:
        non_final_offsets = F.sequence(
            F.lit(0), F.col("size_bytes") - block_bytes - 1, F.lit(block_bytes)
        )
        non_final_blocks = listing.filter(F.col("size_bytes") > block_bytes).withColumn(
            "start", F.explode(non_final_offsets)
        )
        line_counts = map_rows(
            repartition_blocks(non_final_blocks),
            count_lines,
            "object_key string, start bigint, lines bigint",
        )
        lines_before = F.sum("lines").over(
            Window.partitionBy("object_key").orderBy("start")
        )
        blocks = blocks.union(line_counts.select("object_key", "start", lines_before))
    schema = "object_key string, lines_before bigint, content binary"
    return map_rows(
        repartition_blocks(blocks),
        read_partition,
        schema,
        bytes_of=lambda block: len(block[2]),
    )


def ingest_files(
    spark: SparkSession, root: str, pattern: str | None = None
) -> DataFrame:
    """Read whole files under `root`, including empty and hidden ones, as `(object_key, content, size_bytes)` rows."""
    return read_files(list_files(spark, root, pattern), root)


def _get_listing_stats(listing: DataFrame) -> tuple[int, int, int]:
    """Return the file count, total size and maximum file size."""
    return listing.agg(
        F.count("*"),
        or_default(F.sum("size_bytes"), 0),
        or_default(F.max("size_bytes"), 0),
    ).first()
