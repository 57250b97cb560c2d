"""Shuffling a corpus into shards with a two-pass external shuffle.

The first pass scatters records over buckets by a seeded hash, and the second shuffles each bucket by Fisher-Yates.
Laid end to end, the buckets are a uniformly random order of the whole corpus (Sanders, "Random permutations on
distributed, external and hierarchical memory", 1998), which is cut into shards of equal row counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.arrays import run_offsets
from runledger.llm.documents import text_or_empty
from runledger.llm.scatter import HashedRows
from runledger.operators.ordered import running_sum, with_running_columns
from runledger.session import SHUFFLE_PARTITIONS
from runledger.workspace import materialized

BUCKET_BYTES = 64 << 20
# Even a small corpus has enough buckets to keep every core busy.
_MIN_BUCKETS = 1024
_ROW_OVERHEAD_BYTES = 64


def record_size() -> Column:
    """The bytes of a text and of the separator after it."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add each row's `shard` and its `slot` there, gapless from 0. Shards differ by at most one row.

    Every row is placed, repeated ones and those with nulls too, and with fewer rows than shards the last shards
    stay empty. The order depends on the rows, `seed` and `bucket_bytes` alone. Texts cross the network once.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    scatter = HashedRows(docs, seed, record_size() + _ROW_OVERHEAD_BYTES)
    full_buckets = math.ceil(scatter.total_size / bucket_bytes)
    bucket = F.pmod("hash", F.lit(max(full_buckets, _MIN_BUCKETS))).alias("bucket")

    counts = materialized(
        scatter.counts().groupBy(bucket).agg(F.sum("count").alias("count")), "buckets"
    )
    extents = with_running_columns(counts, [], ["bucket"], end=running_sum("count"))
    tasks = max(full_buckets, SHUFFLE_PARTITIONS.value(docs.sparkSession))
    scattered = (
        scatter.rows()
        .select("*", bucket)
        .repartition(tasks, "bucket")
        .join(extents, "bucket")
    )

    arrival = F.row_number().over(Window.partitionBy("bucket").orderBy("hash")) - 1
    position = (
        F.col("end")
        - F.col("count")
        + _shuffle_within_bucket(seed)("bucket", "count", "arrival")
    )
    ordered = scattered.withColumn("arrival", arrival).select(
        "row", position.alias("position")
    )
    return scatter.restore(
        ordered.withColumns(_assign_shard_and_slot(scatter.total_rows, shards)),
        "shard",
        "slot",
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write `shuffle_into_shards` to the new folder `path`, as `shard=N` folders of files in slot order; return it."""
    placed = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def fisher_yates(size: int, generator: np.random.Generator) -> np.ndarray:
    """A uniformly random order of `range(size)`: each place in turn swaps with itself or a later one."""
    order = list(range(size))
    for place, other in enumerate(generator.integers(np.arange(size), size).tolist()):
        order[place], order[other] = order[other], order[place]
    return np.array(order, np.int64)


def _shuffle_within_bucket(seed: int) -> Callable[..., Column]:
    """Only three numbers per record enter Python, a bucket at a time; the records themselves stay in the JVM."""

    def places(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current, order = None, None
        for batch in batches:
            buckets, counts, arrivals = (column.to_numpy() for column in batch)
            result = np.empty(len(buckets), np.int64)
            for first, last in pairwise(run_offsets(buckets)):
                if buckets[first] != current:
                    current = buckets[first]
                    order = fisher_yates(
                        counts[first],
                        np.random.default_rng([seed % (1 << 64), int(current)]),
                    )
                result[first:last] = order[arrivals[first:last]]
            yield pa.array(result)

    return F.arrow_udf(places, "long")


def _assign_shard_and_slot(rows: int, shards: int) -> dict[str, Column]:
    """The shard and slot of `position` when the first shards take one row more than the others."""
    small, large_shards = divmod(rows, shards)
    is_in_large = F.col("position") < large_shards * (small + 1)
    position = F.when(is_in_large, F.col("position")).otherwise(
        F.col("position") - large_shards
    )
    size = F.when(is_in_large, small + 1).otherwise(max(small, 1))
    return {
        "shard": F.call_function("div", position, size).cast("int"),
        "slot": position % size,
    }
