"""Tracking of each object's current upload from a stream of upload requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.times import epoch_micros
from runledger.plans.objects.pairs import (
    OBJECT_KEY_COLUMNS,
    OBJECT_PARTITIONS,
    upload_pairs,
)
from runledger.sources.keyed_table import KeyedTable, partition_by_hash
from runledger.streaming.runner import for_each_batch


def _precedence() -> list[Column]:
    """Return sort keys that rank an object's current upload highest: its last replacing pair, else its first pair."""
    order_cols = (epoch_micros("ts"), F.col("upload_id"), F.col("pos"))
    return [
        F.col("replaces"),
        *(
            F.when(F.col("replaces"), col).otherwise(F.bitwise_not(col))
            for col in order_cols
        ),
    ]


def track_current_uploads(
    requests: DataFrame, output_dir: str, num_partitions: int = OBJECT_PARTITIONS
) -> DataFrame:
    """Upsert each object's current upload into the `current` table. Requests may arrive in any order.

    The merge keeps the highest-precedence row, so arrival order, duplicates and replayed batches do not affect it.
    """
    pairs = upload_pairs(requests).select(
        *OBJECT_KEY_COLUMNS,
        "payload",
        "is_inline",
        "upload_id",
        "ts",
        "pos",
        "replaces",
    )
    table = KeyedTable(
        pairs.sparkSession,
        f"{output_dir}/current",
        pairs.schema,
        OBJECT_KEY_COLUMNS,
        partition_by_hash(OBJECT_KEY_COLUMNS, num_partitions),
    )
    for_each_batch(
        pairs, lambda batch_df, _: table.merge(batch_df, _precedence()), output_dir
    )
    return table.read().drop("pos", "replaces")
