"""Deduplication of streaming rows across micro-batches, regardless of arrival order."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from runledger.operators.joins import skew_aware_join, filter_by_keys
from runledger.sources.batch_table import BatchTable, BatchBounds
from runledger.streaming.runner import cached


def deduplicate_across_batches(
    batch_df: DataFrame,
    batch_id: int,
    path: str,
    id_col: str,
    arrival_col: str,
    is_distinct: bool = False,
    caches: ExitStack | None = None,
) -> DataFrame:
    """Drop rows whose `id_col` appeared in an earlier micro-batch, logging this batch's IDs to the table at `path`.

    Duplicates must share the same non-null `arrival_col`, so only the log files for the batch's time range are read.
    A roughly ordered stream therefore scans little history, and an out-of-order stream is still handled correctly.

    Set `is_distinct` to log the IDs without deduplicating them first. If the result is used more than once, pass
    `caches`: the duplicate IDs are then looked up once and cached until that stack is closed.
    """
    ids = batch_df.select(id_col, arrival_col)
    id_log = BatchTable(
        batch_df.sparkSession, path, ids.schema, arrival_col, sort_by=arrival_col
    )
    id_log.append(ids if is_distinct else ids.distinct(), batch_id)
    if batch_id == 0:
        return batch_df
    bounds = BatchBounds.of(ids, arrival_col, arrival_col)
    seen_ids = id_log.read(bounds.days, batch_id).filter(bounds.covers()).select(id_col)
    if caches:
        if seen_ids.isEmpty():
            return batch_df
        seen_ids = caches.enter_context(cached(filter_by_keys(seen_ids, ids, [id_col])))
        # count() materializes the cache, so Spark knows if it can broadcast the IDs instead of shuffling the batch.
        if not seen_ids.count():
            return batch_df
    return skew_aware_join(batch_df, seen_ids, [id_col], "left_anti")
