"""Running totals stored in a table instead of in streaming state, so they can grow without limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import filter_by_keys
from runledger.sources.keyed_table import KeyedTable
from runledger.streaming.runner import cached


def add_to_totals(table: KeyedTable, increments: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's `increments` to the non-key columns of `table`.

    Each batch makes exactly one commit, so a batch that is replayed after its commit is detected and skipped.
    """
    commit_count = table.commit_count()
    if commit_count not in (batch_id, batch_id + 1):
        raise RuntimeError(
            f"{table.path} holds {commit_count} batches, but the stream's checkpoint is at batch {batch_id}"
        )
    if commit_count > batch_id:
        return
    with cached(increments):
        combined = filter_by_keys(
            table.read(near=increments), increments, table.key
        ).unionByName(increments)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in table.key
        )
        table.put(combined.groupBy(*table.key).agg(*sum_exprs))
