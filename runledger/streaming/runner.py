"""Helpers for running a streaming query until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_until_caught_up(writer: DataStreamWriter, output_dir: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], output_dir: str
) -> None:
    """Call `handler` on each available micro-batch. It must be idempotent, as a restart may replay the last batch."""
    run_until_caught_up(stream.writeStream.foreachBatch(handler), output_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the context so that multiple outputs can reuse it."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
