"""Incremental upserts into a day-partitioned fact table, handling late writes and facts that change partition."""

from __future__ import annotations

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import sum_money
from runledger.functions.times import MICROSECOND, timestamp_literal
from runledger.operators.daily import collect_distinct_days
from runledger.operators.joins import skew_aware_join, filter_by_keys
from runledger.operators.keyed import latest_per_key, overwrite_by_key
from runledger.plans.loads.jobs import day_totals, facts_by_day, with_day
from runledger.sources.keyed_table import KeyedTable, partition_by_id_range
from runledger.sources.progress import ProgressLog
from runledger.workspace import checkpointed, overwrite_table

log = logging.getLogger(__name__)

_INDEX = "fact_id bigint, write_seq bigint, ds date"


class _AppliedWatermark(NamedTuple):
    """High-water mark: all writes made before `until` with a sequence number up to `write_seq` have been applied."""

    until_micros: int = 0
    write_seq: int = -(1 << 63)

    @property
    def until(self) -> datetime:
        return datetime.min + self.until_micros * MICROSECOND


def reload_late_days(
    facts: DataFrame, target: str, until: datetime | None = None
) -> DataFrame:
    """Upsert new writes made before `until` (all new writes by default) into the table at `target`.

    A write is new if either its `updated_at` or its `write_seq` is past the watermark, so late-arriving writes with
    old timestamps are not skipped. Only new writes are read from `facts`. An index maps each fact to its day
    partition, and only the old and new partitions of changed facts are rewritten. Returns the row counts and totals
    of those partitions before and after the upsert.
    """
    table = _CurrentFacts(facts.sparkSession, target)
    if pending_watermark := table.progress.unfinished():
        table.publish(_AppliedWatermark(*pending_watermark), table.touched_days())

    watermark = _AppliedWatermark(*table.progress.last("finished") or ())
    new_writes = facts.filter(
        (F.col("updated_at") >= timestamp_literal(watermark.until))
        | (F.col("write_seq") > watermark.write_seq)
    )
    if until:
        new_writes = new_writes.filter(
            F.col("updated_at") < timestamp_literal(max(until, watermark.until))
        )
    max_updated_at, max_write_seq = new_writes.agg(
        F.max("updated_at"), F.max("write_seq")
    ).first()
    affected_days = table.prepare(new_writes) if max_updated_at else set()
    log.info("the new writes touch %d days of %s", len(affected_days), target)

    totals_before = checkpointed(day_totals(table.days.read(affected_days)))
    if max_updated_at:
        batch_watermark = _AppliedWatermark(
            (max_updated_at - datetime.min) // MICROSECOND + 1, max_write_seq
        )
        table.publish(
            _AppliedWatermark(*map(max, watermark, batch_watermark)), affected_days
        )
    return _compare_daily_totals(
        totals_before, day_totals(table.days.read(affected_days))
    )


class _CurrentFacts:
    """Fact table that fully stages each reload in `_pending` before changing any partition, so publishing is retryable."""

    def __init__(self, spark: SparkSession, path: str):
        self.days = facts_by_day(spark, path)
        self.progress = ProgressLog(spark, path)
        self._index = KeyedTable(
            spark,
            f"{path}/_index",
            _INDEX,
            ["fact_id"],
            partition_by_id_range("fact_id"),
        )
        self._spark = spark
        self._pending = f"{path}/_pending"

    def prepare(self, new_writes: DataFrame) -> set[date]:
        """Stage the changed facts and rebuilt partitions, and return the affected days."""
        index_entries = filter_by_keys(
            self._index.read(near=new_writes), new_writes, ["fact_id"]
        ).toDF("fact_id", "old_seq", "old_ds")
        joined = skew_aware_join(
            latest_per_key(with_day(new_writes), ["fact_id"], ["write_seq"]),
            index_entries,
            ["fact_id"],
        )
        changes = joined.filter(
            F.col("old_seq").isNull() | (F.col("write_seq") > F.col("old_seq"))
        ).drop("old_seq")
        changes = overwrite_table(changes, f"{self._pending}/changes")
        days = self.touched_days()
        overwrite_table(
            overwrite_by_key(self.days.read(days), changes.drop("old_ds"), ["fact_id"]),
            f"{self._pending}/days",
        )
        return days

    def touched_days(self) -> set[date]:
        return collect_distinct_days(
            self._changes().select(F.explode(F.array("old_ds", "ds")).alias("ds")), "ds"
        )

    def publish(self, watermark: _AppliedWatermark, days: set[date]) -> None:
        self.progress.record("begun", watermark)
        self.days.replace_days(
            self._spark.read.schema(self.days.schema).parquet(f"{self._pending}/days"),
            days,
        )
        self._index.put(self._changes())
        self.progress.record("finished", watermark)

    def _changes(self) -> DataFrame:
        return self._spark.read.schema(f"{_INDEX}, old_ds date").parquet(
            f"{self._pending}/changes"
        )


def _compare_daily_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    is_old = F.col("is_old")
    return (
        before.withColumn("is_old", F.lit(True))
        .unionByName(after.withColumn("is_old", F.lit(False)))
        .groupBy("ds")
        .agg(
            F.sum(F.when(is_old, F.col("row_count")).otherwise(0)).alias("old_count"),
            sum_money(F.when(is_old, F.col("total_amount"))).alias("old_total"),
            F.sum(F.when(~is_old, F.col("row_count")).otherwise(0)).alias("new_count"),
            sum_money(F.when(~is_old, F.col("total_amount"))).alias("new_total"),
        )
    )
