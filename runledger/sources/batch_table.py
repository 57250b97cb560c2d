"""A Parquet streaming sink with exactly-once appends."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.functions.columns import as_struct
from runledger.functions.times import as_date, timestamp_literal
from runledger.sources.day_table import DayTable


@dataclass(frozen=True)
class BatchBounds:
    """A batch's dates and the min/max of one column, used for partition pruning and data skipping."""

    days: frozenset[date]
    column: str
    least: int | datetime | None
    greatest: int | datetime | None

    @classmethod
    def of(cls, df: DataFrame, time_column: str, column: str) -> BatchBounds:
        days, min_value, max_value = df.agg(
            F.collect_set(as_date(time_column)), F.min(column), F.max(column)
        ).first()
        return cls(frozenset(days), column, min_value, max_value)

    def covers(self) -> Column:
        """Return a range predicate that can be pushed down to the scan."""
        bounds = (
            timestamp_literal(bound) if isinstance(bound, datetime) else F.lit(bound)
            for bound in (self.least, self.greatest)
        )
        return F.col(self.column).between(*bounds)


@dataclass(frozen=True)
class BatchTable:
    """The table at `path`, partitioned by the day `ds` of the never-null column `time`, then by micro-batch.

    A batch that is replayed after a stop replaces its own partitions, so its rows are never doubled.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    time: str
    sort_by: str | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._days.write(
            df.withColumns({"ds": as_date(self.time), "batch": F.lit(batch_id)})
        )

    def read(
        self, days: Iterable[date] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to `days` and to batches earlier than `before_batch`."""
        df = self._days.read(days)
        return (
            df if before_batch is None else df.filter(F.col("batch") < before_batch)
        ).drop("ds", "batch")

    @property
    def _days(self) -> DayTable:
        schema = StructType(
            [*as_struct(self.schema), *as_struct("ds date, batch bigint")]
        )
        return DayTable(self.spark, self.path, schema, ["batch"], self.sort_by)
