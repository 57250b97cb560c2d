"""Move old, finished runs from the live history tables to an archive."""

from __future__ import annotations

import logging
import operator
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.times import as_date, timestamp_literal
from runledger.operators.joins import skew_aware_join
from runledger.sources.day_table import DayTable
from runledger.sources.progress import ProgressLog
from runledger.sources.tables import SCHEMAS, read_table
from runledger.workspace import overwrite_table

log = logging.getLogger(__name__)

# Run history tables, mapped to the timestamp columns that indicate run activity.
ACTIVITY_TIME_COLUMNS = {
    "workflow_runs": ("started_at",),
    "task_attempts": ("started_at", "ended_at"),
    "task_results": ("written_at",),
    "step_polls": ("ts", "received_at"),
}

_EXPIRED_SCHEMA = "run_id bigint, ds date"


@dataclass(frozen=True)
class RunHistory:
    """The history tables in the folder `live`, and their `archive`, partitioned by the day on which a run started.

    A move adds a batch to the archive and writes the rows that stay as a new generation of the live tables. One
    marker then makes both count, so at any moment each row is in exactly one place. Earlier generations are left
    for their owner to remove. Nothing else may write to `live_dir` during a move.
    """

    spark: SparkSession
    live: str
    archive: str

    def live_dir(self) -> str:
        """Return the directory of the current generation of live tables."""
        return self._generation_dir(self._generation())

    def archived(self, table: str) -> DataFrame:
        """Return a table's committed archive rows, including the `ds` partition column."""
        return (
            self._archive_table(table)
            .read()
            .filter(F.col("batch") <= self._generation())
            .drop("batch")
        )

    def archive_before(self, cutoff: date | datetime) -> None:
        """Archive all rows of known runs that have no running attempt and no activity at or after `cutoff`."""
        if self._progress.unfinished():
            self._move()
        next_dir = self._generation_dir(self._generation() + 1)
        if not overwrite_table(
            self._expired_runs(cutoff), f"{next_dir}/expired"
        ).isEmpty():
            self._move()

    def census(self) -> DataFrame:
        """Count rows and runs by `source_table`, `place` and `ds`. Rows of unknown runs have a null `ds`."""
        run_dates = self._live("workflow_runs").select(
            "run_id", as_date("started_at").alias("ds")
        )

        def count_rows_per_run(table: str) -> DataFrame:
            live = skew_aware_join(
                self._live(table).groupBy("run_id").count(), run_dates, ["run_id"]
            )
            archived = (
                self.archived(table)
                .groupBy("run_id", "ds")
                .count()
                .withColumn("place", F.lit("archive"))
            )
            combined = live.withColumn("place", F.lit("live")).unionByName(archived)
            return combined.withColumn("source_table", F.lit(table))

        grouped = reduce(
            DataFrame.unionByName, map(count_rows_per_run, ACTIVITY_TIME_COLUMNS)
        ).groupBy("source_table", "place", "ds")
        return grouped.agg(
            F.sum("count").alias("row_count"), F.count("run_id").alias("run_count")
        )

    def _expired_runs(self, cutoff: date | datetime) -> DataFrame:
        def get_active_run_ids(table: str) -> DataFrame:
            is_active = reduce(
                operator.or_,
                (
                    F.col(ts_col) >= timestamp_literal(cutoff)
                    for ts_col in ACTIVITY_TIME_COLUMNS[table]
                ),
            )
            if table == "task_attempts":
                is_active |= F.col("state") == "running"
            return self._live(table).filter(is_active).select("run_id")

        runs = (
            self._live("workflow_runs")
            .select("run_id", as_date("started_at").alias("ds"))
            .dropna()
        )
        return runs.join(
            reduce(
                DataFrame.union, map(get_active_run_ids, ACTIVITY_TIME_COLUMNS)
            ).distinct(),
            "run_id",
            "left_anti",
        )

    def _move(self) -> None:
        """Archive the expired runs, reading them from the persisted list so that a restart rewrites the same batch."""
        generation = self._generation() + 1
        self._progress.record("begun", (generation,))
        next_dir = self._generation_dir(generation)
        expired_runs = self.spark.read.schema(_EXPIRED_SCHEMA).parquet(
            f"{next_dir}/expired"
        )
        for table in ACTIVITY_TIME_COLUMNS:
            live_df = self._live(table)
            self._archive_table(table).write(
                live_df.join(expired_runs, "run_id").withColumn(
                    "batch", F.lit(generation)
                )
            )
            overwrite_table(
                skew_aware_join(live_df, expired_runs, ["run_id"], "left_anti"),
                f"{next_dir}/{table}.parquet",
            )
        self._progress.record("finished", (generation,))
        log.info("the live history is now in %s", next_dir)

    @property
    def _progress(self) -> ProgressLog:
        return ProgressLog(self.spark, self.live)

    def _generation(self) -> int:
        return (self._progress.last("finished") or (0,))[0]

    def _generation_dir(self, generation: int) -> str:
        return f"{self.live}/generation-{generation}" if generation else self.live

    def _live(self, table: str) -> DataFrame:
        return read_table(self.spark, self.live_dir(), table)

    def _archive_table(self, table: str) -> DayTable:
        return DayTable(
            self.spark,
            f"{self.archive}/{table}",
            f"{SCHEMAS[table]}, ds date, batch bigint",
            ["batch"],
        )
