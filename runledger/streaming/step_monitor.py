"""Base class for poll stream monitors, which emit a finding only once it can no longer change."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.errors import OverdueInputError
from runledger.functions.times import HOUR, MICROSECOND, epoch_micros
from runledger.operators.joins import skew_aware_join, filter_by_keys
from runledger.operators.polls import STEP_KEY, classify_polls
from runledger.sources.batch_table import BatchTable, BatchBounds
from runledger.sources.progress import ProgressLog
from runledger.sources.tables import empty_table
from runledger.streaming.runner import for_each_batch
from runledger.workspace import overwrite_table

log = logging.getLogger(__name__)


class _ReportCheckpoint(NamedTuple):
    """Report `number`, covering the first `batches` micro-batches. `horizon` is the watermark in epoch microseconds."""

    number: int = 0
    batches: int = 0
    horizon: int = -(1 << 62)
    is_last: int = 0


@dataclass(frozen=True)
class StepMonitor(ABC):
    """Processes polls incrementally and appends each finding exactly once.

    Each micro-batch is only pre-aggregated into state rows ("notes"). Evaluation waits until all available files
    have been read, so the files of a delivery may arrive in any order and in any number of batches. The new state
    is then merged with the pending state, and finalized rows are reported.

    Polls that took longer than `lateness` to arrive are dropped, and a delivery may overlap the previous one by up
    to `overlap`. The watermark therefore trails the latest arrival by their sum, and all earlier polls should have
    been seen. A poll behind the watermark raises OverdueInputError. It remains stored, and a run with `accept_overdue`
    processes it, but findings that were already appended are not retracted.
    """

    spark: SparkSession
    output_dir: str
    lateness: timedelta = HOUR
    overlap: timedelta = timedelta(minutes=10)
    accept_overdue: bool = False

    @property
    @abstractmethod
    def findings(self) -> BatchTable:
        """The output table."""

    @abstractmethod
    def _as_notes(self, classified_polls: DataFrame) -> DataFrame:
        """Return one state row per relevant poll, including `first_at` (its event time) and `received_at`."""

    @abstractmethod
    def _merge(self, state: DataFrame) -> DataFrame:
        """Aggregate state rows into a smaller, equivalent set."""

    @abstractmethod
    def _judge(self, merged_state: DataFrame) -> DataFrame:
        """Add each state row's provisional result and `final_at`, the time up to which polls can change it."""

    @abstractmethod
    def _report(self, finalized_state: DataFrame, report_number: int) -> None:
        """Append the findings for finalized state rows."""

    def _at_end(self, evaluated_state: DataFrame) -> DataFrame:
        """Return the state rows to finalize when the stream ends."""
        return evaluated_state

    def run(self, polls: DataFrame, final: bool = False) -> DataFrame:
        """Process the available polls and return all findings so far.

        Set `final` to mark the end of the stream: pending findings are flushed, and any subsequent poll is
        treated as late data.
        """
        progress = ProgressLog(self.spark, self.output_dir)
        state = self._as_notes(
            classify_polls(
                polls.filter(F.col("received_at") <= F.col("ts") + F.lit(self.lateness))
            )
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            overwrite_table(
                self._merge(batch_df), f"{self.output_dir}/notes/{batch_id}"
            )
            progress.record("taken", (batch_id + 1,))

        if interrupted := progress.unfinished():
            self._settle(_ReportCheckpoint(*interrupted), progress, state.schema)
        for_each_batch(state, process_batch, self.output_dir)
        committed, (batch_count,) = _ReportCheckpoint(
            *progress.last("finished") or ()
        ), progress.last("taken") or (0,)
        if batch_count > committed.batches or final and not committed.is_last:
            watermark = self._next_horizon(
                self._new_notes(committed, batch_count, state.schema), committed
            )
            self._settle(
                _ReportCheckpoint(
                    committed.number + 1,
                    batch_count,
                    watermark,
                    final | committed.is_last,
                ),
                progress,
                state.schema,
            )
        return self.findings.read()

    def _next_horizon(self, new_state: DataFrame, committed: _ReportCheckpoint) -> int:
        earliest_event, latest_arrival = new_state.agg(
            epoch_micros(F.min("first_at")), epoch_micros(F.max("received_at"))
        ).first()
        if earliest_event is None:
            return committed.horizon
        if committed.is_last or earliest_event < committed.horizon:
            reason = (
                "it was closed by a final run"
                if committed.is_last
                else "it had reported on their time"
            )
            if not self.accept_overdue:
                raise OverdueInputError(
                    f"the monitor in {self.output_dir} got polls after {reason}"
                )
            log.warning(
                "the monitor in %s takes in polls that came after %s",
                self.output_dir,
                reason,
            )
        return max(
            committed.horizon,
            latest_arrival - (self.lateness + self.overlap) // MICROSECOND,
        )

    def _settle(
        self, checkpoint: _ReportCheckpoint, progress: ProgressLog, schema: StructType
    ) -> None:
        """Merge state and report finalized rows. Safe to retry, as it depends only on stored state and `checkpoint`."""
        committed = _ReportCheckpoint(*progress.last("finished") or ())
        progress.record("begun", checkpoint)
        state = self._new_notes(committed, checkpoint.batches, schema)
        final_at = epoch_micros("final_at")
        if committed.number and not committed.is_last:
            previous_state = self.spark.read.schema(self._judge(state).schema).parquet(
                self._judged_path(committed)
            )
            state = state.unionByName(
                previous_state.filter(final_at >= committed.horizon).select(
                    *state.columns
                )
            )
        evaluated_state = overwrite_table(
            self._judge(self._merge(state)), self._judged_path(checkpoint)
        )
        finalized_state = (
            self._at_end(evaluated_state)
            if checkpoint.is_last
            else evaluated_state.filter(final_at < checkpoint.horizon)
        )
        self._report(finalized_state, checkpoint.number)
        progress.record("finished", checkpoint)

    def _new_notes(
        self, committed: _ReportCheckpoint, batch_count: int, schema: StructType
    ) -> DataFrame:
        paths = [
            f"{self.output_dir}/notes/{batch_id}"
            for batch_id in range(committed.batches, batch_count)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def _judged_path(self, checkpoint: _ReportCheckpoint) -> str:
        return f"{self.output_dir}/judged/{checkpoint.number}"

    def _unless_finished(
        self, df: DataFrame, finished_table: BatchTable, report_number: int
    ) -> DataFrame:
        """Drop rows for steps that earlier reports wrote to `finished_table`, reading only the run ID range of `df`."""
        if report_number == 1:
            return df
        finished_steps = finished_table.read(before_batch=report_number).filter(
            BatchBounds.of(df, finished_table.time, "run_id").covers()
        )
        return skew_aware_join(
            df,
            filter_by_keys(finished_steps.select(*STEP_KEY), df, STEP_KEY),
            STEP_KEY,
            "left_anti",
        )
