"""Alerts for unfinished steps that are no longer polled, a sign that their watcher died."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.times import slot_start
from runledger.operators.polls import POLL_ORDER, STEP_KEY
from runledger.sources.batch_table import BatchTable
from runledger.streaming.step_monitor import StepMonitor

_ALERTS_SCHEMA = "poll_id bigint, run_id bigint, step_id string, alert_at timestamp_ntz"
_ENDED_SCHEMA = "run_id bigint, step_id string, slot timestamp_ntz"


@dataclass(frozen=True)
class InactivityMonitor(StepMonitor):
    """Appends to the `alerts` table each poll of an unfinished step that has no subsequent poll within `silence`.

    No gap inside a tumbling window of length `silence` can exceed the timeout, so a step needs only one state row
    per window, holding its first and last poll, regardless of polling frequency.
    """

    silence: timedelta = timedelta(minutes=5)

    @property
    def findings(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.output_dir}/alerts", _ALERTS_SCHEMA, "alert_at"
        )

    def _as_notes(self, classified_polls: DataFrame) -> DataFrame:
        return classified_polls.select(
            *STEP_KEY,
            slot_start("ts", self.silence).alias("slot"),
            F.col("ts").alias("first_at"),
            F.struct(*POLL_ORDER).alias("last"),
            F.col("end_state").isNotNull().alias("has_end"),
            "received_at",
        )

    def _merge(self, state: DataFrame) -> DataFrame:
        return state.groupBy(*STEP_KEY, "slot").agg(
            F.min("first_at").alias("first_at"),
            *(F.max(name).alias(name) for name in ("last", "has_end", "received_at")),
        )

    def _judge(self, merged_state: DataFrame) -> DataFrame:
        step_window = Window.partitionBy(*STEP_KEY).orderBy("slot")
        deadline = F.col("last.ts") + F.lit(self.silence)
        polled_by_deadline = F.coalesce(
            F.lead("first_at").over(step_window) <= deadline, F.lit(False)
        )
        return merged_state.withColumns(
            {
                "final_at": deadline,
                "is_silent": ~polled_by_deadline & ~F.max("has_end").over(step_window),
            }
        )

    def _report(self, finalized_state: DataFrame, report_number: int) -> None:
        finished_table = BatchTable(
            self.spark,
            f"{self.output_dir}/ended_steps",
            _ENDED_SCHEMA,
            "slot",
            sort_by="run_id",
        )
        timed_out = self._unless_finished(
            finalized_state.filter("is_silent"), finished_table, report_number
        )
        self.findings.append(
            timed_out.select(
                "last.poll_id", *STEP_KEY, F.col("final_at").alias("alert_at")
            ),
            report_number,
        )
        finished_table.append(finalized_state.filter("has_end"), report_number)

    def _at_end(self, evaluated_state: DataFrame) -> DataFrame:
        """At the end of the stream, finalize only the rows whose deadline is before the latest poll."""
        return evaluated_state.filter(
            F.col("final_at") < evaluated_state.agg(F.max("last.ts")).scalar()
        )
