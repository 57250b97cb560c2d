"""Monitor that emits each step's verdict from the poll stream exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.polls import STEP_KEY
from runledger.sources.batch_table import BatchTable
from runledger.streaming.step_monitor import StepMonitor

_VERDICTS_SCHEMA = "run_id bigint, step_id string, verdict string, poll_id bigint, decided_at timestamp_ntz"


class VerdictMonitor(StepMonitor):
    """Appends each step's verdict, taken from its earliest non-waiting poll, to the `verdicts` table.

    Polls may arrive out of order, so the earliest candidate is kept in state until the watermark passes it.
    """

    @property
    def findings(self) -> BatchTable:
        return BatchTable(
            self.spark,
            f"{self.output_dir}/verdicts",
            _VERDICTS_SCHEMA,
            "decided_at",
            sort_by="run_id",
        )

    def _as_notes(self, classified_polls: DataFrame) -> DataFrame:
        candidate = F.struct(
            F.col("ts").alias("decided_at"), "poll_id", "verdict"
        ).alias("best")
        terminal_polls = classified_polls.filter(F.col("verdict") != "waiting")
        return terminal_polls.select(
            *STEP_KEY, candidate, F.col("ts").alias("first_at"), "received_at"
        )

    def _merge(self, state: DataFrame) -> DataFrame:
        min_exprs = (F.min(name).alias(name) for name in ("best", "first_at"))
        return state.groupBy(*STEP_KEY).agg(
            *min_exprs, F.max("received_at").alias("received_at")
        )

    def _judge(self, merged_state: DataFrame) -> DataFrame:
        return merged_state.withColumn("final_at", F.col("first_at"))

    def _report(self, finalized_state: DataFrame, report_number: int) -> None:
        verdicts = finalized_state.select(*STEP_KEY, "best.*")
        self.findings.append(
            self._unless_finished(verdicts, self.findings, report_number), report_number
        )
