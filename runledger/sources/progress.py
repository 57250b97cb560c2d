"""Job progress tracking, using marker files so that each record is atomic."""

from __future__ import annotations

from pyspark.sql import SparkSession

from runledger.sources.folders import Folder

Position = tuple[int, ...]


class ProgressLog:
    """A log of the steps a job has begun and finished. Positions are integer tuples that increase with each step."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_progress")

    def record(self, stage: str, position: Position) -> None:
        marker_name = f"{'_'.join(map(str, position))}.{stage}"
        if marker_name not in self._folder.names():
            self._folder.mark(marker_name)

    def last(self, stage: str) -> Position | None:
        markers = (name.rpartition(".") for name in self._folder.names())
        return max(
            (
                tuple(map(int, position.split("_")))
                for position, _, marker_stage in markers
                if marker_stage == stage
            ),
            default=None,
        )

    def unfinished(self) -> Position | None:
        """Return the position that is `begun` but not `finished`, if any. A job must complete it before moving on."""
        last_begun = self.last("begun")
        return None if last_begun == self.last("finished") else last_begun
