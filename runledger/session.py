"""Recommended Spark session configuration and library-specific settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution split skewed join keys and large date partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting. Settings affect how work is distributed but never change results."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lower bound on the row limit per slice of a skewed group. The limit scales with the input size.
MIN_SLICE_ROWS = IntSetting("spark.runledger.minSliceRows", 50_000)
# Maximum number of edges in a graph loaded by a single task.
MAX_TASK_EDGES = IntSetting("spark.runledger.maxTaskEdges", 500_000)
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)


def build_session(
    app_name: str = "runledger",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `conf`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
