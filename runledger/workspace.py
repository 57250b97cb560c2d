"""Working storage that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from runledger.functions.columns import column_named
from runledger.session import overridden
from runledger.sources.folders import Folder

# Upstream shuffle files are not needed once a working table is written, so clean them up at once to free disk space.
_WORKING_TABLE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. If none is set, only a local session falls back to a temporary folder."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="runledger-"))
    folder = (configured_dir or sc.getCheckpointDir()).rstrip("/")
    if not sc.master.startswith("local"):
        require_shared(spark, folder)
    return folder


@cache
def require_shared(spark: SparkSession, path: str) -> None:
    """Raise if `path` is a `file:` folder that executors cannot read. A network mount passes; a local disk does not."""
    probe = Folder(spark, f"{path}/probe-{uuid.uuid4().hex}")
    if not probe.uri.startswith("file:"):
        return
    probe.write_text("probe", "shared")
    probe.remove_at_exit()
    if spark.read.option("ignoreMissingFiles", "true").text(probe.uri).isEmpty():
        raise RuntimeError(
            f"the executors do not see {path}; name a folder that all machines share"
        )


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialized(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a Parquet table, giving downstream steps column pruning and accurate size statistics.

    Iterative joins must use this. A checkpoint inherits its plan's size estimate, which every join multiplies,
    until query planning alone takes hours. The table is private to this application and is deleted on exit.
    """
    spark = df.sparkSession
    folder = new_folder(spark, label)
    with overridden(spark, _WORKING_TABLE_CONF):
        table = overwrite_table(df, folder)
    Folder(spark, folder).remove_at_exit()
    return table


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire Parquet table at `path` with `df` and return the written table."""
    writer = (
        df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(column_named, df.columns))
    )
