"""Input tables and their declared schemas. All timestamps are TIMESTAMP_NTZ, interpreted as UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.errors import SchemaMismatchError
from runledger.functions.columns import as_struct

CATALOG_PREFIX = "catalog:"

SCHEMAS = {
    # One row per source database write. A fact's highest write_seq is its latest version. May contain duplicates.
    "daily_facts": """
        write_seq bigint, fact_id bigint, ts timestamp_ntz, updated_at timestamp_ntz, account_id bigint,
        fact_type string, amount decimal(18,2), note string""",
    # One row per application event.
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    # One row per workflow definition.
    "workflows": """
        workflow_id bigint, name string, owner string, schedule string, start_date date, end_date date,
        catchup boolean, is_paused boolean, params map<string,string>""",
    # src_task must succeed before dst_task. May contain duplicate edges and cycles.
    "task_edges": "workflow_id bigint, src_task string, dst_task string",
    # One row per run, with its requested cluster and jobs.
    "workflow_runs": """
        run_id bigint, workflow_id bigint, logical_ts timestamp_ntz, started_at timestamp_ntz,
        cluster_spec struct<
            network: string, subnet_id: string, subnet_index: int, instance_count: int, master_type: string,
            worker_type: string, bucket: string, bootstrap_script: string, yum: array<string>,
            pinned: array<struct<name: string, version: string>>, unpinned: array<string>>,
        jobs array<struct<local_file: string, job_key: string, args: array<string>, action_on_failure: string>>""",
    # One row per task attempt.
    "task_attempts": """
        attempt_id bigint, run_id bigint, workflow_id bigint, task_id string, started_at timestamp_ntz,
        ended_at timestamp_ntz, state string, retries int, host string""",
    # Values passed to downstream tasks in the same run.
    "task_results": """
        result_id bigint, run_id bigint, task_id string, result_key string, result_values array<string>,
        written_at timestamp_ntz""",
    # One row per step status call. May contain duplicates.
    "step_polls": """
        poll_id bigint, ts timestamp_ntz, received_at timestamp_ntz, workflow_id bigint, run_id bigint,
        cluster_id string, step_id string, client_error string, response string""",
    # One row per log file.
    "task_logs": "path string, content string, modified_at timestamp_ntz",
    # One row per file in the scheduler's directory tree.
    "local_files": "path string, content binary, modified_at timestamp_ntz",
    # One row per object in the object store.
    "stored_objects": "object_key string, bucket string, content binary, modified_at timestamp_ntz",
    # One row per batch upload request to the object store. May contain duplicates.
    "upload_requests": """
        upload_id bigint, ts timestamp_ntz, run_id bigint, bucket string, object_keys array<string>,
        payloads array<string>, file_type string, replace_existing boolean""",
    # The subnets of each network, ordered by list_pos.
    "subnets": "subnet_id string, network string, list_pos int, zone string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or folder), or a catalog table if `data_dir` is `catalog:<namespace>`."""
    if data_dir.startswith(CATALOG_PREFIX):
        return require_columns(
            spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"),
            SCHEMAS[name],
        )
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream table `name` from Parquet files arriving in `folder`, processing each file once, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def require_columns(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Select the columns in `schema`, or raise SchemaMismatchError listing missing columns and type mismatches."""
    expected_types = {
        column.name: column.dataType.simpleString() for column in as_struct(schema)
    }
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    mismatches = [
        f"{name} is {actual_types.get(name.lower(), 'absent')}, expected {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name.lower()) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*expected_types)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from any query plan."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(as_struct(schema).toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )
