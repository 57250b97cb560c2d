"""Object version history and redundant upload reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.object_keys import fingerprint
from runledger.functions.times import as_date
from runledger.operators.ordered import (
    OrderedGroups,
    next_value,
    previous_value,
    row_number,
)
from runledger.plans.objects.pairs import (
    OBJECT_KEY_COLUMNS,
    PAIR_ORDER,
    with_content_metrics,
    upload_pairs,
)
from runledger.sources.tables import read_table
from runledger.workspace import checkpointed, new_folder, overwrite_table


def build_version_history(
    objects: DataFrame, requests: DataFrame, files: DataFrame
) -> DataFrame:
    """Build each object's version history (SCD Type 2). Writes that leave the content unchanged add no version."""
    uploads = with_content_metrics(
        upload_pairs(requests), files, content_sha1=F.sha1, bytes_id=fingerprint
    )
    upload_writes = uploads.select(
        *OBJECT_KEY_COLUMNS, *PAIR_ORDER, "replaces", "content_sha1", "bytes_id"
    )
    initial_versions = objects.select(
        *OBJECT_KEY_COLUMNS,
        F.col("modified_at").alias("stored_at"),
        F.sha1("content").alias("content_sha1"),
        fingerprint("content").alias("bytes_id"),
    )
    # Existing objects have a null upload timestamp. Nulls sort first, so they precede all uploads.
    writes = checkpointed(
        upload_writes.distinct().unionByName(initial_versions, allowMissingColumns=True)
    )
    by_object = OrderedGroups(writes, OBJECT_KEY_COLUMNS, PAIR_ORDER)
    accepted = by_object.annotate(writes, turn=row_number()).filter(
        F.col("replaces") | (F.col("turn") == 1)
    )
    with_previous = by_object.annotate(
        accepted, bytes_before=previous_value("bytes_id")
    )
    changes = with_previous.filter(~F.col("bytes_before").eqNullSafe(F.col("bytes_id")))
    return by_object.annotate(
        changes, version_no=row_number(), valid_to=next_value("ts")
    ).select(
        *OBJECT_KEY_COLUMNS,
        F.col("version_no").cast("int"),
        "content_sha1",
        F.coalesce("ts", "stored_at").alias("valid_from"),
        "valid_to",
    )


def object_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each object's versions and their validity intervals to the `versions` table."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("stored_objects", "upload_requests", "local_files")
    )
    return overwrite_table(
        build_version_history(*tables),
        f"{output_dir or new_folder(spark, 'history')}/versions",
    )


def redundant_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and redundant upload counts and bytes per bucket and day.

    Every upload of the same content to a bucket is redundant except the first. Uploads are pre-aggregated by
    day, so each window partition has one row per calendar day regardless of how often the content was uploaded.
    """
    pairs = upload_pairs(read_table(spark, data_dir, "upload_requests"))
    files = read_table(spark, data_dir, "local_files")
    uploads = with_content_metrics(
        pairs, files, bytes_id=fingerprint, size=F.octet_length
    )
    daily_counts = uploads.groupBy(
        "bucket", "bytes_id", "size", as_date("ts").alias("ds")
    ).agg(F.count_distinct("upload_id", "pos").alias("uploads"))
    is_first_day = F.col("ds") == F.min("ds").over(
        Window.partitionBy("bucket", "bytes_id")
    )
    return (
        daily_counts.withColumn(
            "redundant", F.col("uploads") - is_first_day.cast("long")
        )
        .groupBy("bucket", "ds")
        .agg(
            F.sum("uploads").alias("upload_count"),
            F.sum(F.col("uploads") * F.col("size")).alias("upload_bytes"),
            F.sum("redundant").alias("redundant_count"),
            F.sum(F.col("redundant") * F.col("size")).alias("redundant_bytes"),
        )
    )
