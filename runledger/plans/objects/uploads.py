"""Apply upload requests to an object table, or publish objects as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.functions.object_keys import object_path
from runledger.operators.joins import skew_aware_join, filter_by_keys
from runledger.plans.objects.pairs import (
    OBJECT_KEY_COLUMNS,
    OBJECT_PARTITIONS,
    PAIR_ORDER,
    explode_upload_pairs,
    with_content_metrics,
    upload_pairs,
)
from runledger.sources.keyed_table import KeyedTable, partition_by_hash
from runledger.sources.objects import publish_objects
from runledger.sources.tables import empty_table, read_table
from runledger.workspace import materialized, new_folder

_OBJECT_SCHEMA = """
    bucket string, object_key string, content binary, upload_id bigint, write_count bigint, refused_count bigint"""
_JOURNAL_SCHEMAS = {
    "applied": "upload_id bigint",
    "set_aside": "upload_id bigint, pos int, bucket string, object_key string, reason string",
}


class ObjectTable:
    """A persistent table of objects and their contents that applies each upload request exactly once.

    Changed objects, applied request IDs and rejected pairs are committed atomically, so an interrupted job never
    leaves a request partially applied.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = OBJECT_PARTITIONS
    ):
        self._table = KeyedTable(
            spark,
            path,
            _OBJECT_SCHEMA,
            OBJECT_KEY_COLUMNS,
            partition_by_hash(OBJECT_KEY_COLUMNS, partitions),
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def set_aside(self) -> DataFrame:
        """Return the rejected pairs with their `reason`: `no_key`, `no_payload`, `absent_file` or `already_exists`."""
        return self._table.journal("set_aside", _JOURNAL_SCHEMAS["set_aside"])

    def start_from(self, objects: DataFrame) -> None:
        """Initialize the table with `objects` if it has no commits yet."""
        if not self._table.commit_count():
            defaults = {"upload_id": None, "write_count": 0, "refused_count": 0}
            self._table.put(
                objects.withColumns(
                    {
                        name: F.lit(value).cast("long")
                        for name, value in defaults.items()
                    }
                ),
                **{
                    name: empty_table(objects.sparkSession, schema)
                    for name, schema in _JOURNAL_SCHEMAS.items()
                },
            )

    def apply(self, requests: DataFrame, files: DataFrame) -> None:
        """Apply unprocessed requests in timestamp order, resolving path payloads against `files`.

        Writes are aggregated rather than replayed one by one. A non-overwriting write succeeds only as the first
        write to a new object, so each object's first write and last overwrite determine the result.
        """
        applied_ids = filter_by_keys(
            self._table.journal("applied", _JOURNAL_SCHEMAS["applied"]),
            requests,
            ["upload_id"],
        )
        new_requests = skew_aware_join(
            requests, applied_ids, ["upload_id"], "left_anti"
        )
        pairs = materialized(_validate_pairs(new_requests, files), "upload-pairs")
        valid_pairs = pairs.filter(F.col("reason").isNull())
        existing = self._table.read(near=valid_pairs)
        outcomes = materialized(
            _resolve_object_writes(
                valid_pairs, filter_by_keys(existing, valid_pairs, OBJECT_KEY_COLUMNS)
            ),
            "upload-outcomes",
        )

        is_written = F.col("winner").isNotNull()
        key_and_count_cols = (*OBJECT_KEY_COLUMNS, "write_count", "refused_count")
        final_writes = outcomes.filter(is_written).select(
            *key_and_count_cols, "winner.*"
        )
        written_objects = with_content_metrics(
            final_writes, files, content=lambda content: content
        )
        existing_contents = existing.select(*OBJECT_KEY_COLUMNS, "content", "upload_id")
        count_only_updates = skew_aware_join(
            outcomes.filter(~is_written).select(*key_and_count_cols),
            existing_contents,
            OBJECT_KEY_COLUMNS,
            "inner",
        )

        insert_only_pairs = skew_aware_join(
            valid_pairs.filter(~F.col("replaces")),
            outcomes.select(*OBJECT_KEY_COLUMNS, "creator"),
            OBJECT_KEY_COLUMNS,
        )
        conflicting_pairs = insert_only_pairs.filter(
            ~F.col("creator").eqNullSafe(F.struct(*PAIR_ORDER))
        ).drop("creator")
        invalid_pairs = pairs.filter(F.col("reason").isNotNull())
        rejected_pairs = invalid_pairs.unionByName(
            conflicting_pairs.withColumn("reason", F.lit("already_exists"))
        )
        self._table.put(
            written_objects.select(*count_only_updates.columns).unionByName(
                count_only_updates
            ),
            applied=new_requests.select("upload_id").distinct(),
            set_aside=rejected_pairs.select(
                "upload_id", "pos", *OBJECT_KEY_COLUMNS, "reason"
            ),
        )


def _validate_pairs(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return the deduplicated pairs with a rejection `reason`, which is null for valid pairs."""
    paths = files.select(F.col("path").alias("payload"), F.lit(True).alias("is_file"))
    reason = (
        F.when(F.col("object_key").isNull(), "no_key")
        .when(F.col("payload").isNull(), "no_payload")
        .when(~F.col("is_inline") & F.col("is_file").isNull(), "absent_file")
    )
    pairs = explode_upload_pairs(requests)
    file_pairs = skew_aware_join(pairs.filter(~F.col("is_inline")), paths, ["payload"])
    validated = (
        pairs.filter("is_inline")
        .unionByName(file_pairs, allowMissingColumns=True)
        .withColumn("reason", reason)
    )
    return validated.drop("is_file", "run_id").distinct()


def _resolve_object_writes(pairs: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each object's updated counts and, if any, its creating write (`creator`) and final write (`winner`)."""
    write = F.struct(*PAIR_ORDER, "is_inline", "payload")
    summaries = pairs.groupBy(*OBJECT_KEY_COLUMNS).agg(
        F.min(F.struct(write.alias("write"), "replaces")).alias("first"),
        F.max(F.when(F.col("replaces"), write)).alias("last_replacing"),
        F.count_if("replaces").alias("replacing"),
        F.count("*").alias("pairs"),
    )
    is_new = F.col("write_count").isNull()
    applied_count = F.col("replacing") + (is_new & ~F.col("first.replaces")).cast(
        "long"
    )
    return skew_aware_join(
        summaries,
        existing.select(*OBJECT_KEY_COLUMNS, "write_count", "refused_count"),
        OBJECT_KEY_COLUMNS,
    ).select(
        *OBJECT_KEY_COLUMNS,
        F.when(is_new, F.struct(*(f"first.write.{name}" for name in PAIR_ORDER))).alias(
            "creator"
        ),
        F.coalesce("last_replacing", F.when(is_new, F.col("first.write"))).alias(
            "winner"
        ),
        (or_default("write_count", 0) + applied_count).alias("write_count"),
        (or_default("refused_count", 0) + F.col("pairs") - applied_count).alias(
            "refused_count"
        ),
    )


def upload_batch_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all upload requests to the `objects` table, which stores the contents, and return object metadata."""
    table = ObjectTable(spark, f"{output_dir or new_folder(spark, 'uploads')}/objects")
    table.start_from(read_table(spark, data_dir, "stored_objects"))
    table.apply(
        read_table(spark, data_dir, "upload_requests"),
        read_table(spark, data_dir, "local_files"),
    )
    return table.read().select(
        *OBJECT_KEY_COLUMNS,
        F.sha1("content").alias("content_sha1"),
        F.octet_length("content").cast("long").alias("size_bytes"),
        "upload_id",
        "write_count",
        "refused_count",
    )


def object_publish(
    spark: SparkSession, data_dir: str, store: str | None = None, replace: bool = True
) -> DataFrame:
    """Write each stored object to a file under `store` and return its publish status."""
    objects = read_table(spark, data_dir, "stored_objects").select(
        *OBJECT_KEY_COLUMNS, "content"
    )
    return publish_objects(objects, store or new_folder(spark, "store"), replace)


def build_copy_manifest(requests: DataFrame) -> DataFrame:
    """Build the manifest for `copy_objects` from the source files in the latest request for each destination."""
    pairs = upload_pairs(requests).filter(~F.col("is_inline"))
    entries = pairs.select(
        *OBJECT_KEY_COLUMNS,
        F.col("payload").alias("source_path"),
        object_path(*OBJECT_KEY_COLUMNS).alias("destination"),
        F.struct("ts", "upload_id").alias("request"),
    )
    latest_requests = entries.groupBy("destination").agg(
        F.max("request").alias("request")
    )
    return skew_aware_join(
        entries, latest_requests, ["destination", "request"], "left_semi"
    ).select(*OBJECT_KEY_COLUMNS, "source_path")
