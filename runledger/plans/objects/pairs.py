"""Explode upload requests into individual writes, with one (key, payload) pair per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.functions.object_keys import object_path
from runledger.operators import sequences
from runledger.operators.joins import skew_aware_join
from runledger.sources.tables import read_table

OBJECT_KEY_COLUMNS = ("bucket", "object_key")
# Default partition count for an object table. Each partition is rewritten independently.
OBJECT_PARTITIONS = 8
PAIR_ORDER = ("ts", "upload_id", "pos")
# For this file type the payload is inline content; for any other it is a local file path.
INLINE_FILE_TYPE = "str"


def explode_upload_pairs(requests: DataFrame) -> DataFrame:
    """Return one row per position present in both the key and payload arrays, with `is_inline` and `replaces` flags.

    Supports batch and streaming input. Duplicate requests produce duplicate pairs: callers deduplicate after
    reducing the payloads to the values they need, to avoid shuffling the contents.
    """
    flagged = requests.withColumns(
        {
            "is_inline": F.col("file_type").eqNullSafe(INLINE_FILE_TYPE),
            "replaces": or_default("replace_existing", True),
        }
    )
    pairs = sequences.explode_zipped_arrays(
        flagged, object_key="object_keys", payload="payloads"
    )
    return pairs.drop("file_type", "replace_existing")


def upload_pairs(requests: DataFrame) -> DataFrame:
    """Return the upload pairs whose key and payload are both non-null."""
    return explode_upload_pairs(requests).dropna(subset=["object_key", "payload"])


def with_content_metrics(
    pairs: DataFrame, files: DataFrame, **metrics: Callable[[Column], Column]
) -> DataFrame:
    """Add one column per metric, computed from each pair's content, and drop pairs that reference a missing file.

    Metrics are computed once per file, before the join, however often it is uploaded. Inline pairs skip the join.
    """
    inline_pairs = pairs.filter("is_inline").withColumns(
        {
            name: metric_fn(F.col("payload").cast("binary"))
            for name, metric_fn in metrics.items()
        }
    )
    file_metrics = files.select(
        F.col("path").alias("payload"),
        *(
            metric_fn(F.col("content")).alias(name)
            for name, metric_fn in metrics.items()
        ),
    )
    return inline_pairs.unionByName(
        skew_aware_join(
            pairs.filter(~F.col("is_inline")), file_metrics, ["payload"], "inner"
        )
    )


def positional_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each upload's keys and payloads by position, and count the unmatched elements of each array."""
    requests = (
        read_table(spark, data_dir, "upload_requests")
        .select("upload_id", "object_keys", "payloads")
        .distinct()
    )
    size_diff = F.array_size("object_keys") - F.array_size("payloads")
    with_counts = requests.withColumns(
        {
            "dropped_keys": F.greatest(size_diff, F.lit(0)),
            "dropped_payloads": F.greatest(-size_diff, F.lit(0)),
        }
    )
    pairs = sequences.explode_zipped_arrays(
        with_counts, object_key="object_keys", payload="payloads"
    )
    return pairs.select(
        "upload_id", "pos", "object_key", "payload", "dropped_keys", "dropped_payloads"
    )


def ordered_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one text manifest per run, listing the object paths from its upload requests in order."""
    requests = read_table(spark, data_dir, "upload_requests").filter(
        F.col("run_id").isNotNull()
    )
    paths = F.transform("object_keys", lambda key: object_path("bucket", key))
    manifests = sequences.ordered_concat(
        requests, ["run_id"], ["ts", "upload_id"], paths, "\n", "# begin\n", "\n# end"
    )
    return manifests.withColumnRenamed("text", "manifest")
