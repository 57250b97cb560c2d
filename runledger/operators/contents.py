"""Operators for content deduplication and object storage paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName
from runledger.functions.object_keys import base_name, join_object_key, object_uri


def dedup_contents(
    df: DataFrame, content_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by content hash, returning `content_sha1`, `size_bytes`, `copy_count` and the smallest `id_cols` tuple.

    Content is hashed map-side, so only digests are shuffled.
    """
    size_bytes = F.octet_length(content_col).cast("long")
    grouped = df.groupBy(
        F.sha1(content_col).alias("content_sha1"), size_bytes.alias("size_bytes")
    )
    deduplicated = grouped.agg(
        F.count("*").alias("copy_count"), F.min(F.struct(*id_cols)).alias("_keeper")
    )
    return deduplicated.select("content_sha1", "size_bytes", "copy_count", "_keeper.*")


def with_path_columns(
    df: DataFrame, bucket: ColumnOrName, folder: str, key: ColumnOrName
) -> DataFrame:
    """Add the `object_key`, `object_uri` and `base_name` columns for `key` under `folder`."""
    object_key = join_object_key(folder, key)
    return df.withColumns(
        {
            "object_key": object_key,
            "object_uri": object_uri(bucket, object_key),
            "base_name": base_name(key),
        }
    )
