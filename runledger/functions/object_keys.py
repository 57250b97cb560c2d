"""Column expressions for object keys and content addresses. Keys are used as is, without normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName, as_column


def content_address(
    content: ColumnOrName, prefix: str = "", suffix: str = ""
) -> Column:
    """Build a content-addressed key from `prefix`, the lowercase hex SHA-1 of `content`, and `suffix`."""
    return F.concat(F.lit(prefix), F.sha1(content), F.lit(suffix))


def fingerprint(content: ColumnOrName) -> Column:
    """Return the binary SHA-256 digest, so contents can be compared without shuffling them."""
    return F.unhex(F.sha2(content, 256))


def join_object_key(folder: str, key: ColumnOrName) -> Column:
    """Prefix `key` with `folder`. An absolute key is returned unchanged."""
    key = as_column(key)
    prefix = folder if not folder or folder.endswith("/") else f"{folder}/"
    return F.when(key.startswith("/"), key).otherwise(F.concat(F.lit(prefix), key))


def base_name(key: ColumnOrName) -> Column:
    """Return the text after the last slash (empty for a trailing slash), or the whole key if it has no slash."""
    return F.substring_index(key, "/", -1)


def extract_folder(key: ColumnOrName) -> Column:
    """Return the key prefix up to and including the last slash."""
    return F.left(key, F.length(key) - F.length(base_name(key)))


def folders_above(key: ColumnOrName) -> Column:
    """Return an empty string for the root, then every slash-terminated prefix of `key`, shortest first."""
    key = as_column(key)
    depths = F.sequence(F.lit(0), F.length(key) - F.length(F.replace(key, F.lit("/"))))
    return F.transform(
        depths,
        lambda depth: F.when(depth == 0, "").otherwise(
            F.concat(
                F.call_function("substring_index", key, F.lit("/"), depth), F.lit("/")
            )
        ),
    )


def object_path(bucket: ColumnOrName, key: ColumnOrName) -> Column:
    return F.concat(bucket, F.lit("/"), key)


def object_uri(bucket: ColumnOrName, key: ColumnOrName, scheme: str = "s3") -> Column:
    return F.concat(F.lit(f"{scheme}://"), object_path(bucket, key))


def is_unsafe(path: ColumnOrName) -> Column:
    """Check whether a relative path has an empty, `.` or `..` segment, which allows path traversal or aliasing."""
    return as_column(path).rlike(r"(?:\A|/)\.{0,2}(?:/|\z)")
