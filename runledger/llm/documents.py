"""Shared helpers for corpus operators: word tokenization, document keys, folds and bounded sampling."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import (
    ColumnOrName,
    as_column,
    column_named,
    once,
    or_default,
)

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_DOC_ID = (1 << 63) - 1
_SMALL_INPUT_BYTES = 32 << 20
_SMALL_TASK_BYTES = 128 << 10


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as a string, replacing nulls with empty strings."""
    return or_default(F.col(col_name).cast("string"), "")


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key(*extra_cols: ColumnOrName) -> Column:
    """Build a non-null struct key from `doc_id`, the text and `extra_cols` that sorts by `doc_id`.

    The `variant` field distinguishes documents that share an id. It is negative unless the id is null.
    """
    digest = F.shiftrightunsigned(F.xxhash64(text_or_empty(), *extra_cols), 1)
    variant = F.when(F.isnull("doc_id"), digest).otherwise(F.bitwise_not(digest))
    return F.struct(
        or_default(F.col("doc_id").cast("long"), _MAX_DOC_ID).alias("id"),
        variant.alias("variant"),
    )


def doc_id_from_key(key: ColumnOrName) -> Column:
    """Extract the original `doc_id` from a `document_key`."""
    return F.when(as_column(key)["variant"] < 0, as_column(key)["id"])


def select_documents(docs: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    """Return one row of `docs` for each row of the single-column DataFrame `keys`.

    If several rows share a `key`, keep the one whose non-text columns sort first when cast to a string.
    """
    # Scalar join keys, unlike structs that differ in nullability, let the join reuse the window's shuffle of the texts.
    *key_cols, rank_col = (
        unique_column_name(docs, label) for label in ("id", "variant", "rank")
    )
    tiebreaker = F.struct(
        *(column_named(name) for name in docs.columns if name != "text")
    ).cast("string")
    keyed = docs.withColumns(
        dict(zip(key_cols, (key["id"], key["variant"]), strict=True))
    )
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key_cols).orderBy(tiebreaker))
    )
    selected_keys = keys.toDF("key").select("key.*").toDF(*key_cols)
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(selected_keys, key_cols)
        .drop(*key_cols, rank_col)
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `n_folds` equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def uniform(seed: int, *values: ColumnOrName) -> Column:
    """Hash the arguments to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most `limit` distinct rows, selected and ordered by a hash of their values."""
    sample_key = uniform(seed, *df.columns)
    return (
        df.filter(sample_key < 2 * limit / max(df.count(), 1))
        .distinct()
        .orderBy(sample_key)
        .limit(limit)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if array functions in `body` reference it repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Compute the struct `fields` once per row and add its fields as columns."""
    tmp_col = unique_column_name(df, "fields")
    df = df.withColumn(tmp_col, once(fields))
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def unique_column_name(df: DataFrame, label: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{label}{suffix}") not in existing_names
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few megabytes across cores, since Spark would read its single row group in one task."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _SMALL_TASK_BYTES
    )
    return (
        df.repartition(n_tasks)
        if size_bytes < _SMALL_INPUT_BYTES and n_tasks > max(len(df.inputFiles()), 1)
        else df
    )
