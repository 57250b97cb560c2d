"""Seeded row hashes for even partitioning, salted to avoid skew from heavily duplicated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.documents import unique_column_name
from runledger.operators.joins import skew_aware_join
from runledger.session import SHUFFLE_PARTITIONS
from runledger.workspace import materialized

# Maximum number of identical rows that share a salted hash.
ROWS_PER_SALT = 256


class HashedRows:
    """The rows of a DataFrame, each with a seeded hash of all its values. Eagerly scans the input once.

    The hashes do not depend on row order or partitioning, so a retried task assigns its rows to the same
    partitions. `size` is a column expression over the input, and `total_size` is its sum.
    """

    def __init__(self, df: DataFrame, seed: int, size: Column):
        self._names = df.columns
        fields = [f"c{index}" for index in range(len(self._names))]
        renamed = df.withColumn(unique_column_name(df, "size"), size).toDF(
            *fields, "size"
        )
        values = (_as_hashable(name, dtype) for name, dtype in renamed.dtypes[:-1])
        rows = renamed.select(
            F.struct(*fields).alias("row"),
            F.xxhash64(F.lit(seed), *values).alias("hash"),
            "size",
        )
        self._rows = rows.drop("size")
        hash_stats = rows.groupBy("hash").agg(
            F.count("*").alias("count"), F.sum("size").alias("size")
        )
        self._tally = materialized(hash_stats, "tally")
        totals = self._tally.agg(F.sum("count"), F.sum("size"), F.max("count")).first()
        self.total_rows, self.total_size, self._most_repeats = (
            value or 0 for value in totals
        )

    def counts(self) -> DataFrame:
        """Return `(hash, count)` for the output of `rows()`, without rescanning the input."""
        return _salt_hash_counts(self._tally.drop("size"))

    def rows(self) -> DataFrame:
        """Return `(row, hash)`. Heavily duplicated rows are counted map-side, then salted and expanded again."""
        if self._most_repeats <= ROWS_PER_SALT:
            return self._rows
        hot_keys = self._tally.filter(F.col("count") > ROWS_PER_SALT).select("hash")
        hot_row_counts = (
            skew_aware_join(self._rows, hot_keys, ["hash"], "left_semi")
            .groupBy("hash", F.col("row").cast("string").alias("values"))
            .agg(F.first("row").alias("row"), F.count("*").alias("count"))
        )
        salted = _salt_hash_counts(hot_row_counts.drop("values")).repartition(
            SHUFFLE_PARTITIONS.value(hot_keys.sparkSession), "hash"
        )
        expanded = salted.withColumn(
            "repeat", F.explode(F.sequence(F.lit(1), "count"))
        ).select("row", "hash")
        return skew_aware_join(self._rows, hot_keys, ["hash"], "left_anti").unionByName(
            expanded
        )

    def column(self, name: str) -> Column:
        """Return an expression that selects the input column `name` from the output of `rows()`."""
        return F.col("row")[f"c{self._names.index(name)}"]

    def restore(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Unpack the original columns from `row` and append `extra_columns`, which replace any with the same name."""
        original_columns = (
            F.col("row")[f"c{index}"].alias(name)
            for index, name in enumerate(self._names)
            if name.lower() not in extra_columns
        )
        return df.select(*original_columns, *extra_columns)


def _as_hashable(name: str, dtype: str) -> Column:
    return (
        F.col(name).cast("string")
        if "map<" in dtype or "variant" in dtype
        else F.col(name)
    )


def _salt_hash_counts(hash_counts: DataFrame) -> DataFrame:
    salt_groups = hash_counts.withColumn(
        "first",
        F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(ROWS_PER_SALT))),
    )
    salted_hash = F.when(F.col("first") == 0, F.col("hash")).otherwise(
        F.xxhash64("hash", "first")
    )
    group_size = F.least(F.col("count") - F.col("first"), F.lit(ROWS_PER_SALT))
    return salt_groups.withColumns({"hash": salted_hash, "count": group_size}).drop(
        "first"
    )
