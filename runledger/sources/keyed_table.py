"""A partitioned Parquet table with one row per key and atomic commits."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.functions.columns import ColumnOrName, as_struct, or_default
from runledger.operators.keyed import (
    latest_per_key,
    overwrite_by_key,
    select_effective_updates,
)
from runledger.sources.folders import Folder
from runledger.sources.tables import empty_table

log = logging.getLogger(__name__)

# Below this total size, deltas are cheaper to merge on read than to compact.
_MIN_COMPACTION_BYTES = 32 << 20


class _Layer(NamedTuple):
    folder: str
    size: int


def partition_by_id_range(column: str, ids_per_partition: int = 1 << 24) -> str:
    """Return a range partitioning expression for increasing keys, so recent rows share a few partitions."""
    return f"{column} div {ids_per_partition}"


def partition_by_month(column: str) -> str:
    return f"year({column}) * 100 + month({column})"


def partition_by_hash(columns: Sequence[str], num_partitions: int) -> str:
    """Return a hash partitioning for unordered keys. Pruning only helps batches with fewer keys than partitions."""
    return f"pmod(xxhash64({', '.join(columns)}), {num_partitions})"


@dataclass(frozen=True)
class KeyedTable:
    """The table at `path`, partitioned by an integer SQL expression over its key. It expects one writer at a time.

    A commit is a new folder that counts once its empty marker exists under `_commits`, so a stop leaves the old
    table or the new one. It holds only the changed rows, which readers lay over their partition's last full copy.
    A partition is copied afresh when its changes reach half its size, or number more than `max_change_sets`.
    Nothing is ever overwritten or removed; `superseded_folders` tells what may be.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    key: Sequence[str]
    partitioning: str
    max_change_sets: int = 16

    def commit_count(self) -> int:
        return len(self._commits())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot isolated from later commits, optionally pruned to the partitions of the keys in `near`."""
        partitions = self._partitions()
        if near is not None and len(partitions) > 1:
            matching_ids = {
                str(row.part) for row in near.select(self._part()).distinct().collect()
            }
            partitions = {
                partition_id: layers
                for partition_id, layers in partitions.items()
                if partition_id in matching_ids
            }
        return self._resolve(partitions.values())

    def put(self, df: DataFrame, **journals: DataFrame) -> None:
        """Upsert `df`, which must have one row per key.

        Each keyword argument appends a DataFrame to the journal of that name in the same commit.
        """
        commit, partitions = (
            f"{self.commit_count():010d}-{uuid.uuid4().hex[:12]}",
            self._partitions(),
        )
        for partition_id, layer in self._write(df, f"{commit}/rows").items():
            partitions.setdefault(partition_id, []).append(layer)
        if to_compact := [
            layers for layers in partitions.values() if self._is_due(layers)
        ]:
            partitions |= {
                partition_id: [layer]
                for partition_id, layer in self._write(
                    self._resolve(to_compact), f"{commit}/full"
                ).items()
            }
        for name, journal_df in journals.items():
            journal_df.write.parquet(f"{self.path}/{commit}/{name}")
        manifest = json.dumps(
            {"partitioning": self.partitioning, "partitions": partitions}
        )
        self._folder(commit).write_text("manifest.json", manifest)
        self._folder("_commits").mark(commit)
        log.info("committed %s to %s", commit, self.path)

    def merge(
        self, updates: DataFrame, order_by: Sequence[ColumnOrName], replace: bool = True
    ) -> None:
        """Merge `updates` idempotently, keeping the latest existing or incoming row per key according to `order_by`.

        If `replace` is False, an update to an existing key raises AlreadyExistsError and leaves the table unchanged.
        """
        self.put(
            select_effective_updates(
                self.read(near=updates), updates, self.key, order_by, replace
            )
        )

    def journal(self, name: str, schema: str | StructType) -> DataFrame:
        """Read all rows of the named journal, which every commit to this table must have written."""
        return self._read(schema, [f"{commit}/{name}" for commit in self._commits()])

    def superseded_folders(self) -> list[str]:
        """List data folders that are no longer referenced. They can be deleted once older snapshots' readers finish."""
        live_folders = {
            layer.folder for layers in self._partitions().values() for layer in layers
        }
        parents = (
            f"{commit}/{kind}"
            for commit in self._commits()
            for kind in ("rows", "full")
        )
        all_folders = (
            f"{parent}/{name}"
            for parent in parents
            for name in self._partition_names(parent)
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in live_folders
        ]

    def _commits(self) -> list[str]:
        return self._folder("_commits").names()

    def _partitions(self) -> dict[str, list[_Layer]]:
        """Return each partition's layers: the base snapshot followed by its deltas."""
        if not (commits := self._commits()):
            return {}
        manifest = json.loads(self._folder(commits[-1]).read_text("manifest.json"))
        if manifest["partitioning"] != self.partitioning:
            raise ValueError(
                f"{self.path} is partitioned by {manifest['partitioning']}, not by {self.partitioning}"
            )
        return {
            partition_id: [_Layer(*layer) for layer in layers]
            for partition_id, layers in manifest["partitions"].items()
        }

    def _is_due(self, layers: list[_Layer]) -> bool:
        base, *deltas = layers
        meets_size_threshold = sum(layer.size for layer in deltas) >= max(
            base.size / 2, _MIN_COMPACTION_BYTES
        )
        return meets_size_threshold or len(deltas) > self.max_change_sets

    def _resolve(self, partitions: Iterable[list[_Layer]]) -> DataFrame:
        levels = [
            [layer.folder for layer in level if layer]
            for level in zip_longest(*partitions)
        ]
        base, *deltas = (self._read(self.schema, folders) for folders in levels or [[]])
        if len(deltas) <= 1:
            return overwrite_by_key(base, deltas[0], self.key) if deltas else base
        numbered_deltas = (
            delta.withColumn("_level", F.lit(index))
            for index, delta in enumerate(deltas)
        )
        latest_updates = latest_per_key(
            reduce(DataFrame.unionByName, numbered_deltas), self.key, ["_level"]
        )
        return overwrite_by_key(base, latest_updates.drop("_level"), self.key)

    def _read(self, schema: str | StructType, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.parquet(*paths) if paths else empty_table(self.spark, schema)

    def _write(self, df: DataFrame, parent: str) -> dict[str, _Layer]:
        partitioned_df = df.select(*as_struct(self.schema).names, self._part()).hint(
            "rebalance", "part"
        )
        partitioned_df.write.partitionBy("part").parquet(f"{self.path}/{parent}")
        folders = {
            name.removeprefix("part="): f"{parent}/{name}"
            for name in self._partition_names(parent)
        }
        return {
            partition_id: _Layer(folder, self._folder(folder).size())
            for partition_id, folder in folders.items()
        }

    def _part(self) -> Column:
        return or_default(F.expr(self.partitioning).cast("long"), 0).alias("part")

    def _partition_names(self, parent: str) -> list[str]:
        return [
            name for name in self._folder(parent).names() if name.startswith("part=")
        ]

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")
