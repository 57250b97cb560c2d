"""Pack pieces into sequences using best-fit decreasing (Ding et al., "Fewer truncations improve language modeling")."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.scatter import HashedRows
from runledger.workspace import materialized

# Approximate number of pieces per random packing group. Each group leaves about one sequence partially filled.
GROUP_PIECES = 65_536


class OpenBins:
    """Fixed-capacity bins, indexed by free space.

    A segment tree has one leaf per amount of free space, and each node stores the maximum free space of any bin in
    its subtree. Finding the best-fit bin for a piece takes O(log capacity), regardless of the number of open bins.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}
        self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the fullest bin it fits in, opening a new bin if needed. Return the bin id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot be packed into sequences of {self._capacity}"
            )
        if self._tree[1] < length:
            free_space, bin_id = self._capacity, self.count
            self.count += 1
        else:
            free_space = self._tightest(length)
            bin_id = self._by_room[free_space].pop()
            if not self._by_room[free_space]:
                self._set_leaf(free_space, 0)
        if remaining := free_space - length:
            self._by_room.setdefault(remaining, []).append(bin_id)
            self._set_leaf(remaining, remaining)
        return bin_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _set_leaf(self, free_space: int, value: int) -> None:
        tree, node = self._tree, self._leaves + free_space
        while node and tree[node] != value:
            tree[node] = value
            node, value = node // 2, max(value, tree[node ^ 1])


def pack_pieces(
    pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES, seed: int = 0
) -> DataFrame:
    """Pack pieces by `length`, adding a `sequence_id` and an `offset` so each sequence is contiguous from 0.

    Sequences hold at most `capacity` tokens; empty or oversized pieces raise an error. All rows are packed, including
    duplicates. Ties in length are broken by a seeded hash, so the result is deterministic.
    `pieces` is evaluated once. Only hashes and lengths are shuffled into packing groups. Other columns, such as token
    ids, are joined to their placements by hash, which distributes them evenly across all shuffle partitions.
    """
    hashed = HashedRows(materialized(pieces, "pieces"), seed, F.col("length"))
    n_groups = max(math.ceil(hashed.total_rows / group_pieces), 1)
    rows = hashed.rows().withColumn("length", hashed.column("length"))
    placements = _assign_placements_by_hash(
        rows.select("hash", "length"), capacity, n_groups
    )

    # Match rows with the same hash to placements by position. Both are sorted by length, since distinct rows can collide.
    numbered = rows.withColumn(
        "turn", F.row_number().over(Window.partitionBy("hash").orderBy("length"))
    )
    # A sort-merge join reuses the window's partitioning and sort order.
    placed = numbered.join(placements.hint("merge"), "hash").withColumn(
        "place", F.element_at("places", F.col("turn"))
    )
    return hashed.restore(placed.select("row", "place.*"), "sequence_id", "offset")


def _assign_placements_by_hash(
    lengths: DataFrame, capacity: int, n_groups: int
) -> DataFrame:
    """Return one row per `hash` with `places`, an ascending array of its pieces' `(length, sequence_id, offset)`.

    Each task streams its groups and keeps only the ids of the open bins in memory.
    """

    def assign_placements(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_group, bins = None, None
        for batch in batches:
            placements = []
            for group, length in zip(
                *(column.to_numpy().tolist() for column in batch), strict=True
            ):
                if group != current_group:
                    current_group, bins = group, OpenBins(capacity)
                bin_id, offset = bins.place(length)
                placements.append((bin_id * n_groups + group, offset))
            yield pa.array(
                placements, pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})
            )

    longest_first = (
        lengths.withColumn("group", F.pmod("hash", F.lit(n_groups)))
        .repartition("group")
        .sortWithinPartitions("group", F.desc("length"), "hash")
    )
    # Each placement depends on the preceding rows, so mark the UDF nondeterministic to prevent filter pushdown.
    placement_udf = F.arrow_udf(
        assign_placements, "sequence_id long, offset long"
    ).asNondeterministic()
    placed = longest_first.withColumn("place", placement_udf("group", "length"))
    sorted_placements = F.sort_array(
        F.collect_list(F.struct("length", "place.sequence_id", "place.offset"))
    )
    return placed.groupBy("hash").agg(sorted_placements.alias("places"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `length`, binary `ids`, and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
