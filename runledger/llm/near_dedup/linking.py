"""Link texts that share an LSH band and pass the exact similarity check, without enumerating all pairs in a bucket.

Linking runs in two passes. The first compares each bucket's representative (the text with the lowest mean IDF) with
the other members, which links a cluster of any size in linear time. The second revisits only buckets that still span
multiple components, using only texts outside the largest component as probes. The resulting components are the same
as with an all-pairs comparison within each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.arrays import lengths_to_offsets
from runledger.llm.near_dedup.vectors import ROUNDING_TOLERANCE
from runledger.operators.graphs.components import connected_components
from runledger.operators.grouped import map_groups
from runledger.operators.joins import skew_aware_join
from runledger.workspace import materialized

# Approximate number of shingles on each side of a tile: the probe texts and their candidate matches.
TILE_SHINGLES = 1_000_000
_ROW_OVERHEAD_SHINGLES = 4000


def link_near_duplicates(
    vectors: DataFrame, threshold: float, tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return `(node, component)` for every row of the materialized `build_candidate_vectors` output."""
    components = vectors.select("node", F.col("node").alias("component"))
    for mark_probes in (
        _mark_representatives_as_probes,
        _mark_minor_components_as_probes,
    ):
        cells = materialized(
            _find_unresolved_cells(vectors.join(components, "node")), "cells"
        )
        if cells.isEmpty():
            break
        tiles = _split_into_tiles(mark_probes(cells), tile_shingles)
        tile_vectors = skew_aware_join(
            tiles,
            vectors.select("node", "total", "bands", "shingles", "weights"),
            ["node"],
            "inner",
        )
        edges = map_groups(
            tile_vectors,
            ["cell", "tile"],
            ["node"],
            _link_tile,
            "src long, dst long",
            [threshold],
        )
        merges = connected_components(edges.select("src", "dst")).toDF(
            "component", "merged"
        )
        merged_id = F.coalesce("merged", "component").alias("component")
        components = materialized(
            skew_aware_join(components, merges, ["component"]).select(
                "node", merged_id
            ),
            "classes",
        )
    return components


def _find_unresolved_cells(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Buckets with the same representative are merged into one `cell`, keyed by that node, so a cluster that collides
    in many bands is shuffled once rather than once per band.
    """
    row_cost = (
        (F.length("shingles") / 8 + _ROW_OVERHEAD_SHINGLES).cast("long").alias("load")
    )
    members = nodes.select(
        "node", "component", "rarity", row_cost, F.explode("bands").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min(F.struct("rarity", "node"))["node"].alias("cell"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    unresolved = skew_aware_join(
        members, buckets.filter("is_open"), ["bucket"], "inner"
    )
    return unresolved.select("cell", "node", "component", "load").distinct()


def _mark_representatives_as_probes(cells: DataFrame) -> DataFrame:
    return cells.withColumn("seeks", F.col("node") == F.col("cell"))


def _mark_minor_components_as_probes(cells: DataFrame) -> DataFrame:
    """Mark nodes outside each cell's largest component as probes; every cross-component pair includes at least one."""
    sizes = cells.groupBy("cell", "component").count()
    largest = sizes.groupBy("cell").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    return skew_aware_join(cells, largest, ["cell"]).withColumn(
        "seeks", F.col("component") != F.col("largest")
    )


def _split_into_tiles(cells: DataFrame, tile_shingles: int) -> DataFrame:
    """Split each cell into a grid of size-bounded tiles, replicating probes across a row and all members down a column."""

    def count_splits(row_cost: Column) -> Column:
        return F.ceil(F.sum(row_cost) / tile_shingles)

    grids = cells.groupBy("cell").agg(
        count_splits(F.when(F.col("seeks"), F.col("load"))).alias("height"),
        count_splits(F.col("load")).alias("width"),
    )
    height, width = F.col("height"), F.col("width")
    row = F.pmod(F.xxhash64("node"), height)
    column = F.pmod(F.xxhash64("node"), width)
    row_tiles = F.when(
        F.col("seeks"), F.sequence(row * width, row * width + width - 1)
    ).otherwise(F.array())
    column_tiles = F.sequence(column, height * width - 1, width)
    tiled = skew_aware_join(cells, grids, ["cell"]).withColumn(
        "tile", F.explode(F.array_union(row_tiles, column_tiles))
    )
    is_probe = F.col("seeks") & F.col("tile").between(
        row * width, row * width + width - 1
    )
    is_candidate = F.col("tile") % width == column
    return tiled.select(
        "cell",
        "tile",
        "node",
        "component",
        is_probe.alias("seeks"),
        is_candidate.alias("is_offered"),
    )


def _link_tile(members: Iterator[tuple], threshold: float) -> Iterator[tuple[int, int]]:
    """Yield edges between components. Already connected pairs are skipped, so there are fewer edges than members."""
    members = list(members)
    shingles = [np.frombuffer(member.shingles, np.uint64) for member in members]
    weights = [np.frombuffer(member.weights, np.float32) for member in members]
    max_overlaps = np.array(
        [text_weights.sum(dtype=np.float64) for text_weights in weights]
    )
    metadata = (
        (member.total, member.bands, member.component, member.is_offered)
        for member in members
    )
    totals, bands, components, is_candidate = map(np.array, zip(*metadata, strict=True))

    def meets_threshold(
        overlaps: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return overlaps >= (threshold - ROUNDING_TOLERANCE) * (
            totals[probe] + totals[candidates] - overlaps
        )

    for probe in (index for index, member in enumerate(members) if member.seeks):
        candidates = np.flatnonzero(is_candidate & (components != components[probe]))
        candidates = candidates[
            meets_threshold(
                np.minimum(max_overlaps[probe], max_overlaps[candidates]),
                probe,
                candidates,
            )
        ]
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        if len(candidates):
            overlaps = _weighted_intersections(shingles, weights, probe, candidates)
            matched_components = np.unique(
                components[candidates[meets_threshold(overlaps, probe, candidates)]]
            )
            yield from (
                (int(components[probe]), component)
                for component in matched_components.tolist()
            )
            components[np.isin(components, matched_components)] = components[probe]


def _weighted_intersections(
    shingles: list[np.ndarray],
    weights: list[np.ndarray],
    probe: int,
    candidates: np.ndarray,
) -> np.ndarray:
    """Return the weighted intersection (sum of per-shingle minimum weights) of `probe` with each of `candidates`."""
    candidate_shingles = np.concatenate(
        [shingles[candidate] for candidate in candidates]
    )
    positions = np.searchsorted(shingles[probe], candidate_shingles).clip(
        max=len(shingles[probe]) - 1
    )
    min_weights = np.minimum(
        weights[probe][positions],
        np.concatenate([weights[candidate] for candidate in candidates]),
    )
    starts = lengths_to_offsets([len(shingles[candidate]) for candidate in candidates])[
        :-1
    ]
    return np.add.reduceat(
        min_weights * (shingles[probe][positions] == candidate_shingles),
        starts,
        dtype=np.float64,
    )
