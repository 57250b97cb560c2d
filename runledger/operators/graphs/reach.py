"""Reachability and shortest-path hop counts from given start nodes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.graphs.chains import compute_chain_positions
from runledger.operators.graphs.searches import paths_from_each, paths_from_nearest
from runledger.operators.graphs.sizing import GraphSizes
from runledger.operators.grouped import RowFunction, map_groups
from runledger.operators.joins import skew_aware_join
from runledger.operators.ordered import last_non_null, with_running_columns
from runledger.session import SHUFFLE_PARTITIONS
from runledger.workspace import materialized

_STARTS_PER_SHARD = 128
_OUTPUT_ROWS_PER_SHARD = 5_000_000
_WALK_CHAIN_KEY = ("graph", "walk", "chain")
_EDGE, _BARRIER, _START = range(3)


def find_reachable_nodes(
    edges: DataFrame, starts: DataFrame, barriers: DataFrame | None = None
) -> DataFrame:
    """Return `(graph, walk, origin, node, hops)` for the shortest path from each start to every other reachable node.

    `starts` and `barriers` contain distinct `(graph, walk BIGINT, node)` rows. A walk is an independent traversal
    of a graph, such as one workflow run, and never enters its own barrier nodes.
    """
    sizes = GraphSizes(edges)
    barriers = starts.limit(0) if barriers is None else barriers
    inputs = (edges, starts, barriers)
    schema = "origin string, node string, hops int"
    small_graph_paths = _search_in_tasks(
        *map(sizes.small, inputs), paths_from_each, schema
    )
    if not sizes.has_large:
        return small_graph_paths
    entries, positions = _search_by_joins(*map(sizes.large, inputs))
    grouped_paths = _expand_entries(entries, positions).groupBy(
        "graph", "walk", "origin", "node"
    )
    return small_graph_paths.unionByName(grouped_paths.agg(F.min("hops").alias("hops")))


def find_nearest_starts(
    edges: DataFrame, starts: DataFrame, barriers: DataFrame
) -> DataFrame:
    """Find each reachable node's nearest start and count the starts that reach it.

    Returns `(graph, walk, origin, node, hops, origins)` rows, breaking ties by the smallest start name. Takes the same
    inputs as `find_reachable_nodes`, but every start must also be a barrier. Starts are aggregated early to avoid
    producing a row for every start and node pair.
    """
    sizes = GraphSizes(edges)
    inputs = (edges, starts, barriers)
    schema = "origin string, node string, hops int, origins int"
    small_graph_paths = _search_in_tasks(
        *map(sizes.small, inputs), paths_from_nearest, schema
    )
    if not sizes.has_large:
        return small_graph_paths
    entries, positions = _search_by_joins(*map(sizes.large, inputs))
    # No path passes through a start, so any two entries cover either identical or disjoint ranges.
    merged_entries = entries.groupBy(*_WALK_CHAIN_KEY, "pos", "wall").agg(
        F.min(F.struct("hops", "origin")).alias("nearest"),
        F.count("*").cast("int").alias("origins"),
    )
    return small_graph_paths.unionByName(
        _expand_entries(merged_entries.select("*", "nearest.*"), positions, ["origins"])
    )


def _search_in_tasks(
    edges: DataFrame,
    starts: DataFrame,
    barriers: DataFrame,
    search: RowFunction,
    schema: str,
) -> DataFrame:
    """Run `search` in memory, sharding graphs with many starts by walk and replicating their edges to each shard.

    The shard count grows with the square root of the start count, balancing replication against work per shard.
    More shards are used when the output could be large, since each start may reach as many nodes as there are edges.
    """
    max_shards = 2 * SHUFFLE_PARTITIONS.value(edges.sparkSession)
    n_starts = F.count("node")
    n_edges = F.count("src")
    target_shards = F.greatest(
        F.sqrt(n_starts / _STARTS_PER_SHARD),
        n_starts / _OUTPUT_ROWS_PER_SHARD * n_edges,
    )
    by_graph = starts.unionByName(edges, allowMissingColumns=True).groupBy("graph")
    shard_counts = by_graph.agg(
        F.least(F.ceil(target_shards), F.lit(max_shards)).alias("shards")
    ).filter("shards > 0")
    rows = starts.withColumn("role", F.lit(_START)).unionByName(
        barriers.withColumn("role", F.lit(_BARRIER))
    )
    rows = rows.unionByName(
        edges.withColumn("role", F.lit(_EDGE)), allowMissingColumns=True
    )
    shard_ids = F.when(
        F.col("role") == _EDGE, F.sequence(F.lit(0), F.col("shards") - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("walk"), "shards")))
    sharded_rows = (
        skew_aware_join(rows, shard_counts, ["graph"], "inner")
        .withColumn("shard", F.explode(shard_ids))
        .drop("shards")
    )
    paths = map_groups(
        sharded_rows,
        ["graph", "shard"],
        ["walk", "role"],
        _search_shard,
        f"walk bigint, {schema}",
        [search],
    )
    return paths.drop("shard")


def _search_shard(rows: Iterator[tuple], search: RowFunction) -> Iterator[tuple]:
    """Run `search` per walk. Edges have a null walk and sort first, followed by each walk's barriers and starts."""
    successors, targets = defaultdict(list), set()
    for walk, walk_rows in groupby(rows, attrgetter("walk")):
        barriers, origins = set(), []
        for row in walk_rows:
            if row.role == _EDGE:
                successors[row.src].append(row.dst)
                targets.add(row.dst)
            elif row.role == _START and row.node in successors:
                origins.append(row.node)
            elif row.role == _BARRIER and row.node in targets:
                barriers.add(row.node)
        yield from ((walk, *path) for path in search(successors, origins, barriers))


def _search_by_joins(
    edges: DataFrame, starts: DataFrame, barriers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Find shortest paths from all starts at once, advancing one whole chain per iteration.

    Returns the chain entries and the output of `compute_chain_positions`. An entry records that an origin reaches
    position `pos` of a chain in `hops` and can continue up to the walk's next barrier (`wall`), if any.
    The search operates only on entries, which are expanded to individual nodes afterwards.
    """
    edges = materialized(edges, "edges")
    node_key = ["graph", "node"]
    positions = compute_chain_positions(edges)
    edges_to_heads = skew_aware_join(
        edges,
        positions.filter("pos = 0").withColumnRenamed("node", "dst"),
        ["graph", "dst"],
        "left_semi",
    )
    exit_edges = skew_aware_join(
        edges_to_heads,
        positions.toDF("graph", "src", "chain", "last"),
        ["graph", "src"],
    )
    exit_edges = materialized(exit_edges.drop("src"), "exits")
    barrier_positions = materialized(
        skew_aware_join(barriers, positions, node_key, "inner").select(
            *_WALK_CHAIN_KEY, "pos"
        ),
        "walls",
    )
    first_barriers = barrier_positions.groupBy(*_WALK_CHAIN_KEY).agg(
        F.min("pos").alias("wall")
    )

    entries = frontier = materialized(
        _build_initial_entries(
            skew_aware_join(starts, positions, node_key, "inner"), barrier_positions
        ),
        "frontier",
    )
    entry_key = [*_WALK_CHAIN_KEY, "origin", "pos"]
    for iteration in count(1):
        if frontier.isEmpty():
            break
        next_entries = skew_aware_join(
            frontier.filter("wall IS NULL"), exit_edges, ["graph", "chain"], "inner"
        ).withColumns(
            {
                "chain": F.col("dst"),
                "pos": F.lit(0).cast("long"),
                "hops": F.expr("hops + last - pos + 1"),
            }
        )
        best_hops = entries.groupBy(*entry_key).agg(F.min("hops").alias("known"))
        candidates = (
            next_entries.groupBy(*entry_key)
            .agg(F.min("hops").alias("hops"))
            .join(best_hops, entry_key, "left")
        )
        improved_entries = candidates.filter("known IS NULL OR hops < known").drop(
            "known"
        )
        frontier = materialized(
            skew_aware_join(improved_entries, first_barriers, _WALK_CHAIN_KEY),
            "frontier",
        )
        entries = entries.unionByName(frontier)
        if iteration % 16 == 0:
            entries = materialized(entries.hint("rebalance"), "entries")
    return entries, positions


def _build_initial_entries(
    starts: DataFrame, barrier_positions: DataFrame
) -> DataFrame:
    """Build a zero-hop entry for each start, with the position of the next barrier in its chain."""
    origins = starts.select(
        *_WALK_CHAIN_KEY,
        "pos",
        F.col("node").alias("origin"),
        F.lit(0).cast("long").alias("hops"),
    )
    origins_and_barriers = origins.unionByName(
        barrier_positions.withColumn("wall", F.col("pos")), allowMissingColumns=True
    )
    with_sort_keys = origins_and_barriers.withColumns(
        {"back": -F.col("pos"), "is_wall": F.isnotnull("wall")}
    )
    with_next_barrier = with_running_columns(
        with_sort_keys,
        _WALK_CHAIN_KEY,
        ["back", "is_wall"],
        ahead=last_non_null("wall"),
    )
    return with_next_barrier.filter("NOT is_wall").select(
        *origins.columns, F.col("ahead").alias("wall")
    )


def _expand_entries(
    entries: DataFrame, positions: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each entry into one row per node that it covers, preserving `passthrough_cols`."""
    chain_ends = positions.groupBy("graph", "chain").agg(F.max("pos").alias("last"))
    spans = skew_aware_join(entries, chain_ends, ["graph", "chain"]).withColumn(
        "last", F.coalesce(F.col("wall") - 1, "last")
    )
    # A small entry can explode into many rows, so use a fixed partition count rather than one based on input size.
    repartitioned = spans.filter("pos <= last").repartition(
        SHUFFLE_PARTITIONS.value(positions.sparkSession), *_WALK_CHAIN_KEY, "origin"
    )
    exploded_positions = F.posexplode(F.sequence("pos", "last")).alias("step", "pos")
    steps = repartitioned.select(
        *_WALK_CHAIN_KEY, "origin", "hops", *passthrough_cols, exploded_positions
    )
    reached_nodes = skew_aware_join(
        steps, positions, ["graph", "chain", "pos"], "inner"
    ).filter("node != origin")
    hops = (F.col("hops") + F.col("step")).cast("int")
    return reached_nodes.select(
        "graph", "walk", "origin", "node", hops.alias("hops"), *passthrough_cols
    )
