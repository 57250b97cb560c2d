"""Path doubling, so that traversing a long chain takes O(log n) iterations instead of one per edge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import skew_aware_join

# In a cycle, path lengths are meaningless and double indefinitely; cap them to prevent overflow.
_MAX_PATH_LENGTH = 2**31 - 1


def find_sole_incoming_arcs(arcs: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return the arcs `(src, dst, length)` whose `dst` has an in-degree of 1."""
    incoming = arcs.groupBy(*graph_keys, "dst").agg(
        F.count("*").alias("ways"), F.max(F.struct("src", "length")).alias("arc")
    )
    return incoming.filter(F.col("ways") == 1).select(
        *graph_keys, "arc.src", "dst", "arc.length"
    )


def shortcut_arcs(arcs: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Extend each arc back to the predecessor of its `src`, if `src` has exactly one incoming arc.

    Parallel arcs are deduplicated by keeping the longest, so the arc count never grows.
    """
    predecessors = find_sole_incoming_arcs(arcs, graph_keys).select(
        *graph_keys, F.col("dst").alias("src"), F.struct("src", "length").alias("via")
    )
    src = F.when(F.col("via").isNull(), F.col("src")).otherwise(F.col("via.src"))
    length = F.least(
        F.col("length").cast("long") + F.coalesce("via.length", F.lit(0)),
        F.lit(_MAX_PATH_LENGTH),
    )
    extended = skew_aware_join(arcs, predecessors, [*graph_keys, "src"])
    return extended.groupBy(*graph_keys, src.alias("src"), "dst").agg(
        F.max(length).cast("int").alias("length")
    )
