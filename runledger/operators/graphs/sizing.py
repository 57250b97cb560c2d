"""Classify graphs by whether they fit in a single task."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import skew_aware_join
from runledger.session import MAX_TASK_EDGES

log = logging.getLogger(__name__)


class GraphSizes:
    """Eagerly counts the edges per graph, then splits any DataFrame with a `graph` column by graph size."""

    def __init__(self, edges: DataFrame):
        max_edges = MAX_TASK_EDGES.value(edges.sparkSession)
        self._large = (
            edges.groupBy("graph")
            .count()
            .filter(F.col("count") > max_edges)
            .select("graph")
        )
        self.has_large = not self._large.isEmpty()
        if self.has_large:
            log.info("solving the graphs of more than %d edges by joins", max_edges)

    def small(self, df: DataFrame) -> DataFrame:
        return (
            skew_aware_join(df, self._large, ["graph"], "left_anti")
            if self.has_large
            else df
        )

    def large(self, df: DataFrame) -> DataFrame:
        return skew_aware_join(df, self._large, ["graph"], "left_semi")


def distinct_nodes(edges: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct edge endpoints per `keys`, in a `node` column."""
    return edges.select(
        *keys, F.explode(F.array("src", "dst")).alias("node")
    ).distinct()
