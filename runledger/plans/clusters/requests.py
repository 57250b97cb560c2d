"""Cluster request resolution: defaults, cluster name, log URI and subnet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.errors import UnresolvedRequestError
from runledger.functions.object_keys import join_object_key, object_uri
from runledger.functions.times import time_label
from runledger.operators import keyed
from runledger.plans.clusters.specs import filter_cluster_runs, spec_field_or_default
from runledger.sources.tables import read_table
from runledger.workspace import new_folder, overwrite_table


def assign_subnets(runs: DataFrame, subnets: DataFrame) -> DataFrame:
    """Add `network` and `subnet_id` to each cluster run, looking up an unspecified subnet by its index in the network."""
    cluster_runs = filter_cluster_runs(runs).select(
        "*", "cluster_spec.network", "cluster_spec.subnet_id"
    )
    return keyed.fill_from_candidates(
        cluster_runs,
        "subnet_id",
        subnets,
        ["network"],
        ["list_pos", "subnet_id"],
        spec_field_or_default("subnet_index"),
        required=False,
    )


def build_cluster_requests(runs: DataFrame, subnets: DataFrame) -> DataFrame:
    """Build one complete request per cluster run. `subnet_source` is `given`, `found` or `unresolved`."""
    cluster_name = F.concat(F.lit("cluster-"), time_label("started_at", "_"))
    subnet_source = (
        F.when(F.col("cluster_spec.subnet_id").isNotNull(), "given")
        .when(F.col("subnet_id").isNotNull(), "found")
        .otherwise("unresolved")
    )
    return assign_subnets(runs, subnets).select(
        "run_id",
        cluster_name.alias("cluster_name"),
        object_uri(
            spec_field_or_default("bucket"), join_object_key("logs", cluster_name)
        ).alias("log_uri"),
        spec_field_or_default("instance_count"),
        spec_field_or_default("master_type"),
        spec_field_or_default("worker_type"),
        "subnet_id",
        subnet_source.alias("subnet_source"),
    )


def cluster_request_resolve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Resolve and return all cluster requests, writing each to `requests`, or to `unresolved` if it has no subnet.

    If `strict` is true, an unresolved request raises UnresolvedRequestError and nothing is written.
    """
    requests = build_cluster_requests(
        read_table(spark, data_dir, "workflow_runs"),
        read_table(spark, data_dir, "subnets"),
    )
    is_unresolved = F.col("subnet_source") == "unresolved"
    if strict and (
        first_unresolved := requests.filter(is_unresolved).select("run_id").first()
    ):
        raise UnresolvedRequestError(
            f"found no subnet for run {first_unresolved.run_id}"
        )
    output_dir = output_dir or new_folder(spark, "cluster-requests")
    resolved = overwrite_table(
        requests.filter(~is_unresolved), f"{output_dir}/requests"
    )
    return resolved.unionByName(
        overwrite_table(requests.filter(is_unresolved), f"{output_dir}/unresolved")
    )


def fill_from_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster run's subnet, or null if its network has no subnet at the requested index."""
    run_subnets = assign_subnets(
        read_table(spark, data_dir, "workflow_runs"),
        read_table(spark, data_dir, "subnets"),
    )
    return run_subnets.select("run_id", "network", "subnet_id")
