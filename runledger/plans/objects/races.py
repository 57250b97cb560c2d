"""Detect overwrite races: scripts overwritten so soon after upload that the run may have executed the wrong code.

A conflicting write (`rival` in column names) is a later write to the same object, within a time limit, with a
different payload and from a different run. A self-join would be quadratic for hot keys, so conflicts are counted
and located with window functions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.object_keys import fingerprint
from runledger.functions.times import MICROSECOND, epoch_micros
from runledger.operators.joins import skew_aware_join
from runledger.operators.ordered import (
    OrderedGroups,
    last_non_null,
    previous_value,
    running_sum,
)
from runledger.plans.clusters.specs import JOB_FOLDER
from runledger.plans.objects.pairs import OBJECT_KEY_COLUMNS, PAIR_ORDER, upload_pairs
from runledger.sources.tables import read_table
from runledger.workspace import materialized

_BLOCK = (*OBJECT_KEY_COLUMNS, "block")
# Sort latest first: Spark evaluates unbounded preceding frames in linear time, but following frames in quadratic time.
_LATEST_FIRST = ("back_at", "back_upload_id", "back_pos")


def script_overwrite_races(
    spark: SparkSession, data_dir: str, within_minutes: int = 15
) -> DataFrame:
    """Return each run's script uploads that have conflicts, with the conflict count and first conflicting write."""
    pairs = upload_pairs(read_table(spark, data_dir, "upload_requests"))
    scripts = pairs.filter(
        F.col("object_key").startswith(JOB_FOLDER) & F.col("replaces")
    )
    return find_races(scripts, timedelta(minutes=within_minutes))


def find_races(pairs: DataFrame, time_limit: timedelta) -> DataFrame:
    """Return pairs that belong to a run and have conflicts, with `rival_count`, `rival_upload_id` and `rival_ts`.

    Writes are binned into time blocks of length `time_limit`, and each is also replicated to the preceding block.
    A block then holds all conflicts for its own writes, so a hot key is spread across many tasks. Blocks skewed
    by a burst of writes are split further into row slices.
    """
    limit_micros = time_limit // MICROSECOND
    writes = pairs.select(
        *OBJECT_KEY_COLUMNS,
        *PAIR_ORDER,
        "run_id",
        fingerprint("payload").alias("payload"),
    ).distinct()
    block_start = F.col("at") - F.pmod("at", F.lit(limit_micros))
    with_epoch = writes.withColumn("at", epoch_micros("ts"))
    blocks = with_epoch.withColumn(
        "block", F.explode(F.array(block_start, block_start - limit_micros))
    )
    block_flags = blocks.groupBy(*_BLOCK).agg(
        (F.min("payload") != F.max("payload")).alias("differ")
    )
    candidates = skew_aware_join(
        blocks, block_flags.filter("differ"), _BLOCK, "left_semi"
    )
    desc_sort_keys = dict(
        zip(_LATEST_FIRST, map(F.bitwise_not, ("at", "upload_id", "pos")), strict=True)
    )
    candidates = materialized(
        candidates.withColumns(
            {"is_own": F.col("block") == block_start, **desc_sort_keys}
        ),
        "writes",
    )

    groups = OrderedGroups(candidates, _BLOCK, _LATEST_FIRST)
    races = _find_races_in_blocks(
        candidates.filter(~groups.is_hot()).repartition(*_BLOCK),
        limit_micros,
        are_bursts=False,
    )
    if groups.has_hot_groups:
        races = races.unionByName(
            _find_races_in_blocks(
                candidates.filter(groups.is_hot()), limit_micros, are_bursts=True
            )
        )
    return races


def _find_races_in_blocks(
    blocks: DataFrame, limit_micros: int, are_bursts: bool
) -> DataFrame:
    first_conflicts = _with_first_conflict(blocks, are_bursts).filter(
        "is_own AND run_id IS NOT NULL"
    )
    return first_conflicts.join(
        _count_conflicts(blocks, limit_micros, are_bursts).filter("rival_count > 0"),
        ["upload_id", "pos"],
    ).select(
        "upload_id",
        "pos",
        "run_id",
        *OBJECT_KEY_COLUMNS,
        "rival_count",
        F.col("rival.upload_id").alias("rival_upload_id"),
        F.col("rival.ts").alias("rival_ts"),
    )


def _count_conflicts(
    blocks: DataFrame, limit_micros: int, are_bursts: bool
) -> DataFrame:
    """Count conflicts by inclusion-exclusion: all writes within the limit, minus those with the same payload or run.

    Sweeping backwards in time, a write enters the sliding window just before its own timestamp and leaves it
    `limit_micros` earlier.
    """

    def make_event(reversed_time: Column, delta: int) -> Column:
        return F.struct(
            reversed_time.alias("back"),
            F.lit(abs(delta)).alias("is_change"),
            F.lit(delta).alias("change"),
        )

    reversed_ts = F.col("back_at")
    own_events = F.array(make_event(reversed_ts, 0), make_event(reversed_ts, 1))
    replica_events = F.array(
        make_event(reversed_ts, 1), make_event(reversed_ts + limit_micros, -1)
    )
    exploded_events = F.inline(
        F.when(F.col("is_own"), own_events).otherwise(replica_events)
    )
    with_counts = events = blocks.select(
        *_BLOCK, "upload_id", "pos", "payload", "run_id", exploded_events
    )
    for name, extra_keys in {
        "all": [],
        "alike": ["payload"],
        "both": ["payload", "run_id"],
        "own": ["run_id"],
    }.items():
        groups = OrderedGroups(
            events,
            [*_BLOCK, *extra_keys],
            ["back", "is_change", "upload_id", "pos"],
            are_bursts,
        )
        with_counts = groups.annotate(with_counts, **{name: running_sum("change")})
    conflict_count = F.col("all") - F.col("alike") - F.col("own") + F.col("both")
    return with_counts.filter("change = 0").select(
        "upload_id", "pos", conflict_count.alias("rival_count")
    )


def _with_first_conflict(blocks: DataFrame, are_bursts: bool) -> DataFrame:
    """Add `rival`, the first strictly later write with a different payload and from a different run.

    The candidate is the first later write from a different run. If its payload also differs, it is the conflict.
    Otherwise use the candidate's `change`, the next write with a different payload. If `change` belongs to the
    current row's run, fall back to the candidate's `spare`, the next write with a different payload that is not
    from the same run as `change`.

    For example, run 1 writes p, followed by the (run, payload) writes (2, p), (1, q) and (3, q). The candidate
    (2, p) has the same payload and its `change` (1, q) belongs to run 1, so its `spare` (3, q) is the conflict.
    """
    by_block = OrderedGroups(blocks, _BLOCK, _LATEST_FIRST, are_bursts)
    by_payload = OrderedGroups(blocks, [*_BLOCK, "payload"], _LATEST_FIRST, are_bursts)
    write = F.struct("ts", "upload_id", "run_id", "payload")
    df = _with_next_differing(blocks, by_block, "run_id", write, "handover")
    df = _with_next_differing(
        df, by_block, "payload", F.struct(write.alias("change"), "handover"), "next"
    )

    # `next.handover` is the first write after `change` from another run. If it has this payload, search on from there.
    df = by_payload.annotate(df, later_change=previous_value("next.change"))
    next_run_write = F.col("next.handover")
    later_change = F.col("later_change")
    fallback = F.when(
        next_run_write["payload"] != F.col("payload"), next_run_write
    ).when(
        ~later_change["run_id"].eqNullSafe(F.col("next.change.run_id")), later_change
    )
    df = by_payload.annotate(df, spare=last_non_null(fallback))

    candidate = F.struct(write.alias("write"), "next.change", "spare")
    df = _with_next_differing(df, by_block, "run_id", candidate, "other_offer")
    df = _with_next_differing(
        df, by_block, "ts", F.array(candidate, "other_offer"), "later"
    )
    other_run_candidate = F.get(
        "later",
        F.col("later")[0]["write"]["run_id"].eqNullSafe(F.col("run_id")).cast("int"),
    )
    first_conflict = (
        F.when(F.col("offer.write.payload") != F.col("payload"), F.col("offer.write"))
        .when(
            ~F.col("offer.change.run_id").eqNullSafe(F.col("run_id")),
            F.col("offer.change"),
        )
        .otherwise(F.col("offer.spare"))
    )
    return df.withColumn("offer", other_run_candidate).withColumn(
        "rival", first_conflict
    )


def _with_next_differing(
    df: DataFrame, groups: OrderedGroups, key_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the `value` of the first later write whose `key_col` differs from the current row's."""
    lagged = groups.annotate(
        df,
        peek=previous_value(
            F.struct(F.col(key_col).alias("key"), value.alias("value"))
        ),
    )
    boundary_value = F.when(
        ~F.col("peek.key").eqNullSafe(F.col(key_col)), F.col("peek.value")
    )
    return groups.annotate(lagged, **{output_col: last_non_null(boundary_value)}).drop(
        "peek"
    )
