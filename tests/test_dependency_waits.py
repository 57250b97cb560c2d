"""Tests for upstream dependency wait times: shuffle behaviour and edge cases on small and large graphs."""

import re

from runledger.plans.graphs.execution import dependency_wait_times
from runledger.session import MIN_SLICE_ROWS
from tests.compare import get_physical_plan, sorted_rows
from tests.samples import at, attempt, run


def edges(*pairs):
    return [{"workflow_id": 1, "src_task": src, "dst_task": dst} for src, dst in pairs]


def make_task_attempt(task_id, start, end=None, state="success", run_id=1):
    return attempt(
        start, task_id, at(seconds=start), end and at(seconds=end), state, run_id=run_id
    )


def test_small_graphs_scan_attempts_once_and_large_graphs_avoid_partitioning_by_run_only(
    spark, tables, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = tables(
        task_edges=edges("ab", "bc"),
        task_attempts=[make_task_attempt("a", 0, 1)],
        workflow_runs=[run(1)],
    )
    run_partitioning_pattern = r"hashpartitioning\(run_id#\d+L, \d+\)"
    plan = get_physical_plan(dependency_wait_times(spark, data_dir))
    assert len(re.findall(r"ReadSchema: .*run_id:bigint,task_id", plan)) == 1
    assert len(re.findall(r"\) Exchange\nInput .*run_id#.*(task_id|src)#", plan)) == 4
    assert re.search(run_partitioning_pattern, plan)
    configure({MIN_SLICE_ROWS.key: "1"})
    assert not re.search(
        run_partitioning_pattern,
        get_physical_plan(dependency_wait_times(spark, data_dir)),
    )


def test_nulls_duplicates_and_unmatched_rows_give_same_result_for_small_and_large_graphs(
    spark, tables, either_way
):
    graph = edges(
        "ab", "ab", "bb", "bc", "ac", "cd", "dc", "xe", (None, "a"), ("a", None)
    )
    attempts = [
        *[
            make_task_attempt("a", 0, 1, "failed"),
            make_task_attempt("a", 2, 3),
            make_task_attempt("a", 2, 3),
            make_task_attempt("a", 8, 9),
        ],
        *[
            make_task_attempt("b", 5),
            make_task_attempt("b", 6, 7, None),
            make_task_attempt("c", 10, 11),
            make_task_attempt("d", 11, 12),
            make_task_attempt("e", 13, 14),
        ],
        *[
            make_task_attempt(None, 0, 1),
            make_task_attempt("stray", 0, 1),
            make_task_attempt("b", 0, 1, run_id=9),
        ],
        *(
            make_task_attempt(task_id, start, start + 1, run_id=run_id)
            for run_id in (None, 2)
            for task_id, start in (("a", 0), ("b", 4))
        ),
    ]
    runs = [run(1), run(2), run(2), run(3) | {"run_id": None}]
    data_dir = tables(task_edges=graph, task_attempts=attempts, workflow_runs=runs)
    assert sorted_rows(dependency_wait_times(spark, data_dir)) == [
        (None, "b", at(seconds=4), 1, 0, 3),
        (1, "b", at(seconds=5), 1, 0, 2),
        (1, "c", at(seconds=10), 3, 2, None),
        (1, "d", at(seconds=11), 1, 0, 0),
        (1, "e", at(seconds=13), 1, 1, None),
        (2, "b", at(seconds=4), 2, 0, 3),
    ]
