"""Test reports against their reference SQL on typical, edge-case and empty tables, and with skewed groups split."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from runledger import workspace
from runledger.operators.ordered import OrderedGroups
from runledger.plans.catalog import reports
from runledger.plans.clusters import sql as clusters
from runledger.plans.graphs import sql as graphs
from runledger.plans.graphs.execution import HUB_DEGREE_THRESHOLD
from runledger.plans.loads import sql as loads
from runledger.plans.logs import sql as logs
from runledger.plans.objects import sql as objects
from runledger.plans.runs import sql as runs
from runledger.plans.schedules import sql as schedules
from runledger.plans.steps import sql as steps
from tests.compare import assert_matches_sql, get_physical_plan
from tests.samples import at

REPORTS = reports()

# Reports that use a different code path for skewed groups or large graphs.
SLICED_REPORT_SQL = {
    "active_run_peaks": runs.ACTIVE_RUN_PEAKS,
    "api_outage_windows": steps.OUTAGE_WINDOWS,
    "failure_cause_report": logs.FAILURE_CAUSES,
    "failure_propagation": graphs.BLOCKED_TASKS,
    "failure_streaks": runs.FAILURE_STREAKS,
    "object_version_history": objects.OBJECT_VERSIONS,
    "ordered_concat": objects.RUN_MANIFESTS,
    "overall_concurrency_by_hour": runs.HOURLY_CONCURRENCY,
    "package_pin_changes": clusters.PACKAGE_PIN_CHANGES,
    "poll_gap_audit": steps.POLL_GAPS,
    "retry_audit": runs.RETRY_AUDIT,
    "run_critical_path": graphs.CRITICAL_PATHS,
    "run_outcome": steps.STEP_OUTCOMES,
    "run_outcome_report": steps.RUN_OUTCOMES,
    "script_overwrite_races": objects.OVERWRITE_RACES,
    "sequence_edges": runs.ATTEMPT_EDGES,
    "shared_object_groups": objects.SHARED_OBJECT_GROUPS,
    "sliced_daily_balances": loads.BOUNDED_BALANCES,
    "step_state_spans": steps.STEP_STATE_SPANS,
    "step_watch": steps.SUBMISSION_VERDICTS,
    "task_downstream_closure": graphs.DOWNSTREAM_TASKS,
    "task_duration_regressions": runs.DURATION_REGRESSIONS,
    "task_graph_cycles": graphs.TASK_CYCLES,
    "task_graph_levels": graphs.TASK_LEVELS,
    "unremoved_clusters": clusters.UNREMOVED_CLUSTERS,
    "watched_step_audit": steps.WATCHER_AGREEMENT,
    "workflow_concurrency_peaks": runs.CONCURRENCY_PEAKS,
}
EXACT_REPORT_SQL = SLICED_REPORT_SQL | {
    "base_name_collisions": clusters.BASE_NAME_COLLISIONS,
    "bootstrap_script_publish": clusters.BOOTSTRAP_SCRIPTS,
    "cluster_bootstrap_link": clusters.BOOTSTRAP_LINKS,
    "cluster_instance_hours": clusters.CLUSTER_INSTANCE_HOURS,
    "cluster_request_problems": clusters.REQUEST_PROBLEMS,
    "cluster_request_resolve": clusters.CLUSTER_REQUESTS,
    "cluster_task_chain": clusters.TASK_CHAINS,
    "content_address_audit": objects.CONTENT_ADDRESSES,
    "content_dedup": objects.DISTINCT_CONTENTS,
    "content_key": objects.CONTENT_KEYS,
    "daily_command_render": schedules.DAILY_COMMANDS,
    "daily_quality_profile": loads.DAILY_QUALITY_PROFILE,
    "daily_rollup": loads.DAILY_ROLLUP,
    "date_columns": schedules.RUN_DATE_COLUMNS,
    "day_load_reconcile": loads.DAY_LOAD_DIFFERENCES,
    "day_slice": loads.DAY_SLICE,
    "day_summary_entry": loads.DAY_SUMMARY,
    "dependency_wait_times": graphs.DEPENDENCY_WAITS,
    "early_cluster_removal": clusters.EARLY_CLUSTER_REMOVALS,
    "failure_action_audit": steps.FAILURE_ACTION_BREACHES,
    "false_success_audit": steps.FALSE_SUCCESSES,
    "fill_from_candidates": clusters.RUN_SUBNETS,
    "first_terminal": steps.FIRST_TERMINAL_POLLS,
    "frequent_log_messages": logs.FREQUENT_MESSAGES,
    "job_date_args_audit": schedules.JOB_DATE_ARGUMENTS,
    "job_script_staging": clusters.JOB_STEPS,
    "keyed_lookup": runs.ATTEMPTS_WITH_CLUSTER_RESULT,
    "log_record_assembly": logs.LOG_RECORDS,
    "missed_schedule_ranges": schedules.MISSED_SCHEDULE_RANGES,
    "missing_days": loads.MISSING_DAYS,
    "nth_per_group": runs.PICKED_ATTEMPTS,
    "object_publish": objects.PUBLISHED_OBJECTS,
    "ordered_union": runs.ACTIVITY,
    "path_columns": clusters.JOB_PATHS,
    "per_day_job": loads.BOUNDED_BALANCES,
    "positional_zip": objects.POSITIONAL_PAIRS,
    "prefix_storage_usage": objects.PREFIX_USAGE,
    "redundant_upload_report": objects.REDUNDANT_UPLOADS,
    "response_flatten": steps.FLAT_RESPONSES,
    "slowest_tasks_per_day": runs.SLOWEST_TASKS,
    "status_classify": steps.POLL_VERDICTS,
    "store_sync_plan": objects.STORE_SYNC_PLAN,
    "template_column": clusters.JOB_LINES,
    "upload_batch_apply": objects.OBJECTS_AFTER_UPLOADS,
    "workflow_success_rates": runs.SUCCESS_RATES,
}
# Approximate reports, which are tested for accuracy rather than for an exact match with SQL.
ESTIMATED_REPORTS = {
    "active_accounts_estimate",
    "daily_volume_forecast",
    "job_duration_model",
    "log_template_mining",
    "run_failure_model",
    "task_duration_percentiles",
}


def test_every_report_is_covered():
    assert set(REPORTS) == set(EXACT_REPORT_SQL) | ESTIMATED_REPORTS


@pytest.fixture(scope="module", params=["typical_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Compare each selected report with its reference SQL and return the completed futures by report name.

    A small query uses only one core, so several comparisons run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)

    def check_report(name):
        result = REPORTS[name](spark, data_dir)
        assert_matches_sql(result, data_dir, EXACT_REPORT_SQL[name])
        assert not any(
            join in get_physical_plan(result)
            for join in ("CartesianProduct", "NestedLoopJoin")
        )

    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    names = [
        spec.params["name"]
        for spec in callspecs
        if spec and spec.params.get("comparisons") == request.param
    ]
    with ThreadPoolExecutor(4, initializer=SparkSession.builder.getOrCreate) as pool:
        return {name: pool.submit(check_report, name) for name in names}


@pytest.mark.parametrize("name", EXACT_REPORT_SQL)
def test_report_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", SLICED_REPORT_SQL)
def test_splitting_and_session_config_do_not_affect_results(
    spark, awkward_dir, tiny_tasks, configure, name
):
    configure(
        {
            "spark.sql.session.timeZone": "Europe/Amsterdam",
            "spark.sql.ansi.enabled": "false",
        }
    )
    with (
        patch.object(
            OrderedGroups, "is_hot", autospec=True, side_effect=OrderedGroups.is_hot
        ) as is_hot_spy,
        patch.object(
            workspace, "new_folder", side_effect=workspace.new_folder
        ) as new_folder_spy,
    ):
        assert_matches_sql(
            REPORTS[name](spark, awkward_dir), awkward_dir, SLICED_REPORT_SQL[name]
        )
    assert (
        is_hot_spy.called or new_folder_spy.call_count > 1
    ), "the other route was not taken"


@pytest.mark.parametrize("name", sorted(ESTIMATED_REPORTS))
def test_estimated_reports_are_empty_for_empty_input(spark, empty_dir, name):
    assert REPORTS[name](spark, empty_dir).isEmpty()


@pytest.mark.parametrize("name", ["dependency_wait_times", "run_critical_path"])
def test_hub_task_is_reached_from_executed_upstream_tasks(spark, tables, name):
    upstream_tasks = [f"leaf{i}" for i in range(HUB_DEGREE_THRESHOLD + 1)]
    edges = [
        {"workflow_id": 1, "src_task": src, "dst_task": "hub"} for src in upstream_tasks
    ]
    edges.append({"workflow_id": 1, "src_task": "hub", "dst_task": "last"})
    attempts = [
        {
            "attempt_id": 1000 * run_id + position,
            "run_id": run_id,
            "task_id": task,
            "state": "success",
        }
        | {
            "started_at": at(minutes=position),
            "ended_at": at(minutes=position, seconds=30),
        }
        for run_id, executed_tasks in enumerate(
            [upstream_tasks, upstream_tasks[:5], []]
        )
        for position, task in enumerate([*executed_tasks, "hub", "last"])
    ]
    run_rows = [
        {"run_id": run_id, "workflow_id": 1, "started_at": at()} for run_id in range(3)
    ]
    data_dir = tables(task_edges=edges, task_attempts=attempts, workflow_runs=run_rows)
    assert_matches_sql(REPORTS[name](spark, data_dir), data_dir, EXACT_REPORT_SQL[name])


@pytest.mark.parametrize("name", ["package_pin_changes", "cluster_request_problems"])
def test_reports_handle_large_package_lists(spark, tables, name):
    pins = [{"name": f"p{i}", "version": "1"} for i in range(50_000)]
    specs = [
        {"subnet_id": "s", "pinned": packages}
        for packages in (pins, [*pins, {"name": "p7", "version": "2"}])
    ]
    run_rows = [
        {"run_id": n, "workflow_id": 1, "started_at": at(), "cluster_spec": specs[n]}
        for n in (0, 1)
    ]
    [row] = REPORTS[name](
        spark, tables(workflow_runs=run_rows, subnets=[{"subnet_id": "s"}])
    ).collect()
    assert row.run_id == 1 and "p7" in tuple(row)
