"""Tests for request, script, watcher and failure audits and archiving, using hand-written run histories."""

import hashlib

import pytest

from runledger.cli import main
from runledger.plans.clusters.bootstrap import cluster_bootstrap_link
from runledger.plans.clusters.job_scripts import template_column
from runledger.plans.clusters.preflight import cluster_request_problems
from runledger.plans.runs.archive import RunHistory
from runledger.plans.steps.audits import failure_action_audit, watched_step_audit
from runledger.plans.steps.submissions import step_watch
from runledger.sources.tables import read_table
from tests.compare import sorted_rows
from tests.samples import at, attempt, day, poll, run, submission

PLAIN_SCRIPT = (
    b"#!/bin/bash\nset -e\nset -x\n\nsudo pip-3.6 install -U \\\nawscli \\\nboto3 \\"
)
PLAIN_KEY = f"bootstrap_scripts/{hashlib.sha1(PLAIN_SCRIPT).hexdigest()}.sh"
# Synthetic file whose content is not valid UTF-8.
BINARY_FILE = {"path": "binary", "content": b"\xff"}


def test_null_argument_keeps_its_position_in_rendered_command(spark, tables):
    data_dir = tables(
        workflow_runs=[run(4, [{"job_key": "a/load.py", "args": ["2019", None, "20"]}])]
    )
    expected_line = "run 4, job 0: spark-submit /home/hadoop/load.py 2019  20"
    assert sorted_rows(template_column(spark, data_dir)) == [(4, 0, expected_line)]


def test_preflight_reports_unresolved_subnets_and_unreadable_scripts(spark, tables):
    runs = [
        run(1, network="n"),
        run(2, network="n", subnet_index=1),
        run(3, network="gone"),
        run(4),
    ]
    data_dir = tables(
        workflow_runs=[*runs, run(5, subnet_id="s", bootstrap_script="binary")],
        subnets=[{"subnet_id": "s", "network": "n", "list_pos": 3}],
        local_files=[BINARY_FILE],
    )
    assert sorted_rows(cluster_request_problems(spark, data_dir).drop("job_pos")) == [
        (2, "unresolved_subnet", "n"),
        (3, "unresolved_subnet", "gone"),
        (4, "unresolved_subnet", None),
        (5, "unreadable_file", "binary"),
    ]


def test_script_counts_as_uploaded_if_any_run_uploaded_it_before_cluster_creation(
    spark, tables
):
    def make_upload_attempt(run_id, minutes, state="success"):
        return attempt(
            run_id, "upload_bootstrap", at(), at(minutes=minutes), state, run_id=run_id
        )

    creation_times = [(2, 5), (3, 4), (3, 6)]
    create_attempts = [
        attempt(10 + n, "create_cluster", at(minutes=n), run_id=run_id)
        for run_id, n in creation_times
    ]
    runs = [
        run(1),
        run(2),
        run(3),
        run(4, bucket="good"),
        run(5, bucket="bad"),
        run(6, bootstrap_script="binary"),
    ]
    data_dir = tables(
        workflow_runs=runs,
        task_attempts=[
            make_upload_attempt(1, 5),
            make_upload_attempt(3, 1, "failed"),
            make_upload_attempt(6, 1),
            *create_attempts,
        ],
        stored_objects=[
            {"bucket": bucket, "object_key": PLAIN_KEY, "content": content}
            for bucket, content in (("good", PLAIN_SCRIPT), ("bad", b""))
        ],
        local_files=[BINARY_FILE],
    )
    _, uris, statuses = zip(*sorted_rows(cluster_bootstrap_link(spark, data_dir)))
    assert statuses == (
        "uploaded",
        "uploaded",
        "missing",
        "stored",
        "damaged",
        "no_script",
    )
    assert (uris[0], uris[-1]) == (f"s3://jobs-main/{PLAIN_KEY}", None)


def test_watcher_audit_compares_each_attempt_with_its_step_state_while_running(
    spark, tables
):
    unindexed_submission = submission(1, at(), "job", task_id="add_steps")
    data_dir = tables(
        task_results=[
            unindexed_submission,
            submission(2, at(), "a"),
            submission(3, at(9), "b"),
        ],
        step_polls=[
            poll(1, at(hours=1), "COMPLETED", step_id="copy"),
            poll(2, at(hours=2), "FAILED", step_id="a"),
        ],
        task_attempts=[
            attempt(1, "watch_step", at()),
            attempt(2, "watch_step_0", at(), at(hours=2)),
            attempt(3, "watch_step_0", at(), at(hours=1), "running"),
            attempt(4, "watch_step_0", at(9), state=None),
            attempt(5, "watch_step_1", at(), state="failed"),
        ],
    )
    assert sorted_rows(
        watched_step_audit(spark, data_dir).drop("run_id", "task_id", "state")
    ) == [
        (1, "copy", "done", at(hours=1), True),
        (2, "a", "failed", at(hours=2), False),
        (3, "a", "waiting", None, True),
        (4, "b", "waiting", None, False),
        (5, None, "waiting", None, False),
    ]
    swapped_df = watched_step_audit(
        spark, data_dir, step_index=-2, hand_wired_step_index=1
    )
    assert [row[4] for row in sorted_rows(swapped_df)] == [
        "job",
        "copy",
        "copy",
        "copy",
        None,
    ]
    assert {
        row.verdict for row in step_watch(spark, data_dir, step_index=0).collect()
    } == {"done"}


def test_failure_action_audit_reports_later_jobs_that_violate_each_action(
    spark, tables
):
    actions = [
        None,
        "CANCEL_AND_WAIT",
        "CONTINUE",
        "continue",
        "TERMINATE_JOB_FLOW",
        None,
        None,
    ]
    states = [
        "FAILED",
        "FAILED",
        "FAILED",
        "INTERRUPTED",
        "CANCELLED",
        "COMPLETED",
        "COMPLETED",
    ]
    results = [
        submission(n, at(hours=n), f"s{n}", task_id=f"add_steps_{n}") for n in range(8)
    ]
    data_dir = tables(
        workflow_runs=[run(1, [{"action_on_failure": action} for action in actions])],
        task_results=[*results, submission(20, at(20), "s0", task_id="add_steps_2")],
        step_polls=[
            poll(
                n,
                at(hours=n + 1),
                state,
                step_id=f"s{n}",
                cluster_id="other" if n == 6 else "c",
            )
            for n, state in enumerate([*states, "FAILED"])
        ],
    )
    assert sorted_rows(
        failure_action_audit(spark, data_dir).drop("run_id", "step_id")
    ) == [
        (0, at(hours=1), "TERMINATE_CLUSTER", 3, ["s1", "s2", "s5"]),
        (1, at(hours=2), "CANCEL_AND_WAIT", 2, ["s2"]),
        (2, at(hours=3), "CONTINUE", 1, []),
        (3, at(hours=4), "continue", 1, None),
        (4, at(hours=5), "TERMINATE_JOB_FLOW", 1, ["s5"]),
    ]


@pytest.fixture
def history(spark, tables, tmp_path):
    """Return a history where run 1 ends on day 1, run 2 ends on day 9, run 3 is running and run 4 is unknown."""
    live_dir = tables(
        workflow_runs=[run(1), run(2) | {"started_at": at(1)}, run(3)],
        task_attempts=[
            attempt(1, "a", at(1)),
            attempt(2, "a", at(3), state="running", run_id=3),
        ],
        step_polls=[
            *[poll(1, at(1))] * 2,
            poll(2, at(2), run_id=2, received_at=at(9)),
            poll(3, at(1), run_id=4),
        ],
    )
    return RunHistory(spark, live_dir, str(tmp_path))
