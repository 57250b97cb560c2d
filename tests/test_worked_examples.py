"""Tests that check each report against hand-calculated results on a small dataset."""

import hashlib

import pytest

from runledger.plans.catalog import reports
from tests.compare import sorted_rows
from tests.samples import at, attempt, day, fact, poll, run, submission, upload

REPORTS = reports()
# The log lines below are synthetic test data.
HEADER = "[2019-04-08 00:00:00,000] {a.py:1} INFO - "


@pytest.fixture
def report(spark, tables):
    """Return a helper that runs a report on the given tables and returns its sorted rows."""
    return lambda name, **table_rows: sorted_rows(
        REPORTS[name](spark, tables(**table_rows))
    )


def sha1(content):
    return hashlib.sha1(content).hexdigest()


def stored(key, content, bucket="b", number=1):
    return {
        "bucket": bucket,
        "object_key": key,
        "content": content,
        "modified_at": at(number),
    }


def job(key, local_file="f"):
    return {"job_key": key, "local_file": local_file}


def edges(*pairs):
    return [{"workflow_id": 1, "src_task": src, "dst_task": dst} for src, dst in pairs]


def daily(**overrides):
    defaults = {
        "workflow_id": 1,
        "name": "flow",
        "schedule": "@daily",
        "start_date": day(1),
        "is_paused": False,
    }
    return [defaults | overrides]


def test_reverting_to_older_content_creates_new_version(report):
    rejected_upload = upload(2, ["k"], ["z"], replace_existing=False)
    requests = [
        upload(1, ["k"], ["x"]),
        rejected_upload,
        upload(3, ["k", "k"], ["y", "x"]),
    ]
    assert report(
        "object_version_history",
        stored_objects=[stored("k", b"x")],
        upload_requests=requests,
    ) == [
        ("b", "k", 1, sha1(b"x"), at(1), at(minutes=3)),
        ("b", "k", 2, sha1(b"y"), at(minutes=3), at(minutes=3)),
        ("b", "k", 3, sha1(b"x"), at(minutes=3), None),
    ]


def test_stored_objects_are_aggregated_by_content_and_by_prefix(report):
    objects = [
        stored("a/x", b"12"),
        stored("a//y", b"12", number=2),
        stored("Z", b"12"),
        stored("a/", b""),
    ]
    assert report("content_dedup", stored_objects=objects) == sorted(
        [(sha1(b"12"), 2, 3, "b", "Z", 4), (sha1(b""), 0, 1, "b", "a/", 0)]
    )
    expected_usage = [
        ("b", "", 0, 4, 6, at(2)),
        ("b", "a/", 1, 3, 4, at(2)),
        ("b", "a//", 2, 1, 2, at(2)),
    ]
    assert report("prefix_storage_usage", stored_objects=objects) == expected_usage


def test_script_is_flagged_damaged_only_if_name_is_valid_digest(report):
    names = {"a": sha1(b"x"), "b": sha1(b"y"), "c": sha1(b"x").upper()}
    objects = [
        stored(f"bootstrap_scripts/{name}.sh", b"x", bucket)
        for bucket, name in names.items()
    ]
    assert [
        row[3] for row in report("content_address_audit", stored_objects=objects)
    ] == ["ok", "damaged", "misnamed"]


def test_sync_plan_uses_latest_run(report):
    runs = [
        run(1, [job("e")], bucket="b"),
        run(2, [job("a"), job("b"), job("c"), job("d", "absent")], bucket="b"),
    ]
    objects = [
        stored("tasks/a", b"new"),
        stored("tasks/b", b"old"),
        stored("tasks/e", b"new"),
        stored("other", b""),
    ]
    files = [{"path": "f", "content": b"new"}]
    plan = report(
        "store_sync_plan", workflow_runs=runs, stored_objects=objects, local_files=files
    )
    assert [row[3] for row in plan] == [
        "keep",
        "update",
        "create",
        "no_source",
        "unused",
    ]


def test_content_already_uploaded_to_same_bucket_is_redundant(report):
    requests = [
        upload(1, [*"ab"], ["é", "é"]),
        upload(2, [*"cd"], ["é", "x"], ts=at(9)),
    ]
    requests.append(upload(3, ["a"], ["é"], bucket="c"))
    expected = [
        ("b", day(8), 2, 4, 1, 2),
        ("b", day(9), 2, 3, 1, 2),
        ("c", day(8), 1, 2, 0, 0),
    ]
    assert report("redundant_upload_report", upload_requests=requests * 2) == expected


def test_in_progress_runs_do_not_end_failure_streak_or_lower_success_rate(report):
    states = {1: "failed", 2: "running", 3: "failed", 4: "success", 10: "failed"}
    inputs = {
        "workflow_runs": [run(run_id) for run_id in states],
        "task_attempts": [
            attempt(n, "a", at(n), state=state, run_id=n) for n, state in states.items()
        ],
    }
    assert report("failure_streaks", **inputs) == [
        (1, 1, at(1), 2, at(4), 259_200),
        (1, 10, at(10), 1, None, None),
    ]
    expected_rates = [
        (0, 1, 0, 0),
        (0, 0, 1, 0),
        (0, 1, 0, 0),
        (1, 0, 0, 1 / 3),
        (0, 1, 0, 1 / 2),
    ]
    assert [
        row[2:] for row in report("workflow_success_rates", **inputs)
    ] == expected_rates


def test_polls_after_terminal_state_count_toward_spans_but_not_gaps(report):
    states = {
        0: "PENDING",
        180: "RUNNING",
        560: "RUNNING",
        650: "COMPLETED",
        9000: "RUNNING",
    }
    polls = [
        poll(second, at(seconds=second), state) for second, state in states.items()
    ] * 2
    assert report("poll_gap_audit", step_polls=polls) == [(1, 1, 4, 1, 3, 380)]
    assert [row[3:] for row in report("step_state_spans", step_polls=polls)] == [
        ("PENDING", at(), 1, "RUNNING", 180),
        ("RUNNING", at(seconds=180), 2, "COMPLETED", 470),
        ("COMPLETED", at(seconds=650), 1, "RUNNING", 8350),
        ("RUNNING", at(seconds=9000), 1, None, None),
    ]


def test_outage_spans_midnight_but_splits_at_empty_window(report):
    error_polls = [
        poll(minute, at(minutes=minute), client_error="Throttled", run_id=minute)
        for minute in (-1, 4, 10)
    ]
    polls = [*error_polls, *(poll(100 + i, at()) for i in range(4))]
    expected = [
        (at(minutes=-5), at(minutes=5), 6, 2, 2),
        (at(minutes=10), at(minutes=15), 1, 1, 1),
    ]
    assert report("api_outage_windows", step_polls=polls) == expected


def test_client_error_causes_false_success_and_failure_blocks_later_steps(report):
    polls = [poll(1, at(1), client_error="Throttled"), poll(2, at(2), "FAILED")]
    polls += [
        poll(3, at(3), "FAILED", step_id="t"),
        poll(4, at(4), "COMPLETED", step_id="u"),
    ]
    assert report("false_success_audit", step_polls=polls) == [
        (1, "s", "client_error", at(1), "FAILED", at(2))
    ]
    expected_outcomes = [
        (1, "s", 0, "done", "done"),
        (1, "t", 1, "failed", "failed"),
        (1, "u", 2, "done", "blocked"),
    ]
    assert report("run_outcome", step_polls=polls) == expected_outcomes


def test_retried_cluster_creation_leaks_first_cluster(report):
    create_results = [
        submission(n, at(hours=22), task_id="create_cluster", result_values=[f"c{n}"])
        for n in (1, 2)
    ]
    removal_attempt = attempt(2, "remove_cluster", at(9), at(9, hours=1))
    inputs = {
        "workflow_runs": [run(1, instance_count=3, worker_type="big")],
        "task_results": [*create_results, submission(3, at(hours=23))],
        "task_attempts": [attempt(1, "create_cluster", at(hours=22)), removal_attempt],
        "step_polls": [poll(1, at(9)), poll(2, at(9, seconds=1), "CANCELLED")],
    }
    assert report("unremoved_clusters", **inputs) == [
        (1, "c1", at(hours=22), 3, at(9, hours=1), 239)
    ]
    assert report("early_cluster_removal", **inputs) == [
        (1, "s", at(9), True, "CANCELLED")
    ]
    hours = [
        (day(8), "big", 4),
        (day(8), "m4.xlarge", 2),
        (day(9), "big", 2),
        (day(9), "m4.xlarge", 1),
    ]
    assert report("cluster_instance_hours", **inputs) == [
        (ds, None, kind, total, 1) for ds, kind, total in hours
    ]


def test_only_midnight_run_satisfies_daily_schedule(report):
    runs = [run(3), run(4) | {"logical_ts": at(4, hours=1)}]
    missed = report(
        "missed_schedule_ranges", workflows=daily(end_date=day(6)), workflow_runs=runs
    )
    assert missed == [(1, day(1), day(2), 2, False), (1, day(4), day(6), 3, False)]


def test_only_latest_day_is_rendered_when_catchup_is_disabled(report):
    workflows = daily(catchup=False, params={"my_param": "{ds}"})
    expected_command = 'echo "2019-04-17"\necho "2019-04-24"\necho "{ds}"\n' * 5
    assert report("daily_command_render", workflows=workflows) == [
        (1, day(17), day(24), expected_command)
    ]


def test_date_arguments_are_validated_against_run_date(report):
    jobs = [
        {"args": text.split()}
        for text in ("2019 04 8 more", "2019 4 6", "--help", "2019 4 31")
    ]
    expected = [
        (8, 0, day(8), 0, "match"),
        (8, 1, day(6), 2, "other_day"),
        (8, 3, None, None, "invalid"),
    ]
    assert report("job_date_args_audit", workflow_runs=[run(8, jobs)]) == expected


def test_late_revisions_cause_stale_extra_or_missing_rows_in_nightly_load(report):
    revisions = [
        fact(3, at(1), fact_id=1, updated_at=at(5)),
        fact(4, at(2), fact_id=2, updated_at=at(5), amount=None),
    ]
    facts = [fact(1, at(1)), fact(1, at(1)), fact(2, at(1), fact_type=" "), *revisions]
    expected_diffs = [
        (day(1), 1, 1, 3, "stale"),
        (day(1), 2, 2, None, "extra"),
        (day(2), 2, None, 4, "missing"),
    ]
    assert report("day_load_reconcile", daily_facts=facts) == expected_diffs
    expected_profile = [
        (day(1), 4, 1, 0, 1, 0, 0, 1, 2),
        (day(2), 1, 0, 0, 0, 1, 0, 1, 0),
    ]
    assert report("daily_quality_profile", daily_facts=facts) == expected_profile


def test_multiline_log_records_are_assembled_and_last_error_is_failure_cause(report):
    path = "flow/a/2019-04-01T00:00:00+00:00/2.log"
    traceback = "KeyError: x\n\nio.Exception: gone "
    logs = [
        {
            "path": path,
            "content": f"stray\n{HEADER}try 1\r\n{HEADER}try 22\n{traceback}\n",
        }
    ]
    records = [
        (1, 1, None, None, "stray"),
        (2, 1, at(), "INFO", "try 1"),
        (3, 4, at(), "INFO", f"try 22\n{traceback}"),
    ]
    assert [row[1:] for row in report("log_record_assembly", task_logs=logs)] == records
    assert report("frequent_log_messages", task_logs=logs) == [("try #", 2)]
    attempts = [
        attempt(9, "a", at(1), state="failed"),
        attempt(7, "a", at(2), state="failed"),
    ]
    inputs = {
        "task_attempts": attempts,
        "workflows": daily(),
        "workflow_runs": [run(1)],
    }
    causes = report("failure_cause_report", task_logs=logs, **inputs)
    assert causes == [
        (7, 1, "a", True, "io.Exception", "gone "),
        (9, 1, "a", False, None, None),
    ]


def test_dependency_reports_on_diamond_dag(report):
    task_intervals = {"a": (1, 2), "b": (3, 5), "c": (2, 4), "d": (4, 7)}
    inputs = {
        "workflow_runs": [run(1)],
        "task_edges": edges("ab", "ac", "bd", "cd", "de", "ef"),
        "task_attempts": [
            attempt(
                start,
                task,
                at(1, hours=start),
                at(1, hours=end),
                "failed" if task == "d" else "success",
            )
            for task, (start, end) in task_intervals.items()
        ],
    }
    assert [row[3:] for row in report("dependency_wait_times", **inputs)] == [
        (1, 0, 3600),
        (1, 0, 0),
        (2, 1, None),
    ]
    expected_path = [("a", 2 * 3600), ("b", 3 * 3600), ("d", 2 * 3600)]
    assert [
        (row[2], row[4]) for row in report("run_critical_path", **inputs)
    ] == expected_path
    assert report("failure_propagation", **inputs) == [
        (1, "e", "d", 1, 1),
        (1, "f", "d", 2, 1),
    ]


def test_task_durations_are_ranked_and_checked_for_regressions(report):
    durations = [("a", 1), ("a", 2), ("a", 4), ("a", 6), ("a", 10), ("b", 69)]
    attempts = [
        attempt(n, task, at(), at(seconds=duration))
        for n, (task, duration) in enumerate(durations)
    ]
    expected_ranking = [
        (day(8), 1, 1, "b", 1, 69, 0.75),
        (day(8), 2, 1, "a", 5, 23, 0.25),
    ]
    assert report("slowest_tasks_per_day", task_attempts=attempts) == expected_ranking
    assert report("task_duration_regressions", task_attempts=attempts) == [
        (4, 1, "a", 10, 3, 4)
    ]


def test_concurrency_reports_measure_time_above_limits(report):
    attempts = [attempt(n, "a", at(minutes=30), at(minutes=90)) for n in range(32)]
    attempts.append(attempt(99, "a", at(minutes=45), at(minutes=60)))
    assert report("workflow_concurrency_peaks", task_attempts=attempts) == [
        (1, 33, at(minutes=45), 3600)
    ]
    expected_hourly = [(at(), 33, 16.25, 900), (at(hours=1), 32, 16, 0)]
    assert (
        report("overall_concurrency_by_hour", task_attempts=attempts) == expected_hourly
    )


def test_scripts_collide_by_base_name_and_link_workflows_by_key(report):
    keys_by_workflow = {
        1: ["b/x", "a/x", "b/x", "y", "y"],
        2: ["y", "z"],
        3: ["z"],
        4: ["/z"],
    }
    runs = [
        run(n, [*map(job, keys)]) | {"workflow_id": n}
        for n, keys in keys_by_workflow.items()
    ]
    assert report("base_name_collisions", workflow_runs=runs) == [
        (1, "x", ["a/x", "b/x"], 3, "b/x")
    ]
    expected_groups = [(1, 1, 3, 4), (2, 1, 3, 4), (3, 1, 3, 4), (4, 4, 1, 1)]
    assert report("shared_object_groups", workflow_runs=runs) == expected_groups


def test_pin_changes_use_last_pin_per_package(report):
    specs_per_run = (["a1", "b1", "c1"], ["b2", "a2", "a1", "d1"])
    pins = [
        [{"name": name, "version": version} for name, version in specs]
        for specs in specs_per_run
    ]
    changes = report(
        "package_pin_changes",
        workflow_runs=[run(1, pinned=pins[0]), run(2, pinned=pins[1])],
    )
    expected = [
        ("b", "1", "2", "changed"),
        ("c", "1", None, "removed"),
        ("d", None, "1", "added"),
    ]
    assert [(row[1], *row[4:]) for row in changes] == expected
