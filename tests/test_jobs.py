"""Test the side outputs written by the cluster, upload, step and log jobs."""

import hashlib
import random
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from runledger.errors import UnresolvedRequestError
from runledger.operators import ordered
from runledger.plans.clusters.bootstrap import bootstrap_script_publish
from runledger.plans.clusters.job_scripts import job_script_staging
from runledger.plans.clusters.requests import cluster_request_resolve
from runledger.plans.logs.lines import scan_log_tree
from runledger.plans.objects.pairs import upload_pairs
from runledger.plans.objects.races import find_races
from runledger.plans.objects.uploads import ObjectTable, build_copy_manifest
from runledger.plans.steps.submissions import run_outcome_report, step_watch
from runledger.session import MIN_SLICE_ROWS
from runledger.sources.folders import Folder
from tests.compare import sorted_rows
from tests.samples import (
    at,
    day,
    frame,
    poll,
    read_tree,
    response,
    run,
    stopped_at,
    submission,
    upload,
    write_tree,
)


def read_sorted_rows(spark, path, *columns):
    return sorted_rows(spark.read.parquet(str(path)).select(*columns))


def test_bootstrap_script_is_published_once_per_bucket(spark, tables, tmp_path):
    pins = [{"name": "a", "version": "1"}, {"name": "b", "version": "2"}]
    spec = {
        "bootstrap_script": "own.sh",
        "yum": ["gcc", "git"],
        "pinned": pins,
        "unpinned": ["c"],
    }
    runs = [run(1, **spec), run(2, **spec), run(3, bucket="other", **spec)]
    data_dir = tables(
        workflow_runs=[
            *runs,
            run(4, bootstrap_script="absent"),
            run(5, bootstrap_script="binary"),
        ],
        local_files=[
            {"path": "own.sh", "content": b"echo\r\n"},
            {"path": "binary", "content": b"\xff"},
        ],
    )
    script = (
        b"echo\n\nsudo yum -y install gcc git\n"
        b"\nsudo pip-3.6 install -U \\\nawscli \\\nboto3 \\\na==1 \\ \nb==2 \\\nc \\"
    )
    key = f"bootstrap_scripts/{hashlib.sha1(script).hexdigest()}.sh"
    for _ in range(2):
        bootstrap_script_publish(spark, data_dir, str(tmp_path))
        assert read_tree(tmp_path / "store") == {
            f"jobs-main/{key}": script,
            f"other/{key}": script,
        }
    assert read_sorted_rows(spark, tmp_path / "set_aside", "*") == [
        (4, "absent_file"),
        (5, "not_utf8"),
    ]


def test_stages_latest_existing_script_and_reports_invalid_jobs(
    spark, tables, tmp_path
):
    def make_jobs(*pairs):
        return [
            {"local_file": local_file, "job_key": job_key}
            for local_file, job_key in pairs
        ]

    data_dir = tables(
        workflow_runs=[
            run(
                1,
                make_jobs(
                    ("old", "job.py"), ("old", "../up.py"), (None, "x"), ("old", None)
                ),
            ),
            run(2, make_jobs(("new", "job.py"), ("absent", "job.py"))),
        ],
        local_files=[
            {"path": name, "content": name.encode()} for name in ("old", "new")
        ],
    )
    for _ in range(2):
        assert job_script_staging(spark, data_dir, str(tmp_path)).count() == 8
        assert read_tree(tmp_path / "store") == {"jobs-main/tasks/job.py": b"new"}
    staged = read_sorted_rows(spark, tmp_path / "staged", "object_key", "status")
    assert staged == [("tasks/../up.py", "unsafe"), ("tasks/job.py", "published")]
    problems = read_sorted_rows(
        spark, tmp_path / "set_aside", "run_id", "job_pos", "problem"
    )
    assert problems == [(1, 2, "no_file_name"), (1, 3, "no_key"), (2, 1, "absent_file")]


def test_unresolved_requests_are_quarantined_or_raise_in_strict_mode(
    spark, tables, tmp_path
):
    data_dir = tables(workflow_runs=[run(1, subnet_id=""), run(2, network="unknown")])
    with pytest.raises(UnresolvedRequestError, match="run 2"):
        cluster_request_resolve(spark, data_dir, str(tmp_path), strict=True)
    assert not read_tree(tmp_path)
    cluster_request_resolve(spark, data_dir, str(tmp_path))
    assert read_sorted_rows(spark, tmp_path / "requests", "run_id") == [(1,)]
    assert read_sorted_rows(spark, tmp_path / "unresolved", "run_id") == [(2,)]


def test_applying_uploads_is_idempotent(spark, tmp_path):
    files = frame("local_files", [{"path": "file", "content": b"from file"}])
    requests = [
        upload(
            1,
            ["new", "new", "stored"],
            ["first", "second", "third"],
            replace_existing=False,
        ),
        upload(
            2,
            ["other", None, "other", "other"],
            ["file", "file", None, "absent"],
            file_type=None,
        ),
        upload(3, ["new", "surplus"], ["replaced"]),
    ]
    table = ObjectTable(spark, str(tmp_path))
    table.start_from(
        frame(
            "stored_objects",
            [{"bucket": "b", "object_key": "stored", "content": b"old"}],
        )
    )
    table.apply(frame("upload_requests", requests[:2] * 2), files)
    with stopped_at(Folder, "mark"):
        table.apply(frame("upload_requests", requests), files)
    for _ in range(2):
        table.apply(frame("upload_requests", requests), files)
    expected = [
        ("new", b"replaced", 3, 2, 1),
        ("other", b"from file", 2, 1, 0),
        ("stored", b"old", None, 0, 1),
    ]
    assert sorted_rows(table.read().drop("bucket")) == expected
    assert sorted_rows(table.set_aside().select("upload_id", "pos", "reason")) == [
        (1, 1, "already_exists"),
        (1, 2, "already_exists"),
        (2, 1, "no_key"),
        (2, 2, "no_payload"),
        (2, 3, "absent_file"),
    ]


def test_manifest_lists_latest_files_per_destination(spark):
    requests = [
        upload(1, ["k"], ["old"], file_type=None),
        upload(2, ["k", "k"], ["x", "y"], file_type="path"),
    ]
    manifest = build_copy_manifest(
        frame("upload_requests", [*requests, upload(3, ["k"], ["inline text"])])
    )
    assert sorted_rows(manifest) == [("b", "k", "x"), ("b", "k", "y")]


def test_races_match_brute_force_with_interleaved_runs_and_payloads(spark):
    rng = random.Random(7)
    run_payloads = [(1, "p"), (1, "q"), (1, "r"), (2, "p"), (None, "p")] * 4 + [
        (2, "q"),
        (None, "r"),
    ]
    writes = [
        (at(minutes=rng.randrange(40)), n, f"k{n % 60}", *rng.choice(run_payloads))
        for n in range(1500)
    ]
    expected = []
    for ts, upload_id, key, run_id, payload in writes:
        later_writes = [
            other
            for other in writes
            if other[2] == key and ts < other[0] <= ts + timedelta(minutes=15)
        ]
        conflicts = [
            other[:2]
            for other in later_writes
            if other[3] != run_id and other[4] != payload
        ]
        if run_id is not None and conflicts:
            expected.append((upload_id, len(conflicts), *min(conflicts)))
    requests = [
        upload(n, [key], [payload], ts=ts, run_id=run_id)
        for ts, n, key, run_id, payload in writes
    ]
    races = find_races(
        upload_pairs(frame("upload_requests", requests)), timedelta(minutes=15)
    )
    assert (
        sorted_rows(
            races.select("upload_id", "rival_count", "rival_ts", "rival_upload_id")
        )
        == expected
    )


def test_hot_key_writes_are_distributed_across_partitions(spark, configure):
    configure({MIN_SLICE_ROWS.key: "10"})
    requests = [
        upload(n, ["k"], [str(n % 2)], ts=at(seconds=n), run_id=n) for n in range(400)
    ]
    with patch.object(
        ordered, "materialized", side_effect=ordered.materialized
    ) as materialized_spy:
        races = find_races(
            upload_pairs(frame("upload_requests", requests)), timedelta(minutes=15)
        )
    expected = [(n, (400 - n) // 2, n + 1) for n in range(399)]
    assert (
        sorted_rows(races.select("upload_id", "rival_count", "rival_upload_id"))
        == expected
    )
    windowed = next(
        call.args[0]
        for call in materialized_spy.call_args_list
        if call.args[1] == "slices"
    )
    partition_sizes = [
        row[1] for row in windowed.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_step_watch_saves_malformed_responses_and_overwrites_verdicts(
    spark, tables, tmp_path
):
    # The malformed response is synthetic test data.
    polls = [poll(1, at(), response="<html>busy")] * 2 + [
        poll(2, at(), response=response("FAILED", 503))
    ]
    for new_polls, expected in (
        ([], ("waiting", 2)),
        ([poll(3, at(9), "COMPLETED")], ("done", 3)),
    ):
        step_watch(
            spark,
            tables(task_results=[submission(1, at())], step_polls=polls + new_polls),
            str(tmp_path),
        )
        assert read_sorted_rows(
            spark, tmp_path / "verdicts", "verdict", "poll_count"
        ) == [expected]
    assert read_sorted_rows(spark, tmp_path / "unreadable", "poll_id", "response") == [
        (1, "<html>busy")
    ]


def test_outcome_report_overwrites_only_affected_date_partitions(
    spark, tables, tmp_path
):
    results = [submission(1, at()), submission(2, at(), run_id=2)]
    run_outcome_report(
        spark,
        tables(workflow_runs=[run(1), run(2)], task_results=results),
        str(tmp_path),
    )
    updated_dir = tables(
        workflow_runs=[run(1)],
        task_results=results,
        step_polls=[poll(1, at(), "FAILED")],
    )
    run_outcome_report(spark, updated_dir, str(tmp_path))
    assert read_sorted_rows(spark, tmp_path / "run_outcomes", "ds", "outcome") == [
        (day(1), "failed"),
        (day(2), "waiting"),
    ]


def test_log_scan_partitions_by_run_date_and_reports_invalid_paths(spark, tmp_path):
    path = "_flow/task/2019-04-08T00:00:00.500000+00:00/02.log"
    bad_paths = ["flow/task/2019-02-30T00:00:00+00:00/1.log", "notes.txt"]
    # The log, including its invalid UTF-8 byte, is synthetic test data.
    log = b"[2019-04-09 00:00:00,000] {{a.py:3}} ERROR - a\rb \r\n\n\xff"
    root = write_tree(
        tmp_path / "logs",
        dict.fromkeys([path, *bad_paths], log) | {path.replace("02", "3"): b""},
    )
    attempt = ("_flow", "task", at(milliseconds=500), 2)
    assert sorted_rows(scan_log_tree(spark, root, str(tmp_path))) == [
        (path, 1, *attempt, at(9), "a.py", 3, "ERROR", "a\rb "),
        (path, 2, *attempt, None, None, None, None, ""),
        (path, 3, *attempt, None, None, None, None, "\ufffd"),
    ]
    assert read_sorted_rows(spark, tmp_path / "stray_files", "path") == [
        (bad_path,) for bad_path in bad_paths
    ]
    assert (tmp_path / "lines/ds=2019-04-08").is_dir()
