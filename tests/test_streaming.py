"""Tests for streaming jobs across multiple micro-batches, including crashes and restarts."""

from contextlib import ExitStack
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from runledger.errors import OverdueInputError
from runledger.sources.batch_table import BatchTable
from runledger.sources.keyed_table import KeyedTable, partition_by_id_range
from runledger.sources.tables import read_table_stream
from runledger.streaming.arrivals import deduplicate_across_batches
from runledger.streaming.facts import load_incrementally, aggregate_daily_totals
from runledger.streaming.finish_times import track_finish_times
from runledger.streaming.logs import count_log_errors
from runledger.streaming.poll_ingest import ingest_polls
from runledger.streaming.silent_steps import InactivityMonitor
from runledger.streaming.totals import add_to_totals
from runledger.streaming.uploads import track_current_uploads
from runledger.streaming.verdicts import VerdictMonitor
from tests.compare import get_physical_plan, sorted_rows
from tests.samples import (
    at,
    day,
    fact,
    frame,
    poll,
    response,
    stopped_at,
    submission,
    upload,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a table's input directory and returns its streaming DataFrame."""

    def append_rows(table, *rows):
        input_dir = tmp_path / table
        input_dir.mkdir(exist_ok=True)
        if rows:
            frame(table, list(rows)).coalesce(1).write.mode("append").parquet(
                str(input_dir)
            )
        return read_table_stream(spark, str(input_dir), table, files_per_batch=1)

    return append_rows


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_incremental_load_processes_each_row_exactly_once(deliver, output):
    load_incrementally(deliver("daily_facts", fact(1, at(1)), fact(1, at(1))), output)
    for facts in (deliver("daily_facts", fact(2, None)), deliver("daily_facts")):
        loaded = load_incrementally(facts, output).select("ds", "write_seq")
        assert sorted_rows(loaded) == [(None, 2), (day(1), 1), (day(1), 1)]


def test_daily_totals_drop_only_duplicates_and_writes_after_cutoff(deliver, output):
    untyped = fact(1, at(1), fact_type=None)
    aggregate_daily_totals(
        deliver("daily_facts", untyped, fact(2, at(30), updated_at=at(1))), output
    )
    before_cutoff = fact(
        3,
        at(1),
        updated_at=at(3, microseconds=-1),
        fact_type=None,
        amount=Decimal("0.25"),
    )
    facts = deliver(
        "daily_facts",
        untyped,
        before_cutoff,
        fact(4, at(1), updated_at=at(3)),
        fact(5, None),
    )
    with stopped_at(KeyedTable, "put", after=True):
        aggregate_daily_totals(facts, output)
    totals = aggregate_daily_totals(deliver("daily_facts", before_cutoff), output)
    assert sorted_rows(totals) == [
        (day(1), None, 2, Decimal("1.25")),
        (day(30), "sale", 1, 1),
    ]


def test_log_counts_accumulate_across_files(deliver, output):
    def make_log(path, *levels):
        lines = (
            f"[2019-04-08 00:59:59,999] {{a.py:1}} {level} - x" for level in levels
        )
        return {"path": path, "content": "\n".join(lines)}

    deliver("task_logs", make_log("flow/a", "INFO", "WARNING", "bare"))
    logs = deliver("task_logs", make_log("flow", "CRITICAL", "ERROR"))
    with stopped_at(KeyedTable, "put", after=True):
        count_log_errors(logs, output)
    assert sorted_rows(count_log_errors(logs, output)) == [("flow", at(), 4, 1, 2)]


def test_totals_reject_mismatched_checkpoint(spark, output):
    schema = "key int, total bigint"
    table = KeyedTable(spark, output, schema, ["key"], partition_by_id_range("key"))
    for batch_id in (0, 1):
        add_to_totals(table, frame(schema, [(None, 1)]), batch_id)
    with pytest.raises(RuntimeError, match="holds 2 batches"):
        add_to_totals(table, frame(schema, [(None, 1)]), 0)
    assert sorted_rows(table.read()) == [(None, 2)]


def test_current_upload_is_independent_of_arrival_order(deliver, output):
    deliver(
        "upload_requests",
        upload(3, ["a"], ["wins"]),
        upload(4, ["a", "b"], ["x", "x"], replace_existing=False),
    )
    insert_only_upload = upload(2, ["b", "b"], ["wins", "x"], replace_existing=False)
    requests = deliver("upload_requests", upload(1, ["a"], ["x"]), insert_only_upload)
    with stopped_at(KeyedTable, "put", after=True):
        track_current_uploads(requests, output)
    current = track_current_uploads(requests, output).select(
        "object_key", "payload", "upload_id"
    )
    assert sorted_rows(current) == [("a", "wins", 3), ("b", "wins", 2)]


def test_ingest_drops_late_arriving_duplicate_polls(spark, deliver, output):
    # The malformed response is synthetic test data.
    initial_polls = [
        poll(1, at()),
        poll(1, at()),
        poll(2, at(), response="{", received_at=at(9)),
    ]
    ingest_polls(
        deliver(
            "step_polls", *initial_polls, poll(3, at(30), client_error="Throttled")
        ),
        output,
    )
    polls = deliver(
        "step_polls",
        *initial_polls,
        poll(4, at()),
        poll(5, at(), response=response(None, 503)),
    )
    with stopped_at(BatchTable, "append", after=True):
        ingest_polls(polls, output)
    assert sorted_rows(ingest_polls(polls, output)) == [
        (at(), "accepted", 2, 0),
        (at(), "bad_status", 1, 0),
        (at(), "malformed", 1, 1),
        (at(30), "client_error", 1, 0),
    ]
    accepted, quarantine = (
        spark.read.parquet(f"{output}/{table}") for table in ("accepted", "quarantine")
    )
    assert sorted_rows(accepted.select("poll_id", "ds", "state")) == [
        (1, day(8), "RUNNING"),
        (4, day(8), "RUNNING"),
    ]
    assert sorted_rows(
        quarantine.filter("route = 'malformed'").select("poll_id", "response")
    ) == [(2, "{")]


def test_ingest_reads_each_poll_once(spark, deliver, output):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_reads(poll_id):
        read_count.add(1)
        return poll_id

    deliver("step_polls", poll(1, at(1)), poll(2, at(2)))
    deliver("step_polls", poll(3, at(3)))
    polls = deliver("step_polls", poll(2, at(2)), poll(4, at(1)))
    metrics = ingest_polls(polls.withColumn("poll_id", count_reads("poll_id")), output)
    assert sorted_rows(metrics) == [
        (at(1), "accepted", 2, 0),
        (at(2), "accepted", 1, 0),
        (at(3), "accepted", 1, 0),
    ]
    assert read_count.value == 5


def test_ingest_handles_nulls_id_collisions_and_batches_without_new_rows(
    spark, deliver, output
):
    edge_cases = [
        poll(None, at()),
        poll(1, at(), response=None),
        poll(2, at()),
        poll(2, at(), "FAILED"),
    ]
    edge_cases.append(poll(3, None, received_at=at()))
    deliver("step_polls", *edge_cases, *edge_cases)
    deliver("step_polls", poll(4, at(), step_id="unwanted"))
    deliver("step_polls", poll(5, at()))
    metrics = ingest_polls(
        deliver("step_polls", *edge_cases).filter("step_id != 'unwanted'"), output
    )
    assert sorted_rows(metrics) == [
        (None, "accepted", 1, 0),
        (at(), "accepted", 4, 0),
        (at(), "malformed", 1, 0),
    ]
    accepted, quarantine = (
        spark.read.parquet(f"{output}/{table}") for table in ("accepted", "quarantine")
    )
    assert sorted_rows(accepted.select("poll_id", "batch")) == [
        (None, 0),
        (2, 0),
        (2, 0),
        (5, 2),
    ]
    assert sorted_rows(quarantine.select("poll_id", "response")) == [(1, None)]


def test_verdict_waits_for_out_of_order_polls_and_is_emitted_once(
    spark, deliver, output
):
    monitor = VerdictMonitor(spark, output)
    assert monitor.run(
        deliver("step_polls", poll(1, at(minutes=5), "COMPLETED"))
    ).isEmpty()
    deliver(
        "step_polls",
        poll(2, at(), "FAILED", received_at=at(hours=1)),
        poll(3, at(microseconds=-1), "COMPLETED", received_at=at(hours=1)),
    )
    verdict = (1, "s", "failed", 2, at())
    assert sorted_rows(
        monitor.run(deliver("step_polls", poll(4, at(9), "COMPLETED", step_id="t")))
    ) == [verdict]

    polls = deliver("step_polls", poll(5, at(20), "COMPLETED"))
    with stopped_at(BatchTable, "append", after=True):
        monitor.run(polls)
    for _ in range(2):
        assert sorted_rows(monitor.run(polls, final=True)) == [
            verdict,
            (1, "t", "done", 4, at(9)),
        ]
    with pytest.raises(OverdueInputError, match="closed"):
        monitor.run(
            deliver("step_polls", poll(6, at(21), "FAILED", step_id="u")), final=True
        )


def test_poll_behind_watermark_raises_without_data_loss(spark, deliver, output):
    VerdictMonitor(spark, output).run(
        deliver("step_polls", poll(1, at(9), "COMPLETED"))
    )
    polls = deliver("step_polls", poll(2, at(8), "FAILED", step_id="t"))
    with pytest.raises(OverdueInputError, match="reported"):
        VerdictMonitor(spark, output).run(polls)
    verdicts = VerdictMonitor(spark, output, accept_overdue=True).run(polls)
    assert sorted_rows(verdicts) == [(1, "t", "failed", 2, at(8))]


def test_part_files_with_overlapping_time_ranges_can_arrive_in_separate_batches(
    spark, deliver, tmp_path
):
    for part in (2, 0, 1):
        row_ids = range(part, 300, 3)
        states = {100: "FAILED", 290: "COMPLETED"}
        polls_with_gap = (
            poll(n, at(minutes=4 * n), states.get(n, "RUNNING"))
            for n in row_ids
            if n != 7
        )
        polls = deliver("step_polls", *polls_with_gap)
        facts = deliver(
            "daily_facts", fact(0, at()), *(fact(n, at(minutes=4 * n)) for n in row_ids)
        )
    verdicts = VerdictMonitor(spark, str(tmp_path / "verdicts")).run(polls)
    assert sorted_rows(verdicts) == [(1, "s", "failed", 100, at(minutes=400))]
    assert sorted_rows(
        InactivityMonitor(spark, str(tmp_path / "silence")).run(polls)
    ) == [(6, 1, "s", at(minutes=29))]
    assert sorted_rows(aggregate_daily_totals(facts, str(tmp_path / "totals"))) == [
        (day(8), "sale", 300, 300)
    ]


def test_deduplication_scans_only_ids_in_batch_time_range(spark, output):
    def deduplicate_batch(batch_id, *rows):
        return deduplicate_across_batches(
            frame("id long, at timestamp_ntz", rows), batch_id, output, "id", "at"
        )

    deduplicate_batch(0, (1, at(1)), (2, at(2, hours=5)))
    new_rows = deduplicate_batch(1, (2, at(2, hours=5)), (3, at(2, hours=6)))
    assert "GreaterThanOrEqual(at,2019-04-02T05:00)" in get_physical_plan(new_rows)
    assert all("ds=2019-04-02" in file for file in new_rows.inputFiles())
    assert sorted_rows(new_rows) == [(3, at(2, hours=6))]


def test_deduplication_skips_join_when_batch_has_no_duplicates(spark, output):
    schema = "id long, at timestamp_ntz"
    deduplicate_across_batches(frame(schema, [(1, at(1))]), 0, output, "id", "at")
    for batch_id, row in enumerate([(2, at(2)), (3, at(1))], start=1):
        with ExitStack() as caches:
            new_rows = deduplicate_across_batches(
                frame(schema, [row]), batch_id, output, "id", "at", caches=caches
            )
            assert "Join" not in get_physical_plan(new_rows)
            assert sorted_rows(new_rows) == [row]


def test_inactivity_monitor_alerts_without_waiting_for_next_step_poll(
    spark, deliver, output
):
    monitor = InactivityMonitor(spark, output)
    ended_polls = [
        poll(3, at(), "COMPLETED", step_id="ended"),
        poll(4, at(minutes=1), step_id="ended"),
    ]
    assert monitor.run(
        deliver("step_polls", poll(1, at()), poll(2, at(minutes=5)), *ended_polls)
    ).isEmpty()
    polls = deliver("step_polls", poll(5, at(9), step_id="ended"))
    with stopped_at(BatchTable, "append", after=True):
        monitor.run(polls)
    assert sorted_rows(monitor.run(polls)) == [(2, 1, "s", at(minutes=10))]

    last = [
        poll(6, at(10, microseconds=-1)),
        poll(7, at(10), step_id="t"),
        poll(8, at(10, minutes=5), step_id="ended"),
    ]
    assert [
        row[0]
        for row in sorted_rows(monitor.run(deliver("step_polls", *last), final=True))
    ] == [2, 6]


def test_finish_times_are_independent_of_stream_arrival_order(deliver, output):
    terminal_polls = poll(1, at(9), "FAILED", step_id="a"), poll(
        2, at(hours=2), "FAILED", step_id="b"
    )
    early_polls = deliver("step_polls", *terminal_polls)
    results = deliver(
        "task_results",
        submission(2, at(), "b"),
        submission(3, at(), "c"),
        submission(4, at(), "d"),
    )
    assert [
        row[3] for row in sorted_rows(track_finish_times(results, early_polls, output))
    ] == ["FAILED", None, None]
    results = deliver("task_results", submission(1, at(), "a"))
    polls = deliver(
        "step_polls",
        poll(3, at(), "COMPLETED", step_id="b"),
        poll(4, at(microseconds=-1), "COMPLETED", step_id="c"),
        poll(5, at(9, microseconds=1), "COMPLETED", step_id="c"),
        poll(6, at(9), "CANCELLED", step_id="d"),
    )
    with stopped_at(KeyedTable, "put"):
        track_finish_times(results, polls, output)
    outcomes = [
        row[3:] for row in sorted_rows(track_finish_times(results, polls, output))
    ]
    assert outcomes == [
        ("FAILED", 86_400),
        ("COMPLETED", 0),
        (None, None),
        ("CANCELLED", 86_400),
    ]
