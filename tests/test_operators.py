"""Test the general-purpose operators on hand-written rows."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from runledger.errors import AlreadyExistsError
from runledger.operators import daily, grouped, intervals, keyed, polls, sequences
from runledger.operators.ordered import OrderedGroups
from runledger.sources.tables import read_table
from tests.compare import get_physical_plan, sorted_rows
from tests.samples import at, day, frame, poll, response, submission

pytestmark = pytest.mark.usefixtures("spark")


def test_day_slice_allows_predicate_pushdown_and_column_pruning(spark, typical_dir):
    plan = get_physical_plan(
        daily.day_slice(
            read_table(spark, typical_dir, "events"), "ts", "2024", "1", "8"
        ).select("value")
    )
    assert (
        "GreaterThanOrEqual(ts,2024-01-08T00:00), LessThan(ts,2024-01-09T00:00)" in plan
    )
    assert "ReadSchema: struct<ts:timestamp_ntz,value:double>" in plan


def test_all_days_are_missing_for_groups_with_only_null_or_out_of_range_timestamps():
    df = frame(
        "key string, ts timestamp_ntz",
        [("a", at(1)), ("a", at(1)), ("b", None), ("c", at(3))],
    )
    missing = daily.missing_days(df, ["key"], "ts", day(1), day(2))
    assert sorted_rows(missing) == [
        ("a", day(2)),
        ("b", day(1)),
        ("b", day(2)),
        ("c", day(1)),
        ("c", day(2)),
    ]
    with pytest.raises(ValueError):
        daily.missing_days(df, ["key"], "ts", day(2), day(1))


def test_poll_classification_follows_watcher_precedence():
    # The malformed responses are synthetic test data.
    cases = [
        ("Throttled", response("FAILED"), "done", "unknown"),
        (None, response("FAILED", 503), "waiting", "waiting"),
        (None, response("CANCEL_PENDING"), "waiting", "waiting"),
        (None, response("INTERRUPTED"), "failed", "failed"),
        (None, response("COMPLETED"), "done", "done"),
        (None, response("failed"), "done", "unknown"),
        (None, response(None), "done", "unknown"),
        (None, '{"ResponseMetadata": {"HTTPStatusCode": 200}}', "waiting", "waiting"),
        (None, response("COMPLETED")[:-1], "waiting", "waiting"),
        (None, response("COMPLETED") + " and more", "waiting", "waiting"),
        (None, None, "waiting", "waiting"),
        (None, response("FAILED").replace("State", "St\\u0061te"), "failed", "failed"),
        (None, response("RUNNING").replace("RUN", "R\\u0055N"), "waiting", "waiting"),
        (
            None,
            '{"Cluster": {"State": "RUNNING"}, ' + response("COMPLETED")[1:],
            "done",
            "done",
        ),
    ]
    df = frame("client_error string, response string", [case[:2] for case in cases])
    assert (
        polls.classify_polls(df)
        .select(*df.columns, "verdict", "strict_verdict")
        .collect()
        == cases
    )


def test_filtering_does_not_duplicate_response_parsing(spark, typical_dir):
    classified = polls.classify_polls(read_table(spark, typical_dir, "step_polls"))
    assert (
        get_physical_plan(
            classified.filter(F.col("verdict") != "waiting").select("end_state")
        ).count("parseJson(concat")
        == 1
    )


@pytest.mark.parametrize("allows_repeats", ["false", "true"])
def test_parsing_ignores_unrelated_fields_and_rejects_trailing_text(
    configure, allows_repeats
):
    configure({"spark.sql.variant.allowDuplicateKeys": allows_repeats})
    # The edge-case and malformed responses are synthetic test data.
    suffix = response("FAILED")[1:]
    duplicate_keys = '{"x": 1, "x": 2, '
    unparsed = (None, None, False)
    cases = {
        duplicate_keys + suffix: (200, "FAILED", True),
        '{"x": ' + "[" * 5000 + "]" * 5000 + ", " + suffix: (200, "FAILED", True),
        '{"x": ' + "9" * 5000 + ", " + suffix: (200, "FAILED", True),
        duplicate_keys + response(None)[1:]: (200, None, True),
        duplicate_keys + response(7, "200")[1:]: (None, None, True),
        duplicate_keys
        + '"Step": [1], "ResponseMetadata": {"HTTPStatusCode": 200}}': (
            200,
            None,
            False,
        ),
        '{"Step": {"Status": {"State": "RUNNING", "State": "FAILED"}}}': (
            None,
            "FAILED",
            True,
        ),
        "{" + suffix + ',"end of text"] junk': unparsed,
        "{" + suffix + ", 1": unparsed,
        duplicate_keys + suffix + "] junk": unparsed,
        duplicate_keys + suffix[:-1]: unparsed,
        duplicate_keys + '"y": tru, ' + suffix: unparsed,
        duplicate_keys + "'y': NaN, " + suffix: unparsed,
    }
    df = frame("response string", [(text,) for text in cases])
    parsed = polls.parse_responses(df, "http_status", "state", "has_state")
    assert parsed.drop("response").collect() == list(cases.values())


def test_polls_after_first_terminal_state_are_ignored():
    rows = [
        poll(1, at(minutes=2), "COMPLETED"),
        poll(2, at(minutes=1), "FAILED"),
        poll(3, at()),
    ]
    [step] = polls.first_terminal(
        polls.classify_polls(frame("step_polls", rows))
    ).collect()
    assert (step.verdict, step.poll_id, step.first_polled_at) == ("failed", 2, at())


def test_fill_preserves_non_null_values_and_raises_on_missing_candidate():
    candidates = frame(
        "net string, pos int, subnet string",
        [("n", 9, "last"), ("n", 2, "first"), (None, 1, "stray")],
    )

    def fill_subnets(rows, index):
        df = frame("net string, subnet string", rows)
        return sorted_rows(
            keyed.fill_from_candidates(
                df, "subnet", candidates, ["net"], ["pos"], index
            )
        )

    assert fill_subnets([("n", None), ("n", ""), ("other", "own")], 0) == [
        ("n", ""),
        ("n", "first"),
        ("other", "own"),
    ]
    assert fill_subnets([("n", None)], -1) == [("n", "last")]
    for rows, index in (([("n", None)], 2), ([(None, None)], 0)):
        with pytest.raises(PySparkException, match="no candidate"):
            fill_subnets(rows, index)


def test_upsert_keeps_entire_row_with_highest_sequence():
    schema = "key string, seq int, value string"
    target = frame(schema, [("a", 1, "old"), ("b", 5, "kept"), (None, 1, "old")])
    updates = frame(
        schema,
        [
            ("a", 3, None),
            ("a", 2, "lost"),
            ("b", 4, "stale"),
            ("c", 1, "new"),
            (None, 2, "new"),
        ],
    )
    merged = keyed.keyed_upsert(target, updates, ["key"], ["seq"])
    assert sorted_rows(merged) == [
        (None, 2, "new"),
        ("a", 3, None),
        ("b", 5, "kept"),
        ("c", 1, "new"),
    ]
    with pytest.raises(AlreadyExistsError):
        keyed.keyed_upsert(target, updates, ["key"], ["seq"], replace=False)


def test_zip_truncates_to_shorter_input():
    arrays = frame(
        "keys array<string>, texts array<string>",
        [(["a", None, "c"], ["1", "2"]), (["d"], None)],
    )
    assert sorted_rows(
        sequences.explode_zipped_arrays(arrays, key="keys", text="texts")
    ) == [(0, "a", "1"), (1, None, "2")]
    keys = frame("batch int, key string", [(1, "c"), (1, "a"), (1, "b"), (2, "d")])
    texts = frame("batch int, text string", [(1, "2"), (1, "1")])
    pairs = sequences.join_by_position(keys, texts, ["batch"], ["key"], ["text"])
    assert sorted_rows(pairs) == [(1, "a", 0, "1"), (1, "b", 1, "2")]


@pytest.mark.parametrize("indexes", [(0, 2), (-1,), (1, -2), (1500, -1500, 5000)])
def test_nth_per_group_follows_python_indexing(spark, indexes):
    selected = sequences.nth_per_group(
        spark.range(2000).withColumn("key", F.lit(1)), ["key"], ["id"], indexes
    )
    assert dict(selected.select("pick_index", "id").collect()) == {
        i: range(2000)[i] for i in indexes if i < 2000
    }


def test_nth_per_group_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    assert "row_number(), 2, Partial" in get_physical_plan(
        sequences.nth_per_group(df, ["key"], ["id"], [1])
    )


def test_adjacent_intervals_do_not_overlap():
    rows = [
        (1, at(1), at(2)),
        (1, at(2), at(4)),
        (1, at(3), at(4)),
        (1, at(3), at(3)),
        (1, at(3), None),
    ]
    counts = intervals.count_active_intervals(
        frame("key int, a timestamp_ntz, b timestamp_ntz", rows), ["key"], "a", "b"
    )
    assert sorted_rows(counts.drop("key")) == [
        (at(1), at(2), 1),
        (at(2), at(3), 1),
        (at(3), at(4), 2),
    ]


def test_interval_ending_at_midnight_has_no_next_day_segment():
    df = frame("a timestamp_ntz, b timestamp_ntz", [(at(1, hours=23), at(3))])
    segments = intervals.split_at_slots(df, "a", "b", timedelta(days=1), "day")
    assert sorted_rows(segments) == [
        (at(1, hours=23), at(2), at(1)),
        (at(2), at(3), at(2)),
    ]


def test_long_intervals_are_aggregated_before_splitting():
    rows = [(at(1, seconds=second), at(30, hours=1), 1) for second in range(99)]
    df = frame("a timestamp_ntz, b timestamp_ntz, n int", rows)
    segments = intervals.split_weighted(df, "a", "b", timedelta(days=1), "day", ["n"])
    assert segments.count() == 99 + 28 + 99
    assert sorted_rows(segments.groupBy("day").sum("n")) == [
        (at(day_number), 99) for day_number in range(1, 31)
    ]


def test_user_function_receives_each_complete_group_in_order(configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})

    def concat_letters(rows, separator):
        yield (separator.join(row.letter for row in rows),)

    letters = [
        (at(minutes=-position), None, letter)
        for position, letter in enumerate("zedcba")
    ]
    df = frame(
        "ts timestamp_ntz, key long, letter string",
        [*letters, (at(), 2**60 + 1, "y"), (None, 1, "x")],
    )
    words = grouped.per_day_job(
        df, "ts", ["key"], concat_letters, "word string", args=["-"]
    )
    assert sorted_rows(words) == [
        (day(7), None, "a-b-c-d-e"),
        (day(8), None, "z"),
        (day(8), 2**60 + 1, "y"),
    ]


def test_vectorised_function_receives_each_complete_group_in_batches(configure):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.shuffle.partitions": "1",
        }
    )

    def collect_values(batches):
        yield ([value for batch in batches for value in batch["value"].to_pylist()],)

    df = frame(
        "key string, value int",
        [(key, value) for value in (4, 2, 3, 1) for key in ("a", None)],
    )
    result = grouped.map_group_batches(
        df, ["key"], ["value"], collect_values, "values array<int>"
    )
    assert sorted_rows(result) == [(None, [1, 2, 3, 4]), ("a", [1, 2, 3, 4])]


def test_retry_audit_flags_limit_and_delay_violations():
    rows = [
        (1, 1, at(), at(minutes=1)),
        (1, 2, at(minutes=6), None),
        (1, 3, at(minutes=10), None),
        (2, 4, at(), None),
    ]
    attempts = frame(
        "task int, id int, started_at timestamp_ntz, ended_at timestamp_ntz", rows
    )
    audited = sequences.audit_retries(attempts, ["task"], ["id"]).drop(
        "task", "started_at", "ended_at"
    )
    assert sorted_rows(audited) == [
        (1, 1, None, False, False),
        (2, 2, 300, False, False),
        (3, 3, 240, True, True),
        (4, 1, None, False, False),
    ]


def test_sequence_edges_blocked_flags_concat_and_union_respect_order():
    df = frame(
        "run int, turn int, name string",
        [(1, 30, "c"), (1, 10, "a"), (1, 20, "b"), (2, 10, None)],
    )
    edges = sequences.sequence_edges(df, ["run"], ["turn"], df.name)
    assert sorted_rows(edges) == [(1, 1, "a", "b"), (1, 2, "b", "c")]

    flagged = sequences.flag_blocked_rows(
        df, OrderedGroups(df, ["run"], ["turn"]), F.col("turn") == 20
    )
    assert sorted_rows(flagged.drop("turn", "name")) == [
        (1, 0, False),
        (1, 1, False),
        (1, 2, True),
        (2, 0, False),
    ]

    concatenated = sequences.ordered_concat(
        df.union(df), ["run"], ["turn"], F.array("name", "name"), ",", "<", ">"
    )
    assert sorted_rows(concatenated) == [(1, 6, "<a,a,b,b,c,c>"), (2, 0, "<>")]

    unioned = sequences.ordered_union(
        frame("a int, b int", [(1, 2), (1, 2)]), frame("b int, a int", [(3, 4)])
    )
    assert sorted_rows(unioned) == [(0, 1, 2), (0, 1, 2), (1, 4, 3)]


def test_lookup_returns_latest_task_result():
    results = [
        submission(9, at(1), "old"),
        submission(2, at(2), "tie"),
        submission(3, at(2), "new"),
    ]
    results += [
        submission(4, at(3), task_id="other"),
        submission(5, at(3), result_key="Return_Value"),
    ]
    joined = keyed.keyed_lookup(
        frame("run_id long", [(1,), (2,)]),
        frame("task_results", results),
        "add_steps_0",
    )
    assert sorted_rows(joined) == [(1, 3, ["copy", "new"]), (2, None, None)]
