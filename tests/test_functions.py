"""Unit tests for column functions, using hand-picked inputs."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from runledger.functions import log_lines, object_keys, times
from runledger.functions.columns import element
from runledger.functions.templates import render, requirement_texts
from tests.samples import at, frame

# This local time does not exist in Central Europe because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2019, 3, 31, 2, 37, 1, 500_000)
BEFORE_1970 = datetime(1969, 12, 31, 23, 59, 59, 999_999)


@pytest.fixture(autouse=True)
def foreign_time_zone(configure):
    configure({"spark.sql.session.timeZone": "Europe/Amsterdam"})


def assert_column_results(column_fn, data_type, cases):
    """Assert that `column_fn` satisfies each `(input, expected)` pair in `cases`, with inputs of type `data_type`."""
    input_df = frame(f"value {data_type}", [(value,) for value, _ in cases])
    assert [row[0] for row in input_df.select(column_fn(F.col("value"))).collect()] == [
        expected for _, expected in cases
    ]


def test_parse_day_ignores_zero_padding():
    assert (
        times.parse_day("2019", "4", "8")
        == times.parse_day("2019", "04", "0008")
        == date(2019, 4, 8)
    )


@pytest.mark.parametrize(
    "parts",
    [
        text.split("/")
        for text in ("2019/2/29", "0/1/1", "2019/13/1", "2019/ 4/8", "2019/٤/8", "/4/8")
    ],
)
def test_invalid_dates_raise_as_arguments_and_are_null_as_columns(parts):
    with pytest.raises(ValueError):
        times.parse_day(*parts)
    assert_column_results(
        lambda value: times.day_from_parts(value[0], value[1], value[2]),
        "array<string>",
        [(parts, None)],
    )


def test_within_days_includes_start_midnight_and_excludes_next_midnight():
    cases = [
        (at(microseconds=-1), False),
        (at(), True),
        (at(9, microseconds=-1), True),
        (at(9), False),
        (None, None),
    ]
    assert_column_results(
        lambda ts: times.within_days(ts, at().date(), at().date()),
        "timestamp_ntz",
        cases,
    )


def test_time_label_has_six_fractional_digits_or_none():
    cases = [
        (at(seconds=3), "2019-04-08_00:00:03"),
        (DST_GAP_TIMESTAMP, "2019-03-31_02:37:01.500000"),
        (None, None),
    ]
    assert_column_results(lambda ts: times.time_label(ts, "_"), "timestamp_ntz", cases)


def test_slot_start_is_aligned_to_utc():
    cases = [
        (DST_GAP_TIMESTAMP, datetime(2019, 3, 31, 2, 35)),
        (BEFORE_1970, datetime(1969, 12, 31, 23, 55)),
        (at(), at()),
    ]
    assert_column_results(
        lambda ts: times.slot_start(ts, timedelta(minutes=5)), "timestamp_ntz", cases
    )
    with pytest.raises(ValueError):
        times.slot_start("ts", timedelta(minutes=7))


def test_epoch_micros_counts_from_unix_epoch():
    assert_column_results(
        times.epoch_micros,
        "timestamp_ntz",
        [(BEFORE_1970, -1), (DST_GAP_TIMESTAMP, 1_553_999_821_500_000)],
    )


def test_seconds_between_is_exact():
    start = times.timestamp_literal(date(2019, 3, 31))
    assert_column_results(
        lambda ts: times.seconds_between(start, ts),
        "timestamp_ntz",
        [(DST_GAP_TIMESTAMP, Decimal("9421.5"))],
    )


def test_element_uses_python_style_indexing():
    assert_column_results(
        lambda steps: element(steps, 0),
        "array<string>",
        [(["copy", "submit"], "copy"), ([], None), (None, None)],
    )
    assert_column_results(
        lambda steps: element(steps, -1),
        "array<string>",
        [(["copy", "submit"], "submit"), ([], None)],
    )


def test_content_address_hashes_utf8_bytes():
    digests = {
        "abc": "a9993e364706816aba3e25717850c26c9cd0d89d",
        "é": "bf15be717ac1b080b4f1c456692825891ff5073d",
    }
    cases = [(text, f"a/{digest}.sh") for text, digest in digests.items()]
    assert_column_results(
        lambda text: object_keys.content_address(text, "a/", ".sh"), "string", cases
    )


def test_object_keys_are_joined_and_split_without_normalization():
    join_cases = [("a/b", "tasks/a/b"), ("/b", "/b"), ("", "tasks/")]
    assert_column_results(
        lambda key: object_keys.join_object_key("tasks", key), "string", join_cases
    )
    assert_column_results(
        object_keys.base_name,
        "string",
        [("a/b.py", "b.py"), ("b.py", "b.py"), ("a/", "")],
    )
    assert_column_results(
        object_keys.folders_above,
        "string",
        [("a", [""]), ("/a//b", ["", "/", "/a/", "/a//"]), ("é/", ["", "é/"])],
    )


def test_only_empty_and_dot_segments_are_unsafe():
    unsafe = ["", "/a", "a/", "a//b", ".", "a/../b", "a/."]
    safe = ["a", ".a/..b/...", "a/\n", "a\\..\\b", " "]
    assert_column_results(
        object_keys.is_unsafe,
        "string",
        [(path, path in unsafe) for path in unsafe + safe],
    )


def test_templates_insert_values_literally():
    cases = [("{x} %s $1", "{<{x} %s $1>}" * 2), (None, "{<>}" * 2)]
    assert_column_results(
        lambda value: render("{{<{x}>}}", 2, x=value), "string", cases
    )


@pytest.mark.parametrize("template", ["{x:03d}", "{x!r}", "{y}", "{}"])
def test_unsupported_or_unknown_template_fields_raise(template):
    with pytest.raises(ValueError):
        render(template, x="value")


def test_requirements_skip_null_items_and_render_null_fields_as_empty():
    pins = [{"name": "a", "version": "1"}, None, {"name": None, "version": "2"}]
    assert_column_results(
        requirement_texts,
        "array<struct<name: string, version: string>>",
        [(pins, ["a==1", "==2"]), (None, None)],
    )


def test_lines_end_at_lf_or_crlf_only():
    cases = [
        ("", []),
        ("\n", [""]),
        ("a\r\n\nb", ["a", "", "b"]),
        ("a\rb\r\r\n", ["a\rb\r"]),
        ("a\r", ["a\r"]),
    ]
    assert_column_results(log_lines.split_lines, "string", cases)


def test_parse_header_accepts_single_or_double_braces():
    timestamp = "[2019-04-08 00:00:00,001]"
    cases = [
        (f"{timestamp} {{a.py:7}} INFO - x", (at(milliseconds=1), "a.py", 7, "INFO")),
        (
            f"{timestamp} {{{{a.py:7}}}} ERROR - ",
            (at(milliseconds=1), "a.py", 7, "ERROR"),
        ),
        ("[2019-04-31 00:00:00,000] {a.py:7} INFO - x", (None, "a.py", 7, "INFO")),
        (f"{timestamp} {{{{a.py:7}} INFO - x", (None, None, None, None)),
    ]
    assert_column_results(
        lambda line: F.struct(
            *log_lines.parse_header(log_lines.extract_header(line)).values()
        ),
        "string",
        cases,
    )
