"""Column expressions for parsing task log files and their paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName, as_column, element
from runledger.functions.times import time_label

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_SOURCE_LOCATION_PATTERN = r"[^{}:]+:\d{1,9}"

# `[2019-04-08 01:02:03,456] {runner.py:88} INFO - `, with single or doubled braces.
HEADER_PATTERN = rf"\A\[{_DATE_PATTERN} {_TIME_PATTERN},\d{{3}}\] (?:\{{{_SOURCE_LOCATION_PATTERN}\}}|\{{\{{{_SOURCE_LOCATION_PATTERN}\}}\}}) [A-Z]+ - "
# `WORKFLOW/TASK/2019-04-08T00:00:00+00:00/1.log`
LOG_PATH_PATTERN = rf"\A([^/]+)/([^/]+)/({_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d{{6}})?)\+00:00/(\d{{1,9}})\.log\z"
# `some.module.ValueError: `, the final line of a traceback.
ERROR_LINE_PATTERN = r"\A[A-Za-z0-9._]*(?:Error|Exception): "


def split_lines(content: ColumnOrName) -> Column:
    """Split file content on LF or CRLF. A lone CR is preserved, and a trailing terminator adds no empty line."""
    content = as_column(content)
    terminator_length = F.when(content.endswith("\r\n"), 2).otherwise(
        content.endswith("\n").cast("int")
    )
    # Slice by bytes to avoid counting the characters of the whole file.
    body = F.substring(
        content.cast("binary"), 1, F.octet_length(content) - terminator_length
    ).cast("string")
    return F.when(content == "", F.array()).otherwise(
        F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")
    )


def extract_header(line: ColumnOrName) -> Column:
    """Return the header at the start of `line`, or an empty string if it has none."""
    return F.regexp_extract(line, HEADER_PATTERN, 0)


def extract_message(line: ColumnOrName, header: ColumnOrName) -> Column:
    """Return the text after the header, or the whole line if it has no header."""
    return F.substr(line, F.length(header) + 1)


def parse_header(header: ColumnOrName) -> dict[str, Column]:
    """Parse a header into `logged_at`, `filename`, `lineno` and `level`. All are null for an empty header."""
    header = F.nullif(header, F.lit(""))
    return {
        "logged_at": _try_parse_timestamp(
            F.replace(F.substring(header, 2, 23), F.lit(","), F.lit("."))
        ),
        "filename": F.substring_index(F.substring_index(header, "{", -1), ":", 1),
        "lineno": F.substring_index(F.substring_index(header, "}", 1), ":", -1).cast(
            "int"
        ),
        "level": F.substring_index(F.substring_index(header, "} ", -1), " ", 1),
    }


def parse_log_path(path: ColumnOrName) -> dict[str, Column]:
    """Extract `workflow_name`, `task_id`, `run_ts` and `try_number`. `run_ts` is null for an invalid path."""
    workflow, task, run_ts, try_number = (
        F.nullif(F.regexp_extract(path, LOG_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2, 3, 4)
    )
    return {
        "workflow_name": workflow,
        "task_id": task,
        "run_ts": _try_parse_timestamp(run_ts),
        "try_number": try_number.cast("int"),
    }


def build_log_path(
    workflow_name: ColumnOrName,
    task_id: ColumnOrName,
    run_ts: ColumnOrName,
    try_number: ColumnOrName,
) -> Column:
    """Build the log path for a task attempt. Return null if any component is null."""
    slash = F.lit("/")
    filename = F.concat(as_column(try_number).cast("string"), F.lit(".log"))
    return F.concat(
        workflow_name,
        slash,
        task_id,
        slash,
        time_label(run_ts, "T"),
        F.lit("+00:00/"),
        filename,
    )


def extract_last_error_line(content: ColumnOrName) -> Column:
    """Return the last exception line in a log, or null if there is none."""
    return element(
        F.filter(split_lines(content), lambda line: line.rlike(ERROR_LINE_PATTERN)), -1
    )


def _try_parse_timestamp(text: Column) -> Column:
    return F.when(~text.startswith("0000"), text.try_cast("timestamp_ntz"))
