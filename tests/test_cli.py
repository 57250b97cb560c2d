"""Tests for the command-line interface."""

import pytest

from runledger.cli import build_parser, main
from tests.compare import sorted_rows
from tests.samples import at, day, fact


def test_help_lists_report_commands():
    assert (
        "stream-verdicts" in (help_text := build_parser().format_help())
        and "run-critical-path" in help_text
    )


def test_report_command_accepts_parameters_and_saves_output(spark, tables, tmp_path):
    data_dir = tables(daily_facts=[fact(1, at(2))])
    output_path = str(tmp_path / "missing")
    main(
        [
            "missing-days",
            data_dir,
            "--first",
            "2019-04-01",
            "--last",
            "2019-04-03",
            "--save",
            output_path,
        ]
    )
    assert sorted_rows(spark.read.parquet(output_path)) == [(1, day(1)), (1, day(3))]


def test_invalid_arguments_exit_with_error_message(spark, empty_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["day-summary-entry", empty_dir, "--month", "2", "--day", "30"])
    assert exc_info.value.code == 1 and "day" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "backfill {data} 2019-04-01 2019-04-02 --target {out}",
        "merge-facts {data} --target {out} --no-replace",
        "reload-late-days {data} --target {out}",
        "ingest-files {data} --pattern subnets.*",
        "copy-files {data} --source-root {data} --store {out}",
        "scan-log-tree {data} {out}",
        *(
            f"stream-{job} {{inbox}} {{out}}"
            for job in ("facts", "day-totals", "uploads", "log-counts", "polls")
        ),
        *(f"stream-{job} {{inbox}} {{out}} --final" for job in ("verdicts", "silence")),
        "stream-finish-times {inbox} {inbox} {out}",
    ],
)
def test_jobs_run_on_empty_input(spark, empty_dir, tmp_path, capsys, command):
    (tmp_path / "inbox").mkdir()
    main(
        [
            arg.format(data=empty_dir, inbox=tmp_path / "inbox", out=tmp_path / "out")
            for arg in command.split()
        ]
    )
    assert capsys.readouterr().out.startswith("+--")
