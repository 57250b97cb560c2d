"""Parse log files into typed lines and multiline records. Parsing is map-side and needs no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import once
from runledger.functions.log_lines import (
    HEADER_PATTERN,
    parse_header,
    extract_header,
    extract_message,
    parse_log_path,
    split_lines,
)
from runledger.functions.times import as_date
from runledger.sources.day_table import DayTable
from runledger.sources.file_tree import list_files, read_line_blocks
from runledger.sources.tables import read_table
from runledger.workspace import overwrite_table


def parse_lines(logs: DataFrame) -> DataFrame:
    """Explode the `content` of a batch or streaming DataFrame of log files into one row per line.

    Each row has a 1-based `line_pos`, the header fields (null if the line has no header) and the `message`.
    """
    passthrough_columns = [name for name in logs.columns if name != "content"]
    lines = logs.select(
        *passthrough_columns,
        F.posexplode(split_lines("content")).alias("_index", "_line"),
    )
    return lines.withColumn("_header", once(extract_header("_line"))).select(
        *passthrough_columns,
        (F.col("_index") + 1).alias("line_pos"),
        *(field.alias(name) for name, field in parse_header("_header").items()),
        extract_message("_line", "_header").alias("message"),
    )


def scan_log_tree(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    """Parse the log files below `root` into the table `lines`, partitioned by run day, and return its lines.

    Files whose path is not `WORKFLOW/TASK/TIME/N.log` are not opened; they are listed in the table `stray_files`.
    """
    files = list_files(spark, root)
    is_valid_path = parse_log_path("object_key")["run_ts"].isNotNull()
    overwrite_table(
        files.filter(~is_valid_path).withColumnRenamed("object_key", "path"),
        f"{output_dir}/stray_files",
    )

    blocks = read_line_blocks(files.filter(is_valid_path), root).withColumnRenamed(
        "object_key", "path"
    )
    text = F.make_valid_utf8(F.col("content").cast("string"))
    parsed = parse_lines(
        blocks.withColumns({"content": text, **parse_log_path("path")})
    )
    line_pos = (F.col("lines_before") + F.col("line_pos")).cast("int")
    lines = parsed.withColumns({"line_pos": line_pos, "ds": as_date("run_ts")}).drop(
        "lines_before"
    )
    table = DayTable(spark, f"{output_dir}/lines", lines.schema)
    table.write(lines)
    return table.read().select(
        "path", "line_pos", *parse_log_path("path"), *parse_header("path"), "message"
    )


def merge_multiline_records(logs: DataFrame) -> DataFrame:
    """Merge each header line with its continuation lines. Lines before a file's first header form their own record."""
    files = logs.select("path", once(split_lines("content")).alias("lines"))
    start_positions = F.transform(
        "lines",
        lambda line, index: F.when(
            (index == 0) | line.rlike(HEADER_PATTERN), index + 1
        ),
    )

    def build_record(first_line: Column, index: Column) -> Column:
        end = F.coalesce(F.get("starts", index + 1), F.size("lines") + 1)
        return F.struct(
            first_line.alias("first_line"),
            F.slice("lines", first_line, end - first_line).alias("lines"),
        )

    files_with_starts = files.withColumn(
        "starts", once(F.array_compact(start_positions))
    )
    records = files_with_starts.select(
        "path", F.inline(F.transform("starts", build_record))
    )
    header_fields = parse_header("header")
    return records.withColumn("header", extract_header(F.get("lines", 0))).select(
        "path",
        "first_line",
        F.size("lines").alias("line_count"),
        header_fields["logged_at"].alias("logged_at"),
        header_fields["level"].alias("level"),
        extract_message(F.array_join("lines", "\n"), "header").alias("body"),
    )


def log_record_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all task logs as logical records, with tracebacks appended to the preceding header line."""
    return merge_multiline_records(read_table(spark, data_dir, "task_logs"))
