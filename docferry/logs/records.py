"""Parse log lines into typed records, attaching stack traces and summaries to their header line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns
from docferry.logs.lines import TIME, parse_log_timestamp
from docferry.operators.ordering import BLOCK_BITS, with_previous_value

# Matches the prefix before a log message. Groups: level, thread, source.
_HEADER = rf"\A{TIME} (DEBUG|INFO|WARN|ERROR) +\[([^\]]+)\] ([^ ]+) - "


def with_header_length(lines: DataFrame) -> DataFrame:
    """Add ``header_length``: the length of the prefix before the message; 0 for non-header lines."""
    text = F.col("line_text")
    header = F.regexp_extract(text, _HEADER, 0)
    return lines.withColumn(
        "header_length",
        F.when(F.isnull(parse_log_timestamp(text)), 0).otherwise(F.length(header)),
    )


def with_record_start(lines: DataFrame) -> DataFrame:
    """Add ``start``: the line number of the record's header; null before a file's first header."""
    header_line_no = F.expr("IF(header_length > 0, line_no, NULL)")
    filled = with_previous_value(
        lines, "start", header_line_no, ["log_file"], F.col("line_no")
    )
    return filled.withColumn("start", F.coalesce(header_line_no, "start"))


def parse_records(lines: DataFrame) -> DataFrame:
    """Return one row per header line, with its continuation lines appended to ``message``.

    Lines before a file's first header form a record with null timestamp, level, thread and source.
    Lines are read and shuffled once, in blocks. Only record fragments at block boundaries are
    shuffled again to be merged.
    """
    block_window = Window.partitionBy("log_file", "block").orderBy("line_no")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = F.max(F.expr("IF(header_length > 0, line_no, NULL)"))
    block_lines = (
        with_header_length(lines.select("log_file", "line_no", "line_text"))
        .withColumns(
            {"block": F.shiftright("line_no", BLOCK_BITS), "line_count": F.lit(1)}
        )
        .withColumns(
            {
                "start": start.over(block_window),
                "last_start": start.over(full_block_window),
            }
        )
    )
    interior_records, fragments = (
        _merge_record_fragments(
            block_lines.filter(f"(start < last_start) IS {truth_value}"),
            "block",
            "start",
        )
        for truth_value in ("TRUE", "NOT TRUE")
    )
    fragments = fragments.withColumn(
        "start", start.over(Window.partitionBy("log_file").orderBy("line_no"))
    )
    records = interior_records.union(
        _merge_record_fragments(fragments, "start")
    ).withColumnRenamed("line_text", "text")
    header = F.expr("left(text, header_length)")
    header_fields = {
        name: F.when(
            F.expr("header_length > 0"), F.regexp_extract(header, _HEADER, group)
        )
        for group, name in enumerate(("log_level", "thread", "source"), 1)
    }
    return records.select(
        "log_file",
        "line_no",
        *alias_columns(
            logged_at=parse_log_timestamp(header),
            **header_fields,
            message="substr(text, header_length + 1)",
        ),
        "line_count",
    )


def _merge_record_fragments(fragments: DataFrame, *record_key: str) -> DataFrame:
    """Concatenate each record's lines or fragments into one row, in line order."""
    sorted_lines = "sort_array(collect_list(struct(line_no, line_text))).line_text"
    aggregates = alias_columns(
        line_no="min(line_no)",
        header_length="max(header_length)",
        line_text=F.array_join(F.expr(sorted_lines), "\n"),
        line_count="sum(line_count)",
    )
    return fragments.groupBy("log_file", *record_key).agg(*aggregates).drop(*record_key)
