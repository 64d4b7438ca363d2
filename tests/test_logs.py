"""Tests for log analysis, using small synthetic logs."""

import pytest

from docferry.logs import diagnosis
from docferry.logs.error_groups import error_groups
from docferry.logs.ingest import ingest_logs
from docferry.logs.records import parse_records
from tests.helpers import (
    assert_rows_equal,
    frame,
    options,
    get_physical_plan,
    parse_utc,
)

# Space out line numbers so adjacent lines fall into different blocks, simulating a large file.
LINE_NUMBER_STEP = 10_000


def make_log_df(spark, *lines: str):
    return frame(
        spark,
        "load_logs",
        [("a.log", LINE_NUMBER_STEP * n, text) for n, text in enumerate(lines)],
    )


def line(second: int, message: str, level: str = "INFO ") -> str:
    return f"2025-03-09 02:30:{second:02} {level} [task 1] Loader:1 - {message}"


def test_each_line_belongs_to_exactly_one_record(spark):
    invalid_timestamp_line = line(61, "no such second")
    lines = [
        "banner",
        "",
        line(1, "a - b", "ERROR"),
        "\tat x",
        invalid_timestamp_line,
        line(2, ""),
    ]
    log_df = make_log_df(spark, *lines)
    message = f"a - b\n\tat x\n{invalid_timestamp_line}"
    header = ("task 1", "Loader:1")
    assert_rows_equal(
        parse_records(log_df).drop("log_file"),
        [
            (0, None, None, None, None, "banner\n", 2),
            (
                2 * LINE_NUMBER_STEP,
                parse_utc("2025-03-09 02:30:01"),
                "ERROR",
                *header,
                message,
                3,
            ),
            (
                5 * LINE_NUMBER_STEP,
                parse_utc("2025-03-09 02:30:02"),
                "INFO",
                *header,
                "",
                1,
            ),
        ],
    )


def test_diagnose_ignores_only_ascii_case_and_respects_keyword_order(spark):
    lines = [
        "faİled",
        "FAILED",
        "timeout in connection",
        "Connection\nREFUSED",
        "ſnapshot too old",
    ]
    log_df = make_log_df(
        spark, *lines, "Throughput: 1 rows/sec", "THROUGHPUT: 2 rows/sec"
    )
    assert_rows_equal(
        diagnosis.diagnose(log_df),
        [("a.log", 1, 0, 0, 1, 0, 0, "THROUGHPUT: 2 rows/sec", "none_completed")],
    )


def sample(partition_id: int, keys: str) -> str:
    return f"Partition {partition_id} sample PKs (first 3): {keys}"


def test_errors_are_grouped_by_message_template(spark):
    lines = [line(0, "all is well"), line(0, "splits are chosen", "WARN ")]
    for i, name in enumerate(["note", "city", "memo", "title", "body"]):
        lines += [
            line(
                1, f"value of {i}00 characters is too long for column {name}", "ERROR"
            ),
            line(2, f"Connection to node-{i % 2}.db.example was refused", "ERROR"),
            "app.WriteException: refused",
            "Caused by: app.IoException: refused",
            line(3, f"Error in row: bad value '{name} {name}'", "WARN "),
        ]
    lines += [line(4, "Connection to node-1.db.example was reset", "ERROR")]
    groups_df = error_groups(make_log_df(spark, *lines))
    assert_rows_equal(
        groups_df.select("template", "known_cause", "root_exception", "occurrences"),
        [
            ("value of <n> characters is too long for column <*>", "other", None, 5),
            ("Connection to <host> was refused", "connection", "app.IoException", 5),
            ("Connection to <host> was reset", "other", None, 1),
            ("Error in row: bad value <text>", "other", None, 5),
        ],
    )


def test_same_message_with_different_root_causes_is_grouped_separately(spark):
    lines = []
    root_causes = [
        "java.lang.OutOfMemoryError: heap",
        "net.ConnectException: Connection refused",
    ]
    for root_cause in root_causes * 2:
        lines += [
            line(1, "Migration failed", "ERROR"),
            "app.JobException: aborted",
            "\tat app.Job",
        ]
        lines += [
            "Caused by: app.TaskException: task 7",
            f"Caused by: {root_cause}",
            "\t... 4 more",
        ]
    assert_rows_equal(
        error_groups(make_log_df(spark, *lines)).select(
            "root_cause", "known_cause", "occurrences"
        ),
        [
            ("java.lang.OutOfMemoryError: heap", "other", 2),
            ("net.ConnectException: Connection refused", "connection", 2),
        ],
    )


def test_templates_handle_multiple_variable_tokens_and_short_messages(spark):
    names = ["note", "city", "memo", "title", "body"]
    messages = [
        f"no column {column} in table {table}s" for column in names for table in names
    ]
    messages += [
        f"cannot cast {source} to {target}"
        for source, target in zip(names, reversed(names))
    ]
    messages += [f"missing {name}" for name in names]
    groups_df = error_groups(
        make_log_df(spark, *[line(1, message, "ERROR") for message in messages])
    )
    assert_rows_equal(
        groups_df.select("template", "occurrences"),
        [
            ("no column <*> in table <*>", 25),
            ("cannot cast <*> to <*>", 5),
            ("missing <*>", 5),
        ],
    )


def test_ingest_logs_preserves_content_and_is_idempotent(spark, store, tmp_path):
    (tmp_path / "logs").mkdir()
    lines = ["\ufeffmarked\r", "", " a\rb\0 é ", "", "x" * 5000, "last"]
    (tmp_path / "logs" / "a.log").write_bytes(("\n".join(lines) + "\n").encode())
    (tmp_path / "logs" / "b.log").write_bytes(b"no final line feed")
    for split_size in ("1m", "1k"):
        with options(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            ingest_logs(
                f"{tmp_path}/logs",
                store.table("lines"),
                lambda path: path.substr(-5, 1),
            )
    expected = [("a", line_no, text) for line_no, text in enumerate(lines, 1)]
    assert_rows_equal(
        store.table("lines").read(), [*expected, ("b", 1, "no final line feed")]
    )


def test_records_spanning_blocks_are_parsed_with_one_scan_and_one_full_shuffle(spark):
    record_starts = [*range(0, 3000, 7), *range(9000, 13_000, 7)]
    lines = [
        line(1, str(line_no)) if line_no in record_starts else str(line_no)
        for line_no in range(13_000)
    ]
    records_df = parse_records(
        frame(spark, "load_logs", [("a", *row) for row in enumerate(lines)])
    )
    rows = sorted(records_df.collect())
    assert [row.line_no for row in rows] == record_starts
    assert "\n".join(row.message for row in rows) == "\n".join(map(str, range(13_000)))
    final_plan = get_physical_plan(records_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan") == final_plan.count("ReusedExchange") == 1
