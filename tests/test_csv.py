import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from docferry.functions.csv import CsvDialect
from docferry.sinks.csv_files import csv_records, write_records
from docferry.sources.csv_files import read_csv_files
from tests.helpers import assert_rows_equal, frame, options, parse_utc


def test_fields_are_quoted_only_when_required(spark):
    cases = {
        None: "",
        "": '""',
        "  ": '"  "',
        ' a"b ': '" a""b "',
        "é": '"é"',
        "x\ty": '"x\ty"',
        "l1\nl2": '"l1\nl2"',
        "end\n": '"end\n"',
        "a\0b": '"ab"',
        "\0": '""',
        "a,b": '"a,b"',
        "\x7f": '"\x7f"',
        "plain \\N x": "plain \\N x",
    }
    df = frame(spark, "text string", [(text,) for text in cases])
    assert_rows_equal(csv_records(df, keep=["text"]), cases.items())


@pytest.mark.parametrize(
    "dialect",
    [
        CsvDialect(),
        CsvDialect("|", null_marker=r"\N"),
        CsvDialect("\t", "'", "\\", "NULL"),
    ],
)
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path, dialect):
    tokens = [*",|\t\"'\\ \r\n#$é😀﻿\x85", "\r\n", "\\N", "NULL", "a"]
    rng = random.Random(3)
    values = [None, "", '"\n' * 40_000, "x" * 200_000, *tokens]
    values += ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(2000)]
    df = frame(
        spark, "a string, b string, c string", zip(values, reversed(values), values)
    )
    write_records(csv_records(df, dialect), str(tmp_path / "files"))
    assert_rows_equal(
        read_csv_files(spark, str(tmp_path / "files"), df.schema, dialect), df
    )


def test_round_trip_preserves_typed_values(spark, tmp_path):
    schema = "n bigint, d decimal(18,2), b boolean, t timestamp, day date, raw binary, f double"
    timestamp = parse_utc("2025-01-01 10:00:00.000001")
    values = (
        2**62,
        Decimal("-0.05"),
        True,
        timestamp,
        date(2025, 1, 31),
        bytes(range(200)),
        1e-7,
    )
    df = frame(spark, schema, [values, ()])
    write_records(csv_records(df), str(tmp_path / "files"))
    assert_rows_equal(read_csv_files(spark, str(tmp_path / "files"), df.schema), df)


def test_writer_limits_records_per_file_and_uses_lf_line_endings(spark, tmp_path):
    write_records(
        csv_records(spark.range(0, 5, 1, 1)),
        str(tmp_path / "files"),
        records_per_file=2,
    )
    files = sorted((tmp_path / "files").glob("part-*"))
    assert [path.read_bytes() for path in files] == [b"0\n1\n", b"2\n3\n", b"4\n"]


def test_record_with_too_few_fields_raises(spark, tmp_path):
    (tmp_path / "short.csv").write_text("1,a\n2\n")
    schema = frame(spark, "n int, text string", []).schema
    with pytest.raises(PySparkException, match="Expected 2 CSV fields"):
        read_csv_files(spark, str(tmp_path), schema).collect()


@pytest.mark.parametrize(
    "flaw", [{"delimiter": "||"}, {"delimiter": '"'}, {"null_marker": "a,b"}]
)
def test_ambiguous_dialect_is_rejected(flaw):
    with pytest.raises(ValueError, match="CSV"):
        CsvDialect(**flaw)


def test_reads_multiline_records_spanning_input_splits(spark, tmp_path):
    rows = [(f'{i},"\r\n' * i,) for i in range(200)]
    df = frame(spark, "text string", rows)
    write_records(csv_records(df.coalesce(1)), str(tmp_path / "files"))
    with options(spark, {"spark.sql.files.maxPartitionBytes": "9k"}):
        assert_rows_equal(
            read_csv_files(spark, str(tmp_path / "files"), df.schema), rows
        )
