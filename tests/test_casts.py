from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from docferry.functions.casts import convert
from docferry.profiling.casts import profile_cast_losses
from tests.helpers import assert_rows_equal, frame, parse_utc


def assert_converts(spark, source_type: str, target_type: str, cases: dict) -> None:
    df = frame(spark, f"value {source_type}", [(value,) for value in cases])
    converted = convert(
        F.col("value"), df.schema[0].dataType, DataType.fromDDL(target_type)
    )
    assert_rows_equal(df.select("value", converted), cases.items())


def test_decimal_cast_rounds_half_away_from_zero_and_nulls_invalid_values(spark):
    valid_cases = {
        "12.345": "12.35",
        "-12.345": "-12.35",
        "0.004": "0",
        " \t7 \r\n": "7",
        "+.5": "0.5",
        "5.": "5",
        "1.1948E7": "11948000",
        "125e-3": "0.13",
        "1e-999999999": "0",
        "0e999999999": "0",
        "9999999999999999.994": "9999999999999999.99",
        "0" * 50 + "1": "1",
        "0." + "4" * 60: "0.44",
    }
    malformed = [
        None,
        "",
        " ",
        ".",
        "12,50",
        "NaN",
        "Infinity",
        "1e",
        "1.2.3",
        "0x10",
        "1d",
        "١٢",
    ]
    out_of_range = ["9999999999999999.995", "1e16", "1e999999999"]
    cases = {text: Decimal(value) for text, value in valid_cases.items()}
    assert_converts(
        spark,
        "string",
        "decimal(18,2)",
        cases | dict.fromkeys(malformed + out_of_range),
    )


def test_timestamp_cast_requires_iso_format_and_defaults_to_utc(spark):
    valid_cases = {
        "2025-03-09": "2025-03-09 00:00",
        "2025-03-09 02:30:00": "2025-03-09 02:30",
        "2025-03-09T02:30": "2025-03-09 02:30",
        "2025-03-09T02:30Z": "2025-03-09 02:30",
        " 2025-03-09T02:30:01.000123Z\t": "2025-03-09 02:30:01.000123",
        "2025-03-09T02:30:00+05:30": "2025-03-08 21:00",
        "2025-03-09 02:30:00.5-0100": "2025-03-09 03:30:00.5",
        "1500-02-28T10:00:00": "1500-02-28 10:00",
        "2024-02-29": "2024-02-29 00:00",
    }
    malformed = [
        None,
        "",
        "2025",
        "2025-03",
        "now",
        "epoch",
        "24/05/2025",
        "12:00:00",
        "2025-3-9",
    ]
    out_of_range = ["2025-02-29", "2025-01-01T24:00:00Z", "2025-01-01T10:00:00+25:00"]
    cases = {text: parse_utc(value) for text, value in valid_cases.items()}
    assert_converts(
        spark, "string", "timestamp", cases | dict.fromkeys(malformed + out_of_range)
    )


def test_timestamp_cast_treats_integers_as_epoch_milliseconds(spark):
    cases = {
        0: parse_utc("1970-01-01"),
        -1: parse_utc("1969-12-31 23:59:59.999"),
        2**62: None,
    }
    assert_converts(spark, "bigint", "timestamp", cases)


def test_date_and_timestamp_ntz_casts_use_utc(spark):
    assert_converts(
        spark, "string", "date", {"2025-01-01T00:30:00+01:00": date(2024, 12, 31)}
    )
    ntz_cases = {datetime(2025, 3, 9, 2, 30): parse_utc("2025-03-09 02:30")}
    assert_converts(spark, "timestamp_ntz", "timestamp", ntz_cases)


def test_integer_cast_returns_null_for_non_integers_and_overflow(spark):
    cases = {" 42 ": 42, "-007": -7, "4.0": None, "1e3": None, str(2**63): None}
    assert_converts(spark, "string", "bigint", cases)


def test_profile_cast_losses_distinguishes_rounding_from_overflow(spark):
    amounts = ["1.50", "1.5000", "15e-1", "1.505", "1e-9", "1e30", "x", "", None]
    df = frame(spark, "id int, amount string", enumerate(amounts))
    assert_rows_equal(
        profile_cast_losses(df, {"amount": "decimal(18,2)"}, "id").drop("field"),
        [
            ("kept", 3, 0),
            ("rounded", 2, 3),
            ("overflow", 1, 5),
            ("unreadable", 2, 6),
            ("null", 1, 8),
        ],
    )
