"""Tests that compare text and JSON rendering with a Python reference implementation, row by row."""

import json
import math
import re
from base64 import b64encode
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docferry.functions.humanize import format_byte_size, duration_text
from docferry.functions.keys import format_key
from docferry.functions.rendering import render_json, render
from docferry.plans.jobs import migrate_document_lossless
from docferry.sinks.jobs import nested_fields_to_json, render_typed_text
from docferry.sources.tables import read_table
from tests.helpers import assert_rows_equal, frame, parse_utc


def format_float(value: float, float_type: type) -> str:
    if not math.isfinite(value):
        return "NaN" if math.isnan(value) else "Infinity" if value > 0 else "-Infinity"
    number = float_type(value)
    if value == 0 or float_type(1e-3) <= abs(number) < 1e7:
        return np.format_float_positional(number, trim="0")
    mantissa, exponent = np.format_float_scientific(number, trim="0").split("e")
    return f"{mantissa}E{int(exponent)}"


def time_text(moment: datetime) -> str:
    micros = moment.microsecond
    timespec = (
        "microseconds" if micros % 1000 else "milliseconds" if micros else "seconds"
    )
    return moment.replace(tzinfo=None).isoformat(timespec=timespec) + "Z"


def as_json(value: object, keep_nulls: bool, field_name: str = "") -> str:
    if field_name == "fees" and value is not None:
        return as_json(dict(value), keep_nulls=True)
    match value:
        case dict():
            fields = {
                key: item
                for key, item in value.items()
                if keep_nulls or item is not None
            }
            members = [
                f"{as_json(k, True)}:{as_json(fields[k], keep_nulls, k)}"
                for k in fields
            ]
            return "{" + ",".join(members) + "}"
        case list():
            return "[" + ",".join(as_json(item, keep_nulls) for item in value) + "]"
        case float():
            text = format_float(
                value, np.float64 if field_name == "fxrate" else np.float32
            )
            return text if math.isfinite(value) else f'"{text}"'
        case Decimal():
            return f"{value:.2f}"
        case datetime():
            value = value.isoformat(timespec="microseconds").replace("+00:00", "Z")
        case date():
            value = value.isoformat()
        case bytes():
            value = b64encode(value).decode()
    text = json.dumps(value, ensure_ascii=False)
    return re.sub(
        r"\\(?:u(....)|.)", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text
    )


@pytest.fixture(scope="module")
def payments(spark, data_root, tmp_path_factory):
    """Write the sample payments plus edge cases, and return the data directory and its rows."""
    edge_cases = [
        {"_id": 1},
        {
            "_id": 2,
            "memo": '\0\x1f\x7f"\\/\b\f😀 ',
            "digest": b"",
            "scores": [],
            "fees": [],
        },
        {
            "_id": 3,
            "fxrate": 2e23,
            "risk": -0.0,
            "sentms": -1,
            "amount": Decimal("0.00"),
        },
        {"_id": 4, "scores": [None, 1e-3, 9e9, math.inf]},
        {"_id": 6, "card": {}, "fees": [("z", None), ("a", 1)]},
        {
            "_id": 5,
            "paidat": parse_utc("1969-12-31 23:59:59.10"),
            "localat": datetime(2025, 3, 9, 2, 30),
        },
    ]
    data_dir = tmp_path_factory.mktemp("payments")
    payments_df = read_table(spark, str(data_root / "sf0.01"), "payment_docs")
    path = str(data_dir / "payment_docs.parquet")
    payments_df.union(frame(spark, "payment_docs", edge_cases)).coalesce(
        1
    ).write.parquet(path)
    rows = pq.read_table(path, coerce_int96_timestamp_unit="us").to_pylist()
    for row in rows:
        row["paidat"] = row["paidat"] and row["paidat"].replace(tzinfo=UTC)
    return str(data_dir), rows


def test_renders_every_scalar_type_as_text(spark, payments):
    data_dir, rows = payments
    formatters = {
        "amount": "{:.2f}".format,
        "settled": json.dumps,
        "fxrate": lambda value: format_float(value, np.float64),
        "risk": lambda value: format_float(value, np.float32),
        "paidat": time_text,
        "localat": time_text,
        "sentms": lambda value: time_text(
            parse_utc("1970-01-01") + timedelta(milliseconds=value)
        ),
        "valuedate": date.isoformat,
        "digest": lambda value: b64encode(value).decode(),
    }
    expected = [
        (
            row["_id"],
            *(
                None if row[name] is None else formatters[name](row[name])
                for name in formatters
            ),
        )
        for row in rows
    ]
    assert_rows_equal(render_typed_text(spark, data_dir), expected)


def test_renders_nested_fields_as_json(spark, payments):
    data_dir, rows = payments

    def serialize_field(row: dict, name: str) -> str | None:
        return None if row[name] is None else as_json(row[name], False, name)

    nested_fields = ("scores", "fees", "card")
    expected = [
        (row["_id"], *(serialize_field(row, name) for name in nested_fields))
        for row in rows
    ]
    assert_rows_equal(nested_fields_to_json(spark, data_dir), expected)


def test_renders_documents_losslessly(spark, payments):
    data_dir, rows = payments
    expected = [(str(row["_id"]), as_json(row, keep_nulls=True)) for row in rows]
    assert_rows_equal(migrate_document_lossless(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("sql_type", "precision"), [("float", np.float32), ("double", np.float64)]
)
def test_floats_use_shortest_representation_at_any_magnitude(
    spark, sql_type, precision
):
    rng = np.random.default_rng(7)
    max_exponent = np.finfo(precision).maxexp * 0.29
    magnitudes = (
        10.0
        ** np.r_[
            rng.uniform(-max_exponent, max_exponent, 3000), rng.uniform(-5, 25, 6000)
        ]
    )
    rounded = [
        float(f"{value:.{index % 8}e}") for index, value in enumerate(magnitudes)
    ]
    values = np.r_[magnitudes, rounded].astype(precision).tolist()
    df = frame(spark, f"value {sql_type}", [(value,) for value in values])
    assert_rows_equal(
        df.select(render(F.col("value"), df.schema[0].dataType)),
        [(format_float(value, precision),) for value in values],
    )


def test_renders_deeply_nested_floats(spark):
    schema = "value struct<a: int, rates: map<string, array<double>>, b: string>"
    df = frame(
        spark, schema, [({"rates": [('"k"', [2e23, None]), ("none", None)]},), ({},)]
    )
    assert_rows_equal(
        df.select(render_json(F.col("value"), df.schema[0].dataType)),
        [('{"rates":{"\\"k\\"":[2.0E23,null],"none":null}}',), ("{}",)],
    )


def test_formats_human_readable_sizes_durations_and_keys(spark):
    cases = [
        (0, "0B", "0s", "n=0"),
        (60, "60B", "1m 0s", "n=60"),
        (1023, "1023B", "17m 3s", "n=1023"),
        (93605, "91KB", "26h 0m 5s", "n=93605"),
        (5 << 40, "5120GB", "1527099483h 1m 20s", f"n={5 << 40}"),
        (None, None, None, "n=NULL"),
    ]
    value_col = F.col("n")
    df = frame(spark, "n bigint", cases)
    formatted_df = df.select(
        "n", format_byte_size(value_col), duration_text(value_col), format_key(["n"])
    )
    assert_rows_equal(formatted_df, cases)
