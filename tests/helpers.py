"""Test helpers for building small DataFrames and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docferry.sources.tables import SCHEMAS
from docferry.storage import create_local_df

Rows = DataFrame | pa.Table | Iterable[Sequence]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null.

    ``schema`` is either a DDL string or the name of a table in ``SCHEMAS``.
    """
    ddl = SCHEMAS.get(schema, schema)
    column_names = StructType.fromDDL(ddl).names
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return create_local_df(spark, records, ddl)


def export(
    spark: SparkSession, *json_lines: str | None, collection: str = "things"
) -> DataFrame:
    """Create a ``raw_docs`` DataFrame from export lines, numbered from 1."""
    rows = [
        (line_no, collection, None, text) for line_no, text in enumerate(json_lines, 1)
    ]
    return frame(spark, "raw_docs", rows)


def to_multiset(rows: Rows) -> Counter:
    """Convert rows to a multiset of tuples for comparison.

    NaN equals itself, and floats are rounded to 12 significant digits.
    """
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}") if value == value else "NaN"
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that two results contain the same rows, ignoring order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows: {sorted(unexpected, key=repr)[:5]}\n"
        f"{len(missing)} missing rows: {sorted(missing, key=repr)[:5]}"
    )


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def options(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark SQL configs, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
