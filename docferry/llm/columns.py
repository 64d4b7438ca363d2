"""Helpers for reading operator inputs and adding output columns to DataFrames of any schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import column, evaluate_once
from docferry.storage import unique_name


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(col_name).cast("string"), F.lit("")))


def uniform_draw(*seeds: Column | str) -> Column:
    """Hash the seeds to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def temp_column_name() -> str:
    """Return a unique column name that does not collide with input columns."""
    return f"_{unique_name()}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct, evaluated once per row, into columns, replacing any with the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, evaluate_once(struct_col))
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )
