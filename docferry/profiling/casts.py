"""Profile string lengths and the data loss caused by casting and cleaning in a flat load."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from docferry.functions.casts import convert, decimal_places, is_number
from docferry.functions.columns import column, alias_columns, quoted, sql_string

TEXT_LIMIT = 255


def profile_cast_losses(
    df: DataFrame, target_types: Mapping[str, str], id_col: str
) -> DataFrame:
    """Count rows per string field and cast outcome, with the smallest ``id_col`` as an example.

    ``target_types`` maps each field to its declared type. Outcomes are 'null', 'kept',
    'unreadable', 'overflow', 'rounded' and 'nul_removed'.
    """
    outcomes = {
        name: _classify_cast(column(name), DataType.fromDDL(ddl_type))
        for name, ddl_type in target_types.items()
    }
    # Aggregate before unpivoting, since there are few distinct combinations of outcomes.
    counts_df = df.groupBy(*alias_columns(**outcomes)).agg(
        *alias_columns(_rows="count(*)", _example=F.min(quoted(id_col)))
    )
    map_entries = ", ".join(
        f"{sql_string(name)}, {quoted(name)}" for name in target_types
    )
    return (
        counts_df.selectExpr(
            f"explode(map({map_entries})) AS (field, outcome)", "_rows", "_example"
        )
        .groupBy("field", "outcome")
        .agg(*alias_columns(row_count="sum(_rows)", example_id="min(_example)"))
    )


def profile_text_sizes(df: DataFrame, limit: int = TEXT_LIMIT) -> DataFrame:
    """Return each string column's null count, max length and count of rows over ``limit`` chars."""
    string_cols = [field.name for field in df.schema if field.dataType == StringType()]
    column_metrics = [
        alias_columns(
            column_name=sql_string(name),
            null_rows=F.count_if(F.isnull(column(name))),
            max_chars=F.max(F.length(column(name))),
            max_bytes=F.max(F.octet_length(column(name))),
            too_long_rows=F.count_if(F.length(column(name)) > limit),
        )
        for name in string_cols
    ]
    profiles = F.array(*[F.struct(*metrics) for metrics in column_metrics])
    return df.agg(profiles.alias("columns")).select(F.inline("columns"))


def _classify_cast(text: Column, target_type: DataType) -> Column:
    outcome = F.when(F.isnull(text), "null")
    if isinstance(target_type, StringType):
        return outcome.when(text.contains("\0"), "nul_removed").otherwise("kept")
    cast_failed = F.isnull(convert(text, StringType(), target_type))
    if not isinstance(target_type, DecimalType):
        return outcome.when(cast_failed, "unreadable").otherwise("kept")
    may_round = text.rlike(rf"[eE]|\.\d{{{target_type.scale + 1}}}")
    return (
        outcome.when(
            cast_failed, F.when(is_number(text), "overflow").otherwise("unreadable")
        )
        .when(may_round & (decimal_places(text) > target_type.scale), "rounded")
        .otherwise("kept")
    )
