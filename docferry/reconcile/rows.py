"""Row-by-row comparison of a mapped source with its flat target.

Both sides have one row per key, so the joins are not skewed. Only the source's columns are
compared, using exact, null-safe equality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import column, alias_columns, quoted, sql_string
from docferry.functions.keys import format_key


def diff_rows(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between source and target, with the source values.

    ``outcome`` is 'missing' (only in the source), 'extra' (only in the target) or 'changed'. For
    changed rows, ``changed_columns`` lists the columns that differ.
    """
    value_cols = _value_column_names(source, key)
    outcome_sql = """
        CASE WHEN _target IS NULL THEN 'missing' WHEN _source IS NULL THEN 'extra'
        ELSE 'changed' END"""
    return (
        _join_source_and_target(source, target, key, value_cols, "full")
        .filter("_source IS DISTINCT FROM _target")
        .select(
            *map(quoted, key),
            *alias_columns(
                outcome=outcome_sql, changed_columns=_changed_columns(value_cols)
            ),
            *[f"_source.{quoted(name)}" for name in value_cols],
        )
    )


def preview_upsert(
    incoming: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the effect of upserting each ``incoming`` key: 'insert', 'update' or 'unchanged'.

    The ``carry`` columns of ``incoming`` are passed through without being compared.
    """
    value_cols = _value_column_names(incoming, [*key, *carry])
    effect_sql = """
        CASE WHEN _target IS NULL THEN 'insert' WHEN _source <=> _target THEN 'unchanged'
        ELSE 'update' END"""
    return _join_source_and_target(
        incoming, target, key, value_cols, "left", carry
    ).select(
        *map(quoted, [*key, *carry]),
        *alias_columns(effect=effect_sql, changed_columns=_changed_columns(value_cols)),
    )


def diff_columns(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count equal, lost, gained and altered values per column, for keys present on both sides.

    ``example_id`` is the smallest key with a mismatch in that column.
    """
    value_cols = _value_column_names(source, key)
    example_key = column(key[0]).cast("string") if len(key) == 1 else format_key(key)
    joined_df = _join_source_and_target(
        source, target, key, value_cols, "inner"
    ).withColumn("_example", example_key)
    column_stats = []
    for name in value_cols:
        source_col = f"_source.{quoted(name)}"
        target_col = f"_target.{quoted(name)}"
        metrics = alias_columns(
            column_name=sql_string(name),
            equal_rows=f"count_if({source_col} <=> {target_col})",
            lost_rows=f"count_if({source_col} IS NOT NULL AND {target_col} IS NULL)",
            gained_rows=f"count_if({source_col} IS NULL AND {target_col} IS NOT NULL)",
            altered_rows=f"count_if({source_col} != {target_col})",
            example_id=f"min(_example) FILTER (WHERE {source_col} IS DISTINCT FROM {target_col})",
        )
        column_stats.append(F.struct(*metrics))
    return joined_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def compare_control_totals(
    source: DataFrame, target: DataFrame, group_cols: dict[str, Column], amount_col: str
) -> DataFrame:
    """Return the groups whose row counts or ``amount_col`` sums differ; null is its own group.

    Both sides share one aggregation, so skewed groups are partially aggregated before the shuffle.
    """
    scale = getattr(source.schema[amount_col].dataType, "scale", 0)

    def select_amounts(df: DataFrame, in_source: str) -> DataFrame:
        return df.select(
            *alias_columns(
                **group_cols, _amount=quoted(amount_col), _in_source=in_source
            )
        )

    def build_sum_sql(condition: str) -> str:
        return f"CAST(nvl(sum(_amount) FILTER (WHERE {condition}), 0) AS DECIMAL(37, {scale}))"

    # Spark adds only ten digits of precision to a sum, which 10^10 large amounts would overflow.
    amounts = select_amounts(source, "true").unionByName(
        select_amounts(target, "false")
    )
    amounts = amounts.withColumn(
        "_amount", F.col("_amount").cast(f"decimal(37, {scale})")
    )
    totals = amounts.groupBy(*map(quoted, group_cols)).agg(
        *alias_columns(
            source_rows="count_if(_in_source)",
            target_rows="count_if(NOT _in_source)",
            source_total=build_sum_sql("_in_source"),
            target_total=build_sum_sql("NOT _in_source"),
        )
    )
    amount_exprs = {"source_total": "source_total", "target_total": "target_total"}
    amount_exprs["difference"] = "target_total - source_total"
    return totals.filter(
        "source_rows != target_rows OR source_total != target_total"
    ).withColumns(
        {
            name: F.expr(f"CAST({expr} AS DECIMAL(38, {scale}))")
            for name, expr in amount_exprs.items()
        }
    )


def _value_column_names(df: DataFrame, excluded_cols: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in excluded_cols]


def _join_source_and_target(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    how: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join on ``key``, packing each side's values into the structs ``_source`` and ``_target``."""
    value_struct = F.struct(*map(quoted, value_cols))
    return source.select(
        *map(quoted, [*key, *carry]), value_struct.alias("_source")
    ).join(
        target.select(*map(quoted, key), value_struct.alias("_target")), list(key), how
    )


def _changed_columns(value_cols: Sequence[str]) -> str:
    change_exprs = [
        f"IF(_source.{quoted(name)} <=> _target.{quoted(name)}, NULL, {sql_string(name)})"
        for name in value_cols
    ]
    return f"IF(_source != _target, concat_ws({', '.join([sql_string(','), *change_exprs])}), NULL)"
