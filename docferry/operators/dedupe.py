"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns, quoted


def deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Column | str,
    *,
    last: bool = True,
    **aggregates: Column | str,
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, or the lowest if ``last`` is false.

    ``aggregates`` are computed over all rows for the key and replace columns of the same name.
    Using an aggregation instead of a window lets each task reduce a hot key to one row before the
    shuffle. Rows with a null ``order_by`` are never selected.
    """
    value_columns = [
        quoted(name)
        for name in rows.columns
        if name not in key and name not in aggregates
    ]
    selected_row = (F.max_by if last else F.min_by)(
        F.struct(*value_columns), order_by
    ).alias("_winner")
    key_columns = [quoted(name) for name in key]
    deduplicated = rows.groupBy(*key_columns).agg(
        selected_row, *alias_columns(**aggregates)
    )
    return deduplicated.select(*key_columns, "_winner.*", *aggregates)
