"""Helpers for quoting, referencing and aliasing columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def sql_string(text: str) -> str:
    """Format a string as an escaped Spark SQL literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias columns or SQL expressions with their keyword names, for ``select`` and ``agg``."""
    return [
        (
            F.expr(f"{expr} AS {quoted(name)}")
            if isinstance(expr, str)
            else expr.alias(name)
        )
        for name, expr in expressions.items()
    ]


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row; use with ``withColumn``.

    The optimizer inlines an ordinary expression into each filter that uses it, but it never
    pushes those filters below a generator.
    """
    return F.explode(F.array(expr))


def first_matching_label(cases: dict[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.coalesce(*labels) if labels else F.expr("CAST(NULL AS STRING)")
