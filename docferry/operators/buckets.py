"""Per-bucket aggregation for load reports."""

from pyspark.sql import Column, DataFrame

from docferry.functions.columns import alias_columns


def aggregate_by_bucket(
    df: DataFrame, num_buckets: int, **aggregates: Column | str
) -> DataFrame:
    """Aggregate by the ``bucket`` column, including empty buckets.

    Each bucket is padded with one row of nulls, so the aggregates must ignore nulls.
    """
    padding = df.sparkSession.range(0, num_buckets, 1, 1).selectExpr(
        "CAST(id AS INT) AS bucket"
    )
    padded = df.unionByName(padding, allowMissingColumns=True)
    return padded.groupBy("bucket").agg(*alias_columns(**aggregates))
