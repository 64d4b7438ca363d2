"""Profile how a load would distribute rows across buckets, hosts and write batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docferry.functions.columns import alias_columns, quoted
from docferry.functions.keys import DEFAULT_BUCKETS, key_bucket
from docferry.operators.buckets import aggregate_by_bucket
from docferry.operators.ordering import with_row_number
from docferry.sinks.hosts import Hosts

BATCH_ROWS = 300
PROGRESS_ROWS = 10_000


def profile_host_balance(
    df: DataFrame, key: Sequence[str], hosts: Hosts, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return each bucket's host, row count and top-level text bytes, and the host's row share."""
    string_cols = [field.name for field in df.schema if field.dataType == StringType()]
    text_bytes_sql = " + ".join(
        ["0L", *(f"nvl(octet_length({quoted(name)}), 0)" for name in string_cols)]
    )
    bucket_sizes = aggregate_by_bucket(
        df.select(
            *alias_columns(
                bucket=key_bucket(df.schema, key, buckets), size=text_bytes_sql
            )
        ),
        buckets,
        row_count="count(size)",
        text_bytes="nvl(sum(size), 0)",
    ).select(
        "bucket",
        *alias_columns(host=hosts.column(F.col("bucket"))),
        "row_count",
        "text_bytes",
    )
    host_rows = F.sum("row_count").over(Window.partitionBy("host"))
    total_rows = df.agg(F.count("*")).scalar()
    return bucket_sizes.withColumn("host_rows", host_rows).withColumn(
        "host_share", F.col("host_rows") / F.greatest(total_rows, F.lit(1))
    )


def plan_write_batches(
    df: DataFrame,
    key: str,
    batch_rows: int = BATCH_ROWS,
    progress_rows: int = PROGRESS_ROWS,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Split each bucket into key-ordered batches and mark those that reach a progress interval.

    The sort is distributed, so no single task holds a whole bucket.
    """
    bucketed_keys = df.select(
        *alias_columns(bucket=key_bucket(df.schema, [key], buckets), id=quoted(key))
    )
    progress_sql = f"rows_so_far DIV {progress_rows} * {progress_rows}"
    return (
        with_row_number(bucketed_keys, "row_no", ["bucket"], ["id"])
        .groupBy(
            "bucket", *alias_columns(batch_no=f"(row_no - 1) DIV {batch_rows} + 1")
        )
        .agg(
            *alias_columns(
                row_count="count(*)",
                first_id="min(id)",
                last_id="max(id)",
                rows_so_far="max(row_no)",
            )
        )
        .withColumn(
            "progress_mark",
            F.expr(
                f"IF({progress_sql} > rows_so_far - row_count, {progress_sql}, NULL)"
            ),
        )
    )
