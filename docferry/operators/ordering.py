"""Order-dependent operators for groups that may be too large for one task.

A window over a whole group would send a very large log file or bucket through a single task. These
operators split each group into chunks instead, and combine only one summary row per chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns
from docferry.operators.joins import broadcast_if_small
from docferry.storage import materialize

# 4096 positions per block: for a group of 10^11 rows, one task processes 25 million summary rows.
BLOCK_BITS = 12


def with_previous_value(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    position: Column,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` preceding each row in its group.

    ``position`` is an integer that is unique within a group; negate it to look ahead. Each task
    sorts blocks of at most ``2 ** block_bits`` rows, each preceded by a seed row that holds the
    last value from earlier blocks.
    """
    df = df.withColumns(
        {
            "_position": position,
            "_block": F.shiftright(position, block_bits),
            "_value": value,
        }
    )
    last_in_block = "max_by(_value, _position) FILTER (WHERE _value IS NOT NULL)"
    seed_df = (
        df.groupBy(*group_cols, "_block")
        .agg(*alias_columns(_value=last_in_block))
        .withColumn("_value", _last_preceding_value(group_cols, "_block"))
        .filter("_value IS NOT NULL")
    )
    return (
        df.unionByName(seed_df, allowMissingColumns=True)
        .withColumn(
            output_col, _last_preceding_value([*group_cols, "_block"], "_position")
        )
        .filter("_position IS NOT NULL")
        .drop("_position", "_block", "_value")
    )


def _last_preceding_value(group_cols: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last("_value", ignorenulls=True).over(window)


def with_row_number(
    df: DataFrame, output_col: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number per group, using a distributed sort."""
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    chunked_df = sorted_df.withColumn("_piece", F.spark_partition_id())
    return with_presorted_row_number(
        chunked_df, group_cols, ["_piece"], output_col
    ).drop("_piece")


def with_presorted_row_number(
    df: DataFrame, group_cols: Sequence[str], chunk_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number per group, for already sorted input.

    The rows of each chunk must be contiguous within one Spark partition, and ``chunk_cols`` must
    order the chunks of a group. Row IDs are materialized before offsets are computed, so a task
    retry cannot change them.
    """
    indexed_df = materialize(
        df.withColumn("_serial", F.monotonically_increasing_id()), "positions"
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(*chunk_cols)
    )
    offsets_df = (
        indexed_df.groupBy(*group_cols, *chunk_cols)
        .agg(*alias_columns(_rows="count(*)", _last="max(_serial)"))
        .select(
            *group_cols, *chunk_cols, (running_count - F.col("_last")).alias("_offset")
        )
    )
    return (
        indexed_df.join(
            broadcast_if_small(materialize(offsets_df, "offsets")),
            [*group_cols, *chunk_cols],
        )
        .withColumn(output_col, F.expr("_serial + _offset"))
        .drop("_serial", "_offset")
    )
