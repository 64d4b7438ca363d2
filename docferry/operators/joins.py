"""Joins and group counts that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns, quoted

BROADCAST_BYTES = 8 << 20
NUM_SALTS = 256
# Minimum size ratio at which scanning the smaller side of a join twice is worthwhile.
SIZE_RATIO_THRESHOLD = 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if the estimated size is within ``BROADCAST_BYTES``."""
    return F.broadcast(df) if estimated_bytes(df) <= BROADCAST_BYTES else df


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, without sending a hot key to a single task.

    A small lookup table is broadcast. Otherwise adaptive query execution splits skewed partitions,
    but only if both sides come directly from a shuffle. A side that was just grouped by the key
    does not, so the key is wrapped in a struct to force a new shuffle.
    """
    key_struct = F.struct(*join_keys)
    keyed_lookup = broadcast_if_small(
        lookup.withColumn("_key", key_struct).drop(*join_keys)
    )
    return (
        df.withColumn("_key", key_struct).join(keyed_lookup, "_key", how).drop("_key")
    )


def prefilter_stored_keys(
    stored: DataFrame, incoming: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the keys of ``stored``, filtered to those in ``incoming`` if that is much smaller.

    An outer join would shuffle every key of a large table to match a few rows. A semi join only
    needs to scan the table, provided the incoming keys are small enough to broadcast.
    """
    stored_keys, incoming_keys = (
        df.select(*map(quoted, join_keys)) for df in (stored, incoming)
    )
    if estimated_bytes(stored_keys) < SIZE_RATIO_THRESHOLD * estimated_bytes(
        incoming_keys
    ):
        return stored_keys
    return stored_keys.join(
        broadcast_if_small(incoming_keys), list(join_keys), "left_semi"
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes; very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def with_group_size(
    df: DataFrame, output_column: str, group_keys: Sequence[str], spread: str
) -> DataFrame:
    """Add ``output_column`` with each group's row count. The group keys must be non-null.

    Groups are salted by the ``spread`` column, so only per-salt counts are combined in one task.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread), NUM_SALTS))
    group_sizes = (
        salted.groupBy(*group_keys, "_salt")
        .agg(*alias_columns(_rows="count(*)"))
        .select(
            *group_keys,
            "_salt",
            F.sum("_rows").over(Window.partitionBy(*group_keys)).alias(output_column)
        )
    )
    return salted.join(group_sizes, [*group_keys, "_salt"]).drop("_salt")
