"""Approximate profiling with fixed-size sketches, to avoid shuffling every key."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns, sql_string
from docferry.functions.humanize import format_byte_size

HEAVY_HITTER_THRESHOLD = 0.01

# A sketch of 2^15 hashes is exact up to that many keys, and has a standard error of 0.6% beyond.
_SKETCH_BITS = 15
# Per-task sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 128
# Maximum rank error of an approximate quantile, as a fraction of the row count.
_RANK_ERROR = 1 / 2000
_QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}


def estimate_key_overlap(
    key_sets: Mapping[str, DataFrame], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Estimate distinct counts for each pair of named key sets: per side, union and intersection.

    Each DataFrame must have a single column, all of the same type. Null keys are ignored.
    """
    set_ids = {name: set_id for set_id, name in enumerate(key_sets)}
    # Hash the keys first, because theta sketches ignore empty strings.
    hashed_dfs = [
        df.toDF("key")
        .filter("key IS NOT NULL")
        .selectExpr(f"{set_ids[name]} AS key_set", "xxhash64(key) AS hash")
        for name, df in key_sets.items()
    ]
    partial_sketches = (
        reduce(DataFrame.union, hashed_dfs)
        .groupBy("key_set", F.pmod(F.spark_partition_id(), _MERGE_GROUPS))
        .agg(F.theta_sketch_agg("hash", _SKETCH_BITS).alias("sketch"))
    )
    merged_sketches = partial_sketches.selectExpr(
        *(
            f"theta_union_agg(sketch, {_SKETCH_BITS}) FILTER (WHERE key_set = {set_id})"
            f" AS set_{set_id}"
            for set_id in set_ids.values()
        )
    )
    stack_args = ", ".join(
        f"{sql_string(left)}, {sql_string(right)}, set_{set_ids[left]}, set_{set_ids[right]}"
        for left, right in pairs
    )
    estimates = merged_sketches.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (left_table, right_table, a, b)"
    ).select(
        "left_table",
        "right_table",
        *alias_columns(
            left_keys="theta_sketch_estimate(a)",
            right_keys="theta_sketch_estimate(b)",
            union_keys=f"theta_sketch_estimate(theta_union(a, b, {_SKETCH_BITS}))",
            shared_keys="theta_sketch_estimate(theta_intersection(a, b))",
        ),
    )
    return estimates.withColumn(
        "shared_keys", F.least("shared_keys", "left_keys", "right_keys")
    )


def profile_document_sizes(lines: DataFrame) -> DataFrame:
    """Return line size statistics per collection: exact count, sum, max; approximate quantiles."""
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    quantiles_sql = (
        f"percentile_approx(size, array({probabilities}), {round(1 / _RANK_ERROR)})"
    )
    return (
        lines.filter("json_text IS NOT NULL")
        .selectExpr("coll_name", "bigint(octet_length(json_text)) AS size")
        .groupBy("coll_name")
        .agg(
            *alias_columns(
                line_count="count(*)",
                total_bytes="sum(size)",
                max_bytes="max(size)",
                total_text=format_byte_size(F.sum("size")),
                **{
                    name: f"{quantiles_sql}[{index}]"
                    for index, name in enumerate(_QUANTILES)
                },
            )
        )
    )


def find_heavy_hitters(
    field_dfs: Mapping[str, DataFrame], min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find values with at least ``min_share`` of the non-null rows in each one-column DataFrame.

    The first pass finds candidates with a frequent-items sketch, which has no false negatives.
    The second counts them exactly. Neither pass shuffles more than the candidates.
    """
    counts = reduce(
        DataFrame.union,
        (
            _count_candidates(df, min_share).withColumn("field", F.lit(name))
            for name, df in field_dfs.items()
        ),
    )
    return (
        counts.withColumn(
            "field_rows", F.sum("count").over(Window.partitionBy("field"))
        )
        .filter(f"key_value IS NOT NULL AND count >= field_rows * {min_share}BD")
        .selectExpr("field", "key_value", "field_rows", "count AS estimated_rows")
    )


def _count_candidates(df: DataFrame, min_share: float) -> DataFrame:
    """Count rows per candidate value, grouping all other non-null values under a null key."""
    values = df.toDF("value").filter("value IS NOT NULL")
    # The sketch holds at most 2 / min_share values, which bounds the broadcast size.
    frequent_items = values.freqItems(["value"], min_share / 2)
    candidates = frequent_items.selectExpr("explode(value_freqItems) AS key")
    return (
        values.join(F.broadcast(candidates), F.expr("value = key"), "left")
        .groupBy("key")
        .count()
        .selectExpr("string(key) AS key_value", "count")
    )
