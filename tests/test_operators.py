"""Tests for operators that spread hot keys and large groups across tasks to mitigate skew."""

import random

from pyspark.sql import functions as F

from docferry.operators.dedupe import deduplicate_by_key
from docferry.operators.joins import (
    skew_safe_join,
    prefilter_stored_keys,
    with_group_size,
)
from docferry.operators.mapping import FlatMapping
from docferry.operators.ordering import with_previous_value, with_row_number
from docferry.operators.screening import KNOWN, flag_existing_keys, screen
from tests.helpers import assert_rows_equal, frame, options, get_physical_plan


def test_previous_value_is_forward_filled_across_blocks_and_gaps(spark):
    rng, expected = random.Random(1), []
    for group in ("a", "b", None):
        previous = None
        for position in sorted(rng.sample(range(-200, 200), 150)):
            value = position if rng.random() < 0.1 else None
            expected.append((group, position, value, previous))
            previous = previous if value is None else value
    df = frame(spark, "name string, position long, value int", expected)
    assert_rows_equal(
        with_previous_value(df, "x", F.col("value"), ["name"], F.col("position"), 3),
        expected,
    )


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark):
    df = spark.range(0, 900, 1, 3).selectExpr(
        "id % 10 = 0 AS rare", "string(id) AS name"
    )
    expected = []
    for rare in (True, False):
        names = sorted(str(n) for n in range(900) if (n % 10 == 0) == rare)
        expected += [
            (rare, name, row_number) for row_number, name in enumerate(names, 1)
        ]
    with options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(with_row_number(df, "number", ["rare"], ["name"]), expected)


def test_deduplication_partially_aggregates_hot_key_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("least(id, 1) AS key", "id")
    deduplicated_df = deduplicate_by_key(df, ["key"], "id", copies="count(*)")
    assert_rows_equal(deduplicated_df, [(0, 0, 1), (1, 999, 999)])
    assert (
        "partial_max_by" in get_physical_plan(deduplicated_df).partition("Exchange")[2]
    )


def test_join_splits_skewed_partition_when_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("docferry.operators.joins.BROADCAST_BYTES", 0)
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 10 < 8, -1, id) key", "md5(string(id))"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with options(spark, skew_conf):
        joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 40_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_prefilter_with_few_keys_does_not_shuffle_large_table(spark):
    stored_df = spark.range(5_000_000)
    filtered_df = prefilter_stored_keys(stored_df, spark.range(-2, 2), ["id"])
    assert sorted(filtered_df.collect()) == [(0,), (1,)]
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
    assert "Join" not in get_physical_plan(
        prefilter_stored_keys(stored_df, stored_df, ["id"])
    )


def test_null_keys_do_not_cause_partition_skew(spark):
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "IF(id < 10, id, NULL) AS key", "id AS value"
    )
    screened_df = screen(FlatMapping().project(df), ["key"], 16)
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with options(spark, shuffle_conf):
        flagged_df = flag_existing_keys(
            screened_df, spark.range(5, 900).toDF("key"), ["key"]
        )
        counts_df = flagged_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count_if(KNOWN)
        )
        _, partition_sizes, existing_counts = zip(*counts_df.collect())
    assert max(partition_sizes) < 600 and sum(existing_counts) == 5


def test_group_sizes_are_summed_across_salts(spark):
    df = spark.range(2000).selectExpr("least(id, 1) AS key", "id")
    result_df = with_group_size(df, "size", ["key"], spread="id")
    assert_rows_equal(result_df.drop("id"), [(0, 1)] + [(1, 1999)] * 1999)
