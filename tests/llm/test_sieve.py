"""Tests for Bloom-filtered semi and anti joins against key sets too large to broadcast."""

import random

import pytest
from pyspark.sql import functions as F

from docferry.llm import sieve
from docferry.llm.jaccard import drop_near_duplicates
from tests.helpers import assert_rows_equal, frame, options, get_physical_plan
from tests.llm.brute_force import generate_text


@pytest.fixture(autouse=True)
def nothing_is_broadcast(spark, monkeypatch):
    monkeypatch.setattr("docferry.operators.joins.BROADCAST_BYTES", -1)
    with options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("words, keys", [(1 << 22, 300), (1, 300), (1 << 22, 0)])
def test_joins_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words, keys
):
    monkeypatch.setattr(sieve, "MAX_FILTER_WORDS", words)
    rows = [(str(key), key) for key in [*range(-500, 500), None, 7, -7]]
    input_df = frame(spark, "mask string, `a.key` int", rows)
    keys_df = spark.range(keys).toDF("a.key")
    matched_rows = [row for row in rows if row[1] in range(keys)]
    assert_rows_equal(
        sieve.listed_rows(input_df, keys_df, "a.key"),
        [row[::-1] for row in matched_rows],
    )
    assert_rows_equal(
        sieve.unlisted_rows(input_df, keys_df, "a.key"),
        [r for r in rows if r not in matched_rows],
    )


def test_bloom_filter_prunes_most_unmatched_rows_before_shuffle(spark):
    input_df = spark.range(100_000).selectExpr("id", "string(id) AS text")
    keys_df = spark.range(5000)
    assert (
        5000
        <= input_df.filter(
            sieve._bloom_might_contain(F.col("id"), keys_df, "id")
        ).count()
        < 6000
    )
    for join_fn in (sieve.listed_rows, sieve.unlisted_rows):
        shuffle_input_plan = get_physical_plan(join_fn(input_df, keys_df, "id")).split(
            "Exchange"
        )[1]
        assert "ArrowEvalPython" in shuffle_input_plan


def test_drops_near_duplicates_with_broadcast_disabled(spark):
    rng = random.Random(1)
    unique_rows = [(generate_text(rng, 60), doc_id) for doc_id in range(40)] + [
        ("no key", None)
    ]
    duplicate_rows = [
        (text + " more" * (doc_id % 2), doc_id + 100)
        for text, doc_id in unique_rows[:20]
    ]
    docs_df = frame(
        spark,
        "text string, doc_id long",
        [*unique_rows, *duplicate_rows, *unique_rows[15:25]],
    )
    assert_rows_equal(drop_near_duplicates(docs_df), unique_rows)
