import json
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import pytest

from docferry.operators.ranges import RangeSplit
from docferry.profiling import ids, jobs, keys, partitions, paths, sketches
from docferry.sinks.hosts import Hosts
from tests.helpers import assert_rows_equal, connect_duckdb, export, frame


def test_nested_paths_are_counted_at_any_depth_and_grouped_by_path_string(spark):
    nested_json = '{"d":' * 150 + "0" + "}" * 150
    export_df = export(
        spark,
        '{"a":{"b":1},"a.b":2,"l":[[true],null]}',
        nested_json,
        '{"x":NaN}',
        "{}",
        None,
    )
    assert_rows_equal(
        paths.count_nested_paths(export_df).drop("coll_name"),
        [
            ("a", "object", 1, 1),
            ("a.b", "number", 2, 1),
            ("l", "array", 1, 1),
            ("l[]", "array", 1, 1),
            ("l[]", "null", 1, 1),
            ("l[][]", "boolean", 1, 1),
            *[
                (".".join("d" * n), "object" if n < 150 else "number", 1, 1)
                for n in range(1, 151)
            ],
        ],
    )


def test_small_collection_is_fully_sampled(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected_df = jobs.infer_collection_schema(spark, data_dir).select(
        "coll_name", "field", "docs"
    )
    assert_rows_equal(
        jobs.sampled_schema_inference(spark, data_dir).drop("sample_docs"), expected_df
    )


def test_profiles_id_shapes_and_detects_collisions(spark):
    uuid = "0123abcd-ABCD-4000-8000-0123456789ab"
    values = [
        uuid,
        uuid + "\n",
        "42",
        42,
        4.5,
        {"$oid": "42"},
        {"$oid": 1},
        [1],
        "[1]",
        None,
    ]
    export_df = export(spark, *[json.dumps({"_id": value}) for value in values], None)
    assert_rows_equal(
        ids.profile_id_shapes(export_df), [("things", 1, 1, 1, 1, 3, 2, 2, "TEXT")]
    )
    assert_rows_equal(
        ids.find_id_collisions(export_df).drop("coll_name"),
        [("42", "number,oid,string", 3, 3, 6), ("[1]", "other,string", 2, 8, 9)],
    )


def test_key_fields_are_resolved_and_ordered(spark):
    key_positions = {"b": 1, "a.x": 1, "c": 0}
    mappings = [
        ("things", name, name, None, position)
        for name, position in key_positions.items()
    ]
    resolved_keys = ids.resolve_declared_keys(
        frame(spark, "field_mappings", mappings), {"other": ["k"]}
    )
    export_df = export(
        spark, '{"a.x":{"z":1,"y":"é"},"c":"NULL"}', '{"a.x":{"z": 1,"y":"\\u00e9"}}'
    )
    assert_rows_equal(
        ids.find_duplicate_document_keys(export_df, resolved_keys),
        [("things", 'c=NULL|a.x={"z":1,"y":"é"}|b=NULL', "metadata", 2, 1)],
    )


def test_duplicate_key_detection_treats_null_as_a_value(spark):
    rows = [(1, None, None), (2, None, None), (3, 7, 1), (4, 7, None), (5, 8, 1)]
    assert_rows_equal(
        keys.find_duplicate_keys(
            frame(spark, "id int, k int, v int", rows), ["k"], "id", "v"
        ),
        [("k=NULL", 2, 1, 2, True, False), ("k=7", 2, 3, 4, False, True)],
    )


def test_host_balance_reports_all_buckets_for_empty_table(spark):
    balance_df = partitions.profile_host_balance(
        frame(spark, "id string", []), ["id"], Hosts.parse("a,b"), 3
    )
    assert_rows_equal(
        balance_df, [(0, "a", 0, 0, 0, 0), (1, "b", 0, 0, 0, 0), (2, "a", 0, 0, 0, 0)]
    )


def test_write_batches_record_progress_thresholds_reached(spark):
    assert_rows_equal(
        partitions.plan_write_batches(
            spark.range(11), "id", batch_rows=3, progress_rows=6, buckets=1
        ),
        [
            (0, 1, 3, 0, 2, 3, None),
            (0, 2, 3, 3, 5, 6, 6),
            (0, 3, 3, 6, 8, 9, None),
            (0, 4, 2, 9, 10, 11, None),
        ],
    )


def fetch_column_values(data_dir, query: str) -> list:
    return [row[0] for row in connect_duckdb(data_dir).sql(query).fetchall()]


def assert_range_partitioning(ranges: list, sorted_values: list, first: int) -> None:
    """Assert that the (range_no, low, high, row_count, ...) rows partition the sorted values."""
    assert [row[0] for row in ranges] == list(range(first, first + len(ranges)))
    assert all(left[2] < right[1] for left, right in pairwise(ranges))
    assert sum(row.row_count for row in ranges) == len(sorted_values)
    for _, low, high, count, *_ in ranges:
        assert count == bisect_right(sorted_values, high) - bisect_left(
            sorted_values, low
        )


def test_id_ranges_are_balanced_and_cover_all_rows(spark, data_root):
    values = sorted(
        fetch_column_values(data_root / "sf0.1", "SELECT _id FROM txn_docs")
    )
    ranges = sorted(jobs.range_split_by_id(spark, str(data_root / "sf0.1")).collect())
    assert_range_partitioning(ranges, values, first=0)
    assert [row.row_count for row in ranges] == pytest.approx(
        [len(values) / 16] * 16, rel=0.25
    )


def test_skewed_key_is_not_split_across_ranges(spark, data_root):
    counts = Counter(
        fetch_column_values(data_root / "sf0.1", "SELECT customerid FROM txn_docs")
    )
    null_range, *ranges = sorted(
        jobs.range_split_skewed_key(spark, str(data_root / "sf0.1")).collect()
    )
    assert null_range == (0, None, None, counts[None], counts.pop(None))
    assert_range_partitioning(ranges, sorted(counts.elements()), first=1)
    for row in ranges:
        counts_in_range = [
            count for key, count in counts.items() if row.min_key <= key <= row.max_key
        ]
        assert (
            row.top_key_rows
            == max(counts_in_range)
            >= row.row_count - counts.total() / 8
        )


def test_split_strategies(spark, caplog):
    df = spark.range(320)
    assert_rows_equal(RangeSplit("id", "single").describe(df), [(0, 0, 319, 320)])
    assert_rows_equal(
        RangeSplit("id", "fancy").describe(df).select("row_count"), [(20,)] * 16
    )
    assert "Unknown split strategy 'fancy'" in caplog.text
    assert RangeSplit("id").describe(df.limit(0)).isEmpty()


def test_key_overlap_is_approximate_for_large_sets_and_exact_for_small_sets(spark):
    key_dfs = {
        "low": spark.range(300_000).selectExpr("string(id)"),
        "high": spark.range(400_000, 1_000_000).selectExpr("string(id DIV 2)"),
        "odd": frame(spark, "id string", [("",), (None,), ("a",), ("a ",), ("a",)]),
        "none": frame(spark, "id string", []),
    }
    pairs = [("low", "high"), ("odd", "odd"), ("none", "odd")]
    estimates = {
        row[:2]: row[2:]
        for row in sketches.estimate_key_overlap(key_dfs, pairs).collect()
    }
    assert estimates["low", "high"] == pytest.approx(
        (300_000, 300_000, 500_000, 100_000), rel=0.03
    )
    assert (estimates["odd", "odd"], estimates["none", "odd"]) == (
        (3, 3, 3, 3),
        (0, 3, 3, 0),
    )


def test_transaction_key_overlap_is_within_tolerance(spark, data_root):
    key_columns = {"txn_docs": "_id", "txn_feed": "_id", "txn_target": "id"}
    key_sets = {
        table: set(
            fetch_column_values(data_root / "sf0.1", f"SELECT {column} FROM {table}")
        )
        - {None}
        for table, column in key_columns.items()
    }
    rows = jobs.approx_key_overlap(spark, str(data_root / "sf0.1")).collect()
    assert len(rows) == 3
    for row in rows:
        left = key_sets[row.left_table]
        right = key_sets[row.right_table]
        exact_counts = tuple(map(len, (left, right, left | right, left & right)))
        assert row[2:] == pytest.approx(exact_counts, rel=0.03)


def test_heavy_hitters_are_found_regardless_of_partition_distribution(spark):
    value_expr = """
        CASE WHEN id < 1000 THEN -1 WHEN id % 90 = 0 THEN -2 WHEN id % 190 = 1 THEN -3
        ELSE id END"""
    values_df = spark.range(0, 100_000, 1, 5).selectExpr(value_expr)
    nulls_df = frame(spark, "id long", [(None,)] * 5000)
    result_df = sketches.find_heavy_hitters(
        {"f": values_df.union(nulls_df), "empty": values_df.limit(0)}
    )
    assert_rows_equal(
        result_df, [("f", "-1", 100_000, 1000), ("f", "-2", 100_000, 1100)]
    )


def test_heavy_keys_job_matches_exact_counts(spark, data_root):
    expected = []
    for field in ("txn_docs.customerid", "txn_feed._id", "payment_docs.accountid"):
        query = (
            f"SELECT {field}::TEXT FROM {field.split('.')[0]} WHERE {field} IS NOT NULL"
        )
        counts = Counter(fetch_column_values(data_root / "sf0.01", query))
        total = counts.total()
        expected += [
            (field, key, total, n) for key, n in counts.items() if n * 100 >= total
        ]
    assert_rows_equal(
        jobs.approx_heavy_keys(spark, str(data_root / "sf0.01")), expected
    )


def test_document_size_quantiles_are_within_rank_tolerance(spark, data_root):
    query = """
        SELECT coll_name, list(strlen(json_text)) FROM raw_docs
        WHERE json_text IS NOT NULL GROUP BY coll_name"""
    sizes_by_collection = dict(
        connect_duckdb(data_root / "sf0.1").sql(query).fetchall()
    )
    rows = jobs.approx_document_sizes(spark, str(data_root / "sf0.1")).collect()
    assert len(rows) == len(sizes_by_collection)
    for row in rows:
        sizes = sorted(sizes_by_collection[row.coll_name])
        assert row[1:4] == (len(sizes), sum(sizes), sizes[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:]):
            low, high = (
                int((quantile + error) * len(sizes)) for error in (-0.002, 0.002)
            )
            assert estimate in sizes[low - 1 : high + 1]
