from collections import Counter
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from docferry.definitions import sql_definitions
from docferry.reconcile import checksums, documents, jobs, rows
from tests.helpers import assert_rows_equal, connect_duckdb, export, frame

ROW_SCHEMA = "id string, a string, b string"


def digest(key: str) -> str:
    return md5(key.encode()).hexdigest()


@pytest.fixture(scope="module")
def truth(data_root):
    """Return source IDs, target IDs and the outcome for each mismatched ID, computed by DuckDB."""
    connection = connect_duckdb(data_root / "sf0.01")
    source_ids, target_ids = (
        [row[0] for row in connection.sql(f"FROM {table}").select("#1").fetchall()]
        for table in ("txn_docs", "txn_target")
    )
    mismatches = (
        connection.sql(sql_definitions()["reconcile_rows"])
        .select("id, outcome")
        .fetchall()
    )
    return source_ids, target_ids, dict(mismatches)


def test_sample_selects_lowest_key_hashes_and_reports_mismatches(
    spark, data_root, truth
):
    source_ids, _, mismatches = truth
    sample_df = jobs.validate_checksum_sample(spark, str(data_root / "sf0.01"))
    expected = [
        (key, mismatches.get(key, "match"))
        for key in sorted(source_ids, key=digest)[:1000]
    ]
    assert_rows_equal(sample_df.select("id", "outcome"), expected)


@pytest.mark.parametrize("lowest_digest", ["0", "8"])
def test_large_table_sample_selects_lowest_hashes_regardless_of_distribution(
    spark, monkeypatch, lowest_digest
):
    monkeypatch.setattr(checksums, "_MANY_TASKS_BYTES", 0)
    keys = [key for key in map(str, range(3000)) if digest(key) >= lowest_digest]
    sample_df = checksums.sample_by_key_hash(
        frame(spark, "id string", zip(keys)), ["id"], 20
    )
    assert_rows_equal(sample_df, zip(sorted(keys, key=digest)[:20]))


def test_bucket_checksums_agree_with_row_level_diff(spark, data_root, truth):
    source_counts, target_counts, diff_counts = (
        Counter(int(digest(key)[0], 16) for key in keys) for keys in truth
    )
    result_df = jobs.reconcile_bucket_checksums(spark, str(data_root / "sf0.01"))
    assert_rows_equal(
        result_df.drop("source_checksum", "target_checksum"),
        [
            (
                bucket,
                source_counts[bucket],
                target_counts[bucket],
                not diff_counts[bucket],
            )
            for bucket in range(16)
        ],
    )


@pytest.mark.parametrize(
    ("stored", "equal"),
    [
        ([("2", "xy", "z"), ("1", "x", None)], True),
        ([("1", "x", ""), ("2", "xy", "z")], False),
        ([("1", None, "x"), ("2", "xy", "z")], False),
        ([("1", "x", None), ("2", "x", "yz")], False),
        ([("1", "xy", None), ("2", "x", "z")], False),
    ],
)
def test_checksums_ignore_row_order_but_detect_value_changes(spark, stored, equal):
    dfs = frame(spark, ROW_SCHEMA, [("1", "x", None), ("2", "xy", "z")]), frame(
        spark, ROW_SCHEMA, stored
    )
    assert (
        checksums.compare_bucket_checksums(*dfs, ["id"], buckets=1).first().matches
        is equal
    )
    assert checksums.compare_sample(*dfs, ["id"]).passed is equal


def test_mismatch_ranges_are_narrowed_over_several_passes(spark):
    source = {str(n): "v" for n in range(3000)}
    target = source | {str(n): "w" for n in range(70, 90)} | {"5": None, "surplus": "v"}
    del target["1234"]

    def find_expected_ranges(prefix: str) -> list[tuple]:
        left, right = (
            {
                key: value
                for key, value in records.items()
                if digest(key).startswith(prefix)
            }
            for records in (source, target)
        )
        if left == right:
            return []
        if prefix and max(len(left), len(right)) <= 11:
            return [(prefix, len(left), len(right))]
        return [
            mismatch
            for digit in "0123456789abcdef"
            for mismatch in find_expected_ranges(prefix + digit)
        ]

    dfs = [
        frame(spark, "id string, value string", records.items())
        for records in (source, target)
    ]
    assert {len(prefix) for prefix, *_ in find_expected_ranges("")} == {2, 3}
    assert_rows_equal(
        checksums.find_mismatch_ranges(*dfs, ["id"], 11, digits_per_pass=2),
        find_expected_ranges(""),
    )


def test_row_diff_distinguishes_all_null_values_from_missing_rows(spark):
    source_df = frame(spark, ROW_SCHEMA, [("gone",), ("same",), ("lost", "x", "y")])
    target_df = frame(spark, ROW_SCHEMA, [("new",), ("same",), ("lost", None, "Y")])
    assert_rows_equal(
        rows.diff_rows(source_df, target_df, ["id"]).drop("a", "b"),
        [("gone", "missing", None), ("new", "extra", None), ("lost", "changed", "a,b")],
    )


def test_column_diff_reports_every_column_for_empty_inputs(spark):
    empty_df = frame(spark, ROW_SCHEMA, [])
    diff_df = rows.diff_columns(empty_df, empty_df, ["id"])
    assert_rows_equal(diff_df, [("a", 0, 0, 0, 0, None), ("b", 0, 0, 0, 0, None)])


def test_control_totals_are_exact_beyond_input_decimal_precision(spark):
    schema = "customer int, amount decimal(18,2)"
    max_amount = Decimal("9999999999999999.99")
    source_df = frame(
        spark, schema, [(None, max_amount)] * 3 + [(1, None), (2, max_amount)]
    )
    target_df = frame(spark, schema, [(None, Decimal("0.01")), (2, max_amount)])
    assert_rows_equal(
        rows.compare_control_totals(
            source_df, target_df, {"customer": F.col("customer")}, "amount"
        ),
        [
            (
                None,
                3,
                1,
                3 * max_amount,
                Decimal("0.01"),
                Decimal("0.01") - 3 * max_amount,
            ),
            (1, 1, 0, 0, 0, 0),
        ],
    )


def test_documents_are_compared_semantically(spark):
    long_integer = "1234567890" * 5
    cases = [
        ('{"a":1,"b":"é"}', '{ "b": "\\u00e9", "a": 1.00 }', "match"),
        ("[1250, 0.001, -0.0]", "[1.25E3, 1e-3, 0]", "match"),
        ("1e60", "1" + "0" * 60, "match"),
        (long_integer, long_integer + ".0", "match"),
        (long_integer + "1", long_integer + "2", "changed"),
        ("9007199254740993", "9007199254740992", "changed"),
        ('[1e0, ":1e2"]', '[1, ":100"]', "changed"),
        ("[1,2]", "[2,1]", "changed"),
        ("1", '"1"', "changed"),
        ('{"a":null}', "{}", "changed"),
        ("1", "1,", "changed"),
    ]
    export_df = export(
        spark, *[f'{{"_id":{n},"v":{case[0]}}}' for n, case in enumerate(cases)]
    )
    target_rows = [
        (str(n), f'{{"v":{case[1]},"_id":{n}}}') for n, case in enumerate(cases)
    ]
    assert_rows_equal(
        documents.diff_documents(export_df, frame(spark, "doc_target", target_rows)),
        [(str(n), case[2], n + 1) for n, case in enumerate(cases)],
    )


def test_field_diff_assigns_one_outcome_per_field_of_latest_version(spark):
    export_df = export(
        spark, '{"_id":1,"old":1}', '{"_id":1,"a":"null","b":null,"c":null,"d":[1e1]}'
    )
    target_df = frame(spark, "doc_target", [("1", '{"c":0,"d":[10],"e":null,"_id":1}')])
    assert_rows_equal(
        documents.diff_document_fields(export_df, target_df),
        [
            ("_id", 1, 0, 0, 0, 0),
            ("a", 0, 0, 0, 1, 0),
            ("b", 0, 0, 1, 0, 0),
            ("c", 0, 1, 0, 0, 0),
            ("d", 1, 0, 0, 0, 0),
            ("e", 0, 0, 0, 0, 1),
        ],
    )
