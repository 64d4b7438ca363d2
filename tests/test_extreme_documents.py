"""Tests for JSON edge cases: deep nesting, long keys and numbers, and precision. All data is synthetic."""

from decimal import Decimal
from docferry.operators.export_mapping import ExportDocumentMapping, ExportFlatMapping
from docferry.profiling.paths import count_nested_paths
from docferry.reconcile.documents import diff_documents
from tests.helpers import assert_rows_equal, export, frame, get_physical_plan

DEEPLY_NESTED_ARRAY = "[" * 30_000 + "]" * 30_000
EXTREME_FIELDS = [
    f'"v":{"[" * 1100}{"]" * 1100}',
    f'"v":{DEEPLY_NESTED_ARRAY}',
    f'"{"k" * 60_000}":1',
    f'"v":{{"{"k" * 60_000}":1}}',
    f'"v":{"7" * 5000}',
    '"v":{"twice":1,"twice":2}',
]


def extract_document_ids(spark, *lines: str):
    return ExportDocumentMapping().apply(export(spark, *lines)).select("id")


def test_malformed_json_yields_null_id_at_any_depth(spark):
    invalid_fragments = [
        "1,",
        "1 2",
        "01",
        "tru",
        '"a":1',
        '{"a"}',
        '{"a":1,}',
        "{1:1}",
        '"\t"',
        "NaN",
        "}{",
    ]
    lines = [
        f'{{"_id":1,"v":{DEEPLY_NESTED_ARRAY.replace("[]", f"[{fragment}]")}}}'
        for fragment in invalid_fragments
    ]
    lines += [
        f'{{"_id":1,"v":{DEEPLY_NESTED_ARRAY}}} {{}}',
        f'{{"_id":1,"v":[{DEEPLY_NESTED_ARRAY}}}',
    ]
    lines += ['{"_id":1},{"docferry_end_of_line":0}', '{"a":1}],"line":[{"_id":2}']
    assert_rows_equal(extract_document_ids(spark, *lines), [(None,)] * len(lines))


def test_ids_preserve_numeric_literals(spark):
    ids = [
        "1234567890123456789.1",
        "1234567890123456789.2",
        "12345678.5",
        "1e400",
        "-1.50E+3",
    ]
    ids += [
        '{"b":12345678.5,"a":["1.0",-0.10,"\\" 2"]}',
        "7" * 1200,
        f'{{"é":{DEEPLY_NESTED_ARRAY}}}',
    ]
    lines = [f'{{"n": 1e5, "_id" : {value} }}' for value in ids]
    assert_rows_equal(extract_document_ids(spark, *lines), [(value,) for value in ids])


def test_decimal_and_untyped_fields_are_parsed_without_precision_loss(spark):
    numbers = [
        "1.23456789012345678e15",
        "0.00" + "4" + "9" * 40,
        "0.005" + "0" * 2000,
        "1e400",
    ]
    amounts = [Decimal("1234567890123456.78"), Decimal("0.00"), Decimal("0.01"), None]
    export_df = export(
        spark, *[f'{{"_id":1,"a":{n},"b":{n},"c":[{n}]}}' for n in numbers]
    )
    mapping = ExportFlatMapping({"a": "a", "b": "b", "c": "c"}, {"a": "decimal(18,2)"})
    expected = [
        ("1", amount, number, f"[{number}]") for amount, number in zip(amounts, numbers)
    ]
    assert_rows_equal(mapping.apply(export_df), expected)


def test_diff_compares_nested_documents_at_full_depth(spark):
    def make_document(doc_id: int, innermost: str) -> str:
        return f'{{"_id":{doc_id},"v":{DEEPLY_NESTED_ARRAY.replace("[]", innermost)}}}'

    export_df = export(spark, make_document(1, '{"a":1,"b":2}'), make_document(2, "1"))
    target_rows = [
        ("1", make_document(1, '{"b":2.0, "a":1}')),
        ("2", make_document(2, "2")),
    ]
    diff_df = diff_documents(export_df, frame(spark, "doc_target", target_rows)).drop(
        "line_no"
    )
    assert_rows_equal(diff_df, [("1", "match"), ("2", "changed")])


def test_documents_are_joined_before_python_udf_comparison(spark):
    target_df = frame(spark, "doc_target", [("1", "{}")])
    plan = get_physical_plan(diff_documents(export(spark, '{"_id":1}'), target_df))
    assert plan.rindex("whole(") < plan.index("Exchange")
