from decimal import Decimal

import pytest

from docferry.datasets import PURCHASES
from docferry.operators.constants import parse_constants, parse_constant
from docferry.operators.export_mapping import ExportDocumentMapping
from docferry.operators.mapping import DocumentMapping, FlatMapping, MappingError
from docferry.operators.screening import REASON, screen
from tests.helpers import assert_rows_equal, export, frame, parse_utc

RUN_TIME = parse_utc("2025-07-15")


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("007", 7),
        ("-5", -5),
        ("1.10", 1.1),
        ("TRUE", True),
        ("'true'", "true"),
        ('"0042"', "0042"),
        ("''", ""),
        ("'", "'"),
        ("-", "-"),
        ("1.", "1."),
        ("2025-07-15", "2025-07-15"),
        ("9223372036854775808", "9223372036854775808"),
        ("currentTimestamp", RUN_TIME),
        ("'CURRENT_TIMESTAMP'", RUN_TIME),
    ],
)
def test_parse_constant_infers_type_from_text(text, value):
    parsed = parse_constant(text, RUN_TIME)
    assert (parsed, type(parsed)) == (value, type(value))


def test_parse_constants_preserves_order_and_requires_one_value_per_name():
    constants = parse_constants("z | a", " x,y |1", RUN_TIME, r"\|")
    assert list(constants.items()) == [("z", "x,y"), ("a", 1)]
    with pytest.raises(ValueError, match="cannot take 1 values"):
        parse_constants("a,b", "1", RUN_TIME)


def test_flat_mapping_renames_casts_and_passes_through_unmapped_columns(spark):
    schema = "_id int, `a.b` string, tags array<int>, note string"
    df = frame(spark, schema, [(1, "2.5", [1, None], "a\0")])
    types = {"id": "string", "ab": "double"}
    mapping = FlatMapping({"_id": "id", "a.b": "ab"}, types, strip_nul=("*",))
    assert mapping.apply(df).columns == ["id", "ab", "tags", "note"]
    assert mapping.lineage(df.schema)["ab"].name == "a.b"
    assert_rows_equal(mapping.apply(df), [("1", 2.5, "[1,null]", "a")])


@pytest.mark.parametrize(
    ("renames", "complaint"),
    [
        ({"c": "x"}, r"Missing fields: \['c'\]; available: \['a', 'b'\]"),
        ({"a": "B"}, "share"),
    ],
)
def test_mapping_incompatible_with_schema_is_rejected(spark, renames, complaint):
    with pytest.raises(MappingError, match=complaint):
        FlatMapping(renames).apply(frame(spark, "a int, b int", []))


def test_composite_id_is_serialized_as_json(spark):
    df = frame(
        spark, "_id struct<b: int, a: string>, note string", [({"b": 1, "a": "z"},)]
    )
    assert_rows_equal(
        DocumentMapping().apply(df), [('{"b":1,"a":"z"}', '{"_id":{"b":1,"a":"z"}}')]
    )


def test_ids_of_any_json_type_are_converted_to_strings(spark):
    cases = {
        '{"_id": "A\\u00e9 "}': "Aé ",
        '{"_id": ""}': "",
        '{"\\u005fid": 42}': "42",
        '{"_id": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"_id": 1.5}': "1.5",
        '{"_id": true}': "true",
        '{"_id": {"$oid": "abc"}}': "abc",
        '{"_id": {"$oid": 1}}': '{"$oid":1}',
        '{"_id": {"$oid": "abc", "n": null}}': '{"$oid":"abc","n":null}',
        '{"_id": {"z": "\\u00fc😀", "a": [1, "\\"\\\\\\n"]}}': '{"z":"ü😀","a":[1,"\\"\\\\\\n"]}',
        ' {"_id": 1, "_id": {"last": 2}}\r\n': '{"last":2}',
        '{"_id": null}': None,
        '{"_ID": 1, "inner": {"_id": 2}}': None,
    }
    mapped_df = ExportDocumentMapping().apply(export(spark, *cases))
    assert_rows_equal(mapped_df.select("doc", "id"), cases.items())


def test_line_is_malformed_unless_it_is_a_single_valid_json_object(spark):
    # Synthetic, deliberately malformed lines.
    malformed = [
        None,
        "",
        "null",
        "[1]",
        "[]",
        '"text"',
        '{"_id":1',
        '{"_id":1,}',
        "{'_id':1}",
    ]
    malformed += [
        '{"_id":01}',
        '{"_id":1,"a":[1,]}',
        '{"_id":1,"a":"\\x"}',
        '{"_id":1},{"_id":2}',
    ]
    malformed += [
        '{"_id":1}],"a":[{}',
        '{"_id":1}]}',
        '{"_id":1,"a":{"b":+1}}',
        '{"a":tru,"_id":1}',
    ]
    malformed += [
        '{"_id":1} x',
        '{"_id":1}{"_id":2}',
        '{"_id":1},2]',
        '{"_id":NaN}',
        '{"_id":"a\tb"}',
    ]
    screened_df = screen(
        ExportDocumentMapping().project(export(spark, *malformed)), ["id"], 16
    )
    assert_rows_equal(
        screened_df.select("doc", REASON), [(text, "malformed") for text in malformed]
    )


def test_line_is_quarantined_with_first_matching_reason(spark):
    expected_reasons = {
        '{"customerId": "x"}': "null_key",
        '{"_id": 1, "customerId": 1.0, "orderTotal": "x"}': "bad_customer",
        '{"_id": 1, "customerId": 9223372036854775808}': "bad_customer",
        '{"_id": 1, "customerId": ""}': "bad_customer",
        '{"_id": 1, "orderTotal": 1e16, "createdAt": "x"}': "bad_total",
        '{"_id": 1, "orderTotal": true}': "bad_total",
        '{"_id": 1, "orderTotal": {"value": 1}}': "bad_total",
        '{"_id": 1, "createdAt": "1700000000000"}': "bad_time",
        '{"_id": 1, "createdAt": 1.5}': "bad_time",
        '{"_id": 1, "createdAt": {"$date": "2025-02-30"}}': "bad_time",
    }
    screened_df = screen(
        PURCHASES.project(export(spark, *expected_reasons)), ["id"], 16
    )
    assert_rows_equal(screened_df.select("_original", REASON), expected_reasons.items())


def test_numbers_and_timestamps_are_parsed_from_all_supported_formats(spark):
    export_df = export(
        spark,
        '{"_id": "a", "customerId": " 7 ", "orderTotal": 1.005, "createdAt": -1}',
        '{"_id": "b", "orderTotal": "25e-1", "createdAt": {"$date": "2025-01-01 01:00:00+01:00"}}',
        '{"_id": "c", "customerId": null, "orderTotal": 1.25E2, "createdAt": null}',
    )
    assert_rows_equal(
        PURCHASES.apply(export_df),
        [
            ("a", 7, Decimal("1.01"), parse_utc("1969-12-31 23:59:59.999")),
            ("b", None, Decimal("2.50"), parse_utc("2025-01-01")),
            ("c", None, Decimal("125"), None),
        ],
    )
