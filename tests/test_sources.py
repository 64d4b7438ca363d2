import json

import pytest

from docferry.operators.ranges import RangeSplit
from docferry.sources.collection import Source
from docferry.sources.stages import apply_stages, parse_stages
from docferry.sources.text_files import read_export, read_logs
from tests.helpers import assert_rows_equal, frame, options, get_physical_plan


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (1, "PAID", 5, {"city": "A"}),
        (2, "paid", 20, None),
        (3, None, None, {"city": "B"}),
    ]
    return frame(
        spark, "_id int, status string, total int, place struct<city: string>", rows
    )


@pytest.mark.parametrize(
    ("criteria", "ids"),
    [
        ({}, [1, 2, 3]),
        ({"status": "PAID"}, [1]),
        ({"status": None}, [3]),
        ({"status": {"$ne": "PAID"}}, [2, 3]),
        ({"status": {"$in": ["paid", None]}}, [2, 3]),
        ({"total": {"$gte": 5, "$lt": 20}}, [1]),
        ({"place.city": "B"}, [3]),
        ({"$or": [{"total": 20}, {"total": {"$exists": False}}]}, [2, 3]),
    ],
)
def test_match_stage(orders, criteria, ids):
    matched_df = apply_stages(orders, parse_stages(json.dumps([{"$match": criteria}])))
    assert sorted(row[0] for row in matched_df.collect()) == ids


@pytest.mark.parametrize(
    ("flags", "columns"),
    [
        ({"total": 1}, ["_id", "total"]),
        ({"total": 1, "_id": 0}, ["total"]),
        ({"place": 0}, ["_id", "status", "total"]),
    ],
)
def test_project_stage(orders, flags, columns):
    assert apply_stages(orders, [{"$project": flags}]).columns == columns


@pytest.mark.parametrize(
    "stages",
    [
        '[{"$group": {"_id": "$status"}}]',
        '{"$match": {}}',
        '[{"$match": {"total": {"$regex": "1"}}}]',
        '[{"$match": {"total": "5"}}]',
        '[{"$project": {"total": 1, "status": 0}}]',
        '[{"$project": {"total": 1}}, {"$match": {"status": "PAID"}}]',
    ],
)
def test_rejects_invalid_or_unsupported_stages(orders, stages):
    with pytest.raises(ValueError):
        apply_stages(orders, parse_stages(stages))


def test_stages_are_pushed_down_to_scan(spark, data_root):
    stages = parse_stages(
        '[{"$match": {"status": "PAID"}}, {"$project": {"customerid": 1}}]'
    )
    path = str(data_root / "sf0.001" / "txn_docs.parquet")
    physical_plan = get_physical_plan(Source(path=path, stages=stages).read(spark))
    assert "EqualTo(status,PAID)" in physical_plan
    assert "struct<_id:string,customerid:bigint,status:string>" in physical_plan


def test_json_source_infers_schema_and_splits_into_disjoint_ranges(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        "\n".join(f'{{"_id": {n * 37 % 100}}}' for n in range(100))
    )
    df = Source("json", str(tmp_path), split=RangeSplit(ranges=4)).read(spark)
    partition_ids = [
        row[1] for row in sorted(df.selectExpr("_id", "spark_partition_id()").collect())
    ]
    assert partition_ids == sorted(partition_ids) and set(partition_ids) == {0, 1, 2, 3}


def test_log_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines_by_file = {
        "a.log": [f"line {n}" for n in range(500)],
        "b.log": ["", "second"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    with options(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_logs(spark, str(tmp_path))
    assert_rows_equal(
        lines.selectExpr("substring_index(log_file, '/', -1)", "line_no", "line_text"),
        [
            (name, *line)
            for name, file_lines in lines_by_file.items()
            for line in enumerate(file_lines, 1)
        ],
    )


def test_export_lines_are_numbered_per_collection_across_files(spark, tmp_path):
    for name, text in {
        "shop.2.jsonl": "c",
        "shop.1.jsonl": "a\nb",
        "users.jsonl": "x",
    }.items():
        (tmp_path / name).write_text(text)
    assert_rows_equal(
        read_export(spark, str(tmp_path)).drop("dumped_at"),
        [(1, "shop", "a"), (2, "shop", "b"), (3, "shop", "c"), (1, "users", "x")],
    )
