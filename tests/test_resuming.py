"""Tests for resumable multi-commit loads: bucket batches, key ranges, retries and progress reports."""

import time
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from docferry.datasets import read_mapped_transactions
from docferry.definitions import sql_definitions
from docferry.ledger.updates import attempt_reports, stalled_partitions
from docferry.operators.mapping import FlatMapping
from docferry.operators.ranges import RangeSplit
from docferry.plans import jobs
from docferry.plans.drill import FaultInjectionRun, SimulatedCrash, run_interrupted_load
from docferry.plans.load import LoadPlan, LoadRun, run_load
from docferry.plans.report import LoadFailed
from docferry.plans.settings import read_settings
from docferry.sinks.staging import quarantine_table_name
from docferry.sinks.target import TableTarget
from tests.helpers import (
    assert_rows_equal,
    connect_duckdb,
    frame,
    options,
    get_physical_plan,
)

PLAN = LoadPlan("shop.things", FlatMapping(), key=["id"], unique_keys=True)


@pytest.fixture
def target(store):
    return TableTarget(store, "things")


@pytest.fixture(scope="module")
def numbers(spark):
    return spark.range(0, 200, 1, 2).selectExpr("string(id) AS id", "int(id) AS value")


def test_source_is_scanned_once_across_commits_and_resume(
    spark, numbers, target, ledger
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    source_df = numbers.mapInArrow(count_rows, numbers.schema)
    plan = replace(PLAN, buckets=4, buckets_per_commit=1, constants={"run": 1})
    run_interrupted_load(source_df, plan, target, ledger, completed=[0, 1], stopped=2)
    resume_plan = replace(plan, constants={"run": 2}, resume="latest")
    run_load(source_df, resume_plan, target, ledger).require_success()
    assert rows_scanned.value == 200
    assert_rows_equal(target.read(), numbers.selectExpr("*", "IF(md5(id) < '8', 1, 2)"))


def test_interrupted_load_preserves_committed_buckets_by_default(
    numbers, target, ledger
):
    plan = LoadPlan("shop.things", FlatMapping())
    with pytest.raises(SimulatedCrash):
        FaultInjectionRun(
            numbers, plan, target, ledger, failures={}, stopped=15
        ).complete()
    assert_rows_equal(target.read(), numbers.filter("md5(id) < 'c'"))
    report = run_load(
        numbers, replace(plan, resume="latest"), target, ledger
    ).require_success()
    assert sorted(report.outcome.passed) == [12, 13, 14, 15]
    assert_rows_equal(target.read(), numbers)


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("feed_replace", "migrate_flat_replace"),
        ("feed_insert_ignore", "migrate_flat_insert_ignore"),
        ("purchases_document", "migrate_export_document_replace"),
        ("payments_by_entry", "migrate_composite_key"),
    ],
)
def test_interrupted_upsert_preserves_committed_buckets(
    spark, data_root, tmp_path, name, job
):
    directories = {"data_dir": data_root / "sf0.001", "work_dir": tmp_path}
    settings = read_settings(jobs.SETTINGS_DIR / f"{name}.toml", directories)
    source_df = settings.source.read(spark)
    ledger = settings.ledger(spark)
    with pytest.raises(SimulatedCrash):
        target = settings.target.connect(spark)
        FaultInjectionRun(
            source_df, settings.plan, target, ledger, failures={}, stopped=15
        ).complete()
    report = replace(settings, plan=replace(settings.plan, resume="latest")).run(spark)
    assert sorted(report.require_success().outcome.passed) == [12, 13, 14, 15]
    expected = (
        connect_duckdb(directories["data_dir"])
        .sql(sql_definitions()[job])
        .to_arrow_table()
    )
    assert_rows_equal(settings.target.connect(spark).read(), expected)


def test_resume_quarantines_each_invalid_row_once(numbers, target, ledger):
    source_df = numbers.withColumn(
        "value", F.expr("IF(value < 100, 'bad', string(value))")
    )
    plan = replace(
        PLAN, mapping=FlatMapping(types={"value": "int"}, skip_reasons={"value": "bad"})
    )
    run_interrupted_load(
        source_df, plan, target, ledger, completed=range(10), failing=10, stopped=11
    )
    run_load(
        source_df, replace(plan, resume="latest"), target, ledger
    ).require_success()
    quarantine_df = target.store.table(quarantine_table_name(target.name)).read()
    assert (
        quarantine_df.count()
        == quarantine_df.distinct().count()
        == target.read().count()
        == 100
    )


def test_progress_is_recorded_during_write(numbers, target, ledger, tmp_path):
    marker_file = tmp_path / "mark-stored"
    original_record = ledger.record

    def record_and_signal(*args, reports=(), **kwargs):
        original_record(*args, reports=reports, **kwargs)
        if any(report["run_info"] == "rows_written=50" for report in reports):
            marker_file.touch()

    def wait_for_progress(batches):
        deadline = time.monotonic() + 20
        while TaskContext.get().partitionId() == 1 and not marker_file.exists():
            assert time.monotonic() < deadline
            time.sleep(0.05)
        yield from batches

    ledger.record, plan = record_and_signal, replace(PLAN, buckets=1, progress_every=50)
    source_df = numbers.mapInArrow(wait_for_progress, numbers.schema)
    run_load(source_df, plan, target, ledger).require_success()


def test_partition_fails_with_accurate_counters_after_exhausting_retries(
    numbers, target, ledger
):
    plan = replace(PLAN, buckets=1, attempts=2, progress_every=60)
    with pytest.raises(LoadFailed):
        FaultInjectionRun(
            numbers, plan, target, ledger, failures={0: 2}
        ).complete().require_success()
    expected_reports = [(1, "STARTED", None), (2, "STARTED", 60), (3, "FAIL", 100)]
    assert_rows_equal(
        [row[-4:] for row in attempt_reports(ledger.progress.read()).collect()],
        [(attempt, *report) for attempt in (1, 2) for report in expected_reports],
    )
    assert (
        ledger.partitions.read()
        .first()
        .run_info.endswith("rows_written=100,rows_skipped=0")
    )
    assert target.read().isEmpty()


def test_range_filters_are_pushed_down_and_resume_reuses_stored_bounds(
    spark, numbers, target, ledger, tmp_path
):
    null_value_df = frame(spark, "id string, value int", [("x", None)])
    numbers.union(null_value_df).write.parquet(f"{tmp_path}/s")
    source_df = spark.read.parquet(f"{tmp_path}/s")
    plan = replace(PLAN, partition_column="part")
    initial_plan = replace(plan, split=RangeSplit("value", ranges=4))
    with options(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        physical_plan = get_physical_plan(
            LoadRun(source_df, initial_plan, target, ledger).rows_of([1])
        )
    assert "GreaterThan(value,49), LessThanOrEqual(value,99)" in physical_plan

    run_interrupted_load(
        source_df, initial_plan, target, ledger, completed=[0, 1], stopped=2
    )
    assert target.read().count() == 101
    with pytest.raises(ValueError, match="split by value"):
        run_load(source_df, replace(plan, resume="latest"), target, ledger)
    resume_plan = replace(
        plan, split=RangeSplit("value", ranges=9), resume="latest", sample_size=50
    )
    assert (
        run_load(source_df, resume_plan, target, ledger).require_success().rows_read
        == 100
    )
    assert_rows_equal(target.read(), source_df.selectExpr("*", "nvl(value DIV 50, 0)"))


def test_load_split_by_file_skips_completed_files_on_resume(
    spark, target, ledger, tmp_path
):
    spark.range(0, 400, 1, 4).write.parquet(f"{tmp_path}/a b")
    source_df = spark.read.parquet(f"{tmp_path}/a b").filter("id % 2 = 0").select("id")
    plan = replace(PLAN, split=RangeSplit(strategy="files"))
    run_interrupted_load(source_df, plan, target, ledger, completed=range(3), stopped=3)
    assert_rows_equal(target.read(), source_df.filter("id < 300"))
    assert (
        run_load(source_df, replace(plan, resume="latest"), target, ledger).rows_read
        == 50
    )
    assert_rows_equal(target.read(), source_df)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_small_source_produces_no_empty_ranges(numbers, target, ledger, count):
    plan = replace(PLAN, split=RangeSplit("id"), partition_column="part")
    run_load(numbers.filter(f"value < {count}"), plan, target, ledger).require_success()
    assert_rows_equal(target.read(), [(str(n), n, n) for n in range(count)])


def test_migrate_by_key_ranges_loads_balanced_ranges_across_two_runs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result_df = jobs.migrate_by_key_ranges(spark, data_dir)
    assert_rows_equal(
        result_df.drop("range_no", "migration_run_id"),
        read_mapped_transactions(spark, data_dir),
    )
    rows = sorted(result_df.select("id", "range_no", "migration_run_id").collect())
    range_numbers = [row.range_no for row in rows]
    assert range_numbers == sorted(range_numbers)
    assert all(
        1 <= 32 * range_numbers.count(range_no) / len(rows) <= 3
        for range_no in range(16)
    )
    assert all(row.migration_run_id == (1 if row.range_no < 12 else 2) for row in rows)
