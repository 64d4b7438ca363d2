from dataclasses import replace
from hashlib import md5

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from docferry.ledger.reports import count_validation
from docferry.ledger.store import DuplicateRunError
from docferry.ledger.updates import stalled_partitions
from docferry.operators.mapping import FlatMapping, MappingError
from docferry.plans.drill import run_interrupted_load
from docferry.plans.load import LoadPlan, LoadRun, run_load
from docferry.plans.repair import RepairReport, repair
from docferry.plans.report import LoadFailed, LoadReport
from docferry.sinks.staging import Counts, quarantine_table_name
from docferry.sinks.table_store import Change, Layout
from docferry.sinks.target import WriteResult, TableTarget, WriteMode
from tests.helpers import assert_rows_equal, frame

ROW_SCHEMA = "id string, value int"
PLAN = LoadPlan("shop.things", FlatMapping(omit=("seq",)), key=["id"])


def compute_bucket(key: str) -> int:
    return int(md5(key.encode()).hexdigest()[0], 16)


def get_partition_statuses(ledger, run_id: int) -> dict[int, str]:
    partitions_df = ledger.partitions.read().filter(F.col("run_id") == run_id)
    return dict(partitions_df.select("partition_id", "status").collect())


@pytest.fixture
def target(store):
    return TableTarget(store, "things")


@pytest.fixture
def filled(spark, store, target):
    staged = store.stage(frame(spark, ROW_SCHEMA, [("a", 0), ("kept", 0)]))
    store.commit(
        Change(target.name, add=[staged], create=Layout.of(ROW_SCHEMA, ["id"]))
    )
    return target


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        ("a", 1, 1),
        ("a", None, 5),
        ("b", 2, 2),
        ("b", 3, 3),
        ("b", 3, 3),
        ("B ", 4, 4),
    ]
    return frame(spark, f"{ROW_SCHEMA}, seq int", [*rows, (None, 5, 6), (None, 5, 6)])


@pytest.fixture(scope="module")
def numbers(spark):
    return spark.range(0, 200, 1, 2).selectExpr("string(id) AS id", "int(id) AS value")


def test_replace_mode_upserts_latest_row_per_key_and_is_idempotent(
    feed, filled, ledger
):
    plan = replace(PLAN, mode=WriteMode.REPLACE, order_by="seq")
    for sample_size in (10, 0):
        report = run_load(feed, replace(plan, sample_size=sample_size), filled, ledger)
        assert_rows_equal(
            filled.read(), [("a", None), ("b", 3), ("B ", 4), ("kept", 0)]
        )
        assert (report.rows_read, report.counts) == (8, Counts(3, 3, {"null_key": 2}))
        assert report.counts_match and report.checksums_match is (
            True if sample_size else None
        )


def test_insert_ignore_mode_keeps_first_row_per_key_and_is_idempotent(
    feed, filled, ledger
):
    plan = replace(PLAN, mode=WriteMode.INSERT_IGNORE, order_by="seq")
    first_report, second_report = (
        run_load(feed, plan, filled, ledger) for _ in range(2)
    )
    assert_rows_equal(filled.read(), [("a", 0), ("b", 2), ("B ", 4), ("kept", 0)])
    assert (first_report.counts.duplicates, second_report.counts.duplicates) == (4, 6)
    assert (
        "as duplicate: 6\n  Skipped as null_key: 2"
        in ledger.find_run(PLAN.name).run_info
    )
    validation_df = count_validation(ledger.runs.read(), ledger.partitions.read())
    assert_rows_equal(
        validation_df.select(
            "run_id", "rows_read", "rows_written", "verdict", "partitions_agree"
        ),
        [
            (first_report.run_id, 8, 2, "match", True),
            (second_report.run_id, 8, 0, "match", True),
        ],
    )


def test_append_mode_fails_only_buckets_with_duplicate_or_existing_keys(
    numbers, feed, filled, ledger
):
    report = run_load(numbers.unionByName(feed.drop("seq")), PLAN, filled, ledger)
    failed_buckets = {compute_bucket("a"), compute_bucket("b")}
    new_rows = [*map(tuple, numbers.collect()), ("B ", 4)]
    committed_rows = [
        row for row in new_rows if compute_bucket(row[0]) not in failed_buckets
    ]
    assert_rows_equal(filled.read(), [("a", 0), ("kept", 0), *committed_rows])
    assert report.outcome.failed[compute_bucket("a")] == "duplicate key (id=a)"
    expected = dict.fromkeys(range(16), "PASS") | dict.fromkeys(failed_buckets, "FAIL")
    assert get_partition_statuses(ledger, report.run_id) == expected
    assert ledger.find_run(PLAN.name).status == "FAILED"
    with pytest.raises(LoadFailed, match="duplicate key"):
        report.require_success()


def test_truncate_and_load_is_idempotent_for_target_and_quarantine(
    spark, filled, ledger
):
    source_df = frame(
        spark, "id string, value string", [("a", "1"), ("b", "x"), (None, "2")]
    )
    mapping = FlatMapping(types={"value": "int"}, skip_reasons={"value": "bad_value"})
    for _ in range(2):
        run_load(
            source_df, replace(PLAN, mapping=mapping, truncate=True), filled, ledger
        )
    assert_rows_equal(filled.read(), [("a", 1)])
    assert_rows_equal(
        filled.store.table(quarantine_table_name("things"))
        .read()
        .select("_reason", "_original"),
        [("bad_value", '{"id":"b","value":"x"}'), ("null_key", '{"value":"2"}')],
    )


def test_empty_source_passes_all_buckets(feed, filled, ledger):
    plan = replace(PLAN, mode=WriteMode.INSERT_IGNORE, sample_size=10)
    report = run_load(feed.filter("seq < 0"), plan, filled, ledger)
    assert (report.rows_read, len(report.outcome.passed), report.counts_match) == (
        0,
        16,
        True,
    )


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    numbers, target, ledger
):
    plan = replace(PLAN, unique_keys=True, run_id=1, progress_every=5)
    run_interrupted_load(
        numbers, plan, target, ledger, completed=range(10), failing=10, stopped=11
    )
    expected = dict.fromkeys(range(16), "NOT_STARTED") | dict.fromkeys(
        range(10), "PASS"
    )
    assert get_partition_statuses(ledger, 1) == expected | {10: "FAIL", 11: "STARTED"}
    assert_rows_equal(
        target.read(), [row for row in numbers.collect() if compute_bucket(row.id) < 10]
    )
    bucket_size = sum(compute_bucket(str(number)) == 3 for number in range(200))
    reports = ledger.progress.read().orderBy("update_seq").collect()
    assert len({report.update_seq for report in reports}) == len(reports)
    assert [report.run_info for report in reports if report.partition_id == 3] == [
        None,
        *(f"rows_written={row_count}" for row_count in range(5, bucket_size + 1, 5)),
        f"rows_written={bucket_size},rows_skipped=0,mode=COPY",
    ]
    assert_rows_equal(
        stalled_partitions(ledger.progress.read(), -1).select("partition_id"), [(11,)]
    )

    with pytest.raises(DuplicateRunError):
        run_load(numbers, plan, target, ledger)
    with pytest.raises(ValueError, match="had 16 buckets"):
        run_load(numbers, replace(plan, run_id=2, resume=1, buckets=8), target, ledger)
    run_load(
        numbers, replace(plan, run_id=2, resume=1), target, ledger
    ).require_success()
    assert get_partition_statuses(ledger, 2) == dict.fromkeys(range(10, 16), "PASS")
    resumed_run = ledger.find_run(PLAN.name, 2)
    assert (resumed_run.prev_run_id, resumed_run.status) == (1, "ENDED")

    rerun_report = run_load(
        numbers, replace(plan, run_id=3, resume="latest"), target, ledger
    )
    assert rerun_report.counts.written == 0
    assert_rows_equal(target.read(), numbers)


def test_spark_job_failure_affects_only_its_commit_batch(numbers, target, ledger):
    failing_df = numbers.withColumn(
        "value", F.expr("IF(id = '7', raise_error('bad disk'), value)")
    )
    plan = replace(PLAN, unique_keys=True, buckets_per_commit=8)
    report = run_load(failing_df, plan, target, ledger)
    assert {bucket // 8 for bucket in report.outcome.failed} == {
        compute_bucket("7") // 8
    }
    assert "bad disk" in report.outcome.failed[compute_bucket("7")]
    assert target.read().count() == report.counts.written > 0
    resume_plan = replace(
        plan, resume=report.run_id, buckets_per_commit=4, snapshot_source=True
    )
    run_load(numbers, resume_plan, target, ledger).require_success()
    assert_rows_equal(target.read(), numbers)


@pytest.mark.parametrize("unique_keys", [True, False])
def test_task_retries_do_not_affect_rows_or_counts(
    numbers, target, ledger, unique_keys
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    plan = replace(PLAN, mode=WriteMode.REPLACE, unique_keys=unique_keys)
    report = run_load(
        numbers.mapInArrow(fail_first_attempt, numbers.schema), plan, target, ledger
    )
    assert (report.rows_read, report.counts, report.problems) == (200, Counts(200), [])
    assert_rows_equal(target.read(), numbers)


def test_key_falls_back_to_target_key_then_first_column(numbers, filled, ledger):
    source_df = numbers.select("value", "id")
    keyless_plan = replace(PLAN, key=())
    assert LoadRun(source_df, keyless_plan, filled, ledger).key == ["id"]
    assert LoadRun(
        source_df, keyless_plan, TableTarget(filled.store, "new"), ledger
    ).key == ["value"]


def test_invalid_plan_is_rejected_before_target_is_truncated(numbers, filled, ledger):
    for invalid_options in (
        {"mapping": FlatMapping({"absent": "x"})},
        {"constants": {"surplus": 1}},
    ):
        with pytest.raises(MappingError):
            run_load(
                numbers, replace(PLAN, truncate=True, **invalid_options), filled, ledger
            )
    with pytest.raises(ValueError, match="resumed run cannot empty"):
        replace(PLAN, truncate=True, resume=1)
    assert filled.read().count() == 2


def test_checksums_detect_altered_target_values(numbers, store, ledger):
    class Lossy(TableTarget):
        def lookup(self, keys):
            return super().lookup(keys).withColumn("value", F.expr("nullif(value, 7)"))

    plan = replace(PLAN, unique_keys=True, sample_size=1000)
    report = run_load(numbers, plan, Lossy(store, "t"), ledger)
    assert report.problems == ["sampled checksums differ"]
    run = ledger.find_run(PLAN.name)
    assert run.status == "FAILED"
    assert "row counts match\n  Validation: sampled checksums differ" in run.run_info


@pytest.mark.parametrize(
    ("rows_read", "direction"), [(4, "or retries"), (6, "write failures")]
)
def test_count_mismatch_is_logged_with_its_direction(caplog, rows_read, direction):
    report = LoadReport(
        "t", 1, outcome=WriteResult({0: Counts(3, 2)}), rows_read=rows_read
    )
    report.check_counts()
    assert report.counts_match is False and direction in caplog.text


def test_repair_writes_only_mismatched_rows_and_is_idempotent(spark, store):
    schema = f"{ROW_SCHEMA}, author string"
    drifted_rows = [
        ("same", 1, None),
        ("changed", 0, "old"),
        ("emptied", 3, "old"),
        ("extra", 4, "old"),
    ]
    staged = store.stage(frame(spark, schema, drifted_rows))
    store.commit(Change("t", add=[staged], create=Layout.of(schema, ["id"])))
    table = store.table("t")
    source_df = frame(
        spark,
        ROW_SCHEMA,
        [("same", 1), ("changed", 2), ("emptied", None), ("missing", None)],
    )
    assert repair(source_df, table, {"author": "fix"}) == RepairReport(1, 2, 1)
    assert_rows_equal(
        table.read(),
        [
            (key, value, None if key == "same" else "fix")
            for key, value in source_df.collect()
        ],
    )
    repaired_layout = table.layout
    assert spark.read.parquet(*repaired_layout.patches).count() == 4
    assert repair(source_df, table, {"author": "again"}) == RepairReport()
    assert table.layout == repaired_layout
