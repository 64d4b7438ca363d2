import random
from collections import Counter
from datetime import timedelta
from statistics import median

import pytest

from docferry.ledger import chains, durations, jobs, reports, resume, updates
from docferry.ledger.store import DuplicateRunError
from tests.helpers import (
    assert_rows_equal,
    frame,
    options,
    get_physical_plan,
    parse_utc,
)

START_TIME = parse_utc("2025-01-01")


def timestamp_at(seconds: float):
    return START_TIME + timedelta(seconds=seconds)


def run(run_id: int, status: str | None = "STARTED", **overrides) -> dict:
    return {
        "table_name": "t",
        "run_id": run_id,
        "status": status,
        "start_time": START_TIME,
        **overrides,
    }


def make_partition_record(
    run_id: int,
    partition_id: int,
    status: str | None,
    run_info: str | None = None,
    **overrides,
) -> dict:
    return run(
        run_id,
        status,
        token_min=partition_id,
        partition_id=partition_id,
        run_info=run_info,
        **overrides,
    )


def test_ancestor_lookup_uses_skew_join_for_parent_with_many_children(spark):
    runs_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "'t' AS table_name", "id AS run_id", "xxhash64(id) AS root_run_id", "0 AS depth"
    )
    runs_df = runs_df.selectExpr("*", "IF(run_id % 10 > 1, 0L, NULL) AS next_id")
    ancestors_df = runs_df.selectExpr(
        "table_name", "run_id AS wanted", "struct(*) AS ancestor"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with options(spark, skew_conf):
        result_df = chains._jump_to_ancestors(
            chains._jump_to_ancestors(runs_df, ancestors_df), ancestors_df
        )
        assert Counter(row.depth for row in result_df.collect()) == {1: 32_000, 0: 8000}
        assert "skew=true" in get_physical_plan(result_df)


def test_resume_chains_of_any_length_and_shape_resolve_to_roots(spark):
    rng = random.Random(5)
    prev_run_ids = {run_id: run_id - 1 for run_id in range(300)}
    for n in range(400, 700):
        prev_run_ids[n] = rng.choice([None, 0, n, n + 1, 350, rng.randrange(n)])
    parents = {
        n: p for n, p in prev_run_ids.items() if p and p < n and p in prev_run_ids
    }
    root_and_depth = {}
    for run_id in sorted(prev_run_ids):
        root, depth = root_and_depth.get(parents.get(run_id), (run_id, -1))
        root_and_depth[run_id] = (root, depth + 1)
    chain_sizes = Counter(root for root, _ in root_and_depth.values())
    runs = [run(run_id, prev_run_id=prev_run_ids[run_id]) for run_id in prev_run_ids]
    other_table_run = run(5, table_name="other", prev_run_id=4)
    assert_rows_equal(
        chains.resolve_resume_chains(
            frame(spark, "ledger_runs", [*runs, other_table_run])
        ),
        [
            (
                "t",
                n,
                *root_and_depth[n],
                chain_sizes[root_and_depth[n][0]],
                n not in parents.values(),
            )
            for n in root_and_depth
        ]
        + [("other", 5, 5, 0, 1, True)],
    )


def test_apply_reports_matches_sequential_updates_and_is_idempotent(spark, ledger):
    rng = random.Random(2)
    expected = {
        partition_id: make_partition_record(1, partition_id, "NOT_STARTED", "initial")
        for partition_id in range(40)
    }
    ledger.record(partitions=list(expected.values()))
    progress_reports = []
    for update_seq in range(100):
        status = rng.choice([None, "STARTED", "PASS", "started"])
        run_info = rng.choice([None, f"text {update_seq}"])
        reported_at = rng.choice([None, timestamp_at(-update_seq)])
        report = make_partition_record(
            1,
            rng.randrange(45),
            status,
            run_info,
            update_seq=update_seq,
            reported_at=reported_at,
        )
        progress_reports += [report] * rng.randint(1, 2)
        if status and (row := expected.get(report["partition_id"])):
            row |= (
                {"start_time": reported_at}
                if status == "STARTED"
                else {"run_info": run_info}
            )
            row["status"] = status
    for _ in range(2):
        updates.apply_reports(ledger, frame(spark, "ledger_updates", progress_reports))
        assert_rows_equal(
            ledger.partitions.read(), frame(spark, "ledger_details", expected.values())
        )


def test_only_finished_runs_are_ended_and_their_counts_validate(spark, ledger):
    run_info = "rows_written=10,rows_skipped=1,mode=COPY"
    ledger.record(
        [run(1), run(2), run(3), run(4, "NOT_STARTED")],
        [
            make_partition_record(1, 0, "PASS", run_info),
            make_partition_record(1, 1, "FAIL", run_info),
            make_partition_record(2, 0, None),
            make_partition_record(4, 0, "PASS"),
        ],
    )
    late_update_df = frame(
        spark, "ledger_updates", [make_partition_record(1, 1, "PASS", update_seq=1)]
    )
    updates.end_finished_runs(ledger, late_update_df, timestamp_at(5))
    runs_df = ledger.runs.read()
    assert_rows_equal(
        runs_df.select("run_id", "status", "end_time"),
        [
            (1, "ENDED", timestamp_at(5)),
            (2, "STARTED", None),
            (3, "STARTED", None),
            (4, "NOT_STARTED", None),
        ],
    )
    validation_df = reports.count_validation(runs_df, ledger.partitions.read())
    assert_rows_equal(validation_df, [("t", 1, 11, 10, 1, 0, "match", 10, True)])


def test_start_resume_runs_is_atomic(ledger):
    failed_partitions = [
        make_partition_record(1, 0, "FAIL"),
        make_partition_record(2, 7, "FAIL"),
        make_partition_record(9, 0, "FAIL"),
    ]
    ledger.record([run(1), run(2, None)], failed_partitions)
    layouts_before = ledger.store.layouts()
    with pytest.raises(DuplicateRunError):
        resume.start_resume_runs(ledger, timestamp_at(9), run_id=1)
    assert ledger.store.layouts() == layouts_before
    assert resume.start_resume_runs(ledger, timestamp_at(9)) == 10
    resumed_run = ledger.find_run("t")
    assert (resumed_run.run_id, resumed_run.prev_run_id, resumed_run.status) == (
        10,
        2,
        "STARTED",
    )
    assert ledger.pending_buckets(resumed_run, 16) == [7]


def test_all_buckets_are_pending_when_run_is_unknown_or_not_started(ledger):
    ledger.record([run(1, "NOT_STARTED")], [make_partition_record(1, 0, "PASS")])
    assert ledger.pending_buckets(ledger.find_run("t", 1), 3) == [0, 1, 2]
    assert ledger.pending_buckets(ledger.find_run("t", 2), 3) == [0, 1, 2]


def test_partition_is_stalled_only_when_timeout_is_exceeded(spark):
    progress_reports = [
        make_partition_record(1, 0, "PASS", reported_at=timestamp_at(1000)),
        make_partition_record(1, 1, "STARTED", reported_at=timestamp_at(200)),
        make_partition_record(
            1,
            2,
            "STARTED",
            "rows_written=1 rows_written=2",
            reported_at=timestamp_at(199.5),
        ),
        make_partition_record(1, 3, "PASS", reported_at=timestamp_at(10)),
        make_partition_record(1, 3, "STARTED", reported_at=timestamp_at(5)),
        make_partition_record(1, 4, None, reported_at=timestamp_at(9999)),
    ]
    sequenced_reports = [
        report | {"update_seq": update_seq}
        for update_seq, report in enumerate(progress_reports)
    ]
    stalled_df = updates.stalled_partitions(
        frame(spark, "ledger_updates", sequenced_reports)
    )
    assert_rows_equal(stalled_df, [("t", 1, 2, 2, timestamp_at(199.5), 800, 2)])


def test_negative_run_duration_is_clamped_to_zero(spark):
    runs_df = frame(
        spark,
        "ledger_runs",
        [
            run(1, end_time=timestamp_at(-5)),
            run(2),
            run(3, end_time=timestamp_at(59.9)),
        ],
    )
    report_df = reports.run_report(runs_df, frame(spark, "ledger_details", []))
    assert_rows_equal(
        report_df.select(
            "run_id", "passed", "elapsed_seconds", "rows_per_sec", "duration_text"
        ),
        [(1, 0, 0, 0.0, "0s"), (2, 0, None, None, None), (3, 0, 59, 0.0, "59s")],
    )


def test_run_duration_predictions_are_accurate_and_deterministic(spark, data_root):
    rows = jobs.learn_run_duration(spark, str(data_root / "sf0.1")).collect()
    assert len(rows) > 50
    assert (
        median(abs(row.predicted_seconds / row.actual_seconds - 1) for row in rows)
        < 0.2
    )
    assert_rows_equal(jobs.learn_run_duration(spark, str(data_root / "sf0.1")), rows)


def test_duration_model_is_robust_to_outliers_and_requires_training_data(spark):
    row_counts = {run_id: 1000 * run_id**2 for run_id in range(1, 101)}
    elapsed_seconds = {
        run_id: 5 + row_count / 2000 for run_id, row_count in row_counts.items()
    } | {3: 9e5, 95: 1}
    runs = [
        run(run_id, "ENDED", end_time=timestamp_at(elapsed_seconds[run_id]))
        for run_id in row_counts
    ]
    runs.append(run(0, "ENDED", start_time=timestamp_at(60), end_time=timestamp_at(70)))
    run_info_by_id = {
        run_id: f"rows_written={row_count}"
        for run_id, row_count in (row_counts | {0: 2_000_000}).items()
    }
    details = [
        make_partition_record(run_id, 0, "PASS", run_info)
        for run_id, run_info in run_info_by_id.items()
    ]
    ledger_dfs = frame(spark, "ledger_runs", runs), frame(
        spark, "ledger_details", details
    )
    predicted = (
        durations.backtest(*ledger_dfs, learn_before=timestamp_at(1))
        .first()
        .predicted_seconds
    )
    assert predicted == pytest.approx(1005, rel=0.1)
    untrained_predictions_df = durations.backtest(
        *ledger_dfs, learn_before=START_TIME
    ).select("predicted_seconds")
    assert_rows_equal(untrained_predictions_df, [(None,)] * 101)
