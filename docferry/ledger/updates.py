"""Apply worker status reports, end finished runs and detect stalled partitions.

Reports are reduced with aggregations, so a partition with many reports does not cause skew and
duplicate deliveries have no effect.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns
from docferry.functions.matching import number_after_last
from docferry.ledger.states import (
    ENDED,
    PARTITION_KEY,
    PASS,
    RUN_KEY,
    STARTED,
    SUMMARY_TEMPLATE,
    extract_counter,
    elapsed_seconds,
)
from docferry.ledger.store import Ledger
from docferry.operators.dedupe import deduplicate_by_key
from docferry.operators.joins import skew_safe_join
from docferry.operators.ordering import with_row_number
from docferry.storage import materialize

NETWORK_TIMEOUT_SECONDS = 800


def apply_reports(ledger: Ledger, reports: DataFrame) -> None:
    """Merge status reports into the ledger's partitions, as if applied in arrival order.

    Every report updates ``status``. STARTED reports also set ``start_time``, and all others set
    ``run_info``. Reports with a null status or no matching ledger row are ignored.
    """
    is_started = f"status = '{STARTED}'"
    changes = (
        reports.filter("status IS NOT NULL")
        .groupBy(*PARTITION_KEY)
        .agg(
            *alias_columns(
                reported="max_by(status, update_seq)",
                start=f"max_by(struct(reported_at), update_seq) FILTER (WHERE {is_started})",
                result=f"max_by(struct(run_info), update_seq) FILTER (WHERE NOT {is_started})",
            )
        )
    )
    updated_columns = alias_columns(
        status="reported",
        start_time="IF(start IS NULL, start_time, start.reported_at)",
        run_info="IF(result IS NULL, run_info, result.run_info)",
    )
    matched = ledger.partitions.read().join(changes, PARTITION_KEY)
    ledger.record(
        partitions=matched.select(*PARTITION_KEY, "token_max", *updated_columns)
    )


def end_finished_runs(ledger: Ledger, reports: DataFrame, now: datetime) -> DataFrame:
    """Mark started runs as ended if all their partitions have passed, based on the latest reports.

    Returns the updated runs, along with partitions_completed, rows_written and rows_skipped.
    """
    state_expr = "struct(status, run_info)"
    latest_reports = (
        reports.filter("status IS NOT NULL")
        .groupBy(*PARTITION_KEY)
        .agg(*alias_columns(reported=f"max_by({state_expr}, update_seq)"))
    )
    finished_runs = (
        ledger.partitions.read()
        .join(latest_reports, PARTITION_KEY, "left")
        .selectExpr(*RUN_KEY, f"nvl(reported, {state_expr}) AS current")
        .select(*RUN_KEY, "current.*")
        .groupBy(*RUN_KEY)
        .agg(
            *alias_columns(
                all_passed=f"every(status <=> '{PASS}')",
                partitions_completed="count(*)",
                rows_written=F.sum(extract_counter("rows_written")),
                rows_skipped=F.sum(extract_counter("rows_skipped")),
            )
        )
        .filter("all_passed")
        .drop("all_passed")
        .fillna(0, ["rows_written", "rows_skipped"])
    )
    duration_seconds = F.zeroifnull(elapsed_seconds())
    summary = F.format_string(
        SUMMARY_TEMPLATE,
        F.expr("rows_written + rows_skipped"),
        "rows_written",
        "rows_skipped",
        "partitions_completed",
        F.lit(0),
        duration_seconds,
        F.zeroifnull(F.try_divide("rows_written", duration_seconds)),
    )
    ended_runs = materialize(
        ledger.runs.read()
        .filter(f"status = '{STARTED}'")
        .join(finished_runs, RUN_KEY)
        .withColumns({"status": F.lit(ENDED), "end_time": F.lit(now)})
        .withColumn("run_info", summary),
        "ended-runs",
    )
    ledger.record(runs=ended_runs)
    return ended_runs


def attempt_reports(reports: DataFrame) -> DataFrame:
    """Return each report's ``attempt``, ``report_no`` within it (both 1-based) and rows written.

    An attempt begins with a STARTED report that has no counters. The input must be deduplicated.
    """
    is_attempt_start = f"status = '{STARTED}' AND run_info IS NULL"
    numbered_reports = with_row_number(reports, "place", PARTITION_KEY, ["update_seq"])
    window = Window.partitionBy(*PARTITION_KEY).orderBy("place")
    attempts = numbered_reports.filter(is_attempt_start).select(
        *PARTITION_KEY,
        *alias_columns(
            attempt=F.row_number().over(window), following=F.lead("place").over(window)
        ),
        *alias_columns(first="place"),
    )
    rows_written = number_after_last(F.col("run_info"), "rows_written=")
    return (
        skew_safe_join(numbered_reports, attempts, PARTITION_KEY)
        .filter("place >= first AND (following IS NULL OR place < following)")
        .withColumns(
            {
                "report_no": F.expr("int(place - first + 1)"),
                "rows_written": rows_written,
            }
        )
        .select(*PARTITION_KEY, "attempt", "report_no", "status", "rows_written")
    )


def stalled_partitions(
    reports: DataFrame, timeout_seconds: int = NETWORK_TIMEOUT_SECONDS
) -> DataFrame:
    """Return the partitions whose latest report is STARTED and older than the timeout.

    Age is measured from the latest report overall, so the result is independent of query time.
    """
    valid_reports = reports.filter("status IS NOT NULL AND reported_at IS NOT NULL")
    as_of = valid_reports.agg(F.max("reported_at")).scalar()
    latest = deduplicate_by_key(
        valid_reports, PARTITION_KEY, F.struct("reported_at", "update_seq")
    )
    return (
        latest.withColumn(
            "silence", F.unix_micros(as_of) - F.unix_micros("reported_at")
        )
        .filter(f"status = '{STARTED}' AND silence > {timeout_seconds * 1_000_000}")
        .select(
            *PARTITION_KEY,
            *alias_columns(
                last_reported_at="reported_at",
                silent_seconds="silence DIV 1000000",
                rows_written=F.zeroifnull(
                    number_after_last(F.col("run_info"), "rows_written=")
                ),
            ),
        )
    )
