"""Ledger reports. Partitions are aggregated to one row per run before any join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import first_matching_label, alias_columns
from docferry.functions.humanize import duration_text
from docferry.functions.matching import (
    match_failure_causes,
    number_after,
    number_after_last,
)
from docferry.ledger.states import (
    ENDED,
    FAIL,
    NOT_STARTED,
    PASS,
    RUN_KEY,
    STARTED,
    committed_rows,
    elapsed_seconds,
)

_STATUS_COLUMNS = {
    "not_started": NOT_STARTED,
    "started": STARTED,
    "passed": PASS,
    "failed": FAIL,
}


def run_report(runs: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return each run's partition counts by status, rows written, duration and throughput."""
    counts = {
        name: f"count_if(status = '{status}')"
        for name, status in _STATUS_COLUMNS.items()
    }
    counts["other_status"] = f"count(*) - {' - '.join(counts.values())}"
    rows_written = F.sum(committed_rows())
    totals = partitions.groupBy(*RUN_KEY).agg(
        *alias_columns(**counts, rows_written=rows_written)
    )
    return (
        runs.join(totals, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            *counts,
            "rows_written",
            *alias_columns(elapsed_seconds=elapsed_seconds()),
        )
        .fillna(0, [*counts, "rows_written"])
        .select(
            "*",
            *alias_columns(
                rows_per_sec="IF(elapsed_seconds = 0, 0, rows_written / elapsed_seconds)",
                duration_text=duration_text(F.col("elapsed_seconds")),
            ),
        )
    )


def count_validation(runs: DataFrame, partitions: DataFrame) -> DataFrame:
    """Reconcile each ended run's row counters with each other and with its partition totals."""
    summary = F.col("run_info")
    counters = runs.filter(f"status = '{ENDED}'").select(
        *RUN_KEY,
        *alias_columns(
            rows_read=number_after(summary, "Rows Read: "),
            rows_written=number_after(summary, "Rows Written: "),
            rows_skipped=number_after(summary, "Rows Skipped: "),
        ),
    )
    passed = partitions.filter(f"status = '{PASS}'").groupBy(*RUN_KEY)
    verdict_expr = """
        CASE WHEN difference = 0 THEN 'match' WHEN difference > 0 THEN 'duplicates_or_retries'
        WHEN difference < 0 THEN 'write_failures' ELSE 'unknown' END"""
    return (
        counters.withColumn(
            "difference", F.expr("rows_written - (rows_read - rows_skipped)")
        )
        .withColumn("verdict", F.expr(verdict_expr))
        .join(
            passed.agg(*alias_columns(partition_rows=F.sum(committed_rows()))),
            RUN_KEY,
            "left",
        )
        .fillna(0, "partition_rows")
        .withColumn("partitions_agree", F.expr("partition_rows = rows_written"))
    )


def partition_balance(partitions: DataFrame) -> DataFrame:
    """Measure each run's skew across the passed partitions that report a row count.

    ``imbalance`` is the ratio of the largest partition's row count to the mean. A run waits for
    its largest partition, so this approximates the speedup from splitting the source evenly.
    """
    sizes = partitions.withColumn("size", committed_rows()).filter("size IS NOT NULL")
    return sizes.groupBy(*RUN_KEY).agg(
        *alias_columns(
            partition_count="count(*)",
            rows_written="sum(size)",
            smallest_rows="min(size)",
            largest_rows="max(size)",
            largest_partition="max(struct(size, partition_id)).partition_id",
            imbalance="try_divide(max(size), avg(size))",
        )
    )


def failures_by_cause(partitions: DataFrame) -> DataFrame:
    """Count failed partitions and rolled-back rows by table and failure cause."""
    run_info = F.col("run_info")
    failures = partitions.filter(f"status = '{FAIL}'").withColumns(
        {
            "cause": F.coalesce(
                first_matching_label(match_failure_causes(run_info)), F.lit("other")
            ),
            "lost_rows": number_after_last(run_info, "rows_written="),
        }
    )
    return failures.groupBy("table_name", "cause").agg(
        *alias_columns(
            failures="count(*)",
            runs="count(DISTINCT run_id)",
            partition_count="count(DISTINCT token_min, partition_id)",
            rows_rolled_back="nvl(sum(lost_rows), 0)",
            last_run_id="max(run_id)",
        )
    )
