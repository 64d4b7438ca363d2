"""Predefined load jobs for the collections in a data directory, mostly configured in ``loads/``.

No job modifies the data directory. Targets and the ledger are written under ``work_dir``, which
defaults to a new directory in ``spark.checkpoint.dir``.
"""

from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from docferry.datasets import (
    PURCHASES,
    TRANSACTION_KEY,
    read_mapped_transactions,
    read_purchase_lines,
)
from docferry.functions.columns import alias_columns
from docferry.functions.keys import DEFAULT_BUCKETS, key_bucket
from docferry.ledger.states import PASS, RUN_KEY
from docferry.ledger.store import Ledger
from docferry.ledger.updates import attempt_reports
from docferry.logs.ingest import log_file
from docferry.operators.mapping import FlatMapping
from docferry.operators.screening import (
    NULL_KEY,
    POSITION,
    REASON,
    drop_metadata_columns,
)
from docferry.plans import collections
from docferry.plans.drill import FaultInjectionRun, run_interrupted_load
from docferry.plans.load import DUPLICATE_KEY, LoadPlan, LoadRun, run_load
from docferry.plans.repair import repair
from docferry.plans.report import LoadReport
from docferry.plans.settings import Settings, read_settings
from docferry.sinks.embedded import embedded_url
from docferry.sinks.table_store import Layout, TableStore
from docferry.sinks.target import TableTarget, WriteMode
from docferry.sources.tables import SCHEMAS, read_table, table_path
from docferry.storage import Folder, create_local_df, work_folder

SETTINGS_DIR = Path(__file__).parent / "loads"
URL_OPTION = "spark.docferry.database.url"


def _resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    return work_dir or work_folder(spark, "load")


def _open_store_and_ledger(
    spark: SparkSession, work_dir: str | None
) -> tuple[TableStore, Ledger]:
    base_dir = _resolve_work_dir(spark, work_dir)
    return TableStore(spark, f"{base_dir}/target"), Ledger(spark, f"{base_dir}/ledger")


def _read_job_settings(
    spark: SparkSession,
    name: str,
    data_dir: str,
    work_dir: str | None,
    **extra_vars: object,
) -> Settings:
    variables = {
        "data_dir": data_dir,
        "work_dir": _resolve_work_dir(spark, work_dir),
        **extra_vars,
    }
    return read_settings(SETTINGS_DIR / f"{name}.toml", variables)


def _run_configured_load(
    spark: SparkSession, name: str, data_dir: str, work_dir: str | None
) -> DataFrame:
    """Run the load defined by a bundled settings file and return the target rows."""
    settings = _read_job_settings(spark, name, data_dir, work_dir)
    settings.run(spark).require_success()
    return settings.target.connect(spark).read()


def migrate_flat_full(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Truncate the target, load all transactions as flat columns, and validate the result."""
    return _run_configured_load(spark, "transactions_flat", data_dir, work_dir)


def migrate_document_full(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Truncate the target and load each transaction unchanged as a key and a JSON document."""
    return _run_configured_load(spark, "transactions_document", data_dir, work_dir)


def migrate_document_lossless(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the payments as JSON, preserving nulls, microseconds, large integers and bytes."""
    return _run_configured_load(spark, "payments_document", data_dir, work_dir)


def migrate_filtered_projection(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load only the transactions and fields selected by a filter and projection pipeline."""
    return _run_configured_load(spark, "transactions_paid", data_dir, work_dir)


def migrate_with_audit_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the transactions with constant audit columns, parsed from their configured strings."""
    return _run_configured_load(spark, "transactions_audited", data_dir, work_dir)


def migrate_composite_key(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the payments with a composite key, keeping the first row for each key."""
    return _run_configured_load(spark, "payments_by_entry", data_dir, work_dir)


def migrate_flat_replace(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a copy of the flat target, keeping the last row for each key."""
    return _run_configured_load(spark, "feed_replace", data_dir, work_dir)


def migrate_flat_insert_ignore(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert the first row for each new key in the feed into a copy of the flat target."""
    return _run_configured_load(spark, "feed_insert_ignore", data_dir, work_dir)


def migrate_export_document_replace(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the exported purchases verbatim into a copy of their document table."""
    return _run_configured_load(spark, "purchases_document", data_dir, work_dir)


def migrate_flat_append_strict(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the transactions to a copy of the flat target; buckets with a key conflict fail.

    On a conflict, the ledger and the log report the run as failed, but the table is still
    returned. Any other error is raised.
    """
    settings = _read_job_settings(spark, "transactions_append", data_dir, work_dir)
    report = settings.run(spark)
    if not all(
        error.startswith(DUPLICATE_KEY) for error in report.outcome.failed.values()
    ):
        report.require_success()
    return settings.target.connect(spark).read()


def migrate_resume_from_ledger(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume the latest recorded transactions load, using copies of the ledger and target."""
    work_dir = _resolve_work_dir(spark, work_dir)
    ledger_paths = table_path(data_dir, "ledger_runs"), table_path(
        data_dir, "ledger_details"
    )
    # Create the copy at the ledger path that the settings point to.
    Ledger(spark, f"{work_dir}/ledger", *ledger_paths)
    return _run_configured_load(spark, "transactions_resume", data_dir, work_dir)


def migrate_run_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new keys into a copy of the flat target and return the run's counters."""
    settings = _read_job_settings(spark, "feed_insert_ignore", data_dir, work_dir)
    target = settings.target.connect(spark)
    before_df = target.read()
    report = settings.run(spark)
    counters = {
        "rows_read": report.rows_read,
        "null_keys": report.counts.set_aside[NULL_KEY],
        "duplicates": report.counts.duplicates,
        "rows_skipped": report.counts.skipped,
        "rows_written": report.counts.written,
        "partitions_completed": len(report.outcome.passed),
        "partitions_failed": len(report.outcome.failed),
    }
    signed_rows_df = (
        target.read().selectExpr("1 AS sign").union(before_df.selectExpr("-1"))
    )
    return signed_rows_df.agg(
        *alias_columns(
            **{name: f"{count}L" for name, count in counters.items()},
            target_rows="count_if(sign > 0)",
            counts_match=f"nvl(sum(sign), 0) = {report.rows_read - report.counts.skipped}",
        )
    )


def migrate_stop_and_resume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Interrupt a transactions load after ten buckets, then resume it from the ledger."""
    settings = _read_job_settings(spark, "transactions_in_waves", data_dir, work_dir)
    return _stop_and_resume(
        spark, settings, completed=range(10), failing=10, stopped=11
    )


def migrate_by_key_ranges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the transactions by ID range, interrupt after twelve ranges, then resume the rest."""
    settings = _read_job_settings(spark, "transactions_by_range", data_dir, work_dir)
    return _stop_and_resume(spark, settings, completed=range(12), stopped=12)


def _stop_and_resume(
    spark: SparkSession, settings: Settings, **fault_options
) -> DataFrame:
    source_df = settings.source.read(spark)
    target = settings.target.connect(spark)
    initial_plan = replace(settings.plan, run_id=1, constants={"migration_run_id": 1})
    run_interrupted_load(
        source_df, initial_plan, target, settings.ledger(spark), **fault_options
    )
    resume_plan = replace(
        settings.plan, run_id=2, constants={"migration_run_id": 2}, resume=1
    )
    replace(settings, plan=resume_plan).run(spark).require_success()
    return target.read()


def migrate_with_retries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the transactions with three injected failures and return the reports of all attempts.

    The run log is written to ``migration.log`` next to the target and ledger.
    """
    work_dir = _resolve_work_dir(spark, work_dir)
    settings = _read_job_settings(spark, "transactions_retried", data_dir, work_dir)
    source_df = settings.source.read(spark)
    plan = settings.plan
    target = settings.target.connect(spark)
    ledger = settings.ledger(spark)
    with log_file(Folder(spark, work_dir), "migration.log") as run_log:
        run = FaultInjectionRun(
            source_df, plan, target, ledger, run_log, failures={3: 1, 10: 2}
        )
        run.complete().require_success()
    target_df = target.read()
    bucket = key_bucket(target_df.schema, plan.key, plan.buckets).cast("bigint")
    counts_df = target_df.groupBy(bucket.alias("partition_id")).count()
    reports_df = attempt_reports(ledger.progress.read()).join(
        counts_df, "partition_id", "left"
    )
    stored_rows = alias_columns(
        stored_rows=f"IF(status = '{PASS}', nvl(count, 0), NULL)"
    )
    return reports_df.select("*", *stored_rows).drop(*RUN_KEY, "token_min", "count")


def migrate_export_flat_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the exported purchases into typed columns; return each line's values or skip reason."""
    store, ledger = _open_store_and_ledger(spark, work_dir)
    plan = LoadPlan(
        "purchases",
        PURCHASES,
        key=["id"],
        mode=WriteMode.REPLACE,
        order_by="line_no",
        snapshot_source=True,
    )
    run = LoadRun(
        read_purchase_lines(spark, data_dir),
        plan,
        TableTarget(store, "purchases"),
        ledger,
    )
    run.complete().require_success()
    value_exprs = {
        name: f"IF({REASON} IS NULL, {name}, NULL)"
        for name in drop_metadata_columns(run.screened).columns
    }
    return run.screened.select(
        *alias_columns(line_no=POSITION, **value_exprs, skip_reason=REASON)
    )


def migrate_export_insert_ignore(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each exported collection into a document table, keeping the first line for each ID."""
    store, ledger = _open_store_and_ledger(spark, work_dir)
    lines_df = read_table(spark, data_dir, "raw_docs")
    reports = collections.load_collections(
        lines_df, store, ledger, WriteMode.INSERT_IGNORE
    )
    for report in reports.values():
        report.require_success()
    return collections.read_documents(store)


def migrate_all_collections(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Migrate a full export using its field mappings and return a summary row per collection."""
    results = collections.migrate_database(
        read_table(spark, data_dir, "raw_docs"),
        read_table(spark, data_dir, "field_mappings"),
        *_open_store_and_ledger(spark, work_dir),
    )
    rows = []
    for result in results:
        report = result.report or LoadReport(result.name, run_id=0)
        rows.append(
            {
                "coll_name": result.name,
                "mapping_mode": "FLAT" if result.flat else "DOCUMENT",
                "outcome": "REJECTED" if result.rejection else "LOADED",
                "rows_read": report.require_success().rows_read,
                "rows_skipped": report.counts.set_aside.total(),
                "rows_stored": report.counts.written,
            }
        )
    string_fields = "coll_name string, mapping_mode string, outcome string"
    return create_local_df(
        spark,
        rows,
        f"{string_fields}, rows_read long, rows_skipped long, rows_stored long",
    )


def migrate_to_database(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    url: str | None = None,
    hosts: str = "node-1,node-2,node-3",
    isolation: str = "READ_COMMITTED",
    batch_size: int = 1000,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Write the mapped transactions to a database and return the resulting table.

    The JDBC ``url`` defaults to ``spark.docferry.database.url``; its ``{host}`` placeholder is
    replaced with each of the hosts. Without a URL, this is a local test run in which all hosts
    resolve to the same embedded database.
    """
    connection_options = {
        "hosts": hosts,
        "isolation": isolation,
        "batch_size": batch_size,
    }
    settings = _read_database_settings(
        spark,
        "transactions_to_database",
        data_dir,
        work_dir,
        url,
        buckets=buckets,
        **connection_options,
    )
    settings.run(spark).require_success()
    return settings.target.connect(spark).read()


def migrate_database_replace(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    url: str | None = None,
    hosts: str = "node-1,node-2,node-3",
) -> DataFrame:
    """Seed a database table from the flat target, upsert the feed into it, and read it back.

    See :func:`migrate_to_database` for ``url`` and ``hosts``.
    """
    settings = _read_database_settings(
        spark, "feed_to_database", data_dir, work_dir, url, hosts=hosts
    )
    target = settings.target.connect(spark)
    ledger = settings.ledger(spark)
    seed_plan = LoadPlan(
        "store.txn_target",
        FlatMapping(),
        key=TRANSACTION_KEY,
        truncate=True,
        unique_keys=True,
        buckets=settings.plan.buckets,
    )
    run_load(
        read_table(spark, data_dir, "txn_target"), seed_plan, target, ledger
    ).require_success()
    settings.run(spark).require_success()
    return target.read()


def _read_database_settings(
    spark: SparkSession,
    name: str,
    data_dir: str,
    work_dir: str | None,
    url: str | None,
    **extra_vars,
) -> Settings:
    work_dir = _resolve_work_dir(spark, work_dir)
    url = (
        url
        or spark.conf.get(URL_OPTION, None)
        or embedded_url(spark, f"{work_dir}/embedded")
    )
    return _read_job_settings(spark, name, data_dir, work_dir, url=url, **extra_vars)


def repair_target(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile a copy of the flat target with the transactions, changing only rows that differ."""
    table = TableStore(spark, f"{_resolve_work_dir(spark, work_dir)}/target").table(
        "transactions"
    )
    original_path = table_path(data_dir, "txn_target")
    layout = Layout.of(SCHEMAS["txn_target"], TRANSACTION_KEY, copy_of=original_path)
    table.store.create({table.name: layout})
    repair(read_mapped_transactions(spark, data_dir), table, {"created_by": "REPAIR"})
    return table.read()
