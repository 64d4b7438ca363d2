"""The command line: run a load from its settings, run a ready-made job, or inspect the results."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from time import gmtime

from pyspark.sql import DataFrame, SparkSession

from docferry.catalog import all_jobs
from docferry.functions.csv import CsvDialect
from docferry.ledger import chains, reports, resume, updates
from docferry.ledger.store import PARTITIONS, PROGRESS, RUNS, Ledger
from docferry.logs import diagnosis, partitions
from docferry.logs.error_groups import error_groups
from docferry.logs.ingest import ingest_logs
from docferry.logs.lines import LINE_FORMAT, TIME_FORMAT
from docferry.logs.records import parse_records
from docferry.logs.summaries import run_summaries
from docferry.plans.collections import load_collections
from docferry.plans.repair import repair
from docferry.plans.settings import Settings, read_settings
from docferry.reconcile.rows import diff_rows
from docferry.session import build_session
from docferry.sinks.csv_files import csv_records, write_records
from docferry.sinks.table_store import TableStore
from docferry.sinks.target import format_write_error
from docferry.sources.text_files import read_export, read_logs
from docferry.streaming.loads import stream_load

log = logging.getLogger(__name__)

LOG_REPORTS = {
    "diagnosis": diagnosis.diagnose,
    "verbosity": diagnosis.verbosity,
    "excerpts": diagnosis.excerpts,
    "records": parse_records,
    "summaries": run_summaries,
    "timings": partitions.partition_timings,
    "hosts": partitions.host_failures,
    "overlap": partitions.sample_key_overlap,
    "errors": error_groups,
}
# Each report with the tables that it reads.
LEDGER_REPORTS = {
    "runs": (reports.run_report, RUNS, PARTITIONS),
    "counts": (reports.count_validation, RUNS, PARTITIONS),
    "pending": (resume.pending_partitions, RUNS, PARTITIONS),
    "coverage": (chains.chain_coverage, RUNS, PARTITIONS),
    "balance": (reports.partition_balance, PARTITIONS),
    "failures": (reports.failures_by_cause, PARTITIONS),
    "attempts": (updates.attempt_reports, PROGRESS),
    "stalled": (updates.stalled_partitions, PROGRESS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 0 on success, 1 on any failure."""
    arguments = _build_parser().parse_args(argv)
    _configure_logging(arguments.verbose)
    try:
        arguments.command(arguments)
    except Exception as error:
        log.error(
            "Command failed: %s", format_write_error(error), exc_info=arguments.verbose
        )
        return 1
    return 0


def _load(arguments: argparse.Namespace) -> None:
    """Run the load that a settings file describes."""
    spark, settings = _load_session_and_settings(arguments)
    settings.run(spark).require_success()


def _stream(arguments: argparse.Namespace) -> None:
    """Load what has arrived in a settings file's source since this command last ran."""
    spark, settings = _load_session_and_settings(arguments)
    source = settings.source.read_stream(spark)
    table = settings.target.stored_table(spark)
    writer = stream_load(source, settings.plan, table, settings.target.copy_of)
    writer.trigger(availableNow=True).start().awaitTermination()


def _compare(arguments: argparse.Namespace) -> None:
    """List the keys on which a settings file's target differs from its source."""
    spark, settings = _load_session_and_settings(arguments)
    source = settings.source.read(spark)
    target = settings.target.connect(spark)
    plan = settings.plan.with_key(source, target)
    expected = plan.expected_rows(source)
    _show_or_write(diff_rows(expected, target.read_like(expected), plan.key), arguments)


def _repair(arguments: argparse.Namespace) -> None:
    """Insert, update and delete rows until a settings file's target equals its source."""
    spark, settings = _load_session_and_settings(arguments)
    table = settings.target.stored_table(spark)
    plan = replace(settings.plan, key=table.layout.key)
    repair(plan.expected_rows(settings.source.read(spark)), table, plan.constants)


def _load_session_and_settings(
    arguments: argparse.Namespace,
) -> tuple[SparkSession, Settings]:
    settings = read_settings(arguments.settings, dict(arguments.set))
    return build_session(settings.spark_options), settings


def _collections(arguments: argparse.Namespace) -> None:
    """Upsert a folder of JSON-lines files into one document table per collection."""
    spark = build_session()
    store = TableStore(spark, arguments.target)
    ledger = Ledger(spark, arguments.ledger)
    for report in load_collections(
        read_export(spark, arguments.export), store, ledger
    ).values():
        report.require_success()


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in all_jobs().items():
        options = list(inspect.signature(job).parameters)[2:]
        print(name, *(f"[{option}]" for option in options))
        print("   ", inspect.getdoc(job).splitlines()[0])


def _run(arguments: argparse.Namespace) -> None:
    """Run a ready-made job on the tables in a data folder."""
    job = all_jobs()[arguments.job]
    options = {name: _parse_job_option(job, name, text) for name, text in arguments.set}
    _show_or_write(job(build_session(), arguments.data_dir, **options), arguments)


def _logs(arguments: argparse.Namespace) -> None:
    """Analyse log files."""
    _show_or_write(
        LOG_REPORTS[arguments.report](read_logs(build_session(), arguments.path)),
        arguments,
    )


def _ledger(arguments: argparse.Namespace) -> None:
    """Report on the runs in a ledger."""
    store = TableStore(build_session(), arguments.path)
    report, *tables = LEDGER_REPORTS[arguments.report]
    _show_or_write(report(*[store.table(name).read() for name in tables]), arguments)


def _crosscheck(arguments: argparse.Namespace) -> None:
    """Check that a ledger knows the partitions which log files show as completed."""
    spark = build_session()
    recorded = TableStore(spark, arguments.ledger).table(PARTITIONS).read()
    _show_or_write(
        partitions.ledger_crosscheck(read_logs(spark, arguments.logs), recorded),
        arguments,
    )


def _ingest(arguments: argparse.Namespace) -> None:
    """Load a log file, or a folder of them, into a table of numbered lines."""
    ingest_logs(
        arguments.logs,
        TableStore(build_session(), arguments.path).table(arguments.name),
    )


def _compact(arguments: argparse.Namespace) -> None:
    """Rewrite a table that many upserts have changed as one folder, which is faster to read."""
    TableStore(build_session(), arguments.path).table(arguments.name).compact()


def _table(arguments: argparse.Namespace) -> None:
    """Show a loaded table, or copy it out as plain Parquet."""
    _show_or_write(
        TableStore(build_session(), arguments.path).table(arguments.name).read(),
        arguments,
    )


def _csv(arguments: argparse.Namespace) -> None:
    """Write a loaded table as CSV files for a database's bulk load."""
    dialect = CsvDialect(**dict(arguments.set))
    rows = TableStore(build_session(), arguments.path).table(arguments.name).read()
    write_records(csv_records(rows, dialect), arguments.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docferry", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="log details and stack traces"
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *, settable: str = "", emits: bool = False, **positional
    ) -> None:
        """Add a command with ``positional`` arguments, each given with its choices, if any."""
        about = command.__doc__
        own = commands.add_parser(
            command.__name__.lstrip("_"), help=about, description=about
        )
        own.set_defaults(command=command)
        for name, choices in positional.items():
            own.add_argument(
                name, choices=choices, metavar="job" if name == "job" else None
            )
        if settable:
            how = {
                "action": "append",
                "default": [],
                "type": _assignment,
                "metavar": "NAME=VALUE",
            }
            own.add_argument("--set", help=settable, **how)
        if emits:
            own.add_argument(
                "--output", help="write all rows to this new Parquet folder"
            )

    variable = "a variable of the settings file"
    for command in (_load, _stream, _compare, _repair):
        add(command, settings=None, settable=variable, emits=command is _compare)
    add(_collections, export=None, target=None, ledger=None)
    add(_jobs)
    add(
        _run, job=all_jobs(), data_dir=None, settable="an option of the job", emits=True
    )
    add(_logs, report=LOG_REPORTS, path=None, emits=True)
    add(_ledger, report=LEDGER_REPORTS, path=None, emits=True)
    add(_crosscheck, logs=None, ledger=None, emits=True)
    add(_ingest, logs=None, path=None, name=None)
    add(_compact, path=None, name=None)
    add(_table, path=None, name=None, emits=True)
    add(
        _csv,
        path=None,
        name=None,
        folder=None,
        settable="delimiter, quote, escape or null_marker",
    )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not '{text}'")
    return name, value


def _parse_job_option(job: Callable, name: str, text: str) -> object:
    """An option's text as a value of the same type as its default."""
    parameters = inspect.signature(job).parameters
    if name not in list(parameters)[2:]:
        raise ValueError(
            f"{job.__name__} has no option {name}; it has {list(parameters)[2:]}"
        )
    default = parameters[name].default
    if isinstance(default, datetime):
        moment = datetime.fromisoformat(text)
        return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return json.loads(text) if isinstance(default, (int, float, Mapping)) else text


def _show_or_write(rows: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(50, truncate=100)


def _configure_logging(verbose: bool) -> None:
    """Log in the layout that the log analyses read."""
    logging.addLevelName(logging.WARNING, "WARN")
    logging.Formatter.converter = gmtime
    logging.basicConfig(format=LINE_FORMAT, datefmt=TIME_FORMAT)
    logging.getLogger("docferry").setLevel(logging.DEBUG if verbose else logging.INFO)
