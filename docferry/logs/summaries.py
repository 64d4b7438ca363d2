"""Recover final run metrics from logs, for loads whose ledger is missing or was disabled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns
from docferry.functions.matching import extract_group
from docferry.logs.lines import parse_run_start
from docferry.operators.ordering import with_previous_value

# Output column -> (label in the run summary, SQL type).
_METRICS = {
    "rows_read": ("Rows Read", "bigint"),
    "rows_written": ("Rows Written", "bigint"),
    "rows_skipped": ("Rows Skipped", "bigint"),
    "elapsed_seconds": ("Elapsed Time", "bigint"),
    "rows_per_sec": ("Throughput", "double"),
}
# Groups: label, number.
_METRIC_LINE = r"\A  ([A-Za-z ]+): (\d+(?:\.\d+)?)"


def run_summaries(lines: DataFrame) -> DataFrame:
    """Return one row per run start, with the metrics logged before the file's next run start.

    Metrics are null for a run that logged no summary. ``counts_match`` indicates whether rows
    written equals rows read minus rows skipped.
    """
    text = F.col("line_text")
    events = lines.filter(
        text.contains("Initialized run ") | text.startswith("  ")
    ).select(
        "log_file",
        "line_no",
        *alias_columns(
            started=parse_run_start(text),
            label=extract_group(text, _METRIC_LINE),
            number=extract_group(text, _METRIC_LINE, 2),
        ),
    )
    metrics = {
        name: f"max_by(try_cast(number AS {sql_type}), line_no) FILTER (WHERE label = '{label}')"
        for name, (label, sql_type) in _METRICS.items()
    }
    return (
        with_previous_value(
            events, "earlier", F.col("started"), ["log_file"], F.col("line_no")
        )
        .withColumn("run", F.coalesce("started", "earlier"))
        .filter("run IS NOT NULL")
        .groupBy("log_file", "run.run_line", "run.table_name", "run.run_id")
        .agg(*alias_columns(**metrics))
        .withColumn("counts_match", F.expr("rows_written = rows_read - rows_skipped"))
    )
