"""Ledger key columns, status values and counter parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docferry.functions.matching import extract_number

RUN_KEY = ["table_name", "run_id"]
PARTITION_KEY = [*RUN_KEY, "token_min", "partition_id"]

NOT_STARTED = "NOT_STARTED"
STARTED = "STARTED"
PASS = "PASS"
FAIL = "FAIL"
ENDED, FAILED = "ENDED", "FAILED"
RUN_TYPE = "MIGRATE"

# SQL predicates for partitions that must be loaded on resume, and for runs that can be resumed.
IS_PENDING = f"status IN ('{NOT_STARTED}', '{STARTED}', '{FAIL}')"
HAS_BEGUN = f"status IS DISTINCT FROM '{NOT_STARTED}'"

# End-of-run summary. Uses printf-style placeholders so both Python and Spark can format it.
SUMMARY_TEMPLATE = """
Migration Metrics:
  Rows Read: %d
  Rows Written: %d
  Rows Skipped: %d
  Partitions Completed: %d
  Partitions Failed: %d
  Elapsed Time: %d seconds
  Throughput: %.2f rows/sec
"""


def extract_counter(name: str) -> Column:
    """Extract a counter such as ``rows_written`` from a partition's ``run_info``; null if absent."""
    return extract_number(F.col("run_info"), rf"{name}=(\d+)")


def committed_rows() -> Column:
    """Return the rows written by a partition, or null unless it passed and reported a count."""
    return F.when(F.expr(f"status = '{PASS}'"), extract_counter("rows_written"))


def elapsed_seconds() -> Column:
    """Return a run's duration in whole seconds, clamped at 0; null if either timestamp is null."""
    micros = "unix_micros(end_time) - unix_micros(start_time)"
    return F.expr(f"IF({micros} < 0, 0, ({micros}) DIV 1000000)")
