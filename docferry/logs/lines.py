"""Message formats for load logs, with patterns and helpers for parsing them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns
from docferry.functions.matching import extract_group, extract_number, contains_any
from docferry.functions.times import from_utc_ntz

# Python logging formats and the two partition completion messages.
LINE_FORMAT = (
    "%(asctime)s %(levelname)-5s [%(threadName)s] %(name)s:%(lineno)d - %(message)s"
)
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
COPY_COMPLETED = "Partition %d completed (COPY mode): %d rows written, %d rows skipped"
INSERT_COMPLETED = (
    "Partition %d completed (INSERT mode): %d rows processed, %d rows inserted,"
    " %d duplicates skipped"
)

# Regular expressions for log messages.
TIME = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
# Groups: run id, table.
RUN_START = r"Initialized run (\d+) for table ([^ ]+) with"
# Group: partition.
PARTITION_START = r"Partition (\d+): Starting execution"
PARTITION_END = r"Partition (\d+) completed \("
PARTITION_ERROR = r"Error executing partition (\d+):"
# Groups: partition, write mode, row count.
COMPLETION = r"Partition (\d+) completed \((INSERT|COPY) mode\): (\d+) rows"
# Groups: host, partition.
CONNECT = r"Connecting to host ([^ ]+) \(\d+/\d+\) for partition (\d+)"
# Groups: partition, keys.
KEY_SAMPLE = r"(?s)Partition (\d+) sample PKs \(first \d+\): (.*)"

# A log file or one-minute interval with more error lines than this is flagged.
ERROR_LIMIT = 10


def is_error(text: Column) -> Column:
    """Return whether a line contains an error keyword, regardless of its log level."""
    return contains_any(text, "error", "failed", "exception")


def parse_run_start(text: Column) -> Column:
    """Parse a run start line into a (run_line, table_name, run_id) struct; null for other lines."""
    run_fields = alias_columns(
        run_line="line_no",
        table_name=extract_group(text, RUN_START, 2),
        run_id=extract_number(text, RUN_START),
    )
    return F.when(text.rlike(RUN_START), F.struct(*run_fields))


def parse_log_timestamp(text: Column) -> Column:
    """Parse a line's leading UTC timestamp, returning null if it is missing or invalid."""
    return from_utc_ntz(extract_group(text, rf"\A{TIME}", 0).try_cast("timestamp_ntz"))
