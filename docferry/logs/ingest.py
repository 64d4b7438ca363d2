"""Write run logs and ingest log files into a table for analysis."""

import io
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from time import gmtime

from pyspark.sql import Column

from docferry.logs.lines import LINE_FORMAT, TIME_FORMAT
from docferry.sinks.table_store import Change, Layout, Table
from docferry.sources.tables import SCHEMAS
from docferry.sources.text_files import read_logs
from docferry.storage import Folder


@contextmanager
def log_file(folder: Folder, name: str) -> Iterator[logging.Logger]:
    """Yield a buffered run logger and write its output to a new file on shared storage on exit."""
    formatter = logging.Formatter(LINE_FORMAT, TIME_FORMAT)
    formatter.converter = gmtime
    handler = logging.StreamHandler(io.StringIO())
    handler.setFormatter(formatter)
    logger = logging.Logger("docferry.run", logging.INFO)
    logger.addHandler(handler)
    try:
        yield logger
    finally:
        folder.publish(name, handler.stream.getvalue().encode())


def ingest_logs(
    path: str,
    table: Table,
    path_to_name: Callable[[Column], Column] = lambda file: file,
) -> None:
    """Load a log file or a folder of logs into a table, creating the table if needed.

    ``path_to_name`` maps a file's path to its ``log_file`` value. Lines are upserted on
    (log_file, line_no), so logs can be re-ingested as they grow.
    """
    lines = read_logs(table.store.spark, path)
    staging_folder = table.store.stage(
        lines.withColumn("log_file", path_to_name(lines["log_file"]))
    )
    table.store.create(
        {table.name: Layout.of(SCHEMAS["load_logs"], ["log_file", "line_no"])}
    )
    operation = "patch" if table.layout.paths else "add"
    table.store.commit(Change(table.name, **{operation: [staging_folder]}))
