"""Helpers for creating a Spark session and running concurrent actions on an existing one."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

DEFAULTS = {
    "spark.ui.enabled": "false",
    # The progress bar would interleave with log output.
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One open writer per outcome lets a load task write its rows without sorting them.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Create a Spark session, or return the active one.

    The defaults only affect performance and display: every job returns the same result on a
    caller-provided session.
    """
    options = {**DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("docferry").config(map=options).getOrCreate()


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], object], at_once: int = CONCURRENT_JOBS
) -> list:
    """Run independent Spark actions concurrently, so that small jobs share the cluster."""
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inherit_context(action)) for action in actions]
    return [future.result() for future in futures]
