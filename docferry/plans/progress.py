"""Track per-bucket row counts during a write."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.accumulators import AccumulatorParam
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.operators.screening import BUCKET, KNOWN, REASON
from docferry.shipping import ship_package

POLL_SECONDS = 1.0


class _CountsAccumulatorParam(AccumulatorParam):
    """Merges counters without mutating them, so another thread can safely read the total."""

    def zero(self, value: Counter) -> Counter:
        return Counter()

    def addInPlace(self, total: Counter, delta: Counter) -> Counter:
        return total + delta


@contextmanager
def watched(
    screened: DataFrame, tell: Callable[[Mapping[int, int]], None]
) -> Iterator[DataFrame]:
    """Yield the same rows, reporting per-bucket write progress to the ``tell`` callback.

    Write the rows inside the ``with`` block. Counts update only when a task completes, so failed
    tasks add nothing. Only the bucket ids and accepted flags are serialized to Python.
    """
    ship_package(screened.sparkSession)
    written_counts = screened.sparkSession.sparkContext.accumulator(
        Counter(), _CountsAccumulatorParam()
    )

    @F.arrow_udf("int")
    def count_rows(buckets: pa.Array, is_accepted: pa.Array) -> pa.Array:
        bucket_counts = buckets.filter(is_accepted).value_counts().to_pylist()
        written_counts.add(
            Counter({entry["values"]: entry["counts"] for entry in bucket_counts})
        )
        return buckets

    def poll() -> None:
        while not finished.wait(POLL_SECONDS):
            tell(written_counts.value)

    finished = threading.Event()
    poll_thread = threading.Thread(target=poll, name="load-progress", daemon=True)
    poll_thread.start()
    try:
        is_accepted = F.expr(f"{REASON} IS NULL AND NOT {KNOWN}")
        yield screened.withColumn(
            BUCKET, count_rows.asNondeterministic()(BUCKET, is_accepted)
        )
    finally:
        finished.set()
        poll_thread.join()
        tell(written_counts.value)
