"""Helpers for running vectorized code in Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.arrays import slice_by_weight
from docferry.llm.columns import with_struct_fields
from docferry.shipping import ship_package

# Intermediate arrays use tens of bytes per byte of text, so a task needs tens of megabytes.
SLICE_SIZE = 1 << 20

_PART_LENGTH = 1 << 16
_FAN_IN = 1024
_PARTIAL_SUMS = "start long, team int, packed binary"


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``SLICE_SIZE`` bytes or elements, never splitting a text or list."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_weight(length_fn(values).fill_null(0).to_numpy(), SLICE_SIZE)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], dict[str, object]],
) -> DataFrame:
    """Add the columns that ``compute`` derives from slices of ``input_col``, without a shuffle.

    Only ``input_col`` is sent to the Python workers. Each task gets its own copy of ``compute``.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values):
                yield pa.record_batch(compute(values[row_slice])).to_struct_array()

    ship_package(df.sparkSession)
    return with_struct_fields(df, F.arrow_udf(evaluate, schema)(input_col))


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[dict[str, object]]],
) -> DataFrame:
    """Map each partition's batches with ``compute``, which yields arrays keyed by column name."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: map(pa.record_batch, compute(batches)), schema)


def tree_aggregate(
    df: DataFrame,
    length: int,
    dtype: type,
    update: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Sum all batches into a fixed-length array; ``update`` adds a batch to it in place.

    Each task's accumulator is split into chunks, which are summed by a tree reduction across
    shuffles. Only the final total is collected to the driver.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, object]]:
        acc = np.zeros(length, dtype)
        for batch in batches:
            update(acc, batch)
        group_id = np.int32([TaskContext.get().partitionId() // _FAN_IN])
        for start in range(0, length, _PART_LENGTH):
            if (chunk := acc[start : start + _PART_LENGTH]).any():
                yield {"start": [start], "team": group_id, "packed": [compress(chunk)]}

    def compress(chunk: np.ndarray) -> bytes:
        return pa.compress(chunk.tobytes(), "zstd", asbytes=True)

    def decompress(payload: bytes) -> np.ndarray:
        return np.frombuffer(
            pa.input_stream(pa.py_buffer(payload), "zstd").read(), dtype
        )

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        total = sum(decompress(payload.as_py()) for payload in chunks["packed"])
        return chunks[:1].set_column(2, "packed", [[compress(total)]])

    sums_df = map_batches(df, _PARTIAL_SUMS, aggregate_partition)
    for group_cols in (["start", "team"], ["start"]):
        sums_df = sums_df.groupBy(*group_cols).applyInArrow(merge_chunks, _PARTIAL_SUMS)
    result = np.zeros(length, dtype)
    for start, _, payload in sums_df.collect():
        result[start : start + _PART_LENGTH] = decompress(payload)
    return result
