"""Key digests, hash buckets and row checksums."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from docferry.functions.columns import column
from docferry.functions.rendering import NESTED_TYPES, render_json

DEFAULT_BUCKETS = 16


def key_digest(schema: StructType, key: Sequence[str]) -> Column:
    """Return the hex MD5 of a key's string form, joining composite key columns with ``|``."""
    return F.md5(F.concat_ws("|", *[_lossless_text(schema[name]) for name in key]))


def key_bucket(
    schema: StructType, key: Sequence[str], num_buckets: int = DEFAULT_BUCKETS
) -> Column:
    """Assign a key to a load partition: one of ``num_buckets`` equal digest ranges.

    Unlike a Spark partition id, the bucket is stable across runs, which makes resuming safe. With
    16 buckets it is the digest's first hex digit, so any database can compute it too.
    """
    return digest_bucket(key_digest(schema, key), num_buckets)


def digest_bucket(digest: Column, num_buckets: int) -> Column:
    """Return the bucket for a precomputed :func:`key_digest`."""
    leading_bits = F.conv(F.substring(digest, 1, 6), 16, 10).cast("bigint")
    return F.shiftright(leading_bits * num_buckets, 24).cast("int")


def format_key(key: Sequence[str]) -> Column:
    """Format a key for logs and reports: ``account=7|entry=NULL``."""
    parts = [
        F.concat(
            F.lit(f"{name}="), F.coalesce(column(name).cast("string"), F.lit("NULL"))
        )
        for name in key
    ]
    return F.concat_ws("|", *parts)


def row_checksum(schema: StructType, columns: Sequence[str]) -> Column:
    """Return a hex MD5 of the given columns for testing rows for equality."""
    return F.md5(
        F.to_json(F.array(*[_lossless_text(schema[name]) for name in columns]))
    )


def row_hash(schema: StructType, columns: Sequence[str]) -> Column:
    """Return a fast 64-bit hash of the given columns, for aggregate checksums."""
    parts = []
    for name in columns:
        is_nested = isinstance(schema[name].dataType, NESTED_TYPES)
        value = _lossless_text(schema[name]) if is_nested else column(name)
        # xxhash64 skips nulls, so without a null flag (x, null) and (null, x) would collide.
        parts += [F.isnull(value), value]
    return F.xxhash64(*parts)


def _lossless_text(field: StructField) -> Column:
    """Return a cheap string encoding that keeps distinct values of the field distinct."""
    value = column(field.name)
    if isinstance(field.dataType, StringType):
        return value
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(value).cast("string")
    if isinstance(field.dataType, BinaryType):
        return F.hex(value)
    if isinstance(field.dataType, NESTED_TYPES):
        return render_json(value, field.dataType, keep_nulls=True)
    return value.cast("string")
