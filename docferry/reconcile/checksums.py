"""Validate a load and locate mismatches with checksums, without joining the full tables.

All comparisons use the source's columns; the target may have additional ones.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns, quoted
from docferry.functions.keys import (
    DEFAULT_BUCKETS,
    digest_bucket,
    key_digest,
    row_checksum,
    row_hash,
)
from docferry.operators.buckets import aggregate_by_bucket
from docferry.operators.joins import broadcast_if_small, estimated_bytes
from docferry.storage import materialize_with_metric

log = logging.getLogger(__name__)

SAMPLE_SIZE = 1000
RANGE_ROWS = 100

_DIGEST_DIGITS = 32
_MANY_TASKS_BYTES = 10 << 30


@dataclass(frozen=True)
class SampleCheck:
    """Validation result per sampled key: both checksums and 'match', 'changed' or 'missing'."""

    rows: DataFrame
    mismatches: int

    @property
    def passed(self) -> bool:
        return self.mismatches == 0


def sample_by_key_hash(rows: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Return a deterministic uniform sample: the ``size`` rows with the smallest key digests."""
    hashed_df = rows.withColumn("_digest", key_digest(rows.schema, key))
    if estimated_bytes(rows) > _MANY_TASKS_BYTES:
        # Pre-filter on the digest, or one task would merge the top rows of very many partitions.
        fraction = min((2 * size + 100) / (rows.count() + 1), 0.5)
        filtered_df = hashed_df.filter(f"_digest < '{int(fraction * 2**128):032x}'")
        candidates, candidate_count = materialize_with_metric(
            filtered_df, "sample-candidates", "count(*)"
        )
        hashed_df = candidates if candidate_count >= size else hashed_df
    return broadcast_if_small(hashed_df.orderBy("_digest").limit(size).drop("_digest"))


def check_sample(
    source: DataFrame, target: DataFrame, key: Sequence[str], size: int = SAMPLE_SIZE
) -> SampleCheck:
    """Compare row checksums for ``size`` sampled source keys without shuffling either table."""
    sampled_keys = sample_by_key_hash(source.select(*map(quoted, key)), key, size)
    expected, found = (
        df.join(sampled_keys, list(key), "left_semi") for df in (source, target)
    )
    return compare_sample(expected, found, key)


def compare_sample(
    expected: DataFrame, found: DataFrame, key: Sequence[str]
) -> SampleCheck:
    """Compare sampled source rows with target rows by key and log the result."""
    checksum = row_checksum(expected.schema, expected.columns)
    checksum_dfs = (
        df.select(*map(quoted, key), checksum.alias(name))
        for df, name in ((expected, "source_checksum"), (found, "target_checksum"))
    )
    outcome_sql = """
        CASE WHEN target_checksum IS NULL THEN 'missing'
        WHEN target_checksum = source_checksum THEN 'match' ELSE 'changed' END"""
    compared_df = DataFrame.join(*checksum_dfs, list(key), "left").withColumn(
        "outcome", F.expr(outcome_sql)
    )
    mismatch_count_sql = "count_if(outcome != 'match')"
    check = SampleCheck(
        *materialize_with_metric(compared_df, "sample-check", mismatch_count_sql)
    )
    if check.passed:
        log.info("Checksum validation passed")
    else:
        log.warning("Checksum validation failed for %d sampled keys", check.mismatches)
    return check


def compare_bucket_checksums(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Return source and target row counts and checksums per bucket, and whether they match.

    Checksums are independent of row order. Each task shuffles only one row per bucket.
    """
    hashes = _row_hashes(source, target, key)
    totals = aggregate_by_bucket(
        hashes.withColumn("bucket", digest_bucket(F.col("digest"), buckets)),
        buckets,
        source_rows="count(source_hash)",
        target_rows="count(target_hash)",
        source_checksum=_checksum_text("source_hash"),
        target_checksum=_checksum_text("target_hash"),
    )
    return totals.withColumn("matches", F.expr("source_checksum = target_checksum"))


def _checksum_text(hash_col: str) -> str:
    # Two identical row hashes cancel out in the XOR, but not in the sum of their high bits.
    aggregates_sql = f"count({hash_col}), nvl(bit_xor({hash_col}), 0), nvl(sum(shiftright({hash_col}, 40)), 0)"
    return f"format_string('%x-%016x-%016x', {aggregates_sql})"


def find_mismatch_ranges(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    max_rows: int = RANGE_ROWS,
    digits_per_pass: int = 5,
) -> DataFrame:
    """Return the key digest ranges to reload, as (prefix, source_rows, target_rows).

    A mismatched range is split on the next hex digit until neither side has more than
    ``max_rows`` rows in it. Each table scan resolves as many digits as the largest range is
    expected to need, up to ``digits_per_pass``, and later passes shuffle only rows in ranges that
    are still too large. Two passes are enough for 10^13 rows.
    """
    hashes = _row_hashes(source, target, key)
    remaining = hashes
    resolved_ranges = []
    depth = 0
    largest_size = source.count() + 1
    while largest_size:
        # Ranges vary in size, so aim for a mean well below the limit.
        digits_needed = max(math.ceil(math.log(2 * largest_size / max_rows, 16)), 1)
        min_depth = depth + 1
        depth = min(depth + min(digits_needed, digits_per_pass), _DIGEST_DIGITS)
        needs_split_sql = f"size > {max_rows} AND {depth} < {_DIGEST_DIGITS}"
        ranges, largest_size = materialize_with_metric(
            _find_leaf_mismatch_ranges(remaining, min_depth, depth, max_rows),
            "dirty-ranges",
            f"max(IF({needs_split_sql}, size, 0))",
        )
        resolved_ranges.append(ranges.filter(f"NOT ({needs_split_sql})").drop("size"))
        remaining = hashes.withColumn("prefix", F.substring("digest", 1, depth)).join(
            broadcast_if_small(ranges.filter(needs_split_sql).select("prefix")),
            "prefix",
            "left_semi",
        )
    return reduce(DataFrame.unionByName, resolved_ranges)


def _find_leaf_mismatch_ranges(
    hashes: DataFrame, min_depth: int, max_depth: int, max_rows: int
) -> DataFrame:
    """Find mismatched children of split ranges that fit in ``max_rows`` or are at ``max_depth``."""
    hash_sql = "nvl(source_hash, target_hash)"
    leaves = hashes.groupBy(F.substring("digest", 1, max_depth).alias("leaf")).agg(
        *alias_columns(
            source_rows="count(source_hash)",
            target_rows="count(target_hash)",
            residue=f"bit_xor({hash_sql})",
        )
    )
    prefixes_sql = ", ".join(
        f"left(leaf, {digits})" for digits in range(min_depth, max_depth + 1)
    )
    ranges = (
        leaves.withColumn("prefix", F.expr(f"explode(array({prefixes_sql}))"))
        .groupBy("prefix")
        .agg(
            *alias_columns(
                source_rows="sum(source_rows)",
                target_rows="sum(target_rows)",
                residue="bit_xor(residue)",
            )
        )
    )
    parent_window = Window.partitionBy(F.expr("left(prefix, length(prefix) - 1)"))
    size_cols = {
        "size": F.greatest("source_rows", "target_rows"),
        "parent_size": F.greatest(
            F.sum("source_rows").over(parent_window),
            F.sum("target_rows").over(parent_window),
        ),
    }
    return (
        ranges.withColumns(size_cols)
        .filter("residue != 0 OR source_rows != target_rows")
        .filter(f"parent_size > {max_rows} OR length(prefix) = {min_depth}")
        .filter(f"size <= {max_rows} OR length(prefix) = {max_depth}")
        .select("prefix", "source_rows", "target_rows", "size")
    )


def _row_hashes(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key digest and ``source_hash`` or ``target_hash`` of every row in both tables."""
    digest = key_digest(source.schema, key)
    hash_col = row_hash(source.schema, source.columns)
    return source.select(
        *alias_columns(digest=digest, source_hash=hash_col)
    ).unionByName(
        target.select(*alias_columns(digest=digest, target_hash=hash_col)),
        allowMissingColumns=True,
    )
