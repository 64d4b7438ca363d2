"""Determine whether a load writes, skips or quarantines each source row.

Screened rows contain the target columns plus the metadata columns defined below. Rows are flagged
rather than dropped, so one source scan yields the target rows, the quarantine and all counters.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import first_matching_label, alias_columns, quoted
from docferry.functions.keys import key_bucket, format_key, row_hash
from docferry.operators.dedupe import deduplicate_by_key
from docferry.operators.joins import prefilter_stored_keys
from docferry.operators.mapping import (
    Projection,
    require_unique_column_names,
    require_fields,
)

BUCKET = "_bucket"
# The row's position in arrival order.
POSITION = "_position"
# The quarantine reason and the raw source text; both are null for a valid row.
REASON = "_reason"
ORIGINAL = "_original"
# Number of source rows this row represents after deduplication.
COPIES = "_copies"
# Whether the row's key already exists in the target.
KNOWN = "_known"
METADATA_COLUMNS = (BUCKET, POSITION, REASON, ORIGINAL, COPIES, KNOWN)

NULL_KEY = "null_key"

# Together with the source text, this distinguishes quarantined rows from each other.
_QUARANTINE_GROUP_KEY = f"IF({REASON} IS NULL, NULL, {POSITION})"


def screen(
    projection: Projection,
    key_cols: Sequence[str],
    num_buckets: int,
    position: Column | None = None,
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return every source row with its mapped columns, ``extra_columns`` and metadata columns.

    A row is quarantined if it fails one of the projection's checks or has a null key column.
    """
    extra_columns = extra_columns or {}
    require_unique_column_names(
        [*projection.columns, *extra_columns, *METADATA_COLUMNS]
    )
    columns = {**projection.columns, **extra_columns}
    require_fields(key_cols, columns)
    has_null_key = reduce(or_, [F.isnull(columns[name]) for name in key_cols])
    reason = F.coalesce(
        first_matching_label(projection.checks), F.when(has_null_key, NULL_KEY)
    )
    metadata_exprs = {
        POSITION: "CAST(NULL AS BIGINT)" if position is None else position,
        ORIGINAL: F.when(F.isnotnull(REASON), projection.original),
        COPIES: "1L",
        KNOWN: "false",
    }
    df = projection.rows.withColumn(REASON, reason).select(
        *alias_columns(**columns), REASON, *alias_columns(**metadata_exprs)
    )
    return df.withColumn(BUCKET, key_bucket(df.schema, key_cols, num_buckets))


def drop_metadata_columns(screened_df: DataFrame) -> DataFrame:
    """Drop the metadata columns from screened rows."""
    return screened_df.drop(*METADATA_COLUMNS)


def filter_valid_rows(screened_df: DataFrame) -> DataFrame:
    """Return the screened rows that are not quarantined."""
    return screened_df.filter(f"{REASON} IS NULL")


def filter_by_buckets(screened_df: DataFrame, buckets: Iterable[int]) -> DataFrame:
    """Return the screened rows in the given buckets."""
    return screened_df.filter(f"{BUCKET} IN ({', '.join(map(str, buckets))})")


def settle(screened_df: DataFrame, key_cols: Sequence[str], *, last: bool) -> DataFrame:
    """Deduplicate valid rows by key, keeping the last or first, with the count in ``_copies``.

    Null positions sort first, and ties are broken by content hash so that task retries are
    deterministic. Quarantined rows are also grouped by source text to avoid skew on null keys.
    """
    content_hash = row_hash(
        screened_df.schema, drop_metadata_columns(screened_df).columns
    )
    return deduplicate_by_key(
        screened_df.withColumns(
            {
                "_apart": F.expr(_QUARANTINE_GROUP_KEY),
                "_rank": F.struct(POSITION, content_hash),
            }
        ),
        [*key_cols, REASON, ORIGINAL, "_apart"],
        "_rank",
        last=last,
        **{COPIES: "count(*)"},
    ).drop("_apart", "_rank")


def flag_existing_keys(
    screened_df: DataFrame, target_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Set ``_known`` for rows whose key exists in ``target_df``, which must have unique keys.

    These rows are only counted, so their non-key data columns are set to null.
    """
    quoted_keys = [quoted(name) for name in key_cols]
    lookup_exprs = {"_hash": F.xxhash64(*quoted_keys), KNOWN: F.lit(True)}
    target_keys_df = prefilter_stored_keys(
        target_df, screened_df, key_cols
    ).withColumns(lookup_exprs)
    value_exprs = {
        name: F.expr(f"IF({KNOWN}, NULL, {quoted(name)})")
        for name in drop_metadata_columns(screened_df).columns
        if name not in key_cols
    }
    # xxhash64 ignores nulls, so valid rows hash by key alone and quarantined rows are salted.
    salted_df = screened_df.withColumn(
        "_hash", F.xxhash64(*quoted_keys, ORIGINAL, F.expr(_QUARANTINE_GROUP_KEY))
    )
    joined_df = salted_df.drop(KNOWN).join(target_keys_df, ["_hash", *key_cols], "left")
    return joined_df.withColumns(value_exprs | {KNOWN: F.isnotnull(KNOWN)}).drop(
        "_hash"
    )


def find_conflicting_buckets(
    screened_df: DataFrame,
    target_df: DataFrame | None,
    key_cols: Sequence[str],
    *,
    unique: bool,
) -> dict[int, str]:
    """Map each bucket containing a duplicate or already stored key to one example of such a key.

    Only the key columns are read. ``unique`` declares that the source has no duplicate keys.
    """
    quoted_keys = [quoted(name) for name in key_cols]
    conflict_dfs = []
    keys_df = filter_valid_rows(screened_df).select(*quoted_keys, BUCKET)
    if not unique:
        keys_df = keys_df.groupBy(*quoted_keys).agg(
            F.min(BUCKET).alias(BUCKET), F.count("*").alias(COPIES)
        )
        conflict_dfs.append(keys_df.filter(f"{COPIES} > 1"))
    if target_df is not None:
        conflict_dfs.append(
            keys_df.join(
                prefilter_stored_keys(target_df, keys_df, key_cols),
                list(key_cols),
                "left_semi",
            )
        )
    if not conflict_dfs:
        return {}
    examples_df = (
        reduce(DataFrame.unionByName, conflict_dfs)
        .groupBy(BUCKET)
        .agg(F.min(format_key(key_cols)))
    )
    return dict(examples_df.collect())
