"""Stage screened rows in a single write, partitioned by outcome, and count the staged rows."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns, quoted
from docferry.operators.screening import (
    BUCKET,
    COPIES,
    KNOWN,
    ORIGINAL,
    POSITION,
    REASON,
)
from docferry.sinks.table_store import Change, Layout, TableStore

QUARANTINE_SCHEMA = (
    f"{POSITION} bigint, {REASON} string, {ORIGINAL} string, {COPIES} bigint"
)

_OUTCOME_EXPR = f"CASE WHEN {REASON} IS NOT NULL THEN 'aside' WHEN {KNOWN} THEN 'known' ELSE 'new' END"


@dataclass
class Counts:
    """Source row counts by outcome. ``set_aside`` counts quarantined rows by reason."""

    written: int = 0
    duplicates: int = 0
    set_aside: Counter[str] = field(default_factory=Counter)

    @property
    def skipped(self) -> int:
        return self.duplicates + self.set_aside.total()

    def __add__(self, other: "Counts") -> "Counts":
        return Counts(
            self.written + other.written,
            self.duplicates + other.duplicates,
            self.set_aside + other.set_aside,
        )


@dataclass(frozen=True)
class StagedWrite:
    """Staged files pending commit to one table, with row counts per bucket."""

    path: str
    buckets: dict[int, Counts] = field(default_factory=lambda: defaultdict(Counts))

    @property
    def total(self) -> Counts:
        return sum(self.buckets.values(), Counts())

    @property
    def accepted(self) -> list[str]:
        """The partition path of the accepted rows, if there are any."""
        return [f"{self.path}/_outcome=new"] if self.total.written else []

    def quarantine(self, table_name: str) -> Change:
        """Build the change that quarantines invalid rows with their reason and original text."""
        paths = [f"{self.path}/_outcome=aside"] if self.total.set_aside else []
        return Change(
            quarantine_table_name(table_name),
            add=paths,
            create=Layout.of(QUARANTINE_SCHEMA),
        )


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the table, in the same store, that holds a table's quarantined rows."""
    return f"quarantine/{table_name}"


def stage(store: TableStore, screened_df: DataFrame) -> StagedWrite:
    """Stage the rows of one table."""
    path, staged_df = _write(store, screened_df, [])
    staged = StagedWrite(path)
    for row in _count_outcomes(staged_df).collect():
        _accumulate_counts(staged, row)
    return staged


def stage_buckets(
    store: TableStore, screened_df: DataFrame, buckets: Sequence[int]
) -> list[StagedWrite]:
    """Stage one table in a single pass, partitioned so each bucket can be committed separately."""
    path, staged_df = _write(
        store, screened_df.withColumn("_part", F.col(BUCKET)), ["_part"]
    )
    writes = {
        bucket: StagedWrite(f"{path}/_part={bucket}", {bucket: Counts()})
        for bucket in buckets
    }
    for row in _count_outcomes(staged_df).collect():
        _accumulate_counts(writes[row[BUCKET]], row)
    return list(writes.values())


def stage_tables(
    store: TableStore, screened_df: DataFrame, table_col: str
) -> dict[str, StagedWrite]:
    """Stage tables that share a schema in a single pass. ``table_col`` holds the table name."""
    # Partition by hash, since a table name may not be a valid directory name on every file system.
    path, staged_df = _write(
        store, screened_df.withColumn("_table", F.md5(quoted(table_col))), ["_table"]
    )
    writes = {}
    for row in _count_outcomes(staged_df, quoted(table_col), "_table").collect():
        _accumulate_counts(
            writes.setdefault(
                row[table_col], StagedWrite(f"{path}/_table={row['_table']}")
            ),
            row,
        )
    return writes


def _write(
    store: TableStore, screened_df: DataFrame, partition_by: list[str]
) -> tuple[str, DataFrame]:
    df = screened_df.withColumn("_outcome", F.expr(_OUTCOME_EXPR))
    path = store.stage(df, [*partition_by, "_outcome"])
    return path, store.spark.read.schema(df.schema).parquet(path)


def _count_outcomes(staged_df: DataFrame, *group_by: str) -> DataFrame:
    """Count rows per bucket and outcome. Using staged files avoids double-counting task retries."""
    return staged_df.groupBy(*group_by, BUCKET, "_outcome", REASON).agg(
        *alias_columns(stored_rows="count(*)", source_rows=f"sum({COPIES})")
    )


def _accumulate_counts(staged: StagedWrite, count_row: Row) -> None:
    counts = staged.buckets[count_row[BUCKET]]
    if count_row["_outcome"] == "aside":
        counts.set_aside[count_row[REASON]] += count_row.source_rows
    else:
        written = count_row.stored_rows if count_row["_outcome"] == "new" else 0
        counts.written += written
        counts.duplicates += count_row.source_rows - written
