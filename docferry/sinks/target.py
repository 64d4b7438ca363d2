"""The load target interface and its Parquet table implementation."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from docferry.operators.mapping import MappingError
from docferry.sinks.staging import Counts, StagedWrite, stage
from docferry.sinks.table_store import Change, Layout, TableStore


class WriteMode(StrEnum):
    """How to handle a key that is duplicated in the input or already exists in the target."""

    # Fail the bucket without writing any of its rows.
    APPEND = "append"
    # Upsert, keeping the last row for each key.
    REPLACE = "replace"
    # Keep the first row and skip duplicates.
    INSERT_IGNORE = "insert_ignore"


@dataclass
class WriteResult:
    """Row counts for committed buckets, and errors and row counts for uncommitted ones."""

    passed: dict[int, Counts] = field(default_factory=dict)
    failed: dict[int, str] = field(default_factory=dict)
    undone: dict[int, Counts] = field(default_factory=dict)


def format_write_error(error: Exception) -> str:
    """Format a write error as a single line, using the root cause for JVM errors."""
    description = f"{type(error).__name__}: {error}"
    cause = error.java_exception if isinstance(error, Py4JJavaError) else None
    while cause is not None:
        description = cause.toString()
        cause = cause.getCause()
    return description.strip().splitlines()[0]


class Target(ABC):
    """A table with a primary key. ``store`` holds the staged files and the quarantine table."""

    # Maximum number of staged writes to publish concurrently.
    concurrency = 1
    # Whether each bucket is committed separately, even when several are staged together.
    commits_by_bucket = False

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.name = name

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table."""

    def read_like(self, reference_df: DataFrame) -> DataFrame:
        """Read the table, optionally partitioned using the key distribution of ``reference_df``."""
        return self.read()

    @abstractmethod
    def primary_key(self) -> Sequence[str]:
        """Return the key columns from table metadata; empty if the table is missing or unkeyed."""

    @abstractmethod
    def open(self, schema: StructType, key: Sequence[str], *, truncate: bool) -> None:
        """Create the table if missing, validate its schema, and optionally truncate it."""

    @abstractmethod
    def rows_to_check(self) -> DataFrame | None:
        """Return existing rows that Spark must check for key conflicts, or None if not needed."""

    def stage(
        self, screened_df: DataFrame, buckets: Sequence[int]
    ) -> list[StagedWrite]:
        """Stage the given buckets and return one staged write per atomic commit."""
        staged = stage(self.store, screened_df)
        return [
            StagedWrite(
                staged.path, {bucket: staged.buckets[bucket] for bucket in buckets}
            )
        ]

    @abstractmethod
    def publish(self, staged: StagedWrite, mode: WriteMode) -> WriteResult:
        """Commit a staged write's accepted and quarantined rows. On failure, neither is kept."""

    @abstractmethod
    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match a sample of keys."""


class TableTarget(Target):
    """A Parquet table in the store. If missing, it starts as a shallow clone of ``copy_of``."""

    def __init__(self, store: TableStore, name: str, copy_of: str | None = None):
        super().__init__(store, name)
        self.table = store.table(name)
        self._copy_of = copy_of
        self._earlier_rows: DataFrame | None = None

    def read(self) -> DataFrame:
        if self._copy_of and self.name not in self.store.layouts():
            return self.store.spark.read.parquet(self._copy_of)
        return self.table.read()

    def primary_key(self) -> Sequence[str]:
        return self.table.layout.key if self.name in self.store.layouts() else ()

    def open(self, schema: StructType, key: Sequence[str], *, truncate: bool) -> None:
        if self.name not in self.store.layouts():
            table_schema = self.read().schema if self._copy_of else schema
            self.store.create(
                {self.name: Layout.of(table_schema, key, copy_of=self._copy_of)}
            )
        require_compatible_schema(self.name, self.table.layout, schema, key)
        if truncate:
            self.table.truncate()
        # Buckets within a run have disjoint keys, so only pre-existing rows can conflict.
        self._earlier_rows = self.table.read() if self.table.layout.paths else None

    def rows_to_check(self) -> DataFrame | None:
        return self._earlier_rows

    def publish(self, staged: StagedWrite, mode: WriteMode) -> WriteResult:
        action = (
            "patch"
            if mode is WriteMode.REPLACE and self._earlier_rows is not None
            else "add"
        )
        quarantine = [staged.quarantine(self.name)] if staged.total.set_aside else []
        self.store.commit(Change(self.name, **{action: staged.accepted}), *quarantine)
        return WriteResult(passed=dict(staged.buckets))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        return self.table.read().join(keys_df, keys_df.columns, "left_semi")


def require_compatible_schema(
    name: str, layout: Layout, schema: StructType, key: Sequence[str]
) -> None:
    """Validate that the table has the given key and columns. Extra table columns will be null."""
    types = {
        table_field.name: table_field.dataType.simpleString()
        for table_field in layout.schema
    }
    mismatches = [
        input_field.simpleString()
        for input_field in schema
        if types.get(input_field.name) != input_field.dataType.simpleString()
    ]
    if mismatches:
        raise MappingError(
            f"Table {name} has no columns {mismatches}; available: {types}"
        )
    if list(layout.key) != list(key):
        raise MappingError(
            f"Table {name} is keyed by {list(layout.key)}, not by {list(key)}"
        )
    if layout.sequence and layout.sequence not in schema.names:
        raise MappingError(
            f"Table {name} ranks its rows by {layout.sequence}, which these lack"
        )
