"""Load target for a relational database table.

Each bucket is written in one transaction, regardless of size, to a host assigned round-robin. If
the table was initially empty, a task inserts its bucket directly. Otherwise the task writes to a
staging table that is merged with plain SQL, since Spark's JDBC writer can only insert. Both paths
tolerate a task being retried after it has committed.
"""

import logging
import re
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from docferry.functions.columns import column, quoted
from docferry.functions.keys import key_digest
from docferry.operators.mapping import require_fields
from docferry.operators.ranges import RangeSplit
from docferry.sinks.jdbc import Database, TableInfo
from docferry.sinks.staging import StagedWrite, stage_buckets
from docferry.sinks.table_store import TableStore
from docferry.sinks.target import WriteResult, Target, WriteMode, format_write_error
from docferry.storage import create_local_df, unique_name

log = logging.getLogger(__name__)

# Maximum attempts for a staging table load or a transaction rolled back by a conflict.
MAX_ATTEMPTS = 3
KEY_TEXT_TYPE = "VARCHAR(1024)"

_WRITE_ERRORS = (Py4JJavaError, PySparkException, OSError)
# SQLSTATE class for deadlocks and serialization failures.
_ROLLBACK_SQLSTATE_CLASS = "40"
_HASH_DIGITS = 15
_MAX_PROBE_KEYS = 100
# Any string is a valid range boundary, so strip characters that might need escaping.
_UNSAFE_CHARS = re.compile(r"[^A-Za-z0-9 _.:@/-]")


class DatabaseTarget(Target):
    """A database table, ``name`` or ``schema.name``. The database detects key conflicts.

    If a ``key_hash`` column is configured, it is the first primary key column and is dropped on
    read. It distinguishes keys that the database would treat as equal, such as strings that differ
    in case or trailing spaces, and provides evenly distributed ranges for parallel reads.
    """

    commits_by_bucket = True

    def __init__(self, store: TableStore, name: str, database: Database):
        super().__init__(store, name)
        self.database = database
        self.concurrency = database.connections
        self._spark = store.spark
        self._hidden = [database.key_hash] if database.key_hash else []
        self._schema, self._key = StructType(), ()
        self._info: TableInfo | None = None
        self._direct = False
        self._catalogue_lock = threading.Lock()

    def read(self, **options: object) -> DataFrame:
        """Read the table. Without a key hash, use :meth:`read_like` for a parallel read."""
        if self._hidden:
            bounds = {"lowerBound": 0, "upperBound": 16**_HASH_DIGITS}
            partitioning = {
                "partitionColumn": self._hidden[0],
                "numPartitions": self.concurrency,
            }
            options = bounds | partitioning | options
        return self.database.read(self._spark, self.name, **options).drop(*self._hidden)

    def read_like(self, reference_df: DataFrame) -> DataFrame:
        """Read the table in parallel, using range boundaries sampled from ``reference_df``.

        Falls back to :meth:`read` if there is a key hash or no leading string or integer key.
        """
        info = self.database.describe(self._spark, self.name)
        names = {name.lower(): name for name in reference_df.columns}
        first_key = (
            names.get(info.key[0].lower()) if info.key and not self._hidden else None
        )
        key_type = reference_df.schema[first_key].dataType if first_key else None
        if not isinstance(key_type, (StringType, IntegralType)):
            return self.read()
        bounds = RangeSplit(first_key, ranges=self.concurrency).bounds(reference_df)
        if isinstance(key_type, StringType):
            bounds = [f"'{_UNSAFE_CHARS.sub('', bound)}'" for bound in bounds]
        return self.database.read_ranges(
            self._spark, self.name, info.column(first_key), bounds
        )

    def primary_key(self) -> Sequence[str]:
        key = self.database.describe(self._spark, self.name).key[len(self._hidden) :]
        return [name.lower() if name.isupper() else name for name in key]

    def open(self, schema: StructType, key: Sequence[str], *, truncate: bool) -> None:
        self._schema, self._key = schema, key
        self._info = self.database.describe(self._spark, self.name)
        if not self._info.columns:
            self._create()
            self._info, self._direct = replace(self._info, columns=self._columns), True
            return
        require_fields(
            map(str.lower, self._columns), map(str.lower, self._info.columns)
        )
        if truncate:
            self._execute(f"TRUNCATE TABLE {self.name}")
        # Direct writes need a primary key to detect duplicate inserts from Spark task retries.
        any_row = self.database.fetch(self._spark, f"SELECT 1 FROM {self.name}", 1)
        self._direct = bool(self._info.key) and not any_row

    def rows_to_check(self) -> None:
        return None

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        hashed_keys_df = self._hashed(keys_df)
        first_key = column(hashed_keys_df.columns[0])
        values = [row[0] for row in hashed_keys_df.select(first_key).collect()]
        candidates_df = self.database.read(self._spark, self.name).filter(
            first_key.isin(values)
        )
        return candidates_df.join(keys_df, keys_df.columns, "left_semi").drop(
            *self._hidden
        )

    def stage(
        self, screened_df: DataFrame, buckets: Sequence[int]
    ) -> list[StagedWrite]:
        return stage_buckets(self.store, screened_df, buckets)

    def publish(self, staged: StagedWrite, mode: WriteMode) -> WriteResult:
        [(bucket, counts)] = staged.buckets.items()
        if counts.written:
            hosts = self.database.hosts
            host_position = f"{bucket % len(hosts.names) + 1}/{len(hosts.names)}"
            log.info(
                "Connecting to host %s (%s) for partition %d",
                hosts.of(bucket),
                host_position,
                bucket,
            )
            df = self._hashed(
                self._spark.read.schema(self._schema).parquet(*staged.accepted)
            )
            # One partition gives one transaction. Sort by key to fill index pages sequentially.
            df = df.coalesce(1).sortWithinPartitions(*map(quoted, self._stored_key))
            written = self._write(df, counts.written, mode, hosts.of(bucket))
            duplicates = counts.duplicates + counts.written - written
            counts = replace(counts, written=written, duplicates=duplicates)
        if counts.set_aside:
            self.store.commit(staged.quarantine(self.name))
        return WriteResult(passed={bucket: counts})

    @property
    def _columns(self) -> list[str]:
        return [*self._hidden, *self._schema.names]

    @property
    def _stored_key(self) -> list[str]:
        return [*self._hidden, *self._key]

    def _hashed(self, df: DataFrame) -> DataFrame:
        hex_prefix = F.substring(key_digest(df.schema, self._key), 1, _HASH_DIGITS)
        key_hash = F.conv(hex_prefix, 16, 10).cast("bigint")
        return df.select(*map(key_hash.alias, self._hidden), "*")

    def _write(self, df: DataFrame, row_count: int, mode: WriteMode, host: str) -> int:
        """Commit a bucket and return the number of rows written."""
        if self._direct:
            try:
                self.database.append(df, self.name, host)
                return row_count
            except _WRITE_ERRORS:
                if self._is_committed(df):
                    return row_count
                # Other modes can resolve conflicts between keys only the database treats as equal.
                if mode is WriteMode.APPEND:
                    raise
        with self._transfer_table(host) as staging_table:
            self._transfer(df, row_count, staging_table, host)
            return self._execute(
                *self._merge_statements(staging_table, mode), host=host
            )

    def _is_committed(self, df: DataFrame) -> bool:
        """Check whether a bucket was committed to an initially empty table.

        Bucket writes are atomic, so a sample of keys is enough.
        """
        keys_df = df.select(*map(quoted, self._key))
        sample_df = keys_df.orderBy(*map(quoted, self._key)).limit(_MAX_PROBE_KEYS)
        return not self.lookup(sample_df).isEmpty()

    @contextmanager
    def _transfer_table(self, host: str) -> Iterator[str]:
        """Create a staging table with the target's column types (e.g. JSON); drop it on exit."""
        base_name = f"transfer_{unique_name()[:12]}"
        name = ".".join([*self.name.split(".")[:-1], base_name])
        info = self._info
        columns = [f"{info.column(col)} AS {info.quoted(col)}" for col in self._columns]
        query = f"SELECT {', '.join(columns)} FROM {self.name}"
        self._define(f"CREATE TABLE {name} AS {query} WITH NO DATA", host)
        try:
            index_columns = self._listed(self._stored_key)
            self._define(
                f"CREATE INDEX {base_name}_keys ON {name} ({index_columns})", host
            )
            yield name
        finally:
            try:
                self._define(f"DROP TABLE {name}", host)
            except _WRITE_ERRORS as error:
                log.warning(
                    "Could not drop the transfer table %s: %s",
                    name,
                    format_write_error(error),
                )

    def _transfer(
        self, df: DataFrame, row_count: int, staging_table: str, host: str
    ) -> None:
        """Stage each row exactly once, clearing the table and retrying on a row count mismatch."""
        for _ in range(MAX_ATTEMPTS):
            self.database.append(df, staging_table, host)
            result = self.database.fetch(
                self._spark, f"SELECT COUNT(*) FROM {staging_table}", 1, host
            )
            if int(result[0][0]) == row_count:
                return
            self._execute(f"DELETE FROM {staging_table}", host=host)
        raise OSError(f"A bucket did not arrive whole on host {host}")

    def _merge_statements(self, staging_table: str, mode: WriteMode) -> list[str]:
        table = self.name
        info = self._info
        names = self._columns
        key = self._stored_key
        from_clause = f"FROM {staging_table} incoming"
        key_match = " AND ".join(
            f"{table}.{info.column(name)} = incoming.{info.quoted(name)}"
            for name in key
        )
        columns = ", ".join(map(info.column, names))
        insert = f"INSERT INTO {table} ({columns}) SELECT {self._listed(names)} {from_clause}"
        if mode is WriteMode.REPLACE:
            delete = f"DELETE FROM {table} WHERE EXISTS (SELECT 1 {from_clause} WHERE {key_match})"
            return [delete, insert]
        if mode is WriteMode.INSERT_IGNORE:
            return [
                f"{insert} WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {key_match})"
            ]
        return [insert]

    def _create(self) -> None:
        """Create the table using Spark's JDBC dialect, then add the primary key."""
        key = self._stored_key
        hash_fields = [StructField(name, LongType()) for name in self._hidden]
        fields = [
            StructField(field.name, field.dataType, field.name not in key)
            for field in (*hash_fields, *self._schema)
        ]
        string_keys = [
            name for name in self._key if self._schema[name].dataType == StringType()
        ]
        column_types = ", ".join(
            f"{quoted(name)} {KEY_TEXT_TYPE}" for name in string_keys
        )
        options = {"createTableColumnTypes": column_types} if column_types else {}
        empty_df = create_local_df(self._spark, [], StructType(fields))
        self.database.append(empty_df, self.name, **options)
        self._execute(f"ALTER TABLE {self.name} ADD PRIMARY KEY ({self._listed(key)})")

    def _define(self, statement: str, host: str) -> None:
        """Run DDL under a lock, since concurrent catalog changes would only block each other."""
        with self._catalogue_lock:
            self._execute(statement, host=host)

    def _execute(self, *statements: str, host: str | None = None) -> int:
        """Run statements in one transaction, retrying on deadlock or serialization failure."""
        for _ in range(MAX_ATTEMPTS - 1):
            try:
                return self.database.execute(self._spark, *statements, host=host)
            except Py4JJavaError as error:
                if not (error.java_exception.getSQLState() or "").startswith(
                    _ROLLBACK_SQLSTATE_CLASS
                ):
                    raise
        return self.database.execute(self._spark, *statements, host=host)

    def _listed(self, names: Iterable[str]) -> str:
        return ", ".join(map(self._info.quoted, names))


def _format_bucket_ids(buckets: Iterable[int]) -> str:
    return ", ".join(map(str, buckets))
