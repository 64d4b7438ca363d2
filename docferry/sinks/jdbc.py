"""Database access: Spark's JDBC source for DataFrames, direct connections for SQL statements."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from docferry.sinks.hosts import Hosts

# Isolation level names mapped to their java.sql.Connection constants.
ISOLATION_LEVELS = {"READ_COMMITTED": 2, "REPEATABLE_READ": 4, "SERIALIZABLE": 8}


@dataclass(frozen=True)
class TableInfo:
    """Column and primary key names as stored in the catalog. A missing table has no columns."""

    columns: list[str]
    key: list[str]
    quote: str

    def quoted(self, name: str) -> str:
        return self.quote + name.replace(self.quote, self.quote * 2) + self.quote

    def column(self, name: str) -> str:
        """Resolve a column name case-insensitively and return its quoted identifier."""
        return self.quoted(
            next(col for col in self.columns if col.lower() == name.lower())
        )


@dataclass(frozen=True)
class Database:
    """A JDBC database client and its connection settings.

    ``url`` is a JDBC URL with a ``{host}`` placeholder, which defaults to the first host.
    ``options``, such as user and password, are passed to every connection. The JDBC driver must be
    on the classpath of all Spark processes. At most ``connections`` buckets are written
    concurrently. ``key_hash`` names a column that stores a hash of the primary key.
    """

    url: str
    hosts: Hosts = Hosts(("localhost",))
    isolation: str = "READ_COMMITTED"
    batch_size: int = 1000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    key_hash: str | None = None

    def __post_init__(self):
        if self.isolation not in ISOLATION_LEVELS:
            raise ValueError(
                f"The isolation level must be one of {list(ISOLATION_LEVELS)}"
            )
        if self.batch_size < 1 or self.connections < 1:
            raise ValueError(
                "A batch needs at least one row, and a load at least one connection"
            )

    def read(self, spark: SparkSession, table: str, **options: object) -> DataFrame:
        read_options = (
            self._source(table, None) | {"fetchsize": self.batch_size} | options
        )
        return spark.read.load(**read_options)

    def read_ranges(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str,
        bounds: Sequence[str],
    ) -> DataFrame:
        """Read a table range-partitioned on a non-null column, with ``bounds`` as SQL literals.

        Each predicate excludes all earlier ranges, so every row is read once under any collation.
        """
        predicates, lower_predicate = [], "1 = 1"
        for bound in bounds:
            predicates.append(f"{lower_predicate} AND {partition_column} <= {bound}")
            lower_predicate += f" AND {partition_column} > {bound}"
        options = {**self.options, "fetchsize": self.batch_size}
        return spark.read.jdbc(
            self._url(None),
            table,
            predicates=[*predicates, lower_predicate],
            properties={name: str(value) for name, value in options.items()},
        )

    def append(
        self, rows: DataFrame, table: str, host: str | None = None, **options: str
    ) -> None:
        """Insert rows in batches, using one transaction per Spark partition."""
        write_options = {"batchsize": self.batch_size, "isolationLevel": self.isolation}
        rows.write.save(
            mode="append", **options | self._source(table, host) | write_options
        )

    def execute(
        self, spark: SparkSession, *statements: str, host: str | None = None
    ) -> int:
        """Run statements in one transaction and return the last one's affected row count."""
        with self._transaction(spark, host) as connection:
            cursor = connection.createStatement()
            return [cursor.executeLargeUpdate(statement) for statement in statements][
                -1
            ]

    def fetch(
        self, spark: SparkSession, query: str, limit: int, host: str | None = None
    ) -> list[tuple[str, ...]]:
        """Run a query and return up to ``limit`` rows as tuples of strings."""
        with self._transaction(spark, host) as connection:
            cursor = connection.createStatement()
            cursor.setMaxRows(limit)
            results = cursor.executeQuery(query)
            return _fetch_string_rows(
                results, *range(1, results.getMetaData().getColumnCount() + 1)
            )

    def describe(self, spark: SparkSession, name: str) -> TableInfo:
        """Look up table metadata by unquoted ``name`` or ``schema.name``."""
        with self._transaction(spark, None) as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                name = name.upper()
            elif metadata.storesLowerCaseIdentifiers():
                name = name.lower()
            schema, _, table = name.rpartition(".")
            table_ref = (None, schema or connection.getSchema(), table)
            columns = _fetch_string_rows(
                metadata.getColumns(*table_ref, None), "TABLE_NAME", "COLUMN_NAME"
            )
            key = dict(
                _fetch_string_rows(
                    metadata.getPrimaryKeys(*table_ref), "KEY_SEQ", "COLUMN_NAME"
                )
            )
            return TableInfo(
                columns=[
                    column for table_name, column in columns if table_name == table
                ],
                key=[key[position] for position in sorted(key, key=int)],
                quote=metadata.getIdentifierQuoteString(),
            )

    @contextmanager
    def _transaction(
        self, spark: SparkSession, host: str | None
    ) -> Iterator[JavaObject]:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        connect = spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self._url(host), properties)) as connection:
            connection.setTransactionIsolation(ISOLATION_LEVELS[self.isolation])
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _source(self, table: str, host: str | None) -> dict[str, object]:
        return {
            **self.options,
            "format": "jdbc",
            "url": self._url(host),
            "dbtable": table,
        }

    def _url(self, host: str | None) -> str:
        return self.url.replace("{host}", host or self.hosts.names[0])


def _fetch_string_rows(
    results: JavaObject, *columns: str | int
) -> list[tuple[str, ...]]:
    rows = []
    with closing(results):
        while results.next():
            rows.append(tuple(results.getString(column) for column in columns))
    return rows
