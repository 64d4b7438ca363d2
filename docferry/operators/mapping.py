"""Mappings from the documents of a typed collection to table columns."""

import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from docferry.functions.casts import convert
from docferry.functions.columns import column, quoted
from docferry.functions.rendering import NESTED_TYPES, render_json, render, strip_nul
from docferry.operators.documents import ID_FIELD

log = logging.getLogger(__name__)


class MappingError(ValueError):
    """Raised when a mapping is incompatible with its source or target."""


@dataclass(frozen=True)
class Projection:
    """The result of mapping a source, as column expressions over ``rows``.

    ``checks`` maps each quarantine reason to its condition, in order of precedence.
    ``original`` is the source text stored for a quarantined row.
    """

    rows: DataFrame
    columns: dict[str, Column]
    original: Column
    checks: dict[str, Column] = field(default_factory=dict)

    def select(self, *extra_columns: Column | str) -> DataFrame:
        """Select the target columns, followed by ``extra_columns`` evaluated on the source."""
        target_columns = [value.alias(name) for name, value in self.columns.items()]
        return self.rows.select(*target_columns, *extra_columns)


class Mapping(ABC):
    """Base class for source-to-target row mappings."""

    @abstractmethod
    def project(self, source: DataFrame) -> Projection:
        """Validate the mapping against the source schema and build its column expressions."""

    def apply(self, source: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Map every source row to the target columns, followed by ``extra_columns``."""
        return self.project(source).select(*extra_columns)


@dataclass(frozen=True)
class DocumentMapping(Mapping):
    """Map each document to two columns: its ``_id`` as a string and the full document as JSON."""

    id_column: str = "id"
    doc_column: str = "doc"
    keep_nulls: bool = False

    def project(self, source: DataFrame) -> Projection:
        require_fields([ID_FIELD], source.columns)
        require_unique_column_names([self.id_column, self.doc_column])
        row = F.struct(*map(quoted, source.columns))
        document = render_json(row, source.schema, self.keep_nulls)
        key = render(column(ID_FIELD), source.schema[ID_FIELD].dataType)
        df, columns = with_temp_columns(
            source, {self.id_column: key, self.doc_column: document}
        )
        return Projection(df, columns, columns[self.doc_column])


@dataclass(frozen=True)
class FlatMapping(Mapping):
    """Map each top-level field to its own column.

    ``renames`` maps source fields to target names; other fields keep their names. ``types``
    declares Spark SQL types by target column. Without a declared type, nested fields become JSON
    strings and timezone-naive timestamps are treated as UTC. A value that fails to convert becomes
    null, unless its column is in ``skip_reasons``, in which case the row is quarantined with that
    reason. NUL characters are removed from the string columns in ``strip_nul``, or from all string
    columns if it contains ``*``. Fields in ``omit`` are not loaded.
    """

    renames: dict[str, str] = field(default_factory=dict)
    types: dict[str, str] = field(default_factory=dict)
    skip_reasons: dict[str, str] = field(default_factory=dict)
    strip_nul: tuple[str, ...] = ()
    omit: tuple[str, ...] = ()

    def lineage(self, schema: StructType) -> dict[str, StructField]:
        """Return the source field for each target column, in column order."""
        fields = [source for source in schema if source.name not in self.omit]
        require_fields(self.renames, [source.name for source in fields])
        target_names = [self.renames.get(source.name, source.name) for source in fields]
        require_unique_column_names(target_names)
        return dict(zip(target_names, fields))

    def project(self, source: DataFrame) -> Projection:
        lineage = self.lineage(source.schema)
        for name in self.types.keys() - lineage.keys():
            log.warning(
                "Ignoring the type declared for '%s', which is no target column", name
            )
        df, columns = with_temp_columns(
            source,
            {
                name: self._value(name, source_field)
                for name, source_field in lineage.items()
            },
        )
        require_fields(self.skip_reasons, columns)
        cast_failures = {
            name: F.isnotnull(column(lineage[name].name)) & F.isnull(columns[name])
            for name in self.skip_reasons
        }
        original = F.to_json(
            F.struct(*[quoted(source_field.name) for source_field in lineage.values()])
        )
        return Projection(
            df,
            columns,
            original,
            group_checks_by_reason(self.skip_reasons, cast_failures),
        )

    def _value(self, name: str, source_field: StructField) -> Column:
        data_type = self._target_type(name, source_field.dataType)
        value = convert(column(source_field.name), source_field.dataType, data_type)
        should_strip_nul = data_type == StringType() and {name, "*"} & set(
            self.strip_nul
        )
        return strip_nul(value) if should_strip_nul else value

    def _target_type(self, name: str, source_type: DataType) -> DataType:
        if name in self.types:
            return DataType.fromDDL(self.types[name])
        if isinstance(source_type, NESTED_TYPES):
            return StringType()
        if isinstance(source_type, TimestampNTZType):
            return TimestampType()
        return source_type


def with_temp_columns(
    df: DataFrame, columns: dict[str, Column]
) -> tuple[DataFrame, dict[str, Column]]:
    """Add columns under temporary names so checks can reference them without recomputation."""
    temp_names = {name: f"_mapped_{index}" for index, name in enumerate(columns)}
    extended = df.withColumns(
        {temp_names[name]: value for name, value in columns.items()}
    )
    return extended, {name: F.col(alias) for name, alias in temp_names.items()}


def group_checks_by_reason(
    skip_reasons: dict[str, str], cast_failures: dict[str, Column]
) -> dict[str, Column]:
    """Build one check per skip reason by OR-ing the cast failure conditions of its columns."""
    checks = {}
    for name, reason in skip_reasons.items():
        checks[reason] = (
            checks[reason] | cast_failures[name]
            if reason in checks
            else cast_failures[name]
        )
    return checks


def require_fields(required: Iterable[str], available: Iterable[str]) -> None:
    """Raise MappingError if any required field is missing, listing the available fields."""
    available = list(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MappingError(f"Missing fields: {missing}; available: {available}")


def require_unique_column_names(names: Iterable[str]) -> None:
    """Raise MappingError if there are duplicate column names, ignoring case."""
    name_counts = Counter(name.lower() for name in names)
    duplicates = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicates:
        raise MappingError(f"Several fields would share the column names {duplicates}")
