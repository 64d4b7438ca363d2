"""Mappings from the JSON lines of a schemaless export to table columns.

Both quarantine invalid documents as 'malformed' and documents without an id as 'null_key'.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from docferry.functions.columns import column
from docferry.functions.json_values import (
    unwrap_object_id,
    convert_value,
    is_present,
    member_text,
    raw_member_text,
)
from docferry.operators.documents import (
    DOCUMENT,
    ID_FIELD,
    parsed_field,
    with_document_fields,
)
from docferry.operators.mapping import (
    Mapping,
    Projection,
    group_checks_by_reason,
    with_temp_columns,
    require_unique_column_names,
    require_fields,
)

_DOUBLE_TEXT_PATTERN = r"(?:\A|[\[:,])-?\d++\.\d++(?:[E,\]}]|\z)|Infinity"


@dataclass(frozen=True)
class ExportDocumentMapping(Mapping):
    """Map each line to two columns: its ``_id`` as a string and the verbatim JSON."""

    id_column: str = "id"
    doc_column: str = "doc"
    text_column: str = "json_text"

    def project(self, source: DataFrame) -> Projection:
        require_fields([self.text_column], source.columns)
        require_unique_column_names([self.id_column, self.doc_column])
        text = column(self.text_column)
        df, columns = with_temp_columns(
            with_document_fields(source, [ID_FIELD], self.text_column),
            {
                self.id_column: member_text(parsed_field(0), text, ID_FIELD),
                self.doc_column: text,
            },
        )
        return Projection(df, columns, text, _line_checks(columns[self.id_column]))


@dataclass(frozen=True)
class ExportFlatMapping(Mapping):
    """Map each line to an id column followed by one column per top-level field in ``renames``.

    ``types`` and ``skip_reasons`` work as in ``FlatMapping``. The id is always a string, as are
    columns without a declared type. Nested values in string columns are serialized as JSON.
    """

    renames: dict[str, str]
    types: dict[str, str] = field(default_factory=dict)
    skip_reasons: dict[str, str] = field(default_factory=dict)
    text_column: str = "json_text"

    def project(self, source: DataFrame) -> Projection:
        require_fields([self.text_column], source.columns)
        renames = {ID_FIELD: ID_FIELD, **self.renames}
        require_unique_column_names(renames.values())
        id_column = renames[ID_FIELD]
        text = column(self.text_column)
        declared_types = {
            name: DataType.fromDDL(ddl) for name, ddl in self.types.items()
        }
        cast_types = {
            name: declared_types[name]
            for name in renames.values()
            if name != id_column
            and declared_types.get(name, StringType()) != StringType()
        }
        require_fields(self.skip_reasons, cast_types)

        members = {
            name: parsed_field(index) for index, name in enumerate(renames.values())
        }
        values = {id_column: member_text(members[id_column], text, ID_FIELD)}
        for source_name, name in list(renames.items())[1:]:
            member = members[name]
            raw_text = raw_member_text(text, source_name)
            if name in cast_types:
                values[name] = convert_value(member, raw_text, cast_types[name])
            else:
                exact_text = F.when(
                    member.rlike(_DOUBLE_TEXT_PATTERN), raw_text
                ).otherwise(member)
                values[name] = unwrap_object_id(exact_text)
        string_fields = [
            source_name
            for source_name, name in renames.items()
            if name not in (id_column, *cast_types)
        ]
        parsed = with_document_fields(
            source, list(renames), self.text_column, string_fields
        )
        df, columns = with_temp_columns(parsed, values)
        cast_failures = {
            name: is_present(members[name]) & F.isnull(columns[name])
            for name in self.skip_reasons
        }
        checks = _line_checks(columns[id_column]) | group_checks_by_reason(
            self.skip_reasons, cast_failures
        )
        return Projection(df, columns, text, checks)


def _line_checks(key: Column) -> dict[str, Column]:
    return {"malformed": F.isnull(DOCUMENT), "null_key": F.isnull(key)}
