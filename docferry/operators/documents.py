"""Parse the JSON lines of a schemaless export.

A line is a document if it is exactly one valid JSON object. Duplicate keys within an object are
deduplicated, keeping the last value. Spark's parser handles most lines, but rejects deep nesting,
very long keys and numbers, and duplicate nested keys, so rejected lines that are enclosed in
braces fall back to a Python parser.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from docferry.functions.columns import column, evaluate_once
from docferry.functions.json_trees import parse_exact_members
from docferry.functions.json_values import (
    EXACT_MEMBERS_COLUMN,
    SENTINEL,
    MEMBERS,
    deduplicate_keys,
    replace_lone_surrogates,
)

DOCUMENT = "document"
ID_FIELD = "_id"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
    # Spark processes variants recursively, so limit the depth to avoid a stack overflow.
    "maxNestingDepth": "200",
}
_JSON_OBJECT_PATTERN = r"(?s)\A\s*+\{.*\}\s*+\z"


def with_document_map(lines_df: DataFrame, text_column: str = "json_text") -> DataFrame:
    """Add a ``document`` map of all top-level fields as variants, or null for invalid lines."""
    parsed_df = _parse_json_lines(lines_df, MEMBERS, text_column)
    fallback = F.transform_values(
        EXACT_MEMBERS_COLUMN, lambda _, member: F.parse_json(member["stand_in"])
    )
    return parsed_df.withColumn(
        DOCUMENT, evaluate_once(F.coalesce(fallback, deduplicate_keys(F.col(DOCUMENT))))
    )


def with_document_fields(
    lines_df: DataFrame,
    field_names: Sequence[str],
    text_column: str = "json_text",
    as_text: Sequence[str] = (),
) -> DataFrame:
    """Add a ``document`` struct of the selected fields, or null for invalid lines.

    Access the fields with :func:`parsed_field`. This is cheaper than parsing the whole document,
    since other fields are only validated. Fields are variants, except that those in ``as_text``
    are strings. Non-string values in those fields are serialized as compact JSON, in which
    numbers with a fraction or exponent may be rounded.
    """
    fields = [
        StructField(name, StringType() if name in as_text else VariantType())
        for name in (*field_names, SENTINEL)
    ]
    # Spark cannot resolve fields whose names differ only in case, so name them by position.
    positional_fields = [
        StructField(f"at_{index}", field.dataType) for index, field in enumerate(fields)
    ]
    parsed_df = _parse_json_lines(lines_df, StructType(fields), text_column)
    fallback = F.when(
        F.isnotnull(EXACT_MEMBERS_COLUMN), F.struct(*map(_parse_fallback_field, fields))
    )
    document = F.coalesce(
        *[
            col.cast(StructType(positional_fields))
            for col in (F.col(DOCUMENT), fallback)
        ]
    )
    return parsed_df.withColumn(DOCUMENT, evaluate_once(document))


def parsed_field(place: int) -> Column:
    """Return the field at index ``place`` from :func:`with_document_fields`, or null if missing."""
    return F.col(f"{DOCUMENT}.at_{place}")


def parse_valid_documents(
    lines_df: DataFrame, text_column: str = "json_text"
) -> DataFrame:
    """Return the lines that are valid documents, with their fields in a ``document`` map."""
    return with_document_map(lines_df, text_column).filter(f"{DOCUMENT} IS NOT NULL")


def _parse_json_lines(
    lines_df: DataFrame, document_type: DataType, text_column: str
) -> DataFrame:
    """Add ``document`` from Spark's parser and ``EXACT_MEMBERS_COLUMN`` from the Python fallback."""

    @F.arrow_udf("map<string, struct<text: string, stand_in: string>>")
    def parse_rejected_lines(texts: pa.Array) -> pa.Array:
        member_type = pa.struct({"text": pa.string(), "stand_in": pa.string()})
        map_type = pa.map_(pa.string(), member_type)
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), map_type)
        return pa.array(
            parse_exact_members(texts.to_numpy(zero_copy_only=False)), map_type
        )

    # The parser stops after the first value and ignores trailing content. To detect it, parse
    # the line as an array element that must be followed directly by a sentinel.
    text = column(text_column)
    wrapped = F.concat(
        F.lit(f'{{"{SENTINEL}":['),
        replace_lone_surrogates(text),
        F.lit(f',{{"{SENTINEL}":0}}]}}'),
    )
    schema = (
        StructType()
        .add(SENTINEL, ArrayType(document_type))
        .add("unreadable", StringType())
    )
    document_sql = f"""
        CASE WHEN _parsed.unreadable IS NULL AND get(_parsed.{SENTINEL}, 1)['{SENTINEL}'] IS NOT NULL
        THEN _parsed.{SENTINEL}[0] END"""
    return (
        lines_df.withColumn(
            "_parsed", F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(DOCUMENT, F.expr(document_sql))
        .withColumn(
            EXACT_MEMBERS_COLUMN,
            parse_rejected_lines(
                F.when(F.isnull(DOCUMENT) & text.rlike(_JSON_OBJECT_PATTERN), text)
            ),
        )
        .drop("_parsed")
    )


def _parse_fallback_field(field: StructField) -> Column:
    member = F.try_element_at(EXACT_MEMBERS_COLUMN, F.lit(field.name))
    if field.dataType == StringType():
        return F.when(member["stand_in"] != "null", member["text"])
    return F.parse_json(member["stand_in"])
