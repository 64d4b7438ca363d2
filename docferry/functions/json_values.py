"""Column expressions for reading schemaless JSON documents stored as Spark variants.

Variants expose a value's type but are lossy: they sort keys, round some numbers, and decode
strings with the JVM's default charset. Affected values are re-read from the raw JSON.
"""

from functools import reduce
from operator import getitem
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from docferry.functions.casts import convert

MEMBERS = MapType(StringType(), VariantType())
# Column holding the exact members of lines that Spark could not parse; null for other lines.
EXACT_MEMBERS_COLUMN = "_exact_members"
# Randomly generated per process so it does not collide with input data.
SENTINEL = f"mark{uuid4().hex}"

_NEXT_NUMBER = r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)"""

# schema_of_variant output for the wrappers {"$oid": text} and {"$date": text}.
_OBJECT_ID = "OBJECT<`$oid`: STRING>"
_WRAPPED_DATE = r"\AOBJECT<`\$date`: (?:STRING|BIGINT)>\z"
_UUID = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def replace_lone_surrogates(json: Column) -> Column:
    """Replace escaped lone surrogates in JSON with ``?``, since UTF-8 cannot encode them.

    Spark does the same, but only after sorting an object's keys, and then fails on the result.
    """
    high = r"\\ud[89ab]\p{XDigit}{2}"
    low = r"\\ud[c-f]\p{XDigit}{2}"
    pattern = rf"(?=\\u)(?i:{high}(?!{low})|(?<!{high}){low})"
    cleaned = F.regexp_replace(
        F.replace(json, F.lit("\\\\"), F.lit(r"\u005c")), pattern, "?"
    )
    return F.when(json.contains(r"\ud") | json.contains(r"\uD"), cleaned).otherwise(
        json
    )


def deduplicate_keys(members: Column) -> Column:
    """Deduplicate a parsed object's keys, keeping the last value for each."""
    keys = F.map_keys(members)
    last_entries = F.filter(
        F.map_entries(members),
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(members)


def elements(value: Column) -> Column:
    """Return an array's elements as variants, or null if the value is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def get_member(value: Column, name: str) -> Column:
    """Return a member by its simple name, or null if missing or the value is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def is_present(value: Column) -> Column:
    """Check whether a member is neither missing nor a JSON null."""
    return F.isnotnull(value) & ~F.is_variant_null(value)


def type_tag(value: Column) -> Column:
    """Return a variant's type tag.

    One of 'null', 'boolean', 'integer' (64-bit), 'number' (other), 'string', 'array' or 'object'.
    """
    tags = F.expr(
        "map('VO', 'null', 'BO', 'boolean', 'BI', 'integer', 'DE', 'number', 'DO', 'number',"
        " 'ST', 'string', 'AR', 'array', 'OB', 'object')"
    )
    return F.try_element_at(tags, F.substring(F.schema_of_variant(value), 1, 2))


def json_kind(tag: Column) -> Column:
    """Map a :func:`type_tag` to its JSON type, treating 'integer' as 'number'."""
    return F.replace(tag, F.lit("integer"), F.lit("number"))


def value_if_type(value: Column, sql_type: str) -> Column:
    """Return the value if it has ``sql_type`` ('BOOLEAN', 'BIGINT', ASCII 'STRING'), else null."""
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def classify_id(value: Column) -> Column:
    """Classify an id as 'string', 'oid', 'number' or 'other'; null for a missing or null id."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == _OBJECT_ID, "oid")
        .when(schema == "STRING", "string")
        .when(schema.rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)"), "number")
        .when(schema != "VOID", "other")
    )


def is_uuid(text: Column) -> Column:
    return text.rlike(_UUID)


def unwrap_object_id(json: Column) -> Column:
    """Extract the hex id from ``{"$oid":hex}``; return any other string unchanged."""
    return F.regexp_replace(json, r'\A\{"\$oid":"(\p{XDigit}+)"\}\z', "$1")


def string_at(value: Column, text: Column, *path: str) -> Column:
    """Return ``value``, found at ``path`` in document ``text``, if it is a string, else null."""
    exact_member = F.try_element_at(EXACT_MEMBERS_COLUMN, F.lit(path[0]))
    recovered = (
        _written(exact_member["stand_in"], *path[1:])
        if path[1:]
        else exact_member["text"]
    )
    return _ascii_or_else(
        value_if_type(value, "STRING"), F.coalesce(recovered, _written(text, *path))
    )


def member_text(value: Column, text: Column, name: str | Column) -> Column:
    """Render a top-level member as a key string; return null if it is missing or null.

    Strings are returned as is, ``{"$oid": hex}`` as its hex id, and other values as compact JSON
    in the original key order. ``value`` is the member ``name`` of the document ``text``.
    """
    schema = F.schema_of_variant(value)
    raw_text = raw_member_text(text, name)
    object_id = F.try_variant_get(value, "$['$oid']", "string")
    return (
        F.when(
            schema == _OBJECT_ID,
            _ascii_or_else(object_id, otherwise=_written(raw_text, "$oid")),
        )
        .when(
            schema.isin("STRING", "BIGINT"),
            _ascii_or_else(value.cast("string"), otherwise=raw_text),
        )
        .when(
            schema != "VOID",
            F.nvl2(EXACT_MEMBERS_COLUMN, raw_text, _resolve_surrogates(raw_text)),
        )
    )


def raw_member_text(text: Column, name: str | Column) -> Column:
    """Extract a top-level member as its string value or compact JSON, preserving number literals.

    Spark would convert numbers to doubles, so they are parsed as sentinel-prefixed strings.
    """
    marked = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{SENTINEL}$2"')
    member = (
        _written(marked, name)
        if isinstance(name, str)
        else _extract_raw_member(marked, name)
    )
    unmarked = F.regexp_replace(member, rf'\A{SENTINEL}|"{SENTINEL}([^"]*+)"', "$1")
    return F.nvl2(
        EXACT_MEMBERS_COLUMN,
        F.try_element_at(EXACT_MEMBERS_COLUMN, F.lit(name))["text"],
        unmarked,
    )


def _ascii_or_else(text: Column, otherwise: Column) -> Column:
    return F.when(text.rlike(r"\P{ASCII}"), otherwise).otherwise(text)


def _written(text: Column, *path: str) -> Column:
    """Extract the value at a JSON path: strings as is, other values as compact JSON."""
    schema = StringType()
    for name in reversed(path):
        schema = StructType().add(name, schema)
    return reduce(getitem, path, F.from_json(text, schema))


def _extract_raw_member(text: Column, name: Column) -> Column:
    entries = F.map_entries(F.from_json(text, "map<string,string>"))
    matches = F.filter(entries, lambda entry: entry["key"] == name)
    return F.try_element_at(matches, F.lit(-1))["value"]


def _resolve_surrogates(json: Column) -> Column:
    """Decode the surrogate escapes Spark's JSON reader emits for non-BMP characters such as emoji.

    The input is parsed as the content of a JSON string, with all other escapes preserved.
    """
    escaped_backslashes = F.replace(json, F.lit("\\\\"), F.lit(r"\u005c\u005c"))
    escaped = F.regexp_replace(escaped_backslashes, r'"|\\(?!u005c|uD)', r"\\$0")
    decoded = F.try_parse_json(F.concat(F.lit('"'), escaped, F.lit('"'))).cast("string")
    return F.when(json.contains(r"\uD"), decoded).otherwise(json)


def convert_value(value: Column, raw_text: Column, target_type: DataType) -> Column:
    """Cast a JSON value to a non-string type, returning null if the conversion fails.

    ``raw_text`` is the value's original text. Numbers may be given as strings. Dates and
    timestamps are epoch milliseconds or ISO strings, optionally wrapped in ``{"$date": ...}``.
    """
    schema = F.schema_of_variant(value)
    if isinstance(target_type, (TimestampType, TimestampNTZType, DateType)):
        date_member = F.try_variant_get(value, "$['$date']", "variant")
        unwrapped = F.when(schema.rlike(_WRAPPED_DATE), date_member).otherwise(value)
        return F.coalesce(
            convert(value_if_type(unwrapped, "STRING"), StringType(), target_type),
            convert(value_if_type(unwrapped, "BIGINT"), LongType(), target_type),
        )
    if isinstance(target_type, NumericType):
        is_integral = isinstance(target_type, IntegralType)
        accepted_types = "STRING|BIGINT" if is_integral else "STRING|BIGINT|DECIMAL"
        numeric_text = F.when(
            schema.rlike(rf"\A(?:{accepted_types})"), value.try_cast("string")
        )
        if not is_integral:
            numeric_text = numeric_text.when(schema == "DOUBLE", raw_text)
        return convert(numeric_text, StringType(), target_type)
    return value.try_cast(target_type)
