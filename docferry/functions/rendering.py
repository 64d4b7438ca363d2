"""Lossless serialization of any Spark data type to text or JSON."""

from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from docferry.functions.times import format_iso_timestamp, to_utc_ntz

NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)

# Significant digits to try, from the type's guaranteed precision to enough to round-trip any value.
_FLOAT_DIGITS = {FloatType: range(6, 10), DoubleType: range(15, 18)}
_JSON_TIME_FORMATS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def strip_nul(text: Column) -> Column:
    """Remove NUL characters, which most databases do not allow in text columns."""
    return F.replace(text, F.lit("\0"))


def render(value: Column, data_type: DataType) -> Column:
    """Serialize a value to text for bulk loading, preserving nulls.

    Timestamps become ISO 8601 in UTC, binary becomes single-line base64 and nested types JSON.
    """
    if isinstance(data_type, StringType):
        return value
    if type(data_type) in _FLOAT_DIGITS:
        return _format_float(value, data_type)
    if isinstance(data_type, TimestampType):
        return format_iso_timestamp(to_utc_ntz(value))
    if isinstance(data_type, TimestampNTZType):
        return format_iso_timestamp(value)
    if isinstance(data_type, BinaryType):
        return F.replace(F.base64(value), F.lit("\r\n"))
    if isinstance(data_type, NESTED_TYPES):
        return render_json(value, data_type)
    return value.cast("string")


def _format_float(value: Column, data_type: DataType) -> Column:
    """Format a float with the fewest digits that round-trip to the same value.

    Before Java 19, the JVM emits extra digits for some values in scientific notation (e.g.
    1.9999999999999998E23 for 2.0E23), so shorter candidates are tried for long outputs.
    """
    precisions = _FLOAT_DIGITS[type(data_type)]
    sql_type = data_type.simpleString()

    def find_round_trip(
        options: Sequence, formatter: Callable[[Column], Column]
    ) -> Column:
        candidates = F.transform(F.lit(list(options)), formatter)
        return F.get(F.filter(candidates, lambda text: text.cast(sql_type) == value), 0)

    jvm_text = value.cast("string")
    formats = [f"%.{precision - 1}E" for precision in precisions]
    rounded = find_round_trip(formats, lambda fmt: F.printf(fmt, value.cast("double")))
    shortest = F.regexp_replace(rounded, r"(\.\d+?)0*E\+?(-?)0*(\d+)", "$1E$2$3")
    if sql_type == "double":
        # printf rounds the JVM's already rounded digits; use the exact integer to round only once.
        integer = value.try_cast("bigint").cast("decimal(19,0)")
        units = (10_000, 1000, 100, 10)
        plain = find_round_trip(
            units, lambda unit: (F.round(integer / unit) * unit).cast("string")
        )
        replacement = F.concat(F.lit("$1.$2E"), F.substring_index(jvm_text, "E", -1))
        scientific = F.regexp_replace(plain, r"(\d)(\d+?)0*\z", replacement)
        shortest = F.coalesce(F.when(F.abs(value) >= 1e17, scientific), shortest)
    return F.when(jvm_text.rlike(rf"\.\d{{{precisions[0]},}}E"), shortest).otherwise(
        jvm_text
    )


def render_json(value: Column, data_type: DataType, keep_nulls: bool = False) -> Column:
    """Serialize a value to compact JSON, returning null for null input.

    Null struct fields are omitted unless ``keep_nulls`` is set. Parts without floats use Spark's
    JSON writer; the rest is built manually, with floats formatted by :func:`_format_float`.
    """
    if not _contains_floats(data_type):
        options = {
            **_JSON_TIME_FORMATS,
            "ignoreNullFields": str(not keep_nulls).lower(),
        }
        if isinstance(data_type, NESTED_TYPES):
            return F.to_json(value, options)
        return F.when(value.isNotNull(), _unwrap(F.to_json(F.array(value), options)))
    if isinstance(data_type, ArrayType):
        items = F.transform(
            value, lambda item: render_json(item, data_type.elementType, keep_nulls)
        )
        return _wrap("[", F.array_join(items, ",", "null"), "]")
    if isinstance(data_type, MapType):
        return _render_map_json(value, data_type, keep_nulls)
    if isinstance(data_type, StructType):
        return _render_struct_json(value, data_type, keep_nulls)
    quoted = _wrap('"', value.cast("string"), '"')
    return F.when(
        F.abs(value) < float("inf"), _format_float(value, data_type)
    ).otherwise(quoted)


def _render_map_json(value: Column, data_type: MapType, keep_nulls: bool) -> Column:
    def render_entry(entry: Column) -> Column:
        value_json = render_json(entry["value"], data_type.valueType, keep_nulls)
        return _render_json_member(
            render(entry["key"], data_type.keyType), value_json, keep_null=True
        )

    return _wrap(
        "{", F.array_join(F.transform(F.map_entries(value), render_entry), ","), "}"
    )


def _render_struct_json(
    value: Column, data_type: StructType, keep_nulls: bool
) -> Column:
    members = []
    for has_floats, group in groupby(
        data_type.fields, lambda field: _contains_floats(field.dataType)
    ):
        fields = list(group)
        if has_floats:
            for field in fields:
                json_text = render_json(value[field.name], field.dataType, keep_nulls)
                members.append(
                    _render_json_member(F.lit(field.name), json_text, keep_nulls)
                )
        else:
            substruct = F.struct(
                *[value[field.name].alias(field.name) for field in fields]
            )
            json_text = _unwrap(render_json(substruct, StructType(fields), keep_nulls))
            members.append(json_text if keep_nulls else F.nullif(json_text, F.lit("")))
    return F.when(value.isNotNull(), _wrap("{", F.concat_ws(",", *members), "}"))


def _render_json_member(name: Column, value_json: Column, keep_null: bool) -> Column:
    member_value = F.coalesce(value_json, F.lit("null")) if keep_null else value_json
    return F.concat(_unwrap(F.to_json(F.array(name))), F.lit(":"), member_value)


def _contains_floats(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_floats(data_type.elementType)
    if isinstance(data_type, MapType):
        return _contains_floats(data_type.valueType)
    if isinstance(data_type, StructType):
        return any(_contains_floats(field.dataType) for field in data_type.fields)
    return type(data_type) in _FLOAT_DIGITS


def _wrap(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def _unwrap(text: Column) -> Column:
    return F.regexp_extract(text, r"(?s)\A.(.*).\z", 1)
