"""Strict casts that return null for invalid input.

Spark's built-in casts are too permissive for a load: they parse ``2025`` as a timestamp,
interpret naive timestamps in the session time zone and accept non-ASCII digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from docferry.functions.rendering import render
from docferry.functions.times import from_epoch_millis, from_utc_ntz, to_utc_ntz

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_PLAIN_NUMBER = r"[+-]?\d++\.?\d*+"
_DATE = r"\d{4}-\d\d-\d\d"
_MINUTES = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_TIME_TYPES = (TimestampType, TimestampNTZType, DateType)


def _matches_format(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a pattern, ignoring surrounding ASCII whitespace."""
    return text.rlike(rf"\A\s*+{pattern}\s*+\z")


def is_number(text: Column) -> Column:
    """Check whether a string is a decimal number, with optional sign and exponent."""
    return _matches_format(text, _NUMBER)


def parse_integer(text: Column, data_type: IntegralType) -> Column:
    """Parse an integer; return null if it is malformed, has a fractional part or overflows."""
    return F.when(
        _matches_format(text, r"[+-]?\d++"), text.try_cast(data_type.simpleString())
    )


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero; return null if malformed or out of range."""
    # Short-circuit zero and near-zero values: rescaling 1e-999999999 would never finish.
    scientific = F.when(F.abs(text.try_cast("double")) < 1e-40, "0").otherwise(text)
    number = F.when(_matches_format(text, _PLAIN_NUMBER), text).when(
        is_number(text), scientific
    )
    return number.try_cast(data_type.simpleString())


def decimal_places(number: Column) -> Column:
    """Return the minimum scale needed to represent a numeric string; 0 or less for integers."""
    digits = F.regexp_replace(number, r"[eE].*|\D", "")
    significant = F.rtrim(digits, F.lit("0"))
    fraction = F.regexp_extract(number, r"\.(\d*)", 1)
    exponent = F.regexp_substr(number, F.lit(r"(?<=[eE])[+-]?\d+")).try_cast("double")
    scale = F.length(fraction) - F.length(digits) + F.length(significant)
    return F.when(significant == "", 0).otherwise(
        scale - F.coalesce(exponent, F.lit(0))
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or datetime (``T`` or space separator, UTC by default); null if invalid."""
    assumed_utc = from_utc_ntz(text.try_cast("timestamp_ntz"))
    with_seconds = F.regexp_replace(text, _DATE + _MINUTES, "$0:00")
    return (
        F.when(
            _matches_format(text, _DATE + _MINUTES + _SECONDS + _ZONE),
            text.try_cast("timestamp"),
        )
        .when(
            _matches_format(text, f"{_DATE}(?:{_MINUTES}(?:{_SECONDS})?)?"), assumed_utc
        )
        .when(
            _matches_format(text, _DATE + _MINUTES + _ZONE),
            with_seconds.try_cast("timestamp"),
        )
    )


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value to the target type, returning null if the conversion fails.

    Naive timestamps are treated as UTC, and integers cast to temporal types as epoch milliseconds.
    """
    if source_type == target_type:
        return value
    if isinstance(target_type, StringType):
        return render(value, source_type)
    if isinstance(target_type, _TIME_TYPES):
        instant = _to_instant(value, source_type)
        if isinstance(target_type, TimestampType):
            return instant
        return to_utc_ntz(instant).cast(target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, DecimalType):
        return parse_decimal(value, target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return parse_integer(value, target_type)
    return value.try_cast(target_type)


def _to_instant(value: Column, source_type: DataType) -> Column:
    if isinstance(source_type, StringType):
        return parse_timestamp(value)
    if isinstance(source_type, IntegralType):
        return from_epoch_millis(value)
    if isinstance(source_type, (TimestampNTZType, DateType)):
        return from_utc_ntz(value.cast("timestamp_ntz"))
    return value.try_cast("timestamp")
