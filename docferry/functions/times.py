"""UTC timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Epoch milliseconds from the start of year 1 to the end of year 9999, inclusive.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
# The Gregorian calendar repeats every 400 years (146,097 days).
_CYCLE_MILLIS = 146_097 * 86_400_000


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return F.expr(_EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to a timestamp."""
    return F.timestamp_seconds((timestamp_ntz - F.expr(_EPOCH)).cast("decimal(18,6)"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside years 1 to 9999."""
    return F.when(millis.between(*_MILLIS_RANGE), F.timestamp_millis(millis))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(to_utc_ntz(timestamp).cast("date"), "month")


def period_start(timestamp: Column, seconds: int) -> Column:
    """Truncate a timestamp to the start of a fixed interval, such as a minute or an hour."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, seconds))


def format_iso_timestamp(timestamp_ntz: Column) -> Column:
    """Format a UTC ``timestamp_ntz`` as ISO 8601, with 0, 3 or 6 fractional digits as needed."""
    # The cast drops trailing zeros, so append two to complete the last group of three digits.
    padded = F.concat(timestamp_ntz.cast("string"), F.lit("00"))
    return F.regexp_replace(padded, r" (\d\d:\d\d:\d\d(?:\.(?:\d{3})+)?)\d*", "T$1Z")


def format_epoch_millis(millis: Column) -> Column:
    """Format any epoch millisecond value as ISO 8601; years outside 0 to 9999 include a sign."""
    cycle_offset = F.pmod(millis, _CYCLE_MILLIS)
    cycles = ((millis.cast("decimal(20,0)") - cycle_offset) / _CYCLE_MILLIS).cast(
        "bigint"
    )
    timestamp_ntz = to_utc_ntz(F.timestamp_millis(cycle_offset))
    year = F.year(timestamp_ntz) + 400 * cycles
    sign = F.when(year < 0, "-").when(year > 9999, "+").otherwise("")
    year_digits = F.abs(year).cast("string")
    padded_year = F.lpad(year_digits, F.greatest(F.length(year_digits), F.lit(4)), "0")
    return F.concat(
        sign, padded_year, F.substr(format_iso_timestamp(timestamp_ntz), F.lit(5))
    )
