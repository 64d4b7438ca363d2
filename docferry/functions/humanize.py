"""Human-readable formatting of byte sizes and durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_byte_size(size: Column) -> Column:
    """Format a byte count in the largest unit that fits, rounding down: ``1023B``, ``1KB``."""
    candidates = [
        F.when(size >= 1 << bits, F.concat(F.shiftright(size, bits), F.lit(unit)))
        for unit, bits in (("GB", 30), ("MB", 20), ("KB", 10))
    ]
    return F.coalesce(*candidates, F.concat(size, F.lit("B")))


def duration_text(seconds: Column) -> Column:
    """Format whole seconds as ``59s``, ``1m 0s`` or ``26h 0m 5s``, preserving nulls."""
    hours = F.floor(seconds / 3600)
    minutes = F.floor(seconds % 3600 / 60)
    formatted = F.concat(
        hours, F.lit("h "), minutes, F.lit("m "), seconds % 60, F.lit("s")
    )
    return F.regexp_replace(formatted, r"\A0h (?:0m )?", "")
