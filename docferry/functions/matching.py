"""Pattern matching and extraction for free text in logs and ledgers."""

import re
import string
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def _escape_regex(text: str) -> str:
    return rf"\Q{text}\E"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_any(
    text: Column, *phrases: str | tuple[str, ...], ignore_case: bool = True
) -> Column:
    """Check whether a string contains any of the phrases, ignoring ASCII case by default.

    A phrase given as a tuple matches if its parts occur in order, with any text in between.
    """
    normalized = F.lower(text) if ignore_case else text
    conditions = []
    for phrase in phrases:
        parts = (phrase,) if isinstance(phrase, str) else phrase
        # Atomic groups commit to each part's first occurrence, so long lines match in linear time.
        sequence_pattern = "".join(f"(?>.*?{_escape_regex(part)})" for part in parts)
        pattern = (
            _escape_regex(parts[0]) if len(parts) == 1 else rf"\A{sequence_pattern}"
        )
        # A substring prefilter rejects most rows far more cheaply than the regex. It excludes
        # the letter I, whose lowercase form is locale-dependent.
        substring = max(re.split("[Ii]", "i".join(parts)), key=len)
        prefilter = normalized.contains(substring.lower() if ignore_case else substring)
        conditions.append(
            prefilter & text.rlike(("(?si)" if ignore_case else "(?s)") + pattern)
        )
    return reduce(or_, conditions)


def extract_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group, returning null if it is empty or unmatched.

    Prefer this before a cast: casting an empty string throws inside Spark, which is slow.
    """
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def extract_number(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group as a bigint; return null if there is no match or it overflows."""
    return extract_group(text, pattern, group).try_cast("bigint")


def number_after(text: Column, label: str) -> Column:
    """Extract the number immediately after the first ``label``, or null if there is none."""
    return extract_number(text, rf"{_escape_regex(label)}(\d*)")


def number_after_last(text: Column, label: str) -> Column:
    """Extract the number right after the last ``label``, for text prefixed by an error message."""
    return extract_number(text, rf"(?s)\A.*{_escape_regex(label)}(\d*)")


def match_failure_causes(text: Column) -> dict[str, Column]:
    """Map each known cause of database write failures to a predicate on the error text."""
    return {
        "snapshot": contains_any(text, "snapshot too old"),
        "conflict": contains_any(text, "serialization", "concurrent update"),
        "connection": contains_any(
            text, ("connection", "timeout"), ("connection", "refused")
        ),
    }
