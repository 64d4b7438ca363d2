"""Regex-based extraction of candidate PII spans."""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns
from docferry.llm.pii.expressions import let, prefix_scan

# Listed in tie-break order for spans with the same start offset.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret", "name")
CONTEXT_CHARS = 40

# Capitalized words that often precede a name but are not part of it.
_OPENERS = "Ask|Call|Contact|Dear|Dr|Frau|From|Hello|Herr|Hi|Madame|Miss|Monsieur|Mr|Mrs|Ms|The"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Return whether the value's digits pass the Luhn checksum used for card numbers."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(extract_digits(value)), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(extract_digits(value)).between(min_digits, max_digits)


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


@dataclass(frozen=True)
class CandidateFinder:
    """A rule that selects a pattern's leftmost non-overlapping matches that pass ``plausible``.

    A match that passes ``certain`` is PII regardless of labeler votes. ``sign`` is a cheaper
    prefilter regex: ``pattern`` only runs on texts that match it. Possessive quantifiers and
    lookbehinds keep runtime linear and stack depth bounded on long runs of letters or digits.
    """

    kind: str
    sign: str
    pattern: str
    plausible: Callable[[Column], Column] = lambda value: F.lit(True)
    certain: Callable[[Column], Column] = lambda value: F.lit(False)


FINDERS = (
    CandidateFinder(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=lambda value: F.lit(True),
    ),
    CandidateFinder(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, _is_ip
    ),
    CandidateFinder(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        _digit_count_validator(13, 19),
        lambda value: _digit_count_validator(14, 19)(value) & passes_luhn(value),
    ),
    CandidateFinder(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(7, 15),
        _digit_count_validator(10, 15),
    ),
    CandidateFinder(
        "phone",
        "[0-9]",
        r"(?=[(0-9])(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}"
        r"(?:[ .-][0-9]{2,6}){0,3}+(?![ .-]?[0-9])",
        _digit_count_validator(7, 12),
    ),
    CandidateFinder(
        "iban", "[0-9]", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    CandidateFinder(
        "national_id", "[0-9]", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
    ),
    CandidateFinder(
        "email",
        "[(\\[=:]",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
    ),
    CandidateFinder(
        "secret", "[(\\[=:]", r"""(?<=[=:] ?["']?)(?![$<{%/])[^\s"',;]{6,}+"""
    ),
    CandidateFinder(
        "secret",
        "[0-9A-Z][0-9A-Z_]",
        r"(?<![\w-])(?=[\w-]{20})(?![A-Z]?[a-z-]++\b)[\w-]++",
    ),
    CandidateFinder(
        "name",
        r"\p{Lu}\p{Ll}++ \p{Lu}",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_OPENERS})\b)"
        r"(\p{Lu}\p{Ll}++)(?: \p{Lu}\.)? (?!\1)\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?",
    ),
)


def find_candidates(text: Column) -> Column:
    """Return the candidate spans in a non-null text, sorted by start offset and kind.

    Each is a struct of start, rank (index in KINDS), end, kind, value, before (the preceding
    context) and certain. Offsets are zero-based and in code points, and end is exclusive.
    """
    groups = [
        F.when(
            text.rlike(prefilter),
            _concat_non_null_arrays(
                [_find_matches(text, finder) for finder in finders]
            ),
        )
        for prefilter, finders in groupby(FINDERS, operator.attrgetter("sign"))
    ]
    return F.sort_array(_concat_non_null_arrays(groups))


def _concat_non_null_arrays(arrays: list[Column]) -> Column:
    return F.flatten(F.filter(F.array(*arrays), lambda array: array.isNotNull()))


def _find_matches(text: Column, finder: CandidateFinder) -> Column:
    """Return a finder's candidates, or null if its pattern does not match.

    Offsets are computed as the cumulative sum of match and gap lengths.
    """

    def to_span(value: Column, gap: Column, end: Column) -> Column:
        fields = alias_columns(
            start=end - F.length(value),
            rank=F.lit(KINDS.index(finder.kind)),
            end=end,
            kind=F.lit(finder.kind),
            value=value,
            before=F.right(gap, F.lit(CONTEXT_CHARS)),
            certain=finder.certain(value),
        )
        return F.when(finder.plausible(value), F.struct(*fields))

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        ends = let(lengths, lambda values: prefix_scan(values, operator.add))
        spans = F.transform(
            ends, lambda end, i: to_span(F.get(matches, i), F.get(gaps, i), end)
        )
        return F.filter(spans, lambda candidate: candidate.isNotNull())

    def build_spans_or_null(matches: Column) -> Column:
        spans = let(
            F.split(text, finder.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans)

    return let(
        F.regexp_extract_all(text, F.lit(finder.pattern), 0), build_spans_or_null
    )
