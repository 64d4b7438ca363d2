"""CSV encoding and decoding for database bulk loads.

Only an unquoted null marker means null, so nulls, empty strings, blank strings and strings equal
to the marker all stay distinct. Spark's CSV source cannot distinguish null from a literal marker.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from docferry.functions.rendering import strip_nul


def _escape_regex(text: str) -> str:
    """Escape a string for literal regex matching, including inside a character class."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options and the column expressions for encoding and decoding fields."""

    delimiter: str = ","
    quote: str = '"'
    escape: str = '"'
    null_marker: str = ""

    def __post_init__(self):
        for name in ("delimiter", "quote", "escape"):
            character = getattr(self, name)
            if len(character) != 1 or character in "\r\n\0":
                raise ValueError(
                    f"The CSV {name} must be one character and no line break"
                )
        if self.delimiter in (self.quote, self.escape):
            raise ValueError(
                "The CSV delimiter must differ from the quote and the escape"
            )
        if set(self.null_marker) & {self.delimiter, self.quote, "\r", "\n"}:
            raise ValueError(
                "The CSV null marker must hold no delimiter, quote or line break"
            )

    @property
    def quotes_only_text(self) -> bool:
        """Whether numeric, boolean and temporal values never need quotes and can skip the check."""
        special_tokens = (self.delimiter, self.quote, self.null_marker)
        return not any(re.fullmatch(r"[\w.:+-]+", token) for token in special_tokens)

    def encode_field(self, text: Column) -> Column:
        """Encode a string as a CSV field, stripping NUL characters.

        The field is quoted if it is empty, equals the null marker, has a leading or trailing
        space, or contains the delimiter, the quote or any character outside printable ASCII.
        """
        special_chars = _escape_regex(self.delimiter + self.quote)
        needs_quotes = rf"[[^ -~]{special_chars}]|\A(?: |\z|{_escape_regex(self.null_marker)}\z)| \z"
        escaped = F.regexp_replace(
            strip_nul(text), self._escapable, f"\\{self.escape}$0"
        )
        quoted_field = F.concat(F.lit(self.quote), escaped, F.lit(self.quote))
        return F.coalesce(
            F.when(text.rlike(needs_quotes), quoted_field),
            text,
            F.lit(self.null_marker),
        )

    def decode_field(self, field: Column) -> Column:
        """Decode a CSV field; the inverse of :meth:`encode_field`."""
        unquoted = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.regexp_replace(
            unquoted, f"{_escape_regex(self.escape)}({self._escapable})", "$1"
        )
        is_quoted = field.startswith(self.quote)
        return F.when(is_quoted, unescaped).when(field != self.null_marker, field)

    def count_quotes(self, line: Column) -> Column:
        """Count the unescaped quotes in a line; odd if it opens or closes a multiline field."""
        stripped = F.regexp_replace(
            line, _escape_regex(self.escape) + self._escapable, ""
        )
        return F.length(stripped) - F.length(F.replace(stripped, F.lit(self.quote)))

    def split_fields(self, record: Column) -> Column:
        """Split a record into encoded fields, stopping at the first with malformed quoting."""
        delimiter = _escape_regex(self.delimiter)
        pattern = rf"(?s)\G({self._quoted}|[^{delimiter}{_escape_regex(self.quote)}]*+){delimiter}"
        return F.regexp_extract_all(
            F.concat(record, F.lit(self.delimiter)), F.lit(pattern)
        )

    @property
    def _escapable(self) -> str:
        return f"[{_escape_regex(self.quote + self.escape)}]"

    @property
    def _quoted(self) -> str:
        quote = _escape_regex(self.quote)
        escape = _escape_regex(self.escape)
        escaped = quote if self.escape == self.quote else "."
        return f"{quote}(?:[^{quote}{escape}]++|{escape}{escaped})*+{quote}"
