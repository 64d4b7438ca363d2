"""PII detection and masking. Rows are processed independently in the JVM, with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import column, alias_columns
from docferry.llm.columns import sanitize_text, with_struct_fields
from docferry.llm.pii.candidates import KINDS, find_candidates
from docferry.llm.pii.expressions import let, prefix_scan
from docferry.llm.pii.model import SpanModel

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_personal_data(
    df: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add a personal_data column with the PII spans in each full text, sorted by start and kind.

    Each span has a kind, start and exclusive end offsets in code points, and a probability.
    Well-formed email addresses, IP addresses, card numbers and international phone numbers are
    flagged ``certain`` and always reported, even if they overlap. Other spans are included if the
    classifier scores them above 0.5 and they are not contained in an earlier span. A null or empty
    text has no spans.
    """
    spans = let(sanitize_text(text_col), lambda text: _detect_spans(text, model))
    return with_struct_fields(df, F.struct(spans.alias("personal_data")))


def mask_personal_data(
    df: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Replace each PII span in ``text_col`` with a placeholder for its kind, such as "[EMAIL]".

    Overlapping spans are merged and use the first span's placeholder. Texts with no spans,
    including nulls, are left unchanged.
    """

    def mask(text: Column) -> Column:
        return let(
            _detect_spans(text, model),
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)),
        )

    masked = F.coalesce(let(sanitize_text(text_col), mask), column(text_col))
    return with_struct_fields(df, F.struct(masked.alias(text_col)))


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def score(candidate: Column) -> Column:
        probability = F.when(candidate["certain"], 1.0).otherwise(
            model.probability(candidate)
        )
        fields = {name: candidate[name] for name in ("kind", "start", "end", "certain")}
        return F.struct(*alias_columns(**fields, probability=probability))

    def drop_nested(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda s, i: s["certain"] | (s["end"] > F.get(max_ends, i))
        )

    positives = F.filter(
        F.transform(find_candidates(text), score),
        lambda span: span["probability"] > 0.5,
    )
    return let(
        positives,
        lambda spans: let(
            _cumulative_span_ends(spans), lambda ends: drop_nested(spans, ends)
        ),
    )


def _cumulative_span_ends(spans: Column) -> Column:
    """Return the running maximum end offset before each span and after the last one."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _mask_spans(text: Column, spans: Column) -> Column:
    masks = F.create_map(
        *[F.lit(part) for kind in KINDS for part in (kind, f"[{kind.upper()}]")]
    )

    # UTF-32 is fixed-width, so seeking to any character offset takes constant time.
    def apply_masks(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.get(max_ends, i)
            mask = F.element_at(masks, span["kind"])
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), mask),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    utf32 = F.encode(text, "UTF-32")
    return let(
        utf32,
        lambda encoded: let(
            _cumulative_span_ends(spans), lambda ends: apply_masks(encoded, ends)
        ),
    )
