"""Document quality filtering with heuristic rules and line-level boilerplate detection.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate, so a short
line between paragraphs counts as content while the same line in a menu does not. A document is
kept if it passes the heuristic rules and enough of its characters are in content lines.
"""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docferry.llm.arrays import run_start_mask, lengths_to_offsets, parent_indices
from docferry.llm.batches import iter_slices, with_computed_columns
from docferry.llm.chain import ChainModel
from docferry.llm.columns import temp_column_name, sanitize_text
from docferry.llm.fitting import collect_examples
from docferry.llm.text import (
    NUMBER,
    OTHER,
    Words,
    character_classes,
    to_code_points,
    to_numpy_mask,
)

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

SENTENCE_ENDS = ".!?\"')”’»。！？।"
SITE_PHRASES = (
    "cookies|privacy policy|terms of (use|service)|sign (in|up)|log in|subscribe|newsletter"
    "|click here|read more|share this|follow us|skip to|back to top|javascript|lorem ipsum"
)
LEGAL_PHRASES = "all rights reserved|copyright|©|licensed under"

# Prior weight of each line feature. Features range from 0 to 1; positive weights favour content.
DEFAULT_WEIGHTS = {
    "constant": 2.0,
    "shortness": -5.0,
    "ends_sentence": 2.0,
    "symbols": -7.0,
    "punctuation": -4.0,
    "digits": -5.0,
    "capitals": -5.0,
    "separators": -6.0,
    "addresses": -6.0,
    "stutter": -8.0,
    "repeats": -1.0,
    "duplicate": -1.0,
    "site_phrase": -7.0,
    "legal_phrase": -5.0,
}
DEFAULT_MODEL = ChainModel(np.array([*DEFAULT_WEIGHTS.values()]), np.eye(2) - 1)

_RUN_LINES = 4
_PRIOR_PENALTY = 0.25
_ASSESSMENT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"""


class LineStats:
    """Per-line statistics for the non-blank lines in a batch of texts."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        words = Words.of(lines.flatten())
        non_blank = np.flatnonzero(words.counts)
        self.strings = lines.flatten().take(non_blank)
        self.owners = pc.list_parent_indices(lines).to_numpy()[non_blank]
        self.numbers = non_blank - lines.offsets.to_numpy()[self.owners]
        counts = words.counts[non_blank]
        self.words = Words(
            words.vocabulary, words.codes, parent_indices(counts), counts
        )
        self._text_count = len(texts)
        self._points, self._word_lengths = to_code_points(words.vocabulary)

        self.chars = self._sum_by_spelling(self._word_lengths)
        self.symbols = self._count_characters(
            np.isin(self._points, _to_code_points(SYMBOLS))
        )
        line_ids = self.strings.dictionary_encode().indices.to_numpy()
        self.duplicate = np.ones(len(non_blank), bool)
        self.duplicate[
            np.unique(self.owners << 32 | line_ids, return_index=True)[1]
        ] = False
        self.repeated_words = self.words.total(self._in_repeated_window())

    def total(self, per_line: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return np.bincount(self.owners, per_line, self._text_count).astype(np.int64)

    def features(self) -> np.ndarray:
        words = self.words
        vocabulary = self.words.vocabulary
        classes = character_classes()[self._points]
        last_word_ids = words.codes[lengths_to_offsets(words.counts)[1:] - 1]
        last_chars = self._points[
            lengths_to_offsets(self._word_lengths)[last_word_ids + 1] - 1
        ]
        lowercase_lines = pc.ascii_lower(self.strings)
        is_uppercase = to_numpy_mask(pc.utf8_is_upper(vocabulary)) & (
            self._word_lengths > 1
        )

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return self._sum_by_spelling(mask) / words.counts

        def score_phrase_match(pattern: str) -> np.ndarray:
            matches = to_numpy_mask(pc.match_substring_regex(lowercase_lines, pattern))
            return matches * np.minimum(15 / words.counts, 1)

        values = {
            "constant": np.ones(len(self.owners)),
            "shortness": 1 / words.counts,
            "ends_sentence": np.isin(last_chars, _to_code_points(SENTENCE_ENDS)),
            "symbols": np.minimum(8 * self.symbols / self.chars, 1),
            "punctuation": self._count_characters(classes == OTHER) / self.chars,
            "digits": self._count_characters(classes == NUMBER) / self.chars,
            "capitals": word_fraction(is_uppercase),
            "separators": word_fraction(self._per_spelling(classes != OTHER) == 0),
            "addresses": word_fraction(
                to_numpy_mask(pc.match_substring(vocabulary, "://"))
            ),
            "stutter": words.total(
                ~run_start_mask(words.codes) & ~run_start_mask(words.owners)
            )
            / words.counts,
            "repeats": self.repeated_words / words.counts,
            "duplicate": self.duplicate,
            "site_phrase": score_phrase_match(SITE_PHRASES),
            "legal_phrase": score_phrase_match(LEGAL_PHRASES),
        }
        return np.column_stack([values[name] for name in DEFAULT_WEIGHTS])

    def _per_spelling(self, per_character: np.ndarray) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(per_character)[lengths_to_offsets(self._word_lengths)]
        )

    def _sum_by_spelling(self, vocab_values: np.ndarray) -> np.ndarray:
        return self.words.total(vocab_values[self.words.codes])

    def _count_characters(self, mask: np.ndarray) -> np.ndarray:
        return self._sum_by_spelling(self._per_spelling(mask))

    def _in_repeated_window(self) -> np.ndarray:
        """Flag words that belong to an n-gram occurring more than once in the same text."""
        text_ids = self.owners[self.words.owners]
        text_words = replace(
            self.words, owners=text_ids, counts=self.total(self.words.counts)
        )
        ends = np.flatnonzero(text_words.positions() >= REPEAT_WINDOW - 1)
        keys = text_words.window_hashes(REPEAT_WINDOW)[ends] + text_ids[ends].astype(
            np.uint64
        )
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        repeated = np.zeros(len(text_ids), bool)
        repeated[
            ends[np.bincount(ngram_ids)[ngram_ids] > 1, None] - np.arange(REPEAT_WINDOW)
        ] = True
        return repeated


def _to_code_points(chars: Iterable[str]) -> list[int]:
    return [ord(char) for char in chars]


def fit_line_model(
    examples: DataFrame,
    text: str = "text",
    label: str = "quality",
    *,
    max_chars: int = 4_000_000,
) -> ChainModel:
    """Train the CRF on lines or whole texts labelled as content (true) or boilerplate (false).

    Uses a class-balanced sample of about ``max_chars`` characters. Runs of lines with the same
    label are shuffled into sequences so the model also learns label transitions. A line seen with
    both labels is treated as content. Weights with no training signal keep their default values.
    """
    texts, is_content = collect_examples(examples, text, label, max_chars)
    if is_content.all() or not is_content.any():
        return DEFAULT_MODEL
    sample, batches = pa.array(texts), []
    for batch_slice in iter_slices(sample):
        lines = LineStats(sample[batch_slice])
        batches.append(
            (lines.features(), is_content[batch_slice][lines.owners], lines.strings)
        )
    features, labels, strings = zip(*batches)
    features = np.concatenate(features)
    strings = pa.concat_arrays(strings)
    labels = to_numpy_mask(pc.is_in(strings, strings.filter(np.concatenate(labels))))
    shuffle_keys = np.random.default_rng(0).random(len(labels))[
        np.arange(len(labels)) // _RUN_LINES
    ]
    order = np.argsort(labels, kind="stable")[np.argsort(shuffle_keys, kind="stable")]
    return DEFAULT_MODEL.fitted(features[order], labels[order], _PRIOR_PENALTY)


def assess_quality(
    df: DataFrame, model: ChainModel, text: str = "text", min_content_share: float = 0.6
) -> DataFrame:
    """Add quality metrics and flags, computed per row from its full text without a shuffle.

    - n_words, word_chars: number of words and total number of characters in those words.
    - n_symbols: number of characters that are in ``SYMBOLS``.
    - n_dup_lines: number of non-blank lines that duplicate an earlier line.
    - n_repeat_words: number of words in 5-grams that occur more than once.
    - base_failed: true if there are fewer than 10 words, or over 20% are in repeated 5-grams.
    - boilerplate_lines: zero-based indices of boilerplate lines; ties are labelled as content.
    - content_share: fraction of word_chars in content lines.
    - kept: true if the base rules pass and content_share is at least ``min_content_share``.

    Null or blank texts get 0 for all counts and content_share, and are not kept.
    """
    assess = partial(_assess_batch, model, min_content_share)
    return with_computed_columns(df, sanitize_text(text), _ASSESSMENT_SCHEMA, assess)


def drop_low_quality_documents(
    df: DataFrame, model: ChainModel, text: str = "text", min_content_share: float = 0.6
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving the input schema."""
    keep_col = temp_column_name()

    def compute_keep_flag(texts: pa.Array) -> dict[str, object]:
        return {keep_col: _assess_batch(model, min_content_share, texts)["kept"]}

    flagged_df = with_computed_columns(
        df, sanitize_text(text), f"{keep_col} boolean", compute_keep_flag
    )
    return flagged_df.filter(keep_col).drop(keep_col)


def _assess_batch(
    model: ChainModel, min_content_share: float, texts: pa.Array
) -> dict[str, object]:
    lines = LineStats(texts)
    is_content = model.decode(lines.features(), run_start_mask(lines.owners))
    word_counts = lines.total(lines.words.counts)
    char_counts = lines.total(lines.chars)
    repeat_counts = lines.total(lines.repeated_words)
    base_failed = (word_counts < MIN_WORDS) | (
        100 * repeat_counts > MAX_REPEAT_PERCENT * word_counts
    )
    content_share = lines.total(lines.chars * is_content) / np.maximum(char_counts, 1)
    return {
        "n_words": word_counts,
        "word_chars": char_counts,
        "n_symbols": lines.total(lines.symbols),
        "n_dup_lines": lines.total(lines.duplicate),
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "boilerplate_lines": pa.ListArray.from_arrays(
            lengths_to_offsets(lines.total(~is_content)),
            lines.numbers[~is_content].astype(np.int32),
        ),
    }
