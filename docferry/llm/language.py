"""Language identification using interpolated Kneser-Ney character n-gram models.

Each language has a character n-gram model, stored in arrays sorted by hash. A text is assigned to
the language with the lowest cross-entropy per character. A holdout set is used to calibrate the
confidence score and the threshold for rejecting texts that match no language well enough.
"""

import math
import pickle
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from docferry.llm.arrays import lookup_sorted, lengths_to_offsets, runs
from docferry.llm.batches import SLICE_SIZE, with_computed_columns
from docferry.llm.columns import sanitize_text
from docferry.llm.fitting import bounded_sample
from docferry.llm.text import (
    LETTER,
    MARK,
    HASH_MULTIPLIER,
    character_classes,
    to_code_points,
)
from docferry.shipping import ship_package
from docferry.storage import materialize

UNDETERMINED = "und"
NGRAM_ORDER = 4

# Uniform base probability that the model backs off to for unseen characters.
_UNSEEN_PROBABILITY = 1 / 65536
_HOLDOUT_INTERVAL = 5
_EXCERPT_LENGTHS = (8, 16, 32, 64, 256, 1024)
# Above this length, cross-entropy varies more with a text's topic than with sampling noise.
_SETTLED_LENGTH = 200


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram at each position and its text index, or -1 for unscored positions.

    Symbols are lowercase letters and marks, plus a single space after each word. Each text is
    left-padded with spaces so that no scored n-gram overlaps the previous text.
    """
    lowercased = pc.utf8_lower(texts).cast("string")
    padded = pc.binary_join_element_wise(" " * (NGRAM_ORDER - 1), lowercased, " ", "")
    code_points, lengths = to_code_points(padded)
    classes = character_classes()[code_points]
    starts = lengths_to_offsets(lengths)[:-1]
    in_word = (classes == LETTER) | (classes == MARK)
    has_letter = np.logical_or.reduceat(classes == LETTER, starts)
    text_ids = np.repeat(
        np.where(has_letter, np.arange(len(texts)), -1).astype(np.int32), lengths
    )
    keep_mask = in_word | np.roll(in_word, 1)
    pad_indices = starts[:, None] + np.arange(NGRAM_ORDER - 1)
    keep_mask[pad_indices], text_ids[pad_indices] = True, -1
    symbols = np.append(
        np.where(in_word, code_points, ord(" "))[keep_mask], np.uint32(0)
    )
    return (
        sliding_window_view(symbols, NGRAM_ORDER)[:-1],
        text_ids[keep_mask][NGRAM_ORDER - 1 :],
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        hashes += symbols
    return hashes


def _deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique n-grams and the inverse indices that map each input row to them."""
    encoded = pa.array(_hash_ngrams(ngrams)).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[inverse] = np.arange(len(inverse))
    return ngrams[unique_idx], inverse


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated Kneser-Ney character model. ``shares`` holds the discounted probabilities.

    P(c | context) = share(context, c) + backoff(context) * P(c | shorter context).
    """

    ngram_hashes: np.ndarray
    shares: np.ndarray
    context_hashes: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def estimate(cls, texts: pa.Array) -> "CharacterModel":
        ngrams, text_ids = _extract_ngrams(texts)
        observed, tables = ngrams[text_ids >= 0], []
        for _ in range(NGRAM_ORDER):
            ngrams, inverse = _deduplicate_ngrams(observed)
            counts = np.bincount(inverse)
            contexts, context_ids = _deduplicate_ngrams(ngrams[:, :-1])
            totals = np.bincount(context_ids, counts)
            n1 = (counts == 1).sum() + 1
            n2 = (counts == 2).sum() + 1
            discount = n1 / (n1 + 2 * n2)
            probs = (counts - discount) / totals[context_ids]
            backoffs = discount * np.bincount(context_ids) / totals
            tables.append(
                (_hash_ngrams(ngrams), probs, _hash_ngrams(contexts), backoffs)
            )
            # Lower orders use continuation counts: one per distinct preceding symbol.
            observed = ngrams[:, 1:]
        ngram_hashes, probs, ctx_hashes, backoffs = map(np.concatenate, zip(*tables))
        ngram_idx = np.argsort(ngram_hashes)
        ctx_idx = np.argsort(ctx_hashes)
        return cls(
            ngram_hashes[ngram_idx],
            probs[ngram_idx],
            ctx_hashes[ctx_idx],
            backoffs[ctx_idx],
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        result = np.full(len(ngrams), _UNSEEN_PROBABILITY)
        for start in reversed(range(NGRAM_ORDER)):
            result *= lookup_sorted(
                self.context_hashes, self.backoffs, _hash_ngrams(ngrams[:, start:-1]), 1
            )
            result += lookup_sorted(
                self.ngram_hashes, self.shares, _hash_ngrams(ngrams[:, start:]), 0
            )
        return result


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    models: list[CharacterModel]
    usual_bits: np.ndarray  # each language's baseline cross-entropy on its own texts
    sharpness: float = (
        1.0  # inverse temperature; scales cross-entropy differences to log-odds
    )
    max_surprise: float = math.inf

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol for each text and language, and each text's symbol count."""
        ngrams, text_ids = _extract_ngrams(texts)
        bits = np.zeros((len(texts) + 1, len(self.models)))
        lengths = np.zeros(len(texts) + 1)
        for start in range(0, len(text_ids), SLICE_SIZE):
            unique_ngrams, inverse = _deduplicate_ngrams(
                ngrams[start : start + SLICE_SIZE]
            )
            run_starts, run_lengths = runs(text_ids[start : start + SLICE_SIZE])
            np.add.at(lengths, text_ids[start + run_starts], run_lengths)
            for lang_id, model in enumerate(self.models):
                neg_log_probs = -np.log2(model.probabilities(unique_ngrams))
                run_bits = np.add.reduceat(neg_log_probs.take(inverse), run_starts)
                np.add.at(bits[:, lang_id], text_ids[start + run_starts], run_bits)
        return bits[:-1] / np.maximum(lengths[:-1, None], 1), lengths[:-1]

    def identify(self, texts: pa.Array) -> dict[str, object]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if self.languages:
            bits, lengths = self.cross_entropies(texts)
            best_ids = bits.argmin(axis=1)
            has_letter = lengths > 0
            predictions[has_letter] = np.array(self.languages, object)[
                best_ids[has_letter]
            ]
            confidence = (
                _posteriors(bits, lengths, self.sharpness).max(axis=1) * has_letter
            )
            rejected = ~has_letter | (
                self._surprise(bits, lengths, best_ids) > self.max_surprise
            )
        return {
            "language": np.where(rejected, UNDETERMINED, predictions),
            "nearest_language": predictions,
            "language_confidence": confidence,
        }

    def calibrated(self, holdout: list[tuple[str, str]], reject_rate: float) -> Self:
        """Calibrate confidence and rejection on held-out (language, text) pairs and excerpts."""
        samples = [
            (self.languages.index(language), text[(len(text) - length) // 2 :][:length])
            for language, text in holdout
            for length in (*_EXCERPT_LENGTHS, len(text))
            if language in self.languages and length <= len(text)
        ]
        if not samples:
            return self
        labels, texts = zip(*samples)
        bits, lengths = self.cross_entropies(pa.array(texts))
        labels, bits, lengths = (
            arr[lengths > 0] for arr in (np.array(labels), bits, lengths)
        )
        label_idx = np.arange(len(labels)), labels

        def log_loss(inverse_temperature: float) -> float:
            likelihoods = _posteriors(bits, lengths, inverse_temperature)[label_idx]
            return math.log(inverse_temperature) ** 2 - np.log(likelihoods + 1e-3).sum()

        weights = np.minimum(lengths, _SETTLED_LENGTH)
        num_langs = len(self.languages)
        totals = np.bincount(labels, weights, num_langs)
        baseline = np.bincount(
            labels, weights * bits[label_idx], num_langs
        ) / np.maximum(totals, 1)
        tuned = replace(
            self,
            usual_bits=np.where(totals > 0, baseline, math.inf),
            sharpness=min(np.geomspace(0.01, 10, 61), key=log_loss),
        )
        # The threshold stays infinite if there are too few samples to estimate this quantile.
        scores = np.append(np.sort(tuned._surprise(bits, lengths, labels)), math.inf)
        return replace(tuned, max_surprise=scores[-1 - int(reject_rate * len(scores))])

    def _surprise(
        self, bits: np.ndarray, lengths: np.ndarray, lang_ids: np.ndarray
    ) -> np.ndarray:
        """Return the excess cross-entropy over the language's baseline, scaled for text length."""
        excess = bits[np.arange(len(bits)), lang_ids] - self.usual_bits[lang_ids]
        return excess / np.sqrt(1 / np.maximum(lengths, 1) + 1 / _SETTLED_LENGTH)


def _posteriors(bits: np.ndarray, lengths: np.ndarray, scale: float) -> np.ndarray:
    odds = np.exp(
        (bits.min(axis=1, keepdims=True) - bits) * scale * np.sqrt(lengths)[:, None]
    )
    return odds / odds.sum(axis=1, keepdims=True)


def fit_language_identifier(
    labeled_df: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    *,
    max_chars: int = 4_000_000,
    reject_rate: float = 0.01,
) -> LanguageIdentifier:
    """Fit a language identifier on labeled texts, ignoring rows with no label or no letters.

    Models are trained one per task on a sample of about ``max_chars`` characters in total, which
    bounds their size. A fifth of the sample is held out, and the rejection threshold is set so
    that about ``reject_rate`` of the holdout texts exceed it.
    """
    if not 0 <= reject_rate < 1:
        raise ValueError("reject_rate must be at least 0 and below 1")

    def fit_group(group: pa.Table) -> pa.Table:
        model = CharacterModel.estimate(group["text"].combine_chunks())
        result = pa.table({"label": group["label"][:1], "model": [pickle.dumps(model)]})
        return result if len(model.shares) else result[:0]

    ship_package(labeled_df.sparkSession)
    sample = bounded_sample(labeled_df, text_col, language_col, max_chars)
    sample = materialize(
        sample.withColumn("label", sample["label"].cast("string")), "languages"
    )
    is_holdout = sample["place"] % _HOLDOUT_INTERVAL == 0
    groups = sample.filter(~is_holdout).groupBy("label")
    model_rows = sorted(
        groups.applyInArrow(fit_group, "label string, model binary").collect()
    )
    identifier = LanguageIdentifier(
        languages=[row.label for row in model_rows],
        models=[pickle.loads(row.model) for row in model_rows],
        usual_bits=np.full(len(model_rows), math.inf),
    )
    holdout = sorted(sample.filter(is_holdout).select("label", "text").collect())
    return identifier.calibrated(holdout, reject_rate)


def identify_language(
    df: DataFrame, model: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add language, nearest_language and language_confidence based only on each row's full text.

    nearest_language has the lowest cross-entropy, with ties broken alphabetically.
    language_confidence is its posterior probability over the trained languages. language equals
    nearest_language, or "und" if the text exceeds the rejection threshold. If the text is null or
    has no letters, or the model has no languages, both are "und" and the confidence is 0.
    """
    schema = "language string, nearest_language string, language_confidence double"
    return with_computed_columns(df, sanitize_text(text_col), schema, model.identify)
