"""Toxicity scoring with a support vector machine (SVM) and a subsequence string kernel.

A sentence is toxic if any of its words is, so the SVM is trained on labelled sentences as bags of
words (multiple-instance learning; Andrews et al., 2002): every word of a clean sentence must score
below the margin, and the top-scoring word of a toxic sentence above it. The kernel uses a Nystroem
approximation over landmark words, so scoring cost is independent of the training set size.
"""

import re
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docferry.llm.arrays import run_start_mask, parent_indices, runs
from docferry.llm.batches import with_computed_columns
from docferry.llm.columns import sanitize_text
from docferry.llm.fitting import (
    collect_examples,
    logistic_regression,
    minimize,
    sigmoid,
)
from docferry.llm.string_kernel import Landmarks
from docferry.llm.text import Words

# Characters commonly substituted for letters within a word.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
SENTENCE_END = re.compile(r"(?<=\w\w[.!?])\s+|\n")
# Longer words, e.g. in scripts without spaces, are split into overlapping chunks of this length.
MAX_WORD_LENGTH = 24

_MIN_SPELLED_OUT_LENGTH = 4
_MISSING_WORD_MARGIN = -1.0
_WORD_CACHE_SIZE = 400_000
_TRAINING_ROUNDS = 3
_WORKING_SET_SIZE = 4000
_SVM_COST = 10.0
_MIN_CREDIT = 0.05
# Combined weight of a word's augmented examples, as an equivalent number of sentences.
_AUGMENTATION_WEIGHT = 3.0
# Prior weights for the highest margin, the second-highest margin and the bias term.
_DEFAULT_CALIBRATION = np.array([4.0, 0.0, 0.0])
_CALIBRATION_PENALTY = 1.0


def _tokenize_and_normalize(texts: pa.Array) -> Words:
    """Tokenize, lowercase and deobfuscate texts, adding joined forms of words spelled "o u t"."""
    raw = Words.of(texts)
    vocab = pc.utf8_lower(raw.vocabulary)
    non_alpha = pc.invert(pc.utf8_is_alpha(vocab := pc.utf8_rtrim(vocab, ".,!?#$%&*")))
    normalized = vocab.filter(non_alpha)
    normalized = pc.if_else(
        pc.match_substring_regex(normalized, r"\pL"), normalized, ""
    )
    for symbol, letter in LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, symbol, letter)
    normalized = pc.replace_substring_regex(normalized, r"[^\pL\pM]+", "")
    vocab = pc.replace_with_mask(vocab, non_alpha, normalized)
    lengths = pc.utf8_length(vocab).to_numpy()[raw.codes]

    extra_words, positions = [], []
    starts, counts = runs(np.where(lengths == 1, raw.owners, -1))
    spelled_out = (lengths[starts] == 1) & (counts >= _MIN_SPELLED_OUT_LENGTH)
    spans = [*zip(starts[spelled_out], counts[spelled_out])]
    spans += [(position, 1) for position in np.flatnonzero(lengths > MAX_WORD_LENGTH)]
    for start, count in spans:
        word = "".join(vocab.take(raw.codes[start : start + count]).tolist())
        step = MAX_WORD_LENGTH // 2
        chunks = [
            word[i : i + 2 * step] for i in range(0, max(len(word) - step, 1), step)
        ]
        extra_words += chunks
        positions += [start] * len(chunks)

    is_valid = np.insert((lengths > 0) & (lengths <= MAX_WORD_LENGTH), positions, True)
    codes = np.insert(raw.codes, positions, len(vocab) + np.arange(len(extra_words)))[
        is_valid
    ]
    text_ids = np.insert(raw.owners, positions, raw.owners[positions])[is_valid]
    short_words = pc.if_else(
        pc.less_equal(pc.utf8_length(vocab), MAX_WORD_LENGTH), vocab, ""
    )
    encoded = pa.concat_arrays(
        [short_words, pa.array(extra_words, short_words.type)]
    ).dictionary_encode()
    counts = np.bincount(text_ids, minlength=len(texts))
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[codes], text_ids, counts
    )


def _top_word_ids(words: Words, scores: np.ndarray) -> np.ndarray:
    """Return the vocabulary index of the top-scoring word in each text that has words."""
    max_scores = np.full(len(words.counts), -np.inf)
    np.maximum.at(max_scores, words.owners, scores[words.codes])
    positions = np.flatnonzero(scores[words.codes] == max_scores[words.owners])
    return words.codes[positions[run_start_mask(words.owners[positions])]]


def _calibration_features(words: Words, margins: np.ndarray) -> np.ndarray:
    """Return the two highest distinct margins and a bias term for each text."""
    word_margins = margins[words.codes]
    first, second = np.full((2, len(words.counts)), _MISSING_WORD_MARGIN)
    np.maximum.at(first, words.owners, word_margins)
    below_max = word_margins < first[words.owners]
    np.maximum.at(second, words.owners[below_max], word_margins[below_max])
    return np.column_stack([first, second, np.ones(len(first))]).clip(max=1)


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: Landmarks
    coefficients: np.ndarray
    intercept: float
    calibration: np.ndarray
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def margins(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the SVM decision value for each word, caching recent results."""
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words = vocabulary.to_numpy(zero_copy_only=False)
        margins = np.array(list(map(self._known.get, words)), float)
        uncached = np.isnan(margins)
        expansion = self.landmarks.expansion(
            vocabulary.filter(uncached), self.coefficients
        )
        margins[uncached] = expansion + self.intercept
        self._known.update(zip(words[uncached], margins[uncached].tolist()))
        return margins

    def score(self, texts: pa.Array) -> np.ndarray:
        words = _tokenize_and_normalize(texts)
        features = _calibration_features(words, self.margins(words.vocabulary))
        return sigmoid((features * self.calibration).sum(axis=1))


def fit_toxicity_model(
    examples: DataFrame,
    text: str = "text",
    label: str = "toxic",
    *,
    max_chars: int = 12_000_000,
    landmarks: int = 192,
) -> ToxicityModel:
    """Train on labelled sentences, or on longer labelled texts by inferring sentence labels.

    Uses a class-balanced sample of about ``max_chars`` characters. Rows missing a label or text
    are ignored. Unless both classes are present, the model scores everything as non-toxic.
    """
    return train(*collect_examples(examples, text, label, max_chars), landmarks)


def score_toxicity(
    df: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` probability column, computed per row from every word of its text.

    Texts that are null, empty or contain no letters score the same as a text with only clean words.
    """
    return with_computed_columns(
        df,
        sanitize_text(text),
        "toxicity double",
        lambda texts: {"toxicity": model.score(texts)},
    )


def train(texts: list[str], labels: np.ndarray, landmark_count: int) -> ToxicityModel:
    """Infer sentence labels, train the SVM on the sentences and calibrate it on the full texts."""
    split_texts = [SENTENCE_END.split(text) for text in texts]
    sentence_to_text = parent_indices(np.array(list(map(len, split_texts)), int))
    sentences = _tokenize_and_normalize(
        pa.array([s for parts in split_texts for s in parts], pa.string())
    )
    text_ids = sentence_to_text[sentences.owners]
    text_words = replace(
        sentences, owners=text_ids, counts=np.bincount(text_ids, minlength=len(texts))
    )
    if labels[text_ids].all() or not labels[text_ids].any():
        return ToxicityModel(
            Landmarks(["a"]), np.zeros(1), _MISSING_WORD_MARGIN, _DEFAULT_CALIBRATION
        )

    vocabulary = text_words.vocabulary
    vocab_size = len(text_words.vocabulary)
    clean_counts = np.bincount(
        text_words.codes[~labels[text_ids]], minlength=vocab_size
    )
    margins = word_scores = _word_toxicity_scores(text_words, labels)
    is_toxic = _label_sentences(sentences, sentence_to_text, labels, word_scores)[
        sentences.counts > 0
    ]
    # Labels can be noisy, so weight each word by its evidence of toxicity across the whole sample.
    confidence = sigmoid(word_scores - min(word_scores.max(), 0))
    clean_ids = np.flatnonzero(clean_counts)
    negatives = negative_landmarks = clean_ids[
        :: -(-len(clean_ids) // _WORKING_SET_SIZE)
    ]
    for iteration in range(_TRAINING_ROUNDS):
        witnesses = _top_word_ids(sentences, margins)[is_toxic]
        witness_weights = np.bincount(witnesses, minlength=vocab_size) * confidence
        positives = np.argsort(-witness_weights, kind="stable")[:_WORKING_SET_SIZE]
        positives = positives[
            witness_weights[positives] >= min(_MIN_CREDIT, witness_weights.max())
        ]
        landmark_ids = np.concatenate(
            [positives[: landmark_count // 2], negative_landmarks]
        )[:landmark_count]
        landmarks = Landmarks(vocabulary.take(landmark_ids).tolist())
        examples = _augment_with_insertions(
            vocabulary.take(positives).tolist(), witness_weights[positives]
        )
        examples += zip(vocabulary.take(negatives).tolist(), -clean_counts[negatives])
        coefficients, intercept = _fit_svm(landmarks, examples)
        margins = landmarks.expansion(vocabulary, coefficients) + intercept
        # Hard negative mining: add the top-scoring clean words to the working set.
        hard_negatives = clean_ids[
            np.argsort(-margins[clean_ids], kind="stable")[:_WORKING_SET_SIZE]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        negative_landmarks = negative_landmarks if iteration else hard_negatives
    features = _calibration_features(text_words, margins)
    calibration = logistic_regression(
        features, labels, _DEFAULT_CALIBRATION, _CALIBRATION_PENALTY
    )
    return ToxicityModel(landmarks, coefficients, intercept, calibration)


def _augment_with_insertions(
    words: list[str], counts: np.ndarray
) -> list[tuple[str, float]]:
    """Return the weighted words plus variants with a placeholder inserted at each inner position."""
    return [*zip(words, counts)] + [
        (f"{word[:i]}_{word[i:]}", min(count, 1) * _AUGMENTATION_WEIGHT / len(word))
        for word, count in zip(words, counts)
        for i in range(1, len(word))
    ]


def _word_toxicity_scores(words: Words, labels: np.ndarray) -> np.ndarray:
    """Score each vocabulary word; a positive score means the word is specific to toxic texts.

    Occurrences are deduplicated by context (previous and next word), so duplicate texts have no
    effect. The log-likelihood ratio is corrected for multiple comparisons using the number of
    words frequent enough to reach it by chance.
    """
    vocab_size = len(words.vocabulary)
    context_hashes = np.roll(words.window_hashes(3), -1)
    in_toxic_text = labels[words.owners]

    def count_contexts(mask: np.ndarray) -> np.ndarray:
        unique_indices = np.unique(
            context_hashes[mask] + words.codes[mask].astype(np.uint64), True
        )[1]
        return np.bincount(words.codes[mask][unique_indices], minlength=vocab_size)

    n_toxic = count_contexts(in_toxic_text)
    n_clean = count_contexts(~in_toxic_text)
    base_rate = n_toxic.sum() / (n_toxic.sum() + n_clean.sum())
    toxic_rate = 1 - (1 - base_rate) / 50
    log_ratio = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    n_comparisons = vocab_size - np.searchsorted(
        np.sort(n_toxic + n_clean), n_toxic + n_clean
    )
    return log_ratio - np.log(n_comparisons)


def _label_sentences(
    sentences: Words,
    sentence_to_text: np.ndarray,
    labels: np.ndarray,
    word_scores: np.ndarray,
) -> np.ndarray:
    """Flag each toxic text's sentences that contain a toxic word, or else its top-scoring ones."""
    sentence_scores = np.full(len(sentence_to_text), -np.inf)
    text_scores = np.full(len(labels), -np.inf)
    np.maximum.at(sentence_scores, sentences.owners, word_scores[sentences.codes])
    np.maximum.at(text_scores, sentence_to_text, sentence_scores)
    return labels[sentence_to_text] & (
        sentence_scores >= np.minimum(text_scores[sentence_to_text], 0)
    )


def _fit_svm(
    landmarks: Landmarks, examples: list[tuple[str, float]]
) -> tuple[np.ndarray, float]:
    """Return the landmark coefficients and intercept that minimise the squared hinge loss.

    Each example is a (word, count) pair, with the count negated for clean words.
    """
    words, counts = zip(*examples)
    projection = landmarks.nystroem_map()
    features = landmarks.kernel(pa.array(words)) @ projection
    labels = np.sign(counts)
    sample_weights = np.log2(1 + np.abs(counts))

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        slack = np.maximum(1 - labels * (features @ weights + intercept), 0)
        neg_gradient = 2 * _SVM_COST * sample_weights * slack * labels
        value = weights @ weights / 2 + _SVM_COST * sample_weights @ slack**2
        return value, np.append(weights - neg_gradient @ features, -neg_gradient.sum())

    solution = minimize(loss, np.append(np.zeros(features.shape[1]), -1))
    return projection @ solution[:-1], solution[-1]
