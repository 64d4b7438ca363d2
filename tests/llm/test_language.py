import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from docferry.llm import jobs
from docferry.llm.fitting import bounded_sample
from docferry.llm.language import (
    NGRAM_ORDER,
    CharacterModel,
    fit_language_identifier,
    identify_language,
)
from tests.helpers import assert_rows_equal, frame
from tests.llm.brute_force import EDGE_CASE_TEXTS, generate_text

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ba de ki lo mu ne po ra si tu",
    "bb": "bra de kin ol mu en ra ist ü sch",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(400)
    ]
    rows += [(None, "aa"), ("unlabelled", None), ("12345", "digits"), *[rows[0]] * 400]
    return fit_language_identifier(
        frame(spark, LABELLED_SCHEMA, rows), reject_rate=0.02
    )


def test_probabilities_match_kneser_ney_formula():
    text = "abra cadabra abba cab "
    padded = " " * (NGRAM_ORDER - 1) + text
    counts = {
        NGRAM_ORDER: Counter(padded[i : i + NGRAM_ORDER] for i in range(len(text)))
    }
    for order in range(NGRAM_ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 1 / 65536
        ngram_counts = counts[len(ngram)]
        backoff_prob = compute_probability(ngram[1:])
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        n1, n2 = (
            1 + list(ngram_counts.values()).count(frequency) for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        mass = (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * backoff_prob
        )
        return mass / sum(successor_counts) if successor_counts else backoff_prob

    char_model = CharacterModel.estimate(pa.array(["Abra, cadabra: ABBA cab!"]))
    ngrams = ["abra", "abrc", "   a", "zzab", "zzzz", "ab z", "bra "]
    actual = char_model.probabilities(
        np.uint32([list(map(ord, ngram)) for ngram in ngrams])
    )
    assert actual == pytest.approx(list(map(compute_probability, ngrams)))
    all_continuations = np.uint32(
        [[*map(ord, " ab"), code_point] for code_point in range(65536)]
    )
    assert char_model.probabilities(all_continuations).sum() == pytest.approx(1)


def test_rejects_unknown_languages_with_few_false_rejections(model):
    rng = random.Random(2)
    known = model.identify(
        pa.array([generate_text(rng, 40, SYLLABLES["bb"]) for _ in range(300)])
    )
    unknown = model.identify(
        pa.array([generate_text(rng, 40, "th qua ee wo ba ny") for _ in range(50)])
    )
    assert model.languages == ["aa", "bb"]
    assert (
        set(known["nearest_language"]) == {"bb"}
        and np.mean(known["language"] == "bb") > 0.9
    )
    assert (
        set(unknown["language"]) == {"und"} and "und" not in unknown["nearest_language"]
    )


def test_confidence_is_lower_for_ambiguous_text(model):
    ambiguous, unambiguous = model.identify(pa.array(["mura", "kilo situ poba nesi"]))[
        "language_confidence"
    ]
    assert 0.5 <= ambiguous < 0.9 < unambiguous <= 1


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    rng = random.Random(3)
    mostly_bb_text = f"{generate_text(rng, 20_000, SYLLABLES['aa'])} {generate_text(rng, 200_000, SYLLABLES['bb'])}"
    docs_df = frame(
        spark,
        "text string, language int",
        [(t, 1) for t in [*EDGE_CASE_TEXTS, mostly_bb_text]],
    )
    rows_by_text = {
        row.text: row for row in identify_language(docs_df, model).collect()
    }
    for text in EDGE_CASE_TEXTS:
        assert (rows_by_text[text].nearest_language == "und") != any(
            map(str.isalpha, text or "")
        )
        assert 0 <= rows_by_text[text].language_confidence <= 1
    assert rows_by_text[mostly_bb_text].nearest_language == "bb"


def test_handles_ties_and_empty_training_data(spark):
    docs_df = frame(
        spark, LABELLED_SCHEMA, [("same words", "zz"), ("same words", "yy")]
    )
    tied_df = identify_language(docs_df, fit_language_identifier(docs_df)).drop(
        "text", "lang"
    )
    assert_rows_equal(tied_df, [("yy", "yy", 0.5)] * 2)
    empty_model = fit_language_identifier(docs_df.limit(0))
    assert_rows_equal(
        identify_language(docs_df, empty_model).drop("text", "lang"),
        [("und", "und", 0)] * 2,
    )
    assert identify_language(docs_df.limit(0), empty_model).count() == 0


def test_sample_is_bounded_and_deterministic(spark):
    rows = [(f"{i:010}", "rare" if i < 3 else "common") for i in range(5000)]
    docs_df = frame(spark, LABELLED_SCHEMA, [*rows, ("far too long " * 50, "rare")])
    sample_df = bounded_sample(docs_df, "text", "lang", 1000)
    assert_rows_equal(sample_df.groupBy("label").count(), [("rare", 3), ("common", 50)])
    assert_rows_equal(
        sample_df, bounded_sample(docs_df.repartition(7), "text", "lang", 1000)
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = jobs.read_corpus_table(spark, data_dir, "documents")
    rows = (
        jobs.document_languages(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        len(rows) > 150 and np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
    )
