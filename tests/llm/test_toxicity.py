"""Tests for toxicity scoring. The insults and surrounding sentences are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from docferry.llm import jobs
from docferry.llm.string_kernel import DECAY, MAX_SKIPPED, Landmarks
from docferry.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.helpers import frame
from tests.llm.brute_force import EDGE_CASE_TEXTS, generate_text

INSULTS = ["blockhead", "nitwit", "dunce", "wretched"]
LABELLED_SCHEMA = "text string, toxic int"


def generate_sentence(rng: random.Random, word: str) -> str:
    return f"{generate_text(rng, 3)} {word} {generate_text(rng, 3)}."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(generate_sentence(rng, rng.choice(INSULTS)), 1) for _ in range(80)]
    rows += [
        (generate_sentence(rng, rng.choice(["block", "head", "dance", "with"])), 0)
        for _ in range(400)
    ]
    rows += [(None, 1), ("", 0), ("!!!", 1), ("nitwit", None), *rows[:5]]
    return fit_toxicity_model(frame(spark, LABELLED_SCHEMA, rows))


def test_string_kernel_matches_brute_force():
    def extract_features(word: str) -> Counter:
        features = Counter()
        for (i, a), (_, b), (k, c) in combinations(enumerate(f" {word} "), 3):
            features[a + b + c] += DECAY ** (k - i - 2) * (k - i - 2 <= MAX_SKIPPED)
        return features

    def dot(left: str, right: str) -> float:
        return sum(
            weight * extract_features(right)[ngram]
            for ngram, weight in extract_features(left).items()
        )

    words = ["a", "cat", "cart", "banana", "bandana", "aaaaaa", "größer", "猫"]
    expected = [
        [dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5 for b in words[:5]] for a in words
    ]
    landmarks = Landmarks(words[:5])
    kernel_matrix = landmarks.kernel(pa.array(words))
    assert kernel_matrix == pytest.approx(np.array(expected) ** 2, abs=1e-5)
    nystroem_features = kernel_matrix @ landmarks.nystroem_map()
    assert nystroem_features @ nystroem_features[:5].T == pytest.approx(
        kernel_matrix, abs=1e-4
    )


@pytest.mark.parametrize(
    "word",
    "NITWIT!!,d.u.n.c.e,n i t w i t,bl0ckh3ad,block-head,blockxhead,wrettched,nitwiit".split(
        ","
    ),
)
def test_detects_obfuscated_insults(model, word):
    assert model.score(pa.array([generate_sentence(random.Random(2), word)])) >= 0.5


def test_does_not_flag_similar_benign_words(model):
    rng = random.Random(3)
    texts = [
        generate_sentence(rng, word)
        for word in "blocked ahead dance witty stretch once".split()
    ]
    assert model.score(pa.array(texts)).max() < 0.5


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    clean_text = generate_text(random.Random(4), 200_000)
    rows = [
        (text, 0, 9) for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, clean_text]
    ] + [(f"{clean_text} dunce", 1, 9)]
    scored_df = score_toxicity(
        frame(spark, f"{LABELLED_SCHEMA}, toxicity int", rows), model
    ).drop("text")
    assert [round(row.toxicity) for row in scored_df.collect()] == [
        toxic for _, toxic, _ in rows
    ]


@pytest.mark.parametrize(
    "rows", [[], [("only clean", 0)], [("only toxic", 1), ("?", 0)]]
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows):
    docs_df = frame(spark, LABELLED_SCHEMA, rows)
    scored_df = score_toxicity(docs_df, fit_toxicity_model(docs_df))
    assert scored_df.filter("toxicity < 0.5").count() == len(rows)


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    # Exclude low-quality documents labelled toxic, since half of them contain no insult.
    labels_df = jobs.read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 OR toxic = 0"
    )
    rows = (
        jobs.toxicity_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        confusion[1, 1] > 19 * confusion[1, 0]
        and confusion[1, 1] > 19 * confusion[0, 1]
    )
