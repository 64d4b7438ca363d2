import random
from functools import partial
from itertools import pairwise, product

import numpy as np
import pytest

from docferry.llm import jobs
from docferry.llm.chain import ChainModel
from docferry.llm.quality import (
    DEFAULT_MODEL,
    assess_quality,
    drop_low_quality_documents,
    fit_line_model,
)
from tests.helpers import assert_rows_equal, frame, get_physical_plan
from tests.llm.brute_force import EDGE_CASE_TEXTS, generate_text, compute_quality_counts

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def score(model: ChainModel, features: np.ndarray, labels: tuple[int, ...]) -> float:
    return features @ model.weights @ labels + sum(
        model.transitions[p] for p in pairwise(labels)
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(30):
        model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
        sequences = [rng.normal(size=(length, 3)) for length in (6, 1, 4)]
        expected = [
            label
            for features in sequences
            for label in max(
                product((0, 1), repeat=len(features)),
                key=partial(score, model, features),
            )
        ]
        is_sequence_start = np.isin(np.arange(11), [0, 6, 7])
        assert (
            model.decode(np.concatenate(sequences), is_sequence_start).tolist()
            == expected
        )


def test_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(5, 3))
    labels = (1, 0, 0, 1, 1)
    theta = rng.normal(size=7)

    def build_model(params: np.ndarray) -> ChainModel:
        return ChainModel(params[:3], params[3:].reshape(2, 2))

    def compute_loss(params: np.ndarray) -> float:
        scores = [
            score(build_model(params), features, y) for y in product((0, 1), repeat=5)
        ]
        return np.logaddexp.reduce(scores) - score(
            build_model(params), features, labels
        )

    single_sequence_batch = features[:, None], np.array(labels)[:, None]
    loss, gradient = build_model(theta).negative_log_likelihood(*single_sequence_batch)
    assert loss == pytest.approx(compute_loss(theta))
    numerical_gradient = [
        (compute_loss(theta + step) - compute_loss(theta - step)) / 2e-6
        for step in np.eye(7) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_quality_counts_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "b ", "é#", "\n", "\r\n", "\x0b", "\xa0", "<|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(rng, 200_000)]
    docs_df = frame(
        spark, "text string, n_words string, kept int", [(text,) for text in texts]
    )
    result_df = assess_quality(docs_df, DEFAULT_MODEL)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows_equal(
        result_df.select("text", *COUNT_COLUMNS),
        [(text, *compute_quality_counts(text)) for text in texts],
    )
    assert result_df.filter("kept AND base_failed").count() == 0


def test_classifies_lines_in_context_and_filters_by_boilerplate_ratio(spark):
    rng = random.Random(4)
    menu = "Home | News | Sport\nLog in\nOur story\nSubscribe now\n» More"
    article = f"{generate_text(rng, 24)}\nOur story\n\n{generate_text(rng, 48)}"
    rows = [(1, f"{menu}\n{article}"), (2, f"{menu}\n{generate_text(rng, 8)}")]
    docs_df = frame(spark, "n int, text string", rows)
    actual = assess_quality(docs_df, DEFAULT_MODEL).orderBy("n").collect()
    assert [row.boilerplate_lines for row in actual] == [[0, 1, 2, 3, 4]] * 2
    assert [(row.base_failed, row.kept) for row in actual] == [
        (False, True),
        (False, False),
    ]
    assert_rows_equal(
        drop_low_quality_documents(docs_df.toDF("kept", "text"), DEFAULT_MODEL),
        rows[:1],
    )


def test_training_overrides_default_weights(spark):
    rng = random.Random(5)
    rows = [(generate_text(rng, 24).upper(), 1) for _ in range(60)]
    rows += [(generate_text(rng, 24), 0) for _ in range(60)]
    docs_df = frame(
        spark, "text string, quality int", [*rows, (None, 0), (" ", 0), ("x", None)]
    )
    assert_rows_equal(
        drop_low_quality_documents(docs_df, fit_line_model(docs_df)), rows[:60]
    )


def test_empty_or_blank_input_returns_no_rows(spark):
    docs_df = frame(
        spark, "text string, quality int", [(" ", 0), ("\n", 1), (None, None)]
    )
    for input_df in (docs_df, docs_df.limit(0)):
        assert (
            drop_low_quality_documents(input_df, fit_line_model(input_df)).count() == 0
        )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = jobs.read_corpus_table(spark, data_dir, "labels").filter(
        jobs.is_held_out()
    )
    predictions_df = jobs.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    rows = predictions_df.join(labels_df, "doc_id").collect()
    assert np.mean([row.kept for row in rows if row.quality]) > 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.05
