"""Shared training utilities: size-bounded sampling and convex optimization."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.columns import column, alias_columns
from docferry.llm.columns import uniform_draw, sanitize_text

MAX_LABELS = 1000

# Minimum expected number of rows to pre-sample per label, regardless of text length.
_MIN_ROWS = 32


def bounded_sample(
    examples: DataFrame, text_col: str, label_col: str, max_chars: int
) -> DataFrame:
    """Return a stratified sample of distinct, untruncated texts as (label, text, place).

    ``place`` is the row number within a label. Each label gets an equal share of the ``max_chars``
    budget, which its last text may exceed. A text longer than that share is selected only if there
    is no alternative. Sampling depends only on the texts, not on row order or partitioning. Rows
    with a null label or a null or empty text are dropped. Raises ``ValueError`` if there are more
    than ``MAX_LABELS`` labels.
    """
    df = examples.select(
        *alias_columns(label=column(label_col), text=sanitize_text(text_col))
    )
    df = df.filter("label IS NOT NULL AND text != ''")
    stats_df = df.groupBy("label").agg(
        *alias_columns(rows="count(*)", size="sum(octet_length(text))")
    )
    label_stats = stats_df.limit(MAX_LABELS + 1).collect()
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    label_budget = max_chars / max(len(label_stats), 1)
    # Pre-sample with headroom during the scan to keep the window partitions below small.
    sample_rates = [
        F.when(
            F.col("label") == label,
            max(4 * label_budget / num_bytes, _MIN_ROWS / num_rows),
        )
        for label, num_rows, num_bytes in label_stats
    ]
    too_long = F.length("text") > label_budget
    window = Window.partitionBy("label").orderBy(too_long, "lot", "text")
    return (
        df.withColumn("lot", uniform_draw("text"))
        .filter(F.col("lot") < F.coalesce(*sample_rates, F.lit(0.0)))
        .distinct()
        .withColumn("place", F.row_number().over(window))
        .withColumn("before", F.sum(F.length("text")).over(window) - F.length("text"))
        .filter((F.col("before") < label_budget) & (~too_long | (F.col("place") == 1)))
        .select("label", "text", "place")
    )


def collect_examples(
    examples: DataFrame, text_col: str, label_col: str, max_chars: int
) -> tuple[list[str], np.ndarray]:
    """Collect the texts and binary labels of a :func:`bounded_sample` in deterministic order."""
    binary_df = examples.select(
        *alias_columns(text=column(text_col), label=column(label_col).cast("boolean"))
    )
    rows = bounded_sample(binary_df, "text", "label", max_chars).collect()
    rows.sort(key=lambda row: (row.place, row.label))
    return [row.text for row in rows], np.array([row.label for row in rows], bool)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimize a convex function with L-BFGS; ``objective`` returns its value and gradient."""
    x = np.asarray(x0, float)
    value, gradient = objective(x)
    history = deque(maxlen=12)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            step = step_size * direction
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
        if value - new_value <= 1e-8 * max(abs(value), 1):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    scaled = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        scaled = scaled + step * (alpha - grad_diff @ scaled / (step @ grad_diff))
    return scaled


def logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
    sample_weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit coefficients for targets in [0, 1], with L2 regularization towards ``prior``."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        delta = coefficients - prior
        loss = np.sum(sample_weights * (np.logaddexp(0, logits) - targets * logits))
        gradient = features.T @ (sample_weights * (sigmoid(logits) - targets))
        return loss + l2_penalty / 2 * (delta @ delta), gradient + l2_penalty * delta

    return minimize(objective, prior)
