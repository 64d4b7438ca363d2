"""Predict load duration from historical runs.

Duration is modeled as a fixed startup cost plus linear terms for the partition count, total rows
(cluster throughput) and rows in the largest partition (the straggler). The two row terms have a
separate rate per write mode. Rates are fitted by least squares on relative errors. Spark
aggregates the normal equations, so only a few dozen values are collected and solved on the driver.
"""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns
from docferry.ledger.states import ENDED, PASS, RUN_KEY, extract_counter
from docferry.storage import materialize

# Workload features, as aggregates over a run's passed partitions.
FEATURES = {
    "startup": "1D",
    "partitions": "double(count(*))",
    "copied_rows": "sum(IF(inserts, 0, size))",
    "inserted_rows": "sum(IF(inserts, size, 0))",
    "largest_copy": "max(IF(inserts, 0, size))",
    "largest_insert": "max(IF(inserts, size, 0))",
}
# Shorter runs are excluded as clock errors. Also the lower bound for predictions.
MIN_SECONDS = 1.0
REFITS = 2


@dataclass(frozen=True)
class DurationModel:
    """Linear duration model with a non-negative rate, in seconds per unit, for each feature."""

    rates: dict[str, float]

    def predict(self) -> Column:
        """Return the predicted duration in seconds for rows from :func:`build_run_features`."""
        terms = " + ".join(f"{rate:e} * {name}" for name, rate in self.rates.items())
        return F.expr(f"greatest({terms}, {MIN_SECONDS:e})")


def build_run_features(runs: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return start_time, actual_seconds and features for each ended run with passed partitions."""
    rows_written, rows_skipped = (
        F.zeroifnull(extract_counter(name).cast("double"))
        for name in ("rows_written", "rows_skipped")
    )
    features = (
        partitions.filter(f"status = '{PASS}'")
        .withColumn("size", rows_written + rows_skipped)
        .withColumn("inserts", F.col("run_info").contains("mode=INSERT"))
        .groupBy(*RUN_KEY)
        .agg(*alias_columns(**FEATURES))
    )
    duration = "(unix_micros(end_time) - unix_micros(start_time)) / 1e6"
    return (
        runs.filter(f"status = '{ENDED}'")
        .select(*RUN_KEY, "start_time", *alias_columns(actual_seconds=duration))
        .filter(f"actual_seconds >= {MIN_SECONDS}")
        .join(features, RUN_KEY)
    )


def fit(history: DataFrame) -> DurationModel | None:
    """Fit a model to rows from :func:`build_run_features`, or return None if there are no rows.

    Each residual is scaled by the larger of the actual duration and the previous iteration's
    prediction. This limits the influence of outliers with bad timestamps or counters.
    """
    geomean_exprs = [f"exp(avg(ln(actual_seconds) - ln({name})))" for name in FEATURES]
    geomean_rates = history.selectExpr(*geomean_exprs).first()
    if geomean_rates[0] is None:
        return None
    # A run has one write mode, so four features apply. Start each at a quarter of the duration.
    model = DurationModel(
        {name: (rate or 0.0) / 4 for name, rate in zip(FEATURES, geomean_rates)}
    )
    sum_exprs = [
        f"sum(weight * {left} * {right})"
        for left in FEATURES
        for right in (*FEATURES, "actual_seconds")
    ]
    for _ in range(REFITS):
        weight = F.pow(F.greatest(model.predict(), "actual_seconds"), -2)
        sums = history.withColumn("weight", weight).selectExpr(*sum_exprs).first()
        model = DurationModel(
            dict(
                zip(FEATURES, _solve_nonnegative(np.reshape(sums, (len(FEATURES), -1))))
            )
        )
    return model


def _solve_nonnegative(equations: np.ndarray) -> list[float]:
    """Solve the normal equations, dropping one feature at a time until no rate is negative."""
    scale = np.sqrt(np.diag(equations))
    active = scale > 0
    while True:
        active_scale = scale[active]
        gram = equations[:, :-1][np.ix_(active, active)] / np.outer(
            active_scale, active_scale
        )
        scaled_rates = np.linalg.lstsq(
            gram, equations[active, -1] / active_scale, rcond=1e-8
        )[0]
        if scaled_rates.min() >= 0:
            break
        active[np.flatnonzero(active)[scaled_rates.argmin()]] = False
    rates = np.zeros(len(scale))
    rates[active] = scaled_rates / active_scale
    # Round for reproducibility: the low bits of a distributed sum depend on task completion order.
    return [float(f"{rate:.5g}") for rate in rates]


def backtest(
    runs: DataFrame, partitions: DataFrame, learn_before: datetime
) -> DataFrame:
    """Train on runs that started before ``learn_before`` and predict durations for the rest."""
    features = materialize(build_run_features(runs, partitions), "run-features")
    is_training = (F.col("start_time") < F.lit(learn_before)).eqNullSafe(True)
    model = fit(features.filter(is_training))
    prediction = model.predict() if model else "CAST(NULL AS DOUBLE)"
    return features.filter(~is_training).select(
        *RUN_KEY, "actual_seconds", *alias_columns(predicted_seconds=prediction)
    )
