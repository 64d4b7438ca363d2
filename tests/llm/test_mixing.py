import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from docferry.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from tests.helpers import assert_rows_equal, frame, get_physical_plan
from tests.llm.brute_force import EDGE_CASE_TEXTS

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    sources = (
        ["web"] * 6000
        + ["books"] * 1500
        + [None] * 490
        + ["tiny"] * 10
        + ["unwanted"] * 2000
    )
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, "x" * 9, source) for doc_id, source in enumerate(sources)],
    )


def test_poisson_quantile_inverts_cdf(spark):
    def compute_quantile(probability: float, rate: float) -> int:
        pmf = (
            math.exp(-rate) * rate**count / math.factorial(count) for count in range(80)
        )
        return bisect_right(list(accumulate(pmf)), probability)

    probabilities = (0.0, 0.2, 0.5, 0.99, 0.999999)
    cases = [
        (probability, rate)
        for probability in probabilities
        for rate in (0.0, 0.3, 1.0, 16.0)
    ]
    input_df = frame(spark, "draw double, rate double", cases)
    result_df = input_df.withColumn(
        "count", poisson_quantile(F.col("draw"), F.col("rate"))
    )
    assert_rows_equal(result_df, [(*case, compute_quantile(*case)) for case in cases])


def test_mix_matches_source_weights_with_poisson_copy_counts(docs):
    weights = {"web": 3, "books": 3, None: 2, "tiny": 2, "absent": 9}
    rates_df = repetition_rates(docs, weights, epochs=2)
    mixed_df = mix_sources(docs, rates_df)
    rows = mixed_df.collect()
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))
    expected = {"web": 6000, "books": 6000, None: 4000, "tiny": 4000}
    assert Counter(row.source for row in rows) == pytest.approx(expected, rel=0.05)
    copy_counts = np.bincount([row.doc_id for row in rows])[6000:7500]
    assert (copy_counts.mean(), copy_counts.var()) == pytest.approx((4, 4), rel=0.12)
    assert len({(row.doc_id, row.copy_id) for row in rows}) == len(rows)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert np.mean([row.source == "web" for row in rows[:1000]]) == pytest.approx(
        0.3, abs=0.06
    )


def test_mix_depends_on_seed_but_not_partitioning(docs):
    rates_df = repetition_rates(docs)
    baseline = mix_sources(docs, rates_df).collect()
    assert baseline == mix_sources(docs.repartition(5), rates_df).collect()
    assert baseline != mix_sources(docs, rates_df, seed=1).collect()


def test_temperature_upsamples_small_sources(spark):
    docs_df = frame(
        spark, DOCUMENT_SCHEMA, [(1, "x" * 89, "large"), (2, "x" * 9, "small")]
    )
    assert_rows_equal(
        repetition_rates(docs_df),
        [("large", 90, 0.75, 75 / 90), ("small", 10, 0.25, 2.5)],
    )


def test_handles_edge_case_rows_empty_input_and_invalid_weights(spark):
    rows = [
        (None, text, None, "mine", "mine")
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    ]
    docs_df = frame(spark, f"{DOCUMENT_SCHEMA}, rate string, copy_id string", rows)
    mixed_df = mix_sources(
        docs_df, repetition_rates(docs_df, epochs=15), numbered=False
    )
    assert_rows_equal(mixed_df.distinct(), set(rows))
    assert mix_sources(docs_df, repetition_rates(docs_df, {"other": 1})).count() == 0
    empty_df = mix_sources(docs_df.limit(0), repetition_rates(docs_df.limit(0)))
    assert (
        empty_df.columns[3:] == ["rate", "copy_id", "shuffle_key"]
        and empty_df.count() == 0
    )
    with pytest.raises(ValueError):
        repetition_rates(docs_df, {"web": -1})
