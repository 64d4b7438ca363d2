"""Verify connected components, the grid order join and the Jaccard join against brute force."""

import math
import random
from itertools import pairwise

import duckdb
import numpy as np
import pytest

from docferry.llm import definitions, jaccard, jobs
from docferry.llm.components import connected_components, union_components
from docferry.llm.embeddings import near_duplicate_vectors
from docferry.llm.grid import BlockJoin, Grid, l2_normalize
from docferry.llm.jaccard import drop_near_duplicates, similar_texts
from tests.helpers import assert_rows_equal, frame, options, get_physical_plan
from tests.llm import brute_force
from tests.llm.brute_force import EDGE_CASE_TEXTS, generate_text

VECTOR_SCHEMA = "vec_id long, embedding array<float>"
TEXT_SCHEMA = "doc_id long, text string"


def test_connected_components_handles_chains_stars_and_duplicate_edges(spark):
    rng = random.Random(1)
    edges = [*pairwise(rng.sample(range(40), 40)), *[(500, n) for n in range(100, 300)]]
    edges += [(7, 7), (900, 901), (901, 900), (900, 901), (-5, 2**62)]
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(frame(spark, "a long, b long", edges))
    assert_rows_equal(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_union_components_matches_brute_force_across_batches():
    edges = np.random.default_rng(2).integers(300, size=(2, 220))
    roots = np.arange(300)
    for batch in np.array_split(edges, 3, axis=1):
        union_components(roots, *batch)
    assert dict(enumerate(roots)) == brute_force.find_connected_components(
        range(300), edges.T.tolist()
    )


def cluster_similar_vectors(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = l2_normalize(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = brute_force.find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), roots[n], roots[n] == n)
        for n in range(len(unit_vectors))
    ]


def test_vector_join_matches_brute_force_with_skew_and_two_block_levels(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 12)) * np.geomspace(1, 0.4, 12)
    vectors[:200] = vectors[0] + rng.normal(size=(200, 12)) * 0.15
    vectors[200:300] = vectors[0]
    vectors = rng.permutation(vectors).astype(np.float32)
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())).repartition(5)
    assert_rows_equal(
        near_duplicate_vectors(vectors_df, block_values=12 * 30),
        cluster_similar_vectors(vectors, 0.9),
    )


def test_block_join_skips_comparisons_for_distant_and_close_intervals():
    rng = np.random.default_rng(4)
    angles = np.sort(rng.uniform(0, 2 * math.pi, 4000))
    vectors = np.column_stack(
        [np.cos(angles), np.sin(angles), rng.normal(size=4000) * 0.01]
    )
    vectors[1000:2000] = vectors[1000] + rng.normal(size=(1000, 3)) * 0.001
    join = BlockJoin(Grid(np.eye(3), 0.99), vectors).run(np.ones(4000, int))
    unit_vectors = l2_normalize(vectors)
    assert (
        join.degrees == (unit_vectors @ unit_vectors.T >= 0.99).sum(axis=1) - 1
    ).all()
    assert join.compared < 0.3 * 4000**2 / 2


@pytest.mark.parametrize("length", [8, 64, 1536])
def test_pruning_keeps_matches_within_float32_error_of_threshold(length):
    rng = np.random.default_rng(length)
    # Zero the second half of each vector so the pruning bound is as tight as possible.
    left, orthogonal = rng.normal(size=(2, 600, length)) * (
        np.arange(length) < length // 2 - 1
    )
    left = l2_normalize(left)
    orthogonal = l2_normalize(
        orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = 0.9 + rng.choice([-1e-8, 1e-8], (600, 1))
    right = cosines * left + np.sqrt(1 - cosines**2) * orthogonal
    join = BlockJoin(Grid(np.eye(length, 4), 0.9), left, right).run(np.ones(1200, int))
    adjacency = left @ right.T >= 0.9
    assert join.degrees.tolist() == [*adjacency.sum(axis=1), *adjacency.sum(axis=0)]


def test_vector_join_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0, 0, 0], [0, 0, 0], [3, 1]]
    invalid_vectors += [[3, None, 0], [3, math.nan, 0], [math.inf, 1, 0]]
    # The first two vectors have a cosine similarity of exactly 0.9.
    rows = [(1, [3, 1, 0]), (2, [3, 0, 1]), (3, [0, -1e-30, 0]), (4, [0, -1e30, 0])]
    rows += [
        (5, [0, 0, -1]),
        (5, [0, 0, -1]),
        (None, [3, 1, 0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = frame(spark, f"{VECTOR_SCHEMA}, kept string, id int, digest int", rows)
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False)]
    expected += [(5, 1, 5, True), (5, 1, 5, True), (None, 0, None, True)]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(10, 18)]
    assert_rows_equal(near_duplicate_vectors(vectors_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(frame(spark, VECTOR_SCHEMA, [])).count() == 0
    assert (
        similar_texts(
            frame(spark, TEXT_SCHEMA, []), count_links=True, counter_bits=8
        ).count()
        == 0
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            generate_text(rng, 1)
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    "width, threshold, bits", [(3, "0.9", 16), (5, "0.8", 2), (1, "0.5", 12)]
)
def test_jaccard_join_finds_all_matches_across_blocks(spark, width, threshold, bits):
    rng = random.Random(width)
    common_text = generate_text(rng, 100)
    omitted_original = generate_text(rng, 90)
    shared_prefix = generate_text(rng, 40)
    texts = [
        apply_random_edits(rng, common_text, rng.randint(0, 3)) for _ in range(800)
    ]
    texts += [apply_random_edits(rng, omitted_original, 2) for _ in range(100)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 12))}" for _ in range(100)
    ]
    texts += [generate_text(rng, rng.randint(1, 7), "a b") for _ in range(100)]
    for length in (20, 70, 400):
        texts.append(generate_text(rng, length))
        texts.extend(
            apply_random_edits(rng, texts[-1], 1 + length // 80) for _ in range(15)
        )
    texts_by_id = dict(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    docs_df = frame(spark, TEXT_SCHEMA, texts_by_id.items()).repartition(4)
    with options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        join_options = {"count_links": True, "block_rows": 60, "counter_bits": bits}
        result_df = similar_texts(
            docs_df, width=width, threshold=float(threshold), **join_options
        )
        assert_rows_equal(
            result_df, brute_force.cluster_similar_texts(texts_by_id, width, threshold)
        )


def capture_step_results(monkeypatch, step_name: str) -> list:
    """Spy on a Jaccard join step and return a list that collects its return values."""
    original = getattr(jaccard, step_name)
    results = []

    def record_result(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(jaccard, step_name, record_result)
    return results


def test_leaders_are_computed_once_and_incidental_overlap_causes_no_cross_block_probes(
    spark, monkeypatch
):
    block_assignments = capture_step_results(monkeypatch, "_deal_into_blocks")
    cross_block_probes = capture_step_results(monkeypatch, "_open_visits")
    # Two unrelated near-duplicate clusters. Each document's rarest word also appears in the other cluster.
    originals = [" ".join(f"{letter}{i}" for i in range(100)) for letter in "ab"]
    texts_by_id = dict(
        enumerate(f"{text} {rare_word}" for text in originals for rare_word in "xyz")
    )
    result_df = similar_texts(
        frame(spark, TEXT_SCHEMA, texts_by_id.items()), width=1, counter_bits=16
    )
    assert_rows_equal(
        result_df, [(doc_id, 101, doc_id // 3 * 3) for doc_id in texts_by_id]
    )
    assert cross_block_probes[0].isEmpty()
    assert "shingle" not in get_physical_plan(block_assignments[0])


@pytest.mark.parametrize("hot_column", [0, 8, 500])
def test_cross_block_probes_keep_matches_at_threshold_with_edge_case_rows(
    spark, monkeypatch, hot_column
):
    monkeypatch.setattr(jaccard, "HOT_COLUMN", hot_column)
    # Adjacent sliding windows have a Jaccard similarity of exactly 0.8; the rest are nested prefixes.
    spans = [
        (f"s{n}", step * n, (step + 9) * n) for n in (1, 4, 30) for step in range(12)
    ]
    spans += [(f"n{n}", 0, end * n) for n in (1, 3) for end in (63, 80, 100, 125)]
    texts = [
        " ".join(f"{prefix}-{i}" for i in range(start, end))
        for prefix, start, end in spans
    ]
    texts_by_id = dict(enumerate([*texts, None, "", " "]))
    rows = [*texts_by_id.items(), *texts_by_id.items(), (None, texts[0])]
    expected = [
        row[:3] for row in brute_force.cluster_similar_texts(texts_by_id, 1, "0.8")
    ]
    result_df = similar_texts(
        frame(spark, TEXT_SCHEMA, rows), width=1, block_rows=1, counter_bits=16
    )
    assert_rows_equal(result_df, [*expected, *expected, (None, 9, None)])


def test_jaccard_join_handles_edge_case_rows(spark):
    words = [f"w{i}" for i in range(12)]
    # Sharing nine of ten shingles exactly meets the threshold. Only ASCII letters are lowercased.
    texts = [" ".join(words), "\t".join(words[:11]).upper()]
    texts += ["É b", "é b", "a b", "b a", "A  B\n"]
    long_text = generate_text(random.Random(5), 200_000)
    texts_by_id = dict(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text, f"{long_text} end"]
        )
    )
    rows = [*texts_by_id.items(), (6, "A  B\n"), (None, "a b")]
    docs_df = frame(spark, f"{TEXT_SCHEMA}, size int, component_id int", rows)
    *expected, duplicate_row = brute_force.cluster_similar_texts(
        texts_by_id | {999: texts_by_id[6]}, 3, "0.9"
    )
    assert (1, 9, 0, 1) in expected and duplicate_row == (999, 1, 4, 2)
    result_df = similar_texts(docs_df, width=3, threshold=0.9, count_links=True)
    assert_rows_equal(result_df, [*expected, (6, 1, 4, 2), (None, 1, None, 0)])


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark):
    text = generate_text(random.Random(6), 80)
    rows = [(9, text, "x"), (3, f"{text} more", "y")]
    rows += [(5, None, None), (6, None, "z"), (None, text, "k")]
    docs_df = frame(spark, f"{TEXT_SCHEMA}, component string", [*rows, *rows[:3]])
    assert_rows_equal(drop_near_duplicates(docs_df), rows[1:])


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (jobs.embedding_duplicates, "embeddings", definitions.EMBEDDING_DUPLICATES),
        (jobs.text_duplicates, "documents", definitions.TEXT_DUPLICATES),
    ],
    ids=["embeddings", "documents"],
)
def test_job_matches_reference_sql(spark, data_root, job, table, statement):
    connection = duckdb.connect()
    connection.read_parquet(str(data_root / "sf0.01" / f"{table}.parquet")).create_view(
        table
    )
    assert_rows_equal(
        job(spark, str(data_root / "sf0.01")),
        connection.sql(statement).to_arrow_table(),
    )
