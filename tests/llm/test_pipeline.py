import os
import random
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from docferry.llm.jobs import TOKENIZER_FILE
from docferry.storage import materialize
from tests.helpers import assert_rows_equal, frame
from tests.llm.brute_force import EDGE_CASE_TEXTS, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    frame(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    frame(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 96) for _ in range(60)]
    # The email address is synthetic.
    texts = [
        f"{clean_texts[0]} Write to ann@example.org.",
        *clean_texts[1:],
        clean_texts[1],
        f"{clean_texts[2]} More.",
    ]
    texts += [" | ".join(generate_text(rng, 50).split()), *EDGE_CASE_TEXTS]
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2], None, "mine", "mine")
        for doc_id, text in enumerate(texts)
    ]
    stage_dfs = [frame(spark, f"{DOCUMENT_SCHEMA}, kept string, copy_id string", rows)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, masked, mixed, tokenized = (
        df.collect() for df in stage_dfs[1:]
    )

    assert sorted(row.doc_id for row in filtered) == list(range(62))
    assert sorted(row.doc_id for row in deduplicated) == list(range(60))
    expected = dict(
        enumerate([f"{clean_texts[0]} Write to [EMAIL].", *clean_texts[1:]])
    )
    assert {row.doc_id: row.text for row in masked} == expected
    assert all(
        row.n_chars == len(row.text) and row.kept == row.copy_id == "mine"
        for row in mixed
    )
    assert len({row.doc_id for row in mixed}) < len(mixed)
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    decoded = [(row.doc_id, tokenizer.decode(row.token_ids)) for row in tokenized]
    assert sorted(decoded) == sorted(
        (row.doc_id, expected[row.doc_id]) for row in mixed
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, data_dir):
    rng = random.Random(2)
    id_text_pairs = [
        (50, generate_text(rng, 96)),
        (None, generate_text(rng, 96)),
        (51, generate_text(rng, 50_000)),
    ]
    id_text_pairs += enumerate(EDGE_CASE_TEXTS)
    conflicting_cols = (
        "id row size first kept doc rate part decoded token_ids personal_data".split()
    )
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in id_text_pairs
    ]
    rows = [(*row, *conflicting_cols) for row in [rows[0], *rows]]
    docs_df = frame(
        spark,
        ", ".join([DOCUMENT_SCHEMA, *(f"{name} string" for name in conflicting_cols)]),
        rows,
    )
    filtered_df, deduplicated_df, masked_df, mixed_df, tokenized_df = (
        materialize(stage(spark, docs_df, data_dir), name)
        for name, stage in corpus_pipeline.STAGES
    )
    assert_rows_equal(filtered_df, rows[:4])
    assert_rows_equal(deduplicated_df, rows[1:])
    assert_rows_equal(masked_df, rows)
    copy_counts = Counter(map(tuple, mixed_df.collect()))
    assert (
        copy_counts and set(copy_counts) <= set(rows) and copy_counts[rows[0]] % 2 == 0
    )
    assert_rows_equal(
        tokenized_df.selectExpr("doc_id", "n_tokens > 0"),
        [(r[0], bool(r[1])) for r in rows],
    )


def test_empty_corpus_produces_no_tokens(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).count() == 0
