"""Predefined corpus jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory holds these Parquet tables: documents (doc_id, text, lang, source, n_chars), labels
(doc_id, quality, toxic) for a subset of the documents, embeddings (vec_id, embedding) and pages
(page_id, url, html).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns
from docferry.llm import bpe
from docferry.llm.embeddings import near_duplicate_vectors
from docferry.llm.jaccard import similar_texts
from docferry.llm.language import fit_language_identifier, identify_language
from docferry.llm.main_text import extract_main_text
from docferry.llm.mixing import mix_sources, repetition_rates
from docferry.llm.pii.model import fit_span_model
from docferry.llm.pii.spans import find_personal_data
from docferry.llm.quality import assess_quality, fit_line_model
from docferry.llm.toxicity import fit_toxicity_model, score_toxicity
from docferry.sources.tables import table_path
from docferry.storage import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout, whose labels are never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def labelled_texts(
    docs: DataFrame, data_dir: str, label_col: str, max_rows: int = 4000
) -> DataFrame:
    """Sample (text, ``label_col``) training examples, at most ``max_rows`` per class (0 and 1).

    The limit keeps the labels small enough to broadcast, which avoids shuffling the texts.
    """
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~is_held_out()
    )
    shuffled_labels = labels.select("doc_id", label_col).orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    negatives, positives = (
        shuffled_labels.filter(F.col(label_col) == value).limit(max_rows)
        for value in (0, 1)
    )
    examples = docs.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    return materialize(examples.select("text", label_col), "examples")


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add token_ids, n_tokens, and SHA-256 digests of the token ids and the decoded text.

    ``tokenizer`` is the path to a tokenizer file. It defaults to ``TOKENIZER_FILE`` in $TOKENIZER_DIR.
    """
    codec = bpe.BytePairCodec.load(
        tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return bpe.round_trip(docs, codec).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9, keeping the first per cluster."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    docs = tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    return docs.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on the training split and predict every document's language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_identifier(docs.filter(~is_held_out()))
    return identify_language(docs, model).select(
        "doc_id",
        *alias_columns(
            held_out=is_held_out(),
            lang_pred="nearest_language",
            score="language_confidence",
            rejected="language != nearest_language",
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(labelled_texts(docs, data_dir, "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id",
        *alias_columns(
            held_out=is_held_out(), score="toxicity", predicted="int(toxicity >= 0.5)"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, line labels and a keep/drop decision for each document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_line_model(labelled_texts(docs, data_dir, "quality"))
    return assess_quality(docs, model).drop("text", "boilerplate_lines")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", *alias_columns(n_chars="bigint(length(text))")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return similar_texts(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those flagged ``certain``."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    certain_spans = "filter(personal_data, s -> s.certain)"
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter({certain_spans}, s -> s.kind = '{kind}')))"
        for kind in ("email", "ip", "card", "phone")
    }
    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *alias_columns(
            **count_exprs, base_sha256=f"sha2({format_spans(certain_spans)}, 256)"
        ),
        *alias_columns(spans=format_spans("personal_data")),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, repetition_rates(docs, temperature=2.0))
