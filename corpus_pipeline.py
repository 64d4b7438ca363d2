"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
``sf_dir`` is the data directory containing the documents and labels tables. Empty input produces
empty output. All stages except the last preserve their input columns, regardless of name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.llm.jaccard import drop_near_duplicates
from docferry.llm.jobs import labelled_texts, read_corpus_table, tokenize_documents
from docferry.llm.mixing import mix_sources, repetition_rates
from docferry.llm.pii.model import fit_span_model
from docferry.llm.pii.spans import mask_personal_data
from docferry.llm.quality import drop_low_quality_documents, fit_line_model
from docferry.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or largely boilerplate.

    Only a row's full text is evaluated, so duplicates get the same result. Null and empty texts
    are dropped.
    """
    return drop_low_quality_documents(
        docs, fit_line_model(labelled_texts(docs, sf_dir, "quality"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Identical rows collapse to one. Rows with no id or no words never match another document.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with their entity type labels and recompute n_chars.

    No rows are dropped. Null text stays null and gets a null n_chars.
    """
    masked_df = mask_personal_data(docs, fit_span_model(docs))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    A null source is treated as its own source, and null text as empty. Duplicate rows share the
    same random draw.
    """
    return mix_sources(docs, repetition_rates(docs, temperature=2.0), numbered=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and add digests for verifying the token ids and decoded text.

    Returns one row per input row; null or empty text has no tokens. Extra columns are dropped.
    """
    return tokenize_documents(docs).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
        "lang",
        "source",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", mask),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
