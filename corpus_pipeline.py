"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns,
including extra ones, and pass through nulls in columns they do not use. Every stage returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.decontamination import remove_contaminated
from tallyworks.llm.minhash import remove_near_duplicates
from tallyworks.llm.packing import pack_pieces, tokenize_into_pieces
from tallyworks.llm.quality import remove_low_quality, train_quality_model
from tallyworks.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
)
from tallyworks.llm.secret_scan import redact_secrets
from tallyworks.llm.tables import read_corpus_table
from tallyworks.llm.tasks import store
from tallyworks.llm.tokenizer import tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on documents labelled high quality, then drop those it rejects and those with no words."""
    positive_labels = read_corpus_table(spark, sf_dir, "labels").filter("quality = 1")
    return remove_low_quality(docs, train_quality_model(docs, positive_labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per cluster. Texts with no words are always kept."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with their token ids and sequence positions. Null text yields a single end token."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
