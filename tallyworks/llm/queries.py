"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.capture_index import index_captures
from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.embedding_dedup import CosineJoinConfig, find_embedding_duplicates
from tallyworks.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from tallyworks.llm.katz import score_texts, train_katz
from tallyworks.llm.minhash import MinHashConfig, near_duplicates
from tallyworks.llm.packing import pack_pieces, tokenize_into_pieces
from tallyworks.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from tallyworks.llm.secret_scan import RULES, scan_secrets
from tallyworks.llm.tables import in_fold, read_corpus_table
from tallyworks.llm.token_counts import count_tokens
from tallyworks.llm.tokenizer import tokenizer_path
from tallyworks.llm.warc import read_archives, write_archives
from tallyworks.workspace import new_run_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs,
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    matches = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard threshold of 0.85, and whether it is kept."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHashConfig(similarity=0.85)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out one of four folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    trusted = read_corpus_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~is_held_out
    )
    scored = score_quality(
        docs, train_quality_model(docs.filter(~is_held_out), trusted)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of those spans, and all spans as ``kind:start:end``.

    A rule's span covers its full match, so an assignment's span starts at the keyword.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(labels, ",")

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at a cosine similarity threshold of 0.95, its cluster, and whether it is kept."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), CosineJoinConfig(cosine=0.95)
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on a sample of pages whose markup identifies the article."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    weights = train_extractor(label_by_markup(pages))
    return extract_main_text(pages, weights).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC, to the shared directory by default, and return the records read back in index order."""
    archive_dir = output_dir or new_run_dir(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    index = index_captures(read_archives(spark, archive_dir))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz backoff model trained with one of seven folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    model = train_katz(docs.filter(~is_held_out))
    train_tokens = F.lit(model.lexicon.n_tokens).cast("bigint").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
