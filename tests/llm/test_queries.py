"""Test each corpus query on the sample tables against an independent reference implementation."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from tallyworks.llm import queries, sql
from tests.llm.plain import (
    cluster_by_cosine,
    build_katz_scorer,
    find_secret_spans,
    cluster_by_jaccard,
    whole_text_encoder,
)
from tests.llm.support import documents, run_corpus_sql
from tests.support import assert_rows_equal, collect_rows, get_sample_dir


def sample(name, *columns, size="sf0.001"):
    return collect_rows(
        pq.read_table(f"{get_sample_dir(size)}/{name}.parquet", columns=list(columns))
    )


def is_held_out(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds == 2


def test_packed_pieces_preserve_token_ids_with_near_optimal_packing(spark):
    expected = []
    for doc_id, text in sample("documents", "doc_id", "text"):
        token_ids = np.array([*whole_text_encoder("byte_bpe_50k.json")(text), 0], "<u4")
        ends = list(range(len(token_ids), 0, -2048))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    actual = queries.packed_pieces(spark, get_sample_dir("sf0.001")).toArrow()
    assert_rows_equal(actual.drop_columns(["sequence_id", "offset"]), expected)
    assert (
        len(actual["sequence_id"].unique())
        <= sum(row[3] for row in expected) // 2048 + 2
    )


def test_contamination_matches_reference_sql(spark):
    actual = queries.benchmark_contamination(spark, get_sample_dir("sf0.01")).toArrow()
    expected = run_corpus_sql(sql.BENCHMARK_CONTAMINATION, get_sample_dir("sf0.01"))
    assert (
        actual.schema.names == expected.schema.names
        and actual.schema.types == expected.schema.types
    )
    assert any(actual["contaminated"].to_pylist())
    assert_rows_equal(actual, collect_rows(expected))


def test_near_duplicate_documents_match_pairwise_jaccard(spark):
    expected = cluster_by_jaccard(sample("documents", "doc_id", "text"), 85)
    assert not all(row[-1] for row in expected)
    assert_rows_equal(
        queries.near_duplicate_documents(spark, get_sample_dir("sf0.001")), expected
    )


def test_document_quality_predicts_held_out_labels(spark):
    actual = collect_rows(queries.document_quality(spark, get_sample_dir("sf0.01")))
    assert all(
        held_out == is_held_out(doc_id, 4) and predicted == (score >= 0.7)
        for doc_id, held_out, score, predicted in actual
    )
    labels = dict(sample("labels", "doc_id", "quality", size="sf0.01"))
    confusion = Counter(
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in actual
        if held_out and doc_id in labels
    )
    assert (
        confusion[1, 1] > 30 * confusion[1, 0] and confusion[0, 0] > 8 * confusion[0, 1]
    )


def test_secret_findings_report_counts_digest_and_spans(spark):
    expected = []
    for doc_id, text in sample("documents", "doc_id", "text", size="sf0.01"):
        spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in find_secret_spans(text, whole_matches=True)
        ]
        pattern_spans = ",".join(
            span for span in spans if not span.startswith("entropy")
        )
        counts = map(pattern_spans.count, ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(pattern_spans.encode()).hexdigest(),
                ",".join(spans),
            )
        )
    assert_rows_equal(
        queries.secret_findings(spark, get_sample_dir("sf0.01")), expected
    )


def test_secret_assignment_spans_start_at_keyword(spark, tmp_path):
    # All keys and passwords are fake test values.
    cases = [
        (None, (0, 0, 0), ""),
        ("password = 'seven77'", (0, 0, 0), ""),
        ("😀 My_PassWord : 'eight888'", (1, 0, 0), "assign:5:25"),
        (f'token = "{"a" * 32}"', (1, 0, 1), "assign:0:41,hex:9:41"),
        (
            f"AKIA{'Q' * 12} apikey=AKIA{'Q' * 12}",
            (1, 2, 0),
            "access:0:16,assign:17:40,access:24:40",
        ),
    ]
    documents(spark, enumerate(text for text, _, _ in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert_rows_equal(queries.secret_findings(spark, str(tmp_path)), expected)


def test_token_counts_match_tokenizer_library(spark):
    docs = sample("documents", "doc_id", "text", size="sf0.01")
    encode = whole_text_encoder("piece_bpe_32k.model")
    counts = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in docs]
    assert_rows_equal(
        queries.document_token_counts(spark, get_sample_dir("sf0.01")),
        [(*row, row[2] > 4096) for row in counts],
    )


def test_near_duplicate_embeddings_match_pairwise_cosine(spark):
    matrix = np.array(
        [vector for _, vector in sorted(sample("embeddings", "vec_id", "embedding"))]
    )
    assert_rows_equal(
        queries.near_duplicate_embeddings(spark, get_sample_dir("sf0.001")),
        cluster_by_cosine(matrix),
    )


def test_page_main_texts_match_article_blocks(spark):
    expected = []
    for page_id, url, source in sample("pages", "page_id", "url", "html", size="sf0.1"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        cleaned = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, cleaned))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_main_texts(spark, get_sample_dir("sf0.1")), expected)


def test_archived_pages_round_trip_in_index_order(spark):
    actual = (
        queries.archived_pages(spark, get_sample_dir("sf0.01"))
        .toArrow()
        .sort_by("capture_no")
    )
    payloads = [
        (page_id, source.encode())
        for page_id, source in sample("pages", "page_id", "html", size="sf0.01")
    ]
    expected = [
        (page_id, len(body), hashlib.sha1(body).hexdigest(), "response", None)
        for page_id, body in payloads
    ]
    assert_rows_equal(actual.drop_columns(["url_key", "capture_no"]), expected)
    assert actual["url_key"].to_pylist() == sorted(actual["url_key"].to_pylist())


def test_language_model_scores_match_reference_katz_fit_on_training_split(spark):
    docs = sample("documents", "doc_id", "text")
    train_texts = [text for doc_id, text in docs if not is_held_out(doc_id, 7)]
    score = build_katz_scorer(train_texts)
    total_tokens = sum(len(text.split()) + 1 for text in train_texts)
    scores = {doc_id: score(text) for doc_id, text in docs}
    expected = [
        (doc_id, is_held_out(doc_id, 7), *row[:2], total_tokens, *row[2:])
        for doc_id, row in scores.items()
    ]
    assert_rows_equal(
        queries.language_model_scores(spark, get_sample_dir("sf0.001")), expected
    )
