"""Test that each pipeline stage affects only its target documents. All texts and credentials are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from tallyworks.llm.packing import assemble_sequences
from tallyworks.llm.tables import SCHEMAS, read_corpus_table
from tallyworks.llm.tasks import store
from tallyworks.llm.tokenizer import tokenizer_path
from tests.llm.support import create_df, prose, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

CLEAN_DOCS = [
    *((doc_id, prose(doc_id, 150 + doc_id % 90)) for doc_id in range(300)),
    (None, prose(300, 30_000)),
]
BENCHMARK_ITEM = prose(900, 30)
BAD_DOCS_BY_STAGE = {
    "quality": [
        *((400 + n, prose(400 + n, 150).replace(" ", "### ")) for n in range(60)),
        (470, None),
        (471, ""),
    ],
    "near_duplicates": [
        (500, CLEAN_DOCS[1][1]),
        (501, f"{CLEAN_DOCS[2][1]} One more sentence."),
        CLEAN_DOCS[3],
    ],
    "decontamination": [(600, f"{prose(600, 90)} {BENCHMARK_ITEM} {prose(601, 90)}")],
    "secrets": [],
}
SECRET_DOC_TEMPLATE = f"{prose(700, 400)} password={{}} {prose(701, 400)}"


def write_corpus(spark, output_dir, docs, labels, benchmark_items):
    tables = {
        "documents": [(doc_id, text, None, None, None) for doc_id, text in docs],
        "labels": labels,
        "benchmark": benchmark_items,
    }
    for name, rows in tables.items():
        with_conflicting_columns(create_df(spark, rows, SCHEMAS[name])).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    docs = [
        *CLEAN_DOCS,
        (700, SECRET_DOC_TEMPLATE.format("hunter2hunter2")),
        *(row for rows in BAD_DOCS_BY_STAGE.values() for row in rows),
    ]
    labels = [
        *((doc_id, 1, None) for doc_id in range(0, 300, 2)),
        (400, 0, 0),
        (None, 1, 0),
        (1, None, 0),
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        docs,
        labels,
        [(1, BENCHMARK_ITEM), (None, None)],
    )


def test_stages_remove_only_target_documents_and_pack_the_rest(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    expected_ids = collect_rows(docs_df.select("doc_id"))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = store(stage(spark, docs_df, data_dir), name)
        for doc_id, _ in BAD_DOCS_BY_STAGE[name]:
            expected_ids.remove((doc_id,))
        assert filtered_df.dtypes == docs_df.dtypes
        assert_rows_equal((docs_df := filtered_df).select("doc_id"), expected_ids)
    texts = [
        *(text for _, text in CLEAN_DOCS),
        SECRET_DOC_TEMPLATE.format("[REDACTED]"),
    ]
    assert_rows_equal(
        docs_df.select("text", "n_chars"), [(text, len(text)) for text in texts]
    )

    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    sequences = [
        np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pack(spark, docs_df, data_dir)).collect()
    ]
    assert max(map(len, sequences)) == 2048
    assert sorted(np.concatenate(sequences)) == sorted(
        token_id for text in texts for token_id in [*tokenizer.encode(text).ids, 0]
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [("near_duplicates", 3), ("decontamination", 4), ("secrets", 4), ("packing", 4)],
)
def test_downstream_stages_handle_unfiltered_null_and_empty_rows(
    spark, data_dir, name, n_rows
):
    rows = [
        (None,) * 5,
        (1, "", "en", "a", 0),
        (1, "", "en", "a", 0),
        (2, None, None, None, None),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, SCHEMAS["documents"]))
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir).collect())
        == n_rows
    )


def test_empty_tables_run_through_all_stages(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
