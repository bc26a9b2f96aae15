"""Test that split and batched encoding matches the tokenizer libraries' output for whole texts."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.tasks import slice_by_bytes
from tallyworks.llm.token_counts import count_tokens
from tallyworks.llm.tokenizer import (
    Encoder,
    encoder_for,
    read_vocabulary,
    tokenizer_path,
)
from tests.llm.plain import whole_text_encoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal, get_executed_plan

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" " * 6,
    *"ab1.'\n\té▁\u00a0\u2003\u3000\u0085\u0301\x1c東😀",
    "'s",
    ",",
    ".\n",
    "<s>",
    "<|endoftext|>",
    "the",
]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_splitting_preserves_token_ids(name, texts):
    expected = [whole_text_encoder(name)(text or "") for text in texts]
    encoder = encoder_for(read_vocabulary(tokenizer_path(name)))
    token_ids, counts = encoder.ids(pa.array(texts, pa.string()))
    assert token_ids.tolist() == [token for tokens in expected for token in tokens]
    assert (
        counts.tolist()
        == encoder.lengths(pa.array(texts, pa.string())).tolist()
        == list(map(len, expected))
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_text_is_encoded_in_short_deduplicated_segments(name, monkeypatch):
    encoder = Encoder(read_vocabulary(tokenizer_path(name)))
    segments = []
    encode = encoder._encode
    monkeypatch.setattr(
        encoder, "_encode", lambda texts: segments.extend(texts) or encode(texts)
    )
    encoder.lengths(pa.array([prose(1, 4000)]))
    assert max(map(len, segments)) < 50 and len(segments) == len(set(segments))


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["aaaa", None, "bbbb", "c" * 50, "é" * 5, "d"])
    assert list(slice_by_bytes(texts, 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
        slice(5, 6),
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_count_tokens_handles_edge_cases_duplicate_ids_and_long_texts(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (4, "same id"),
        (99, prose(1, 4000) * 90),
    ]
    encode = whole_text_encoder(name)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        count_tokens(documents(spark, rows), tokenizer_path(name)), expected
    )


def test_count_tokens_handles_empty_input_and_does_not_shuffle(spark):
    assert_rows_equal(
        count_tokens(documents(spark, []), tokenizer_path(TOKENIZER_FILES[0])), []
    )
    assert "Exchange" not in get_executed_plan(
        count_tokens(documents(spark, [(1, "a")]), tokenizer_path(TOKENIZER_FILES[0]))
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="sentencepiece"):
        read_vocabulary(tokenizer_path("byte_bpe_50k.tiktoken"))
