"""Test that positive-unlabelled (PU) learning recovers the class prior and classifies unseen texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.quality import (
    fit,
    remove_low_quality,
    risk_gradients,
    score_quality,
    train_quality_model,
)
from tallyworks.llm.tasks import bounded_sample
from tallyworks.llm.text_features import text_features
from tests.llm.support import EDGE_CASE_TEXTS, documents, create_df, prose
from tests.support import assert_rows_equal, collect_rows


def make_sample_text(seed):
    """Generate clean prose, or deliberately corrupted text when ``seed`` is a multiple of four."""
    text = prose(seed, 60 + seed % 200)
    corrupted = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        f"{text.split()[0]} " * 80,
    ]
    return corrupted[seed // 4 % 3] if seed % 4 == 0 else text


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        *((doc_id, make_sample_text(doc_id)) for doc_id in range(900)),
        (None, "no id"),
        (901, None),
        (1, make_sample_text(1)),
    ]
    positive_ids = [(doc_id,) for doc_id in range(900) if doc_id % 4 == 1] + [
        (None,),
        (1,),
        (10**6,),
    ]
    return documents(spark, rows), create_df(spark, positive_ids, "doc_id bigint")


@pytest.fixture(scope="module")
def model(corpus):
    return train_quality_model(*corpus, sample_rows=600)


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_recovers_class_prior_of_mixture(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    unlabelled = rng.standard_normal((4000, 4)) + np.where(is_positive, 0, 3)[:, None]
    fitted_model = fit(rng.standard_normal((2000, 4)), unlabelled)
    assert fitted_model.prior == pytest.approx(prior, abs=0.04)
    assert ((fitted_model.scores(unlabelled) > 0.5) == is_positive).mean() > 0.97


def test_risk_gradients_match_finite_differences_with_non_negative_correction():
    def compute_risk_terms(logits):
        positive, unlabelled = logits[:2], logits[2:]
        negative_class_risk = (
            np.logaddexp(0, unlabelled).mean() - 0.8 * np.logaddexp(0, positive).mean()
        )
        return np.array([0.8 * np.logaddexp(0, -positive).mean(), negative_class_risk])

    for logits, signs in (
        ([0.5, 1.0, 2.0, 0.0], [1, 1]),
        ([5.0, 6.0, -2.0, 0.0], [0, -1]),
    ):
        logits = np.array(logits)
        expected = [
            (compute_risk_terms(logits + step) - compute_risk_terms(logits - step))
            @ signs
            / 2e-6
            for step in 1e-6 * np.eye(4)
        ]
        assert np.concatenate(
            risk_gradients(logits[:2], logits[2:], 0.8)
        ) == pytest.approx(expected, abs=1e-6)


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a a", "a a a", prose(1, 100)]
    unbatched = np.vstack(
        [text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert np.isfinite(unbatched).all() and np.array_equal(
        unbatched, text_features(pa.array(texts))
    )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    assert model.prior == pytest.approx(0.75, abs=0.06)
    docs_df = documents(
        spark, [(doc_id, make_sample_text(doc_id)) for doc_id in range(1000, 1300)]
    )
    filtered_df = remove_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in range(1000, 1300) if doc_id % 4],
    )


def test_scoring_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    clean_text = prose(1, 200)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_text),
        (50, clean_text),
        (50, clean_text),
        (51, clean_text + " BUY!! NOW!!" * 300_000),
    ]
    scored_rows = collect_rows(score_quality(documents(spark, rows), model))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[doc_id] for doc_id in range(4)] == [0] * 4
    assert scores[None] == scores[50] > 0.7 > scores[51]


def test_prior_accounts_for_unsampled_documents(spark):
    ids_df = create_df(spark, [(doc_id,) for doc_id in range(1000)], "doc_id bigint")
    positive_df = bounded_sample(ids_df, "doc_id", 300)
    sampled_ids = {doc_id for (doc_id,) in collect_rows(positive_df)}
    # Deliberately corrupt every text outside the sample.
    rows = [
        (doc_id, make_sample_text(4 * doc_id + (doc_id in sampled_ids)))
        for doc_id in range(1000)
    ]
    docs_df = documents(
        spark, [*rows, *rows[:1] * 500, *[(None, make_sample_text(0))] * 500]
    )
    assert train_quality_model(
        docs_df, positive_df, sample_rows=300
    ).prior == pytest.approx(0.3)


def test_model_is_independent_of_partitioning(corpus, model):
    retrained = train_quality_model(
        *(df.repartition(5) for df in corpus), sample_rows=600
    )
    assert retrained.prior == model.prior and all(
        map(np.array_equal, retrained.layers, model.layers)
    )


def test_model_trained_on_empty_tables_accepts_any_text_with_words(spark):
    untrained = train_quality_model(
        documents(spark, []), create_df(spark, [], "doc_id bigint")
    )
    assert_rows_equal(score_quality(documents(spark, []), untrained), [])
    assert_rows_equal(
        score_quality(documents(spark, [(1, "a"), (2, "")]), untrained),
        [(1, 0.99), (2, 0.0)],
    )
