"""Extract the main text of web pages with a tree-structured conditional random field (CRF) over their elements.

Each element is a frame (a wrapper around the article), content, or boilerplate. Edge potentials couple each element's
state to its parent's, so context can keep a short paragraph or drop a long comment.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import tree_crf
from tallyworks.llm.arrays import lengths_to_offsets
from tallyworks.llm.html_tree import (
    ALL_HINTS,
    ARTICLE_HINTS,
    FEATURES,
    Page,
    propagate_flags_down,
    parse_page,
    subtree_sums,
)
from tallyworks.llm.tasks import (
    bounded_sample,
    hash_to_unit_interval,
    map_batches,
    spread,
    store_with_count,
    make_text_udf,
)
from tallyworks.llm.tree_crf import Forest

FRAME, CONTENT, BOILERPLATE = range(3)
SAMPLE_PAGES = 400
SAMPLE_NODES = 800_000

_ANY_STATE = slice(None)
# Site-independent priors, as (feature, parent state, state, weight). Training starts from these weights and is
# regularised towards them, so they decide the cases that the labelled pages do not cover.
_PRIOR_WEIGHTS = (
    ("any", CONTENT, FRAME, -20),
    ("any", BOILERPLATE, FRAME, -20),
    ("any", BOILERPLATE, CONTENT, -20),
    ("any", CONTENT, BOILERPLATE, -2),
    ("inline", CONTENT, BOILERPLATE, -4),
    ("in_furniture", _ANY_STATE, BOILERPLATE, 40),
    ("in_landmark", _ANY_STATE, CONTENT, 12),
    ("beside_landmark", _ANY_STATE, BOILERPLATE, 12),
    ("above_landmark", _ANY_STATE, FRAME, 12),
    ("in_core", _ANY_STATE, CONTENT, 4),
    ("beside_core", _ANY_STATE, BOILERPLATE, 4),
    ("above_core", _ANY_STATE, FRAME, 4),
    ("in_menu", _ANY_STATE, BOILERPLATE, 20),
    ("named_article", _ANY_STATE, CONTENT, 2),
    ("link_share", _ANY_STATE, BOILERPLATE, 4),
    ("page_share", _ANY_STATE, BOILERPLATE, -6),
    ("own_share", _ANY_STATE, FRAME, -6),
    ("loose_share", _ANY_STATE, CONTENT, 20),
    ("prose", _ANY_STATE, CONTENT, 1),
)
# Pages from the same site are highly correlated, so the prior's precision scales with the number of training trees.
_PRECISION_PER_TREE = 0.02


def prior_weights() -> np.ndarray:
    """Return the untrained model's prior weights."""
    weights = np.zeros((len(FEATURES), 3, 3))
    for feature, parent_state, state, weight in _PRIOR_WEIGHTS:
        weights[FEATURES.index(feature), parent_state, state] = weight
    return weights


def _join_text_blocks(page: Page, node_mask: np.ndarray) -> str:
    return "\n".join(text for text, _ in page.blocks(node_mask))


def label_by_markup(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """Return ``html`` with weak ``main_text`` labels derived from article markup, for training without manual labels.

    Samples up to ``sample_pages`` pages by hash from those with an ``article`` or ``main`` landmark. The sampling
    fraction grows until enough pages are found or every page has been scanned.
    """

    def extract_landmark_text(html: str | None) -> str | None:
        page = parse_page(html)
        in_landmark = page.feature("in_landmark")
        return (
            _join_text_blocks(page, in_landmark > page.feature("in_furniture"))
            if in_landmark.any()
            else None
        )

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(
                map(extract_landmark_text, batch["html"].to_pylist()), pa.string()
            )
            yield batch.append_column("main_text", texts).drop_null()

    fraction = (2 * sample_pages + 100) / max(pages.count(), 1)
    while True:
        candidates = spread(
            pages.select("html").filter(hash_to_unit_interval("html") <= fraction)
        )
        labelled, n_labelled = store_with_count(
            map_batches(candidates, label_batches, "html string, main_text string"),
            "labelled",
        )
        if n_labelled >= sample_pages or fraction >= 1:
            return bounded_sample(labelled, "html", sample_pages)
        fraction *= 8


def derive_node_states(page: Page, main_text: str) -> np.ndarray:
    """Derive node states from ``main_text`` (one block per line), rooting content at its lowest common ancestor."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    parents = page.parents.tolist()
    match_counts = [0] * len(page.parents)
    for node_mask in (page.feature("in_furniture") == 0, page.feature("any")):
        matched_blocks = [
            (text, runs) for text, runs in page.blocks(node_mask) if text in lines
        ]
        lines -= {text for text, _ in matched_blocks}
        for run in (run for _, runs in matched_blocks for run in runs):
            match_counts[run.node] += 1
    subtree_counts = np.array(subtree_sums(parents, match_counts))
    if not subtree_counts[0]:
        return np.full(len(parents), BOILERPLATE)
    content_root = np.flatnonzero(subtree_counts == subtree_counts[0])[-1]
    in_content_subtree = propagate_flags_down(
        parents, [node == content_root for node in range(len(parents))]
    )
    return np.where(
        subtree_counts == 0, BOILERPLATE, np.where(in_content_subtree, CONTENT, FRAME)
    )


def _build_training_examples(
    nodes_left: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield training trees from a single-partition, hash-ordered sample until the ``nodes_left`` budget is used up."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        if nodes_left <= 0:
            continue
        variants = [
            parse_page(row["html"], ignored_hints)
            for ignored_hints in ((), ARTICLE_HINTS, ALL_HINTS)
        ]
        nodes_left -= len(variants[0].parents)
        yield pa.record_batch(
            {
                "parents": [variant.parents for variant in variants],
                "depths": [variant.depths for variant in variants],
                "features": [variant.features.ravel() for variant in variants],
                "states": [derive_node_states(variants[0], row["main_text"])]
                * len(variants),
            }
        )


def train_extractor(
    labelled: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_nodes: int = SAMPLE_NODES,
) -> np.ndarray:
    """Fit the model's weights to pages with ``html`` and ``main_text`` (one block per line, or null if unlabelled).

    Labelled pages of any size are sampled by hash until there are ``sample_pages`` pages or ``sample_nodes`` elements
    in total, and their full trees are collected to the driver. Each page is augmented by masking its markup hints, so
    the model generalises to sites without them. If no page is labelled, warns and returns the prior weights.
    """
    schema = "parents array<bigint>, depths array<bigint>, features array<float>, states array<bigint>"
    sample = bounded_sample(
        labelled.select("html", "main_text").filter(F.isnotnull("main_text")),
        "html",
        sample_pages,
    )
    examples = map_batches(
        sample, partial(_build_training_examples, sample_nodes), schema
    ).toArrow()
    if not len(examples):
        warnings.warn(
            "No page is labelled, so the extractor keeps its untrained prior weights.",
            stacklevel=2,
        )
        return prior_weights()
    parents, depths, features, states = (
        [row.values.to_numpy() for row in column] for column in examples.columns
    )
    features = [flat.reshape(-1, len(FEATURES)) for flat in features]
    forest = Forest.of(list(map(Forest, parents, depths, features)))
    return tree_crf.fit(
        forest,
        np.concatenate(states),
        prior_weights(),
        _PRECISION_PER_TREE * len(examples),
    )


def predict_main_texts(htmls: list[str | None], weights: np.ndarray) -> list[str]:
    """Return each page's text from the nodes whose marginal probability of being content exceeds 0.5."""
    pages = list(map(parse_page, htmls))
    is_content = (
        tree_crf.edge_marginals(Forest.of(pages), weights)[:, :, CONTENT].sum(axis=1)
        > 0.5
    )
    offsets = lengths_to_offsets([len(page.parents) for page in pages])
    return [
        _join_text_blocks(page, is_content[offset:])
        for page, offset in zip(pages, offsets)
    ]


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Replace the ``html`` column of ``pages`` with its main ``text`` in a single scan.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and the trimmed
    blocks are joined by newlines in document order. Pages are never truncated, regardless of length or nesting depth.

    Null, empty and all-boilerplate pages yield an empty string. Every input row produces one output row, including
    duplicates. An existing ``text`` column is overwritten, and all other columns pass through, nulls included.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(predict_main_texts(htmls.to_pylist(), weights))

    return (
        spread(pages)
        .withColumn(
            "text", make_text_udf(pages.sparkSession, extract_batch, "string")("html")
        )
        .drop("html")
    )
