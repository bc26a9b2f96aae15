"""Naive reference implementations of the operators, used to compute expected test results."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import combinations

import numpy as np
import sentencepiece
import tokenizers

from tallyworks.llm.backoff import good_turing_discounts
from tallyworks.llm.lexicon import UNKNOWN_VOCAB_SIZE
from tallyworks.llm.secret_scan import ALLOW_LIST, CHARACTER_CLASSES
from tallyworks.llm.tokenizer import tokenizer_path


@cache
def whole_text_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def max_window_entropy(text, window):
    counts = (
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    )
    return max(
        (-sum(n / window * math.log2(n / window) for n in values) for values in counts),
        default=None,
    )


def find_secret_spans(text, whole_matches=False):
    regex_rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    candidates = [
        (match.start(0 if whole_matches else group), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(regex_rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    candidates += [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, alphabet, window, min_entropy) in enumerate(
            CHARACTER_CLASSES, len(regex_rules)
        )
        for match in re.finditer(f"[{re.escape(alphabet)}]{{{window},}}", text)
        if max_window_entropy(match[0], window) >= min_entropy
        and not any(re.search(entry, match[0]) for entry in ALLOW_LIST)
    ]
    spans, max_end = [], 0
    for start, priority, end, kind in sorted(candidates):
        if priority < len(regex_rules) or end > max_end:
            spans.append({"kind": kind, "start": start, "end": end})
        max_end = max(max_end, end)
    return spans


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def shingles(text):
    words = tuple((text or "").encode().lower().split())
    return {words[start : start + 5] for start in range(max(len(words) - 4, 1))} - {()}


def cluster_by_jaccard(rows, threshold_percent):
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if shingle_set and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    ]
    component_ids = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in shingled_docs
    ]


def cluster_by_cosine(embeddings, threshold=0.95):
    unit_vectors = embeddings.astype(np.float64) / np.linalg.norm(
        embeddings.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    component_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (
            row,
            int(adjacency[row].sum()) - 1,
            component_ids[row],
            component_ids[row] == row,
        )
        for row in range(len(unit_vectors))
    ]


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def extract_ngrams(text):
    """Return one n-gram per token, with up to two preceding tokens as context."""
    padded = ["begin", *tokenize(text)]
    return [
        tuple(padded[max(index - 2, 0) : index + 1]) for index in range(1, len(padded))
    ]


def build_katz_scorer(texts, min_trigram_count=1):
    counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in extract_ngrams(text)
        for start in range(len(ngram))
    )
    discounts = {
        n: good_turing_discounts(
            Counter(c for ngram, c in counts.items() if len(ngram) == n)
        )
        for n in (1, 2, 3)
    }
    context_totals = Counter()
    discounted_counts = defaultdict(dict)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        if len(ngram) < 3 or count >= min_trigram_count:
            discounted_counts[ngram[:-1]][ngram[-1]] = (
                count * discounts[len(ngram)][min(count, 6)]
            )

    @cache
    def get_total_and_backoff_weight(context):
        discounted_total = math.fsum(discounted_counts[context].values())
        total = context_totals[context] + (discounted_total >= context_totals[context])
        normalizer = (
            1
            - math.fsum(
                get_probability(context[1:], word)
                for word in discounted_counts[context]
            )
            if context
            else UNKNOWN_VOCAB_SIZE
        )
        return total, (1 - discounted_total / total) / normalizer

    def get_probability(context, word):
        total, backoff_weight = get_total_and_backoff_weight(context)
        if word in discounted_counts[context]:
            return discounted_counts[context][word] / total
        return (
            backoff_weight * get_probability(context[1:], word)
            if context
            else backoff_weight
        )

    def score(text):
        unigram_counts = [counts[(token,)] for token in tokenize(text)]
        unigram_log_prob = math.fsum(
            math.log10(
                (count + 1) / (context_totals[()] + len(discounted_counts[()]) + 1)
            )
            for count in unigram_counts
        )
        return (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            unigram_log_prob,
            math.fsum(
                math.log10(get_probability(ngram[:-1], ngram[-1]))
                for ngram in extract_ngrams(text)
            ),
        )

    return score
