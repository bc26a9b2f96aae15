"""Language-agnostic document features: character composition, word lengths and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from tallyworks.llm.words import Words, split_words

# Any byte outside these classes is a symbol. Non-ASCII bytes count as lowercase letters.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".",
    b",;",
    b"!?",
    b"\"'()-:",
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if code in members),
        len(_BYTE_CLASSES),
    )
    for code in range(256)
)
_WORD_LENGTH_BIN_EDGES = (2, 4, 7, 12, 20)
# Unigram and bigram repetition grows with text length, so it is counted within fixed-size windows.
_REPETITION_WINDOW_WORDS = 256
# Added to the word count in each denominator, so that very short texts do not get extreme fractions.
_SMOOTHING_WORDS = 8


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute a vector of finite features for each text, independently of the others. Nulls are treated as empty."""
    words = split_words(texts)
    return np.sqrt(np.hstack([_byte_class_fractions(texts), _word_fractions(words)]))


def _count_by_class(
    text_ids: np.ndarray, classes: np.ndarray, n_texts: int, n_classes: int
) -> np.ndarray:
    return np.bincount(
        text_ids * n_classes + classes, minlength=n_texts * n_classes
    ).reshape(n_texts, n_classes)


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8)
    return (
        _count_by_class(
            lengths_to_row_indices(sizes), classes, len(sizes), len(_BYTE_CLASSES) + 1
        )
        / np.maximum(sizes, 1)[:, None]
    )


def _word_fractions(words: Words) -> np.ndarray:
    """Compute word-level features, normalized by the smoothed word count.

    The columns are words per length bin, repeats of the most frequent word, repeated unigrams, bigrams and 4-grams,
    and a constant 1.
    """
    n_texts = len(words.counts)
    text_ids = lengths_to_row_indices(words.counts)
    length_bins = np.searchsorted(
        _WORD_LENGTH_BIN_EDGES, pc.binary_length(words.vocabulary).to_numpy(), "right"
    )
    max_word_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_repeats, *_count_repeats(text_ids, words.codes))
    columns = [
        _count_by_class(
            text_ids, length_bins[words.codes], n_texts, len(_WORD_LENGTH_BIN_EDGES) + 1
        ),
        max_word_repeats,
    ]

    n_windows = words.counts // _REPETITION_WINDOW_WORDS + 1
    window_ids = (
        lengths_to_offsets(n_windows)[text_ids]
        + concat_ranges(0, words.counts) // _REPETITION_WINDOW_WORDS
    )
    unigrams = words.codes.astype(np.uint64)
    bigrams = splitmix64(unigrams[:-1] + 1) + unigrams[1:]
    fourgrams = splitmix64(bigrams[:-2]) + bigrams[2:]
    for ngrams, group_ids, group_to_text in (
        (unigrams, window_ids, lengths_to_row_indices(n_windows)),
        (bigrams, window_ids, lengths_to_row_indices(n_windows)),
        (fourgrams, text_ids, np.arange(n_texts)),
    ):
        start_groups = group_ids[: len(ngrams)]
        within_group = start_groups == group_ids[len(group_ids) - len(ngrams) :]
        repeat_groups, repeats = _count_repeats(
            start_groups[within_group],
            (splitmix64(ngrams[within_group]) >> 24).astype(np.int64),
        )
        columns.append(np.bincount(group_to_text[repeat_groups], repeats, n_texts))
    return (
        np.column_stack([*columns, np.ones(n_texts)])
        / (words.counts + _SMOOTHING_WORDS)[:, None]
    )


def _count_repeats(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group id and repeat count (occurrences minus one) of each distinct 40-bit value in each group."""
    keys = np.sort(group_ids << 40 | values)
    offsets = run_offsets(keys)
    return keys[offsets[:-1]] >> 40, np.diff(offsets) - 1
