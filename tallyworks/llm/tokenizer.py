"""Batch text encoding with a ``tokenizers`` (.json) or ``sentencepiece`` (.model) vocabulary.

Texts are split at boundaries that no token can span, which avoids passing long texts to the encoder in full. Segments
are deduplicated within each batch before encoding. The token ids are identical to those from encoding unsplit texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from tallyworks.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from tallyworks.llm.tasks import slice_by_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_SEGMENTS = 600_000
_MAX_CACHED_SEGMENT_BYTES = 32
_SEGMENTS_PER_CALL = 256
# Maps the markers used by sentencepiece and byte-level vocabularies back to spaces and newlines.
_WHITESPACE_MARKER_TABLE = str.maketrans("▁ĠĊ", "  \n")
_SPANS_SPACE = re.compile(r"(?<!\xc2)\S ")
_SPANS_CLAUSE = re.compile(r"[A-Za-z][.,]|\n[A-Za-z]")
# Boundaries are used only if no token spans them and this text encodes identically with and without splitting.
_PROBE_TEXT = "One of the  two, it's 12 345 .\n\tcafé au lait \n 東京 <s> <|endoftext|> (in a) end.\nIt, e.g.'s x.\n\ny "


class Vocabulary(NamedTuple):
    """The contents of a tokenizer file, read on the driver so that executors do not need a local copy."""

    suffix: str
    content: bytes


def read_vocabulary(path: str) -> Vocabulary:
    """Read a .json or .model tokenizer file."""
    file = Path(path)
    if file.suffix not in (".json", ".model"):
        raise ValueError(
            f"Expected a tokenizers .json or a sentencepiece .model file, not {path}"
        )
    return Vocabulary(file.suffix, file.read_bytes())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def space_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of spaces that are strictly inside a text and follow a known non-whitespace character.

    In UTF-8, all non-ASCII whitespace and the sentencepiece word marker start with byte C2 or E1 to E3.
    """
    is_space = np.append(data == ord(" "), False)
    is_space[offsets] = is_space[offsets - 1] = False
    spaces = np.flatnonzero(is_space)
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    return spaces[
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    ]


def clause_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``space_boundaries`` plus the split positions around punctuation.

    These fall between a letter and a period or comma, and before a letter that follows a period and a single newline.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] = is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[2:-1] |= (
        (data[:-2] == ord(".")) & (data[1:-1] == ord("\n")) & is_letter[2:]
    )
    is_boundary[space_boundaries(data, offsets)] = True
    is_boundary[offsets] = False
    return np.flatnonzero(is_boundary)


def no_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return no boundaries, leaving texts unsplit."""
    return np.empty(0, np.int64)


class Encoder:
    """Per-worker encoder for one vocabulary. Adds no special tokens, never truncates, and treats null text as empty."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._remembered: dict[bytes, bytes] = {}
        if vocabulary.suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            pieces = model.id_to_piece(list(range(len(model))))
        else:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            pieces = tokenizer.get_vocab()
        pieces = [piece.translate(_WHITESPACE_MARKER_TABLE) for piece in pieces]
        # Some encoders add a prefix space to every input, in which case a segment's leading space must be dropped.
        first_ids, second_ids, combined_ids = self._encode(["a", "b", "a b"])
        self._adds_space = first_ids + second_ids == combined_ids
        candidates = [] if any(map(_SPANS_SPACE.search, pieces)) else [space_boundaries]
        if (
            candidates
            and not self._adds_space
            and not any(map(_SPANS_CLAUSE.search, pieces))
        ):
            candidates.insert(0, clause_boundaries)
        for boundary_fn in [*candidates, no_boundaries]:
            self._boundaries: Callable[[np.ndarray, np.ndarray], np.ndarray] = (
                boundary_fn
            )
            if (
                self.ids(pa.array([_PROBE_TEXT]))[0].tolist()
                == self._encode([_PROBE_TEXT])[0]
            ):
                break

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, offsets = self._segments(texts)
        lengths = [
            np.diff(id_offsets)[codes]
            for _, id_offsets, codes in self._encoded(segments)
        ]
        return row_sums(np.concatenate(lengths), offsets)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and the token count of each text."""
        segments, offsets = self._segments(texts)
        ids, lengths = [], []
        for distinct_ids, id_offsets, codes in self._encoded(segments):
            lengths.append(np.diff(id_offsets)[codes])
            ids.append(distinct_ids[concat_ranges(id_offsets[codes], lengths[-1])])
        return np.concatenate(ids), row_sums(np.concatenate(lengths), offsets)

    def _segments(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split each text into one or more segments. Return the segments and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        splits = self._boundaries(data, offsets)
        splits_before = np.searchsorted(splits, offsets)
        if self._adds_space:
            data = np.delete(data, splits)
            splits = splits - np.arange(len(splits))
            offsets = offsets - splits_before
        return to_binary_array(
            data, np.insert(splits, splits_before, offsets)
        ), splits_before + np.arange(len(offsets))

    def _encoded(
        self, segments: pa.BinaryArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per batch, the distinct segments' token ids, their offsets, and each segment's dictionary index."""
        for batch_slice in slice_by_bytes(segments):
            batch = segments[batch_slice].dictionary_encode()
            distinct = batch.dictionary.to_numpy(zero_copy_only=False)
            encodings = np.array(list(map(self._remembered.get, distinct)), object)
            cache_misses = np.flatnonzero(np.equal(encodings, None))
            for start in range(0, len(cache_misses), _SEGMENTS_PER_CALL):
                indices = cache_misses[start : start + _SEGMENTS_PER_CALL]
                encodings[indices] = self._encode_anew(distinct[indices])
            data, byte_offsets = flatten_bytes(pa.array(encodings, pa.large_binary()))
            yield data.view(
                TOKEN_ID_DTYPE
            ), byte_offsets // TOKEN_ID_DTYPE.itemsize, batch.indices.to_numpy()

    def _encode_anew(self, segments: np.ndarray) -> np.ndarray:
        """Encode uncached segments and return each one's token ids as bytes.

        Short segments are cached until the cache is full. Common words tend to appear early, so nothing is evicted.
        """
        id_lists = self._encode(
            [segment.decode(errors="replace") for segment in segments]
        )
        ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE)
        encodings = to_binary_array(
            ids, lengths_to_offsets(list(map(len, id_lists)))
        ).to_numpy(zero_copy_only=False)
        cacheable = (
            entry
            for entry in zip(segments, encodings)
            if len(entry[0]) <= _MAX_CACHED_SEGMENT_BYTES
        )
        self._remembered.update(
            islice(cacheable, _MAX_CACHED_SEGMENTS - len(self._remembered))
        )
        return encodings


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return this worker's cached encoder, which is reused across tasks."""
    return Encoder(vocabulary)
