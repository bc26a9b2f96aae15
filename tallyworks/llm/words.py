"""Split batches of text into words without allocating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tallyworks.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()


class Words(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        entries = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> Words:
    """Split texts on the ASCII ``separators`` and lowercase ASCII letters. A null text has no words."""
    data, offsets = flatten_bytes(texts)
    content = data.tobytes()
    is_word_byte = np.frombuffer(
        content.translate(bytes(code not in separators for code in range(256))), bool
    )
    # True where a byte belongs to the same word as the previous byte.
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    word_bytes = np.frombuffer(
        content.translate(_LOWERCASE_TABLE, separators), np.uint8
    )
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
