"""A single-hash Bloom filter to prefilter a wide table before joining it with an id list too large to broadcast."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap has one 64-bit word per id, capped at 16 MiB. Beyond two million ids, only the false positive rate grows.
_MAX_FILTER_WORDS = 2**21


def might_contain(value: Column, ids: DataFrame) -> Column:
    """Test whether ``value`` may be in the materialized single-column table ``ids``.

    The result has few false positives and no false negatives, and is never null.
    """
    n_words = min(_MAX_FILTER_WORDS, ids.count() + 1)

    def hash_to_bit(key: Column | str) -> Column:
        return F.pmod(F.xxhash64(key), 64 * n_words).alias("bit")

    bits_by_word = ids.select(hash_to_bit(*ids.columns)).groupBy(F.expr("bit div 64"))
    word_indices, masks = (
        bits_by_word.agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[word_indices.to_numpy()] = masks.to_numpy()
    broadcast_bitmap = ids.sparkSession.sparkContext.broadcast(bitmap)

    def is_set(bits: pa.Array) -> pa.Array:
        word, bit = np.divmod(bits.to_numpy(), 64)
        return pa.array(broadcast_bitmap.value[word] >> bit & 1 == 1)

    return F.arrow_udf(is_set, "boolean")(hash_to_bit(value))
