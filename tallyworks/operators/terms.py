"""Tokenization, stop word removal and term frequencies.

``stop_words`` is always a DataFrame with ``word`` and ``list_name`` columns. Entries from every list are matched
exactly against raw tokens, including case and punctuation. The ``english`` list is also applied after lowercasing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.text import (
    lower_words,
    full_match,
    whitespace_pieces,
    without_plural,
    without_possessive,
)
from tallyworks.operators.ordering import top_k, top_k_per_group
from tallyworks.operators.skew import null_safe_join

STOP_WORD_LANGUAGE = "english"
WORD_CLOUD_SIZE = 200


def _tokenize(df: DataFrame, text_col: str, keep_cols: Sequence[str]) -> DataFrame:
    return df.select(
        *keep_cols, F.posexplode(whitespace_pieces(text_col)).alias("piece_no", "piece")
    )


def _drop_stop_tokens(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    return null_safe_join(
        tokens, stop_words.select(F.col("word").alias("piece")), ["piece"], "left_anti"
    )


def _normalize_tokens(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Split tokens into lowercase words, stripping possessive suffixes and dropping numbers and stop words."""
    raw_words = (
        _drop_stop_tokens(tokens, stop_words)
        .withColumn("word", F.explode(lower_words("piece")))
        .drop("piece", "piece_no")
    )
    words = raw_words.withColumn("word", without_possessive("word")).filter(
        ~full_match("word", "[0-9]+")
    )
    language_stop_words = stop_words.filter(
        F.col("list_name") == STOP_WORD_LANGUAGE
    ).select("word")
    return null_safe_join(words, language_stop_words, ["word"], "left_anti")


def remove_stopwords(
    df: DataFrame, text_col: str, stop_words: DataFrame, id_col: str
) -> DataFrame:
    """Split each text on whitespace and drop stop words, returning each ``word`` and its 0-based ``word_pos``."""
    word_pos = F.row_number().over(Window.partitionBy(id_col).orderBy("piece_no")) - 1
    tokens = _drop_stop_tokens(_tokenize(df, text_col, [id_col]), stop_words)
    return tokens.select(
        id_col, word_pos.alias("word_pos"), F.col("piece").alias("word")
    )


def extract_content_words(
    df: DataFrame, text_col: str, stop_words: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per occurrence of a lowercased content ``word``, along with ``keep_cols``."""
    return _normalize_tokens(_tokenize(df, text_col, keep_cols), stop_words)


def word_counts(
    df: DataFrame, text_col: str, stop_words: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each content ``word`` per group.

    A plural is merged into its singular if the singular also occurs in the group. Grouping both forms by the
    singular detects this without a self-join on the vocabulary. Tokens are pre-aggregated, so each distinct
    token is lowercased and split only once per group.
    """
    words = _normalize_tokens(
        _tokenize(df, text_col, by).groupBy(*by, "piece").count(), stop_words
    )
    stem_counts = (
        words.withColumn("singular", without_plural("word"))
        .groupBy(*by, "singular")
        .agg(
            F.sum("count").alias("occurrences"),
            F.bool_or(F.col("word") == F.col("singular")).alias("is_used"),
        )
    )
    word = F.when(F.col("is_used"), F.col("singular")).otherwise(
        F.concat("singular", F.lit("s"))
    )
    return stem_counts.select(*by, word.alias("word"), "occurrences")


def term_frequencies(
    df: DataFrame,
    text_col: str,
    stop_words: DataFrame,
    k: int = WORD_CLOUD_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` of ``word_counts`` per group, with a ``weight`` relative to the group's highest count."""
    counts = word_counts(df, text_col, stop_words, by)
    order_by = [F.desc("occurrences"), "word"]
    top_words = (
        top_k_per_group(counts, by, order_by, k) if by else top_k(counts, order_by, k)
    )
    weight = F.col("occurrences") / F.max("occurrences").over(Window.partitionBy(*by))
    return top_words.select(
        *counts.columns, weight.alias("weight"), F.col("rank_no").cast("bigint")
    )
