"""Count tokens per document, for budgeting a training run."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.tasks import spread, make_text_udf
from tallyworks.llm.tokenizer import encoder_for, read_vocabulary


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's ``text``, in a single scan.

    An Arrow UDF tokenizes the texts in batches of similar byte size, splitting them at safe boundaries. It returns
    only counts, so token ids never reach the JVM. For texts of any length, the counts match those of the tokenizer's
    own library, excluding BOS and EOS tokens.

    A null or empty text has zero bytes and zero tokens. Returns one row per input row, including rows with null or
    duplicate ids; empty input gives empty output. Other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    token_count_udf = make_text_udf(
        spark,
        lambda texts: pa.array(encoder_for(vocabulary.value).lengths(texts)),
        "bigint",
    )
    return spread(docs).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        token_count_udf("text").alias("n_tokens"),
    )
