"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.tables import SCHEMAS

_SYLLABLES = "ka lo mi ren tu sha bel or in est qué zu".split()
_STOP_WORDS = "the of and to a in is it".split()
# Column names that the operators use for intermediate results and output.
_CONFLICTING_COLUMNS = """
    item piece length start ids shard island offset sequence_id spans n_tokens n_bytes n_words node group component
    component_id kept signature features score row weight point cell digest payload path word count hits copies
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    " Leading and  double   spaces ",
    "ÉCOLE École école İstanbul ǅ",
    "no\u00a0break \u00a0 \u2003 wide \u3000 ideographic \u0085 next",
    "😀 astral 𝒜 😀😀 end",
    "東京は晴れ。" * 40,
    "nul\x00byte \x1f unit",
    "a <|endoftext|> b<|endoftext|> <s> </s> <unk> ▁ mark▁ ▁x",
    "it 's we'll  'll don't\n\n \nnew",
]


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic sentences with skewed word frequencies, as in natural language."""
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        word = word.capitalize() if not words or "." in words[-1] else word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [86, 6, 7, 1])[0])
    return "".join(words).rstrip(",. \n") + "."


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names collide with those the operators create."""
    return df.withColumns({name: F.lit("clash") for name in _CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with extra conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )


def run_corpus_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()
