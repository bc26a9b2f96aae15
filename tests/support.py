"""Shared test helpers, including assertions that compare DataFrames with expected rows or DuckDB results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def write_table(
    data_dir: Path, name: str, rows: Iterable[Mapping], part: str = "part-0"
) -> None:
    """Write a Parquet part file to a raw table's directory, filling missing fields with null."""
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    ]
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(fields)),
        table_dir / f"{part}.parquet",
    )


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, converting timezone-aware timestamps to naive UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(map(_normalize_value, row.values())) for row in arrow_table.to_pylist()
    ]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(
            found, expected, rel_tol=1e-8, abs_tol=1e-9 if 0 in (found, expected) else 0
        )
    return found == expected


def assert_rows_equal(found: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing doubles with a floating-point tolerance."""
    actual_rows = sorted(collect_rows(found), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and base types, ignoring details such as time zones and list element names."""
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same schema and rows as the SQL result over the tables in ``data_dir``."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)} != {_normalize_schema(expected)}"
    assert_rows_equal(actual, collect_rows(expected))


def read_report(output_dir: Path, name: str) -> dict:
    """Read the metrics from a job's JSON report."""
    return json.loads((output_dir / f"{name}.json").read_text())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
