"""Versioned Parquet snapshots of a working copy, each tagged with the fingerprint of its raw input."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import named
from tallyworks.sources import files


class InputChangedError(RuntimeError):
    """Raised when a stored copy was built from different raw input and can't be reconciled with the current input."""


class TableVersion(NamedTuple):
    """A snapshot's plain Parquet ``folder``, its ``rows``, and the ``fingerprint`` of its raw input."""

    number: int
    folder: str
    rows: DataFrame
    source: str


def fingerprint(df: DataFrame) -> str:
    """Compute a content hash in a single scan, independent of file layout and row order."""
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    row_hash = F.xxhash64(
        *map(named, df.columns), *(named(name).isNull() for name in df.columns)
    )
    return "{}:{}".format(
        *df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
    )


def get_latest_version(spark: SparkSession, location: str) -> TableVersion | None:
    """Return the latest committed version, or None if none exists."""
    versions = [
        int(name)
        for name in files.list_child_names(spark, f"{location}/_versions")
        if name.isdigit()
    ]
    for version in sorted(versions, reverse=True):
        if source_fingerprint := files.read_text(spark, _marker(location, version)):
            return TableVersion(
                version,
                _folder(location, version),
                spark.read.parquet(_folder(location, version)),
                source_fingerprint,
            )
    return None


def commit_version(
    df: DataFrame, location: str, source_fingerprint: str, previous: TableVersion | None
) -> TableVersion:
    """Commit ``df`` as the version after ``previous``. An interrupted write leaves the previous version current."""
    spark = df.sparkSession
    version = previous.number + 1 if previous else 1
    path = _folder(location, version)
    df.write.mode("overwrite").parquet(path)
    files.write_text(spark, _marker(location, version), source_fingerprint)
    return TableVersion(
        version, path, spark.read.schema(df.schema).parquet(path), source_fingerprint
    )


def _folder(location: str, version: int) -> str:
    return f"{location}/version-{version:09d}"


def _marker(location: str, version: int) -> str:
    return f"{location}/_versions/{version:09d}"
