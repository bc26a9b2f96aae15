"""Manage a batch job's output folder, which holds one table per result plus JSON reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources import files
from tallyworks.sources.csv_files import read_csv, write_csv
from tallyworks.workspace import new_run_dir

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8
_log = logging.getLogger(__name__)


class VerificationError(RuntimeError):
    """Raised when a stored result fails its job's post-write validation."""


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def count_rows_per_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``(result_name, row_count)`` row per table, including empty tables."""
    counts = [
        table.agg(F.lit(name).alias("result_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, counts)


class ResultFolder:
    """Storage for a job's named results. Writing to an existing name overwrites the previous result.

    If ``location`` is omitted, results are written to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = location or new_run_dir(spark, "results")

    def path(self, name: str) -> str:
        """Return the path of the named result."""
        return f"{self.location}/{name}"

    def claim(self, name: str) -> str:
        """Reserve and return a result's path, ensuring that a write can only overwrite a previous result.

        A marker file is created before a name is first used. If the path exists without a marker, this store
        does not own it and ``FileExistsError`` is raised.
        """
        marker_path = self.path(f"_results/{name}")
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} exists and is not an earlier result"
                )
            files.write_text(self.spark, marker_path, "")
        return self.path(name)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back."""
        df.write.mode("overwrite").parquet(self.claim(name))
        _log.info("Stored %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a CSV folder and read it back with the same schema."""
        write_csv(df, self.claim(name), mode="overwrite")
        _log.info("Exported %s", self.path(name))
        return read_csv(self.spark, self.path(name), df.schema, mode="FAILFAST")

    def store_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and store independent tables concurrently."""

        def build_and_store(name: str) -> DataFrame:
            return self.store(name, builders[name]())

        return run_concurrently(
            self.spark, {name: partial(build_and_store, name) for name in builders}
        )

    def load(self, name: str) -> DataFrame:
        """Read a previously stored table."""
        return self.spark.read.parquet(self.path(name))

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log summary metrics and write them to ``<name>.json``."""
        _log.info("%s: %s", name, json.dumps(metrics))
        files.write_text(
            self.spark, self.path(f"{name}.json"), json.dumps(metrics, indent=2) + "\n"
        )
