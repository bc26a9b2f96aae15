"""Helpers for checkpointing intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyworks-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a job with no output location."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, eager: bool = True) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and truncate its lineage.

    If ``eager`` is False, only its shuffle stages run immediately. All consumers reuse the shuffle output, and
    nothing is written for consumers that are themselves checkpointed.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint(eager)


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate table-wide ``aggregates`` in the same pass.

    Metrics are collected in the final stage, where Spark counts each task once regardless of retries.
    """
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(df.observe(observation, *metric_exprs)), observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(df, rows=F.count("*"))
    return checkpointed, metrics["rows"]
