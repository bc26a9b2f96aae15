"""Test that stored tables tolerate task retries and that sampling is independent of partitioning."""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyworks.llm.sieve import might_contain
from tallyworks.llm.tasks import bounded_sample, store_batched, store_with_count
from tallyworks.llm.warc import read_archives, write_archives
from tests.support import assert_rows_equal, collect_rows


def fail_first_task_attempt(df):
    """Wrap ``df`` so that each task's first attempt fails after emitting all its rows."""

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")

    return df.mapInArrow(fail_on_first_attempt, df.schema)


def test_store_with_count_counts_each_row_once_on_task_retry(spark):
    stored_df, row_count = store_with_count(
        fail_first_task_attempt(spark.range(0, 50_000, numPartitions=2)), "numbers"
    )
    assert row_count == stored_df.count() == stored_df.distinct().count() == 50_000


def test_store_batched_limits_arrow_batch_size_and_restores_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    large_rows_df = spark.range(0, 100, numPartitions=1).selectExpr(
        "lpad(string(id), 100000, 'x') AS text"
    )
    stored_df = store_batched(
        large_rows_df.mapInArrow(get_batch_sizes, "rows bigint"), "sizes", 10**6
    )
    row_count, max_batch_rows = stored_df.agg(F.sum("rows"), F.max("rows")).first()
    assert row_count == 100 and max_batch_rows <= 11
    assert spark.conf.get(conf_key) == original_value


def test_archives_contain_each_page_once_on_task_retry(spark, tmp_path):
    pages_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    manifest = write_archives(
        fail_first_task_attempt(pages_df), str(tmp_path), archive_bytes=10**6
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) > manifest.count()
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select("page_id"),
        [(page_id,) for page_id in range(30_000)],
    )


def test_bounded_sample_fills_limit_and_is_independent_of_partitioning(spark):
    first, second = (
        collect_rows(bounded_sample(spark.range(0, 9000, 1, partitions), "id", 200))
        for partitions in (1, 7)
    )
    assert len(first) == 200 and first == second
    assert bounded_sample(spark.range(5), "id", 200).count() == 5


def test_might_contain_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(-500, 100_000).filter(
        might_contain(F.col("id"), spark.range(-500, 500))
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") < 500), F.count_if(F.col("id") >= 500)
    ).first()
    assert true_positives == 1000 and false_positives < 2500
