"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyworks.cli import discover_commands
from tallyworks.operators import groups
from tallyworks.operators.baskets import attach_group_concat
from tallyworks.operators.duplicates import keep_first
from tallyworks.operators.joins import upsert_rows, find_fill_candidates
from tallyworks.operators.ordering import with_row_number
from tallyworks.operators.skew import (
    null_safe_join,
    group_size_agg,
    skew_aware_join,
    size_stats_agg,
)
from tallyworks.plans.epidemic import doses
from tallyworks.plans.sales import cleaning
from tallyworks.session import ROWS_PER_TASK_SETTING
from tallyworks.workspace import checkpoint
from tests.support import get_executed_plan, get_sample_dir, settings, write_table

# Lower the size and skew thresholds so a few megabytes trigger the same plans as terabytes do with the defaults.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.shuffle.partitions": 40,
}


@pytest.fixture(params=["'hot'", "NULL"])
def hot_rows(request, spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    with settings(spark, SMALL_CLUSTER_CONF):
        key_expr = f"IF(id % 3 = 0, {request.param}, string(id % 5000)) AS key"
        yield spark.range(0, 90_000, numPartitions=8).selectExpr(
            key_expr, "xxhash64(id) AS value"
        )


def _get_query_plan(spark, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        return (
            discover_commands()[name](spark, get_sample_dir("sf0.001"))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


def test_aqe_splits_hot_key_when_joining_back_to_aggregate(hot_rows):
    joined_df = null_safe_join(
        hot_rows, hot_rows.groupBy("key").agg(F.avg("value").alias("mean")), ["key"]
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.count_if(F.col("value") > F.col("mean")))
    )


def test_skew_aware_join_salts_hot_key_without_aqe(spark, hot_rows):
    with settings(
        spark, {ROWS_PER_TASK_SETTING: 1000, "spark.sql.adaptive.enabled": False}
    ):
        keys = hot_rows.select("key")
        joined_df = skew_aware_join(
            keys,
            keys.groupBy("key").agg(F.count("*").alias("n"), group_size_agg()),
            ["key"],
        )
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count()
        max_rows, total_rows = partition_sizes.agg(
            F.max("count"), F.sum("count")
        ).first()
        assert joined_df.groupBy("key", "n").count().where("count != n").isEmpty()
    assert total_rows == 90_000
    assert max_rows < 12_000


def test_skew_aware_join_avoids_shuffle_for_small_aggregate(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 7)
    assert "hashpartitioning" not in get_executed_plan(
        skew_aware_join(df, df.groupBy("key").agg(group_size_agg()), ["key"])
    )


def test_row_numbering_distributes_hot_key_across_partitions(hot_rows):
    numbered_df = with_row_number(hot_rows, ["value"], by=["key"])
    stats = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("row_no").alias("last")
    )
    max_rows, max_row_number = stats.agg(F.max("rows"), F.max("last")).first()
    assert max_row_number == 30_000
    assert max_rows < 12_000


def test_keep_first_drops_duplicates_before_shuffle(hot_rows):
    plan = get_executed_plan(keep_first(hot_rows, ["key"], ["value"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_tables_are_scanned_once_with_predicate_pushdown_and_column_pruning(
    spark, monkeypatch
):
    plans = []

    def record_plan_and_checkpoint(df, eager):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, eager)

    monkeypatch.setattr(groups, "checkpoint", record_plan_and_checkpoint)
    final_plan = _get_query_plan(spark, "vaccinated_percent")
    assert "Join" not in final_plan and final_plan.count("Exchange") == 1
    scans = [
        line
        for plan in (*plans, final_plan)
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(report_date,2020-12-09" in scan for scan in scans
    )
    assert not any("total_deaths" in scan or "iso_code" in scan for scan in scans)


def test_order_date_is_parsed_once(spark):
    assert _get_query_plan(spark, "monthly_sales").count("make_timestamp_ntz") == 1


def test_response_body_is_parsed_once_with_pruned_schema(spark):
    plan = _get_query_plan(spark, "uploads_by_weekday_channel")
    assert plan.count("StructField(channelTitle") == 1
    assert plan.count("from_json") == 2
    assert "description" not in plan


@pytest.mark.parametrize(
    "name",
    [
        *(
            "latest_mortality",
            "daily_doses",
            "housing_address_candidates",
            "movie_correlation_matrix",
        ),
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", _get_query_plan(spark, name)
    )


def _assert_balanced(df, expected_count, tasks=24):
    max_rows, total_rows = (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert total_rows == expected_count and max_rows <= 3 * expected_count / tasks


@pytest.fixture
def no_broadcasts(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 24,
        },
    ):
        yield


def test_find_fill_candidates_balances_partitions_for_high_fanout_key(
    spark, no_broadcasts
):
    sales = spark.range(30_000).selectExpr(
        "id", "IF(id < 6000, 0, id) AS key", "IF(id < 200, NULL, id) AS value"
    )
    _assert_balanced(find_fill_candidates(sales, "key", "value"), 200 * 5801)


def test_group_concat_balances_partitions_for_large_basket(spark, no_broadcasts):
    lines = spark.range(2400).selectExpr("id", "1 AS basket", "string(id % 7) AS item")
    _assert_balanced(attach_group_concat(lines, "basket", "item", "id"), 2400)


def test_split_by_size_balances_partitions_for_hot_key_without_aqe(
    spark, no_broadcasts
):
    with settings(
        spark, {ROWS_PER_TASK_SETTING: 500, "spark.sql.adaptive.enabled": False}
    ):
        df = spark.range(0, 45_000, numPartitions=96).selectExpr(
            "id", "IF(id % 3 = 0, NULL, id) AS key"
        )
        _assert_balanced(
            groups.split_by_size(df, ["key"], "id", 64).spread, 15_000, tasks=12
        )


def test_split_by_size_avoids_shuffle_with_few_large_groups(spark):
    df = spark.range(300).selectExpr("id", "least(id, 100) AS key")
    assert "hashpartitioning" not in get_executed_plan(
        groups.split_by_size(df, ["key"], "id", 64).spread
    )


def test_broadcast_size_estimate_includes_nested_values(spark):
    nested_df = spark.sql(
        "SELECT array_repeat('', 1000) AS list, named_struct('text', repeat('x', 5000)) AS record"
    )
    aggregated_df = nested_df.groupBy("list", "record").agg(group_size_agg())
    assert aggregated_df.agg(size_stats_agg(aggregated_df)).first()[0].bytes > 21_000


def test_rolling_vaccinations_balances_partitions_for_heavily_duplicated_date(
    spark, no_broadcasts
):
    key_exprs = (
        "'Aland' AS location_name",
        "TIMESTAMP_NTZ '2021-01-01' + make_dt_interval(greatest(int(id) - 999, 0)) AS report_date",
    )
    deaths = spark.range(1010).selectExpr(
        *key_exprs, "'Asia' AS continent", "5D AS population"
    )
    rolling_df = doses.rolling_vaccinations(
        deaths, spark.range(1010).selectExpr(*key_exprs, "'1' AS new_vaccinations")
    )
    _assert_balanced(rolling_df, 1_000_010)
    assert rolling_df.agg(
        F.min("total_vaccinations"), F.max("total_vaccinations")
    ).first() == (1_000_000, 1_000_010)


def test_upsert_balances_partitions_for_duplicate_rows(spark, no_broadcasts):
    with settings(
        spark, {ROWS_PER_TASK_SETTING: 500, "spark.sql.adaptive.enabled": False}
    ):
        df = spark.range(0, 90_000, numPartitions=48).selectExpr(
            "IF(id % 3 = 0, -1, id) AS key"
        )
        _assert_balanced(upsert_rows(df, spark.range(3).toDF("key"), ["key"]), 90_001)


@pytest.mark.parametrize("name", ["clean_sales", "top_product_pairs"])
def test_order_lines_are_deduplicated_once_for_large_order(
    spark, name, tmp_path, monkeypatch
):
    line = {
        "order_id": "1",
        "quantity_ordered": "1",
        "price_each": "2",
        "order_date": "01/02/19 03:04",
    }
    write_table(
        tmp_path,
        "order_lines",
        [line | {"line_id": index, "product": f"p{index}"} for index in range(65)],
    )
    rows_processed = spark.sparkContext.accumulator(0)
    original_deduplicate = cleaning.first_copies

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    monkeypatch.setattr(
        cleaning,
        "first_copies",
        lambda df, *args: original_deduplicate(
            df.mapInArrow(count_rows, df.schema), *args
        ),
    )
    discover_commands()[name](spark, str(tmp_path)).collect()
    assert rows_processed.value == 65
