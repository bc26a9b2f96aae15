"""Tests for schema validation, CSV and JSON parsing, and table storage. All malformed inputs are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.csv_folders import read_csv_folder
from tallyworks.sources.responses import parse_responses
from tallyworks.sources.results import ResultFolder
from tallyworks.sources.tables import SchemaMismatchError, require_schema
from tallyworks.sources.updatable import UpdatableTable
from tallyworks.workspace import checkpoint_with_count, get_shared_dir
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, collect_rows


def test_require_schema_reports_all_mismatches(spark):
    df = spark.createDataFrame([], "a int, b string, extra double")
    assert require_schema(df, "b string, a int", "t").columns == ["b", "a"]
    with pytest.raises(
        SchemaMismatchError, match="a is int, expected bigint; c is missing"
    ):
        require_schema(df, "a bigint, b string, c date", "t")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_counts_each_row_once_when_tasks_are_retried(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")

    df = spark.range(0, 50_000, numPartitions=2)
    checkpointed_df, row_count = checkpoint_with_count(
        df.mapInArrow(fail_first_attempt, df.schema)
    )
    assert (
        row_count
        == checkpointed_df.count()
        == checkpointed_df.distinct().count()
        == 50_000
    )


def test_result_store_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "videos").mkdir()
    (tmp_path / "videos" / "holiday.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        ResultFolder(spark, str(tmp_path)).store("videos", spark.range(1))
    assert (tmp_path / "videos" / "holiday.txt").read_text() == "keep me"


def test_csv_round_trip_preserves_typed_values(spark, tmp_path):
    schema = "n bigint, x double, money decimal(12,2), at timestamp, day timestamp_ntz, texts array<string>"
    dst_gap_time = datetime(2021, 3, 14, 2, 30, 0, 123456)
    rows = [
        (
            2**63 - 1,
            0.1 + 0.2,
            Decimal("11.95"),
            dst_gap_time.replace(tzinfo=UTC),
            dst_gap_time,
            [*EDGE_CASE_TEXTS, None],
        ),
        (0, 1e-300, None, datetime(1500, 3, 1, tzinfo=UTC), datetime(1500, 3, 1), []),
        (None,) * 6,
    ]
    df = spark.createDataFrame(rows, schema)
    round_trip_df = ResultFolder(spark, str(tmp_path)).export("typed", df)
    assert sorted(collect_rows(round_trip_df), key=repr) == sorted(
        collect_rows(df), key=repr
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = 'a ,"\\\r\n\t#\x00\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}😀'
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    ]
    rows = list(zip(texts, reversed(texts)))
    assert_rows_equal(
        ResultFolder(spark, str(tmp_path)).export(
            "texts", spark.createDataFrame(rows, ["a", "b"])
        ),
        rows,
    )


def test_read_csv_infers_schema_and_normalises_column_names(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'UniqueID ,viewCount,Price (Each)\r\n1,NA,"2.5"\r\n'
    )
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [
        ("unique_id", "int"),
        ("view_count", "string"),
        ("price_each", "double"),
    ]
    assert_rows_equal(df, [(1, "NA", 2.5)])


def test_read_csv_folder_skips_only_first_header_per_file(spark, tmp_path):
    (tmp_path / "jan 1+1 %.csv").write_text("A,B\n1,x\nA,B\n,\n")
    (tmp_path / "feb.csv").write_text('A,B\n2,"two\nlines"\n')
    january_rows = [("1", "x"), ("A", "B"), (None, None)]
    expected = [(*row, "jan 1+1 %.csv") for row in january_rows] + [
        ("2", "two\nlines", "feb.csv")
    ]
    assert_rows_equal(
        read_csv_folder(spark, str(tmp_path), "a string, b string", "origin"), expected
    )


def test_usable_response_requires_single_valid_json_object_with_items_array(spark):
    malformed_bodies = [
        *(
            "",
            " ",
            "null",
            "3",
            "[]",
            '[{"items": []}]',
            "<html>",
            "{'items': []}",
            '{"items": [{"id": "a"}]',
        ),
        *(
            '{"items": []} junk',
            '{"items": []}}',
            '{"items": []},{}',
            '{"items": []}]}',
            '{"items": [],}',
        ),
        *(
            '{"x": NaN, "items": []}',
            '{"x": 01, "items": []}',
            '{"x": "\n", "items": []}',
            '{"x": "\\q", "items": []}',
        ),
        *(
            '{"items": []},{"_end_of_body":true}]} junk',
            '{"items": []},{"_end_of_body":true}',
        ),
    ]
    expected = [
        ('{"items": [], "_end_of_body": "z"}', "usable", None, []),
        (None, "missing", None, None),
        (' {"items": []}\n', "usable", None, []),
        (
            '{"items": [{"id": "\\u00e9"}, {}], "error": "odd"}',
            "usable",
            None,
            ["é", None],
        ),
        ('{"error": {"code": 403}}', "refused", 403, None),
        ('{"items": "none", "error": {"code": 500}}', "refused", 500, None),
        ("{}", "refused", None, None),
        *((body, "malformed", None, None) for body in malformed_bodies),
    ]
    bodies = spark.createDataFrame([row[:1] for row in expected], "body string")
    assert_rows_equal(
        parse_responses(bodies, "id string").select(
            "body", "status", "error_code", "items.id"
        ),
        expected,
    )


class TestUpdatableTable:
    @pytest.fixture
    def counter(self, spark, tmp_path):
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("n").alias("n"))

        return UpdatableTable(
            spark, str(tmp_path / "counter"), "key bigint, n bigint", sum_by_key
        )

    @staticmethod
    def change(spark, amount):
        return spark.range(1, numPartitions=1).select(
            F.col("id").alias("key"), F.lit(amount).alias("n")
        )

    def test_each_batch_is_applied_exactly_once(self, spark, counter):
        assert_rows_equal(counter.read(), [])
        counter.initialise(self.change(spark, 1))
        for batch_id in range(1, 8):
            assert counter.apply(self.change(spark, 2**batch_id), batch_id)
            assert not counter.apply(self.change(spark, 2**batch_id), batch_id)
            counter.initialise(self.change(spark, 1000))
            assert_rows_equal(counter.read(), [(0, 2 ** (batch_id + 1) - 1)])
        assert [
            int(folder.rpartition("-")[2]) for folder in counter.live_folders()
        ] == [7, 6, 4, 0]

    def test_failed_write_preserves_previous_state(self, spark, counter):
        counter.apply(self.change(spark, 1))
        with pytest.raises(PySparkException):
            counter.apply(self.change(spark, F.raise_error("stopped").cast("bigint")))
        assert_rows_equal(counter.read(), [(0, 1)])
        counter.apply(self.change(spark, 2))
        assert_rows_equal(counter.read(), [(0, 3)])

    def test_rejects_gap_in_batch_ids(self, spark, counter):
        with pytest.raises(ValueError, match="cannot take batch 2"):
            counter.apply(self.change(spark, 1), 2)
