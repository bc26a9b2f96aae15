"""The streams end with the right tables however their files are batched and wherever they are stopped."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.plans.epidemic.loading import (
    open_working_copy,
    get_affected_days_and_rows,
)
from tallyworks.plans.sales.orders import pair_increments
from tallyworks.sources.tables import read_table
from tallyworks.sources.updatable import UpdatableTable
from tallyworks.sources.versions import InputChangedError
from tallyworks.streaming import epidemic, sales, sql, videos
from tests import awkward_tables
from tests.support import assert_matches_sql, assert_rows_equal, write_table

STREAM_SOURCE_TABLES = {
    sales.stream_monthly_sales: "order_lines",
    sales.stream_city_sales_windows: "order_lines",
    sales.stream_product_pairs: "order_lines",
    videos.stream_video_refresh: "video_responses",
    epidemic.stream_revised_daily_totals: "epidemic_revisions",
}
# This order line and its variations are made up for the tests.
BASE_ORDER_LINE = {
    "order_id": "7",
    "product": "Lamp",
    "quantity_ordered": "1",
    "price_each": "2.5",
    "order_date": "01/02/19 03:04",
    "purchase_address": "1 St, Town, XX 1",
}


def _write_order_lines(data_dir, part, variations):
    rows = [
        BASE_ORDER_LINE | {"line_id": number} | changes
        for number, changes in enumerate(variations)
    ]
    write_table(data_dir, "order_lines", rows, part)


def _read_state_store(spark, progress_dir, operator=0):
    return spark.read.load(str(progress_dir), "statestore", operatorId=operator)


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES, ids=lambda job: job.__name__)
def test_a_stopped_stream_resumes_without_losing_or_doubling_rows(
    spark, job, tmp_path, monkeypatch
):
    tables = awkward_tables.build_raw_tables()
    source = STREAM_SOURCE_TABLES[job]
    inbox = tmp_path / "in"
    expected = getattr(sql, job.__name__.upper())
    write_table(inbox, "epidemic_deaths", tables["epidemic_deaths"])

    def run():
        return job(spark, str(inbox), str(tmp_path / "out"), files_per_batch=1)

    write_table(inbox, source, tables[source][0::3], "first")
    assert_matches_sql(run(), expected, inbox)

    write_table(inbox, source, tables[source][1::3], "second")
    write_table(inbox, source, tables[source][2::3], "third")
    long_ago = datetime(2020, 1, 1).timestamp()
    os.utime(inbox / f"{source}.parquet" / "third.parquet", (long_ago, long_ago))
    store = UpdatableTable.apply

    def stop_after_storing(table, changes, batch):
        store(table, changes, batch)
        raise RuntimeError("stopped before the progress was saved")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(UpdatableTable, "apply", stop_after_storing)
        run()
    assert_matches_sql(run(), expected, inbox)
    assert_matches_sql(run(), expected, inbox)


def test_a_revision_can_empty_a_day(spark, tmp_path):
    first, second = (
        {
            "continent": "Asia",
            "location_name": "Aland",
            "report_date": datetime(2021, 1, day),
            "new_cases": 5.0,
        }
        for day in (1, 2)
    )
    release = {"released_at": datetime(2021, 2, 1)}
    revisions = [
        first | release | {"revision_id": 1, "continent": None},
        second | release | {"revision_id": 2, "new_cases": None},
    ]
    write_table(tmp_path, "epidemic_deaths", [first, second])
    write_table(tmp_path, "epidemic_revisions", revisions)
    totals = epidemic.stream_revised_daily_totals(spark, str(tmp_path))
    assert_rows_equal(totals, [(datetime(2021, 1, 2), None, None, None, 1)])


def test_failed_responses_are_set_aside_with_their_bodies(spark, tmp_path):
    # The bodies are made up for the test.
    bodies = [
        '{"items": [{"id": "v"}]}',
        '{"items": [{"id": "v"}',
        '{"error": {"code": 403}}',
    ]
    rows = [
        {"response_id": at, "fetched_at": datetime(2022, 1, 1), "body": body}
        for at, body in enumerate(bodies)
    ]
    write_table(tmp_path, "video_responses", rows)
    table = videos.stream_video_refresh(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows_equal(table.select("video_id", "response_id"), [("v", 0)])
    failed = spark.read.parquet(str(tmp_path / "out" / "failed_video_responses"))
    assert_rows_equal(
        failed.select("status", "body"),
        [("malformed", bodies[1]), ("refused", bodies[2])],
    )


def test_only_touched_days_are_summed_again_and_a_changed_input_stops_the_stream(
    spark, tmp_path
):
    days = [
        {"location_name": "Aland", "report_date": datetime(2021, 1, day)}
        for day in range(1, 10)
    ]
    write_table(tmp_path, "epidemic_deaths", days)
    write_table(tmp_path, "epidemic_revisions", [days[0], days[-1]])
    table = open_working_copy(
        read_table(spark, str(tmp_path), "epidemic_deaths"), str(tmp_path / "copy")
    )
    _, touched = get_affected_days_and_rows(
        table, read_table(spark, str(tmp_path), "epidemic_revisions")
    )
    assert_rows_equal(
        touched.select("report_date"),
        [(datetime(2021, 1, 1),), (datetime(2021, 1, 9),)],
    )
    write_table(tmp_path, "epidemic_deaths", days[:1], "later")
    with pytest.raises(InputChangedError):
        open_working_copy(
            read_table(spark, str(tmp_path), "epidemic_deaths"), str(tmp_path / "copy")
        )


def test_a_batch_stamped_before_the_earlier_ones_adds_only_its_own_pairs(spark):
    schema = "arrivals array<struct<batch_time int, product string>>, this_batch int"
    baskets = spark.createDataFrame(
        [([(10, "A"), (10, "B"), (5, "C"), (5, "A")], 5)], schema
    )
    assert_rows_equal(pair_increments(baskets), [("A", "C", 1), ("B", "C", 1)])


def test_repeats_of_a_product_are_remembered_once_per_reading_task(spark, tmp_path):
    for batch in range(2):
        for file in range(2):
            _write_order_lines(
                tmp_path,
                f"part-{batch}-{file}",
                [{"product": "A"}, {"product": "B"}] * 100,
            )
        assert_rows_equal(
            sales.stream_product_pairs(spark, str(tmp_path), str(tmp_path / "out")),
            [("A", "B", 1)],
        )
    seen = _read_state_store(
        spark, tmp_path / "out" / "product_pairs_progress", operator=1
    )
    assert_rows_equal(seen.groupBy("key.product").count(), [("A", 2), ("B", 2)])


def test_pairs_ignore_missing_products_and_repeats_read_by_other_tasks(spark, tmp_path):
    unusable = [
        {"product": None},
        {"product": ""},
        dict.fromkeys(BASE_ORDER_LINE),
        {"product": "X", "price_each": "free"},
    ]
    without_order = [{"order_id": None, "product": product} for product in "AB"]
    _write_order_lines(
        tmp_path,
        "first",
        [{"product": "A"}, {"product": "B"}, *unusable, *without_order],
    )
    assert_rows_equal(
        sales.stream_product_pairs(spark, str(tmp_path), str(tmp_path / "out")),
        [("A", "B", 1)],
    )

    _write_order_lines(tmp_path, "empty", [])
    for part in ("second", "third"):
        _write_order_lines(
            tmp_path,
            part,
            [{"order_id": "007", "product": product} for product in "ABC"],
        )
    pairs = sales.stream_product_pairs(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows_equal(pairs, [("A", "B", 1), ("A", "C", 1), ("B", "C", 1)])


def test_a_line_is_shuffled_and_remembered_as_one_text(spark, tmp_path):
    _write_order_lines(
        tmp_path,
        "first",
        [{}, {}, {"order_date": "soon"}, dict.fromkeys(BASE_ORDER_LINE)],
    )
    sales.stream_city_sales_windows(spark, str(tmp_path), str(tmp_path / "out"))
    seen = _read_state_store(spark, tmp_path / "out" / "city_windows_progress")
    assert_rows_equal(
        seen.select("key.*"), [("7,Lamp,1,2.5,01/02/19 03:04,1 St, Town, XX 1",)]
    )


def test_joined_fields_are_split_back_unchanged(spark):
    texts = (
        None,
        " ",
        ",",
        "a,b,",
        "%",
        "%2C",
        "%252C",
        "%,",
        '"a"\n',
        "\\",
        "M\u00e4rz",
    )
    rows = [
        ("7", product, "1", "2.5", "01/02/19 03:04", address)
        for product in texts
        for address in texts
    ]
    assert_rows_equal(
        sales._deserialize_fields(
            sales._serialize_fields(spark.createDataFrame(rows, list(BASE_ORDER_LINE)))
        ),
        rows,
    )


def test_only_lines_equal_in_all_six_fields_are_copies(spark, tmp_path):
    spellings = [
        {},
        {"order_id": "07"},
        {"quantity_ordered": "01"},
        {"price_each": "2.50"},
    ]
    spellings += [
        {"order_date": "01/02/2019 03:04"},
        *({"product": name} for name in (None, "a,b", "a%2Cb")),
    ]
    texts = [
        ("a,b", "c"),
        ("a", "b,c"),
        ("a", None),
        (None, "a"),
        (None, None),
        ("", ""),
    ]
    without_city = [
        {"product": product, "purchase_address": address} for product, address in texts
    ]
    night = datetime(2019, 1, 2)
    for part in ("first", "copy"):
        _write_order_lines(
            tmp_path,
            part,
            [
                *spellings,
                *without_city,
                {"product": ""},
                dict.fromkeys(BASE_ORDER_LINE),
            ],
        )
        windows = sales.stream_city_sales_windows(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_rows_equal(
            windows,
            [
                (night, " Town (XX)", 8, Decimal("20.00")),
                (night, None, 5, Decimal("12.50")),
            ],
        )
