"""Test that CSV folder ingestion never silently drops a file, column or field. All input files are synthetic."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import PySparkException

from tallyworks.plans.sales import jobs
from tallyworks.sources import csv_folders
from tallyworks.sources.csv_folders import read_csv_folder, scan_csv_folder
from tallyworks.sources.results import VerificationError
from tallyworks.sources.tables import SchemaMismatchError
from tests.support import assert_rows_equal, read_report


@pytest.fixture
def inbox(tmp_path):
    def write_files(contents):
        for name, text in contents.items():
            file = tmp_path / "in" / name
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(
                gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
            )
        return str(tmp_path / "in")

    return write_files


def test_unions_files_and_part_directories_by_column_name(spark, inbox):
    input_dir = inbox(
        {
            "jan [1].csv": "\N{ZERO WIDTH NO-BREAK SPACE}Order ID,Product\r\n1,A\r\n",
            "feb.csv.gz": '\n"Product",Order ID\nB,2\n',
            "origin=mar%3A.csv/part-0.csv": "Product\nC\n",
            "late/apr.csv": "order_id,product\n4\n",
            "header only.csv": "Order ID,Product\n",
            "empty.csv": "",
            "_SUCCESS": "",
        }
    )
    expected = [
        (1, "A", "jan [1].csv"),
        (2, "B", "feb.csv.gz"),
        (None, "C", "mar:.csv"),
        (4, None, "apr.csv"),
    ]
    assert_rows_equal(
        read_csv_folder(spark, input_dir, "order_id int, product string", "origin"),
        expected,
    )


def test_rejects_file_that_spark_would_skip(spark, inbox):
    with pytest.raises(ValueError, match="_mar.csv"):
        scan_csv_folder(
            spark, inbox({"jan.csv": "a\n1\n", "_mar.csv": "a\n2\n"}), ["a"]
        )


@pytest.mark.parametrize("header", ["a,c", "a,A", "1,2"])
def test_rejects_header_that_does_not_match_schema(spark, inbox, header):
    with pytest.raises(SchemaMismatchError, match="jan.csv"):
        scan_csv_folder(spark, inbox({"jan.csv": f"{header}\n1,2\n"}), ["a", "b"])


def test_preserves_surplus_fields_including_in_long_rows(spark, inbox):
    note = "n, " * 3000
    long_rows = "".join(f'{i},"{note}\n",x\n' for i in range(10, 400))
    input_dir = inbox(
        {
            "jan.csv": f'a,b\n1,"x,""y""\nz",more,"a ""b"", c"\n2,,\n3\n4,b\n{long_rows}5,,last'
        }
    )
    expected = [
        ("1", ["more", 'a "b", c']),
        ("2", [""]),
        ("3", None),
        ("4", None),
        ("5", ["last"]),
    ]
    expected += [(str(i), ["x"]) for i in range(10, 400)]
    assert_rows_equal(
        scan_csv_folder(spark, input_dir, ["a", "b"]).rows.select(
            "a", "surplus_fields"
        ),
        expected,
    )
    with pytest.raises(PySparkException, match="more fields than the header"):
        read_csv_folder(spark, input_dir, "a string, b string", "origin").collect()


def test_merge_reports_and_keeps_malformed_rows(spark, inbox, tmp_path):
    merged_df = jobs.merge_order_files(
        spark,
        inbox({"jan.csv": "Product,Order ID\nA,1,extra\nB,2\n"}),
        str(tmp_path / "out"),
    )
    assert_rows_equal(merged_df.select("order_id", "product"), [("1", "A"), ("2", "B")])
    assert read_report(tmp_path / "out", "merge_report") == {
        "files_read": 1,
        "rows": 2,
        "malformed_rows": 1,
    }
    malformed_df = spark.read.parquet(str(tmp_path / "out" / "malformed_order_rows"))
    assert_rows_equal(
        malformed_df.select("product", "surplus_fields"), [("A", ["extra"])]
    )


def test_stack_order_exports_overwrites_table_and_quarantine_on_rerun(
    spark, inbox, tmp_path
):
    input_dir = inbox(
        {"a.csv": "Line ID,Product\n1,A,x\n", "b.csv": "Source File,Line ID\nb,2\n"}
    )
    for _ in range(2):
        combined_df = jobs.stack_order_exports(spark, input_dir, str(tmp_path / "out"))
    assert_rows_equal(
        combined_df.select("line_id", "source_file", "product", "malformed"),
        [(1, None, "A", True), (2, "b", None, False)],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "quarantined_rows"))
    assert_rows_equal(quarantined_df.select("line_id", "surplus_fields"), [(1, ["x"])])


@pytest.mark.parametrize("job", [jobs.merge_order_files, jobs.stack_order_exports])
def test_job_fails_if_listed_file_is_not_read(spark, inbox, job, monkeypatch):
    read_csv = csv_folders.read_csv
    monkeypatch.setattr(
        csv_folders,
        "read_csv",
        lambda spark, paths, *args, **options: read_csv(
            spark, paths[1:], *args, **options
        ),
    )
    with pytest.raises(VerificationError, match="1 listed files went unread"):
        job(spark, inbox({"jan.csv": "Product\nA\n", "feb.csv": "Product\nB\n"}))
