"""Tests for batch job outputs, reports and rerun behaviour. All input data is synthetic."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest

from tallyworks import cli
from tallyworks.plans.epidemic import jobs as epidemic_jobs
from tallyworks.plans.epidemic import queries as epidemic_queries
from tallyworks.plans.epidemic import sql as epidemic_sql
from tallyworks.plans.housing import cleaning as housing_cleaning
from tallyworks.plans.housing import jobs as housing_jobs
from tallyworks.plans.movies import jobs as movie_jobs
from tallyworks.plans.movies import sql as movie_sql
from tallyworks.plans.sales import jobs as sales_jobs
from tallyworks.plans.sales import sql as sales_sql
from tallyworks.plans.videos import jobs as video_jobs
from tallyworks.plans.videos import sql as video_sql
from tallyworks.sources import files
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.results import ResultFolder, VerificationError
from tallyworks.sources.tables import SchemaMismatchError, read_table
from tallyworks.sources.versions import get_latest_version
from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_report,
    collect_rows,
    run_sql,
    write_table,
)


def assert_stored_tables_match_sql(
    spark, output_dir, table_names, sql_module, data_dir
):
    for name in table_names:
        assert_matches_sql(
            spark.read.parquet(str(output_dir / name)),
            getattr(sql_module, name.upper()),
            data_dir,
        )


class TestEpidemic:
    def test_exploration_overwrites_existing_results(
        self, spark, awkward_dir, tmp_path
    ):
        ResultFolder(spark, str(tmp_path)).store("daily_totals", spark.range(5))
        counts = dict(
            collect_rows(
                epidemic_jobs.epidemic_exploration_job(
                    spark, str(awkward_dir), str(tmp_path)
                )
            )
        )
        assert_stored_tables_match_sql(
            spark, tmp_path, counts, epidemic_sql, awkward_dir
        )

    def test_schema_mismatch_fails_before_writing_output(self, spark, tmp_path):
        write_table(tmp_path, "epidemic_deaths", [])
        spark.range(1).toDF("new_vaccinations").write.parquet(
            str(tmp_path / "epidemic_vaccinations.parquet")
        )
        with pytest.raises(
            SchemaMismatchError,
            match="continent is missing.*new_vaccinations is bigint",
        ):
            epidemic_jobs.epidemic_exploration_job(
                spark, str(tmp_path), str(tmp_path / "out")
            )
        assert not (tmp_path / "out").exists()

    def test_dashboard_feeds_have_expected_columns(self, spark, awkward_dir, tmp_path):
        for _ in range(2):
            feeds = epidemic_jobs.epidemic_dashboard_export(
                spark, str(awkward_dir), str(tmp_path)
            )
        assert_matches_sql(feeds, epidemic_sql.EPIDEMIC_DASHBOARD_EXPORT, awkward_dir)
        assert {
            file.parent.name: file.read_text().splitlines()[0]
            for file in tmp_path.glob("*/*.csv")
        } == {
            "global": "cases,deaths,percentage",
            "continents": "location_name,deaths",
            "locations": "location_name,population,cases,percentage",
            "timeline": "location_name,population,report_date,cases,percentage",
        }

    def test_registered_results_are_queryable_by_name(
        self, spark, awkward_dir, tmp_path
    ):
        for _ in range(2):
            epidemic_jobs.vaccinated_percent_staged(
                spark, str(awkward_dir), str(tmp_path)
            )
            epidemic_queries.continent_codes(spark, str(awkward_dir))
        staged_sql = f"SELECT * EXCLUDE (vaccinated_percent) FROM ({epidemic_sql.VACCINATED_PERCENT_STAGED})"
        assert_matches_sql(
            spark.sql("SELECT * FROM staged_vaccinations"), staged_sql, awkward_dir
        )
        assert_matches_sql(
            spark.sql("SELECT * FROM continent_codes"),
            epidemic_sql.CONTINENT_CODES,
            awkward_dir,
        )

    def test_upsert_handles_out_of_order_and_duplicate_releases(
        self, spark, awkward_dir, tmp_path
    ):
        tables = awkward_tables.build_raw_tables()
        for batch_id, month in enumerate((2, 3, 1, 2)):
            input_dir = tmp_path / f"delivery-{batch_id}"
            write_table(input_dir, "epidemic_deaths", tables["epidemic_deaths"])
            release_rows = [
                row
                for row in tables["epidemic_revisions"]
                if row["released_at"].month == month
            ]
            write_table(input_dir, "epidemic_revisions", release_rows)
            merged_df = epidemic_jobs.epidemic_release_upsert(
                spark, str(input_dir), str(tmp_path / "out")
            )
        assert_matches_sql(merged_df, epidemic_sql.EPIDEMIC_RELEASE_UPSERT, awkward_dir)

    def test_upsert_writes_version_only_on_change_and_recovers_from_failure(
        self, spark, tmp_path, monkeypatch
    ):
        def run_upsert():
            merged_df = epidemic_jobs.epidemic_release_upsert(
                spark, str(tmp_path), str(tmp_path / "out")
            )
            assert_matches_sql(
                merged_df, epidemic_sql.EPIDEMIC_RELEASE_UPSERT, tmp_path
            )
            return read_report(tmp_path / "out", "upsert_report")

        tables = awkward_tables.build_raw_tables()
        write_table(tmp_path, "epidemic_deaths", tables["epidemic_deaths"][::2])
        write_table(tmp_path, "epidemic_revisions", tables["epidemic_revisions"])
        first_report = run_upsert()
        assert run_upsert() == first_report | {"days_changed": 0} != first_report
        write_table(
            tmp_path, "epidemic_deaths", tables["epidemic_deaths"][1::2], "later"
        )
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(files, "write_text", lambda *args: 1 / 0)
            run_upsert()
        assert (
            get_latest_version(spark, str(tmp_path / "out" / "revised_deaths")).folder
            == first_report["table"]
        )
        assert (
            spark.read.parquet(run_upsert()["table"]).count()
            > spark.read.parquet(first_report["table"]).count()
        )

    def test_rerun_with_new_parameters_overwrites_only_target_region(
        self, spark, awkward_dir, tmp_path
    ):
        epidemic_jobs.epidemic_regional_report(spark, str(awkward_dir), str(tmp_path))
        assert epidemic_jobs.epidemic_region_profile(
            spark, str(awkward_dir), str(tmp_path), "europe", "Nowhere"
        ).isEmpty()
        assert spark.read.parquet(
            str(tmp_path / "europe" / "continent_codes")
        ).isEmpty()
        table_names = [
            "continent_codes",
            "peer_mortality",
            "first_vaccination",
            "vaccinated_percent",
        ]
        assert_stored_tables_match_sql(
            spark, tmp_path / "default", table_names, epidemic_sql, awkward_dir
        )

    def test_panel_fills_iso_codes_by_name_and_quarantines_unmatched_rows(
        self, spark, tmp_path
    ):
        base_row = {"report_date": datetime(2021, 1, 1)}
        locations = [
            {"iso_code": "ALA", "location_name": "Aland"},
            {"location_name": "Atlantis"},
        ]
        write_table(
            tmp_path, "epidemic_deaths", [base_row | location for location in locations]
        )
        write_table(
            tmp_path,
            "epidemic_vaccinations",
            [
                base_row | {"location_name": "ALAND ", "new_vaccinations": n}
                for n in "19"
            ],
        )
        for _ in range(2):
            panel = epidemic_jobs.clean_epidemic_panel(
                spark, str(tmp_path), str(tmp_path / "out")
            )
        assert_rows_equal(
            panel.select(
                "iso_code", "location_name", "new_vaccinations", "conflicting"
            ),
            [("ALA", "ALAND", 9, True)],
        )
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / "out" / "rows_without_code")).select(
                "location_name"
            ),
            [("Atlantis",)],
        )


class TestHousing:
    @pytest.fixture
    def data_dir(self, tmp_path):
        sale = {
            "parcel_id": "p",
            "sale_date": datetime(2019, 1, 1, 9),
            "sold_as_vacant": "Y",
            "tax_district": "north",
        }
        rows = [
            sale | {"unique_id": 1},
            sale | {"unique_id": 2, "property_address": "1 ELM ST, TOWN"},
            sale | {"unique_id": 3, "sale_date": datetime(2019, 1, 1, 17)},
            sale | {"unique_id": 4, "parcel_id": None},
        ]
        write_table(tmp_path, "housing_sales", rows)
        return tmp_path

    def test_cleaning_reports_change_counts(self, spark, data_dir):
        cleaned_df = housing_jobs.clean_housing(
            spark, str(data_dir), str(data_dir / "out")
        )
        assert_rows_equal(
            cleaned_df.select("unique_id", "property_city"),
            [(1, " TOWN"), (3, " TOWN"), (4, None)],
        )
        assert read_report(data_dir / "out", "clean_housing_report") == {
            "rows_read": 4,
            "addresses_filled": 2,
            "addresses_still_null": 1,
            "duplicates_removed": 1,
            "rows_kept": 3,
        }

    def test_verification_detects_remaining_duplicates(
        self, spark, data_dir, monkeypatch
    ):
        monkeypatch.setattr(
            housing_cleaning, "keep_first", lambda sales, keys, order: sales
        )
        with pytest.raises(VerificationError, match="'duplicates': 1"):
            housing_jobs.clean_housing(spark, str(data_dir))

    def test_fill_addresses_is_idempotent(self, spark, data_dir):
        for rows_changed in (2, 0):
            filled_df = housing_jobs.housing_fill_addresses(
                spark, str(data_dir), str(data_dir / "out")
            )
            assert_rows_equal(
                filled_df.select("unique_id", "was_filled"),
                [(1, True), (2, False), (3, True), (4, False)],
            )
            report = read_report(data_dir / "out", "fill_addresses_report")
            assert report == {"rows_changed": rows_changed, "addresses_still_null": 1}
        raw_df = read_table(spark, str(data_dir), "housing_sales")
        stored_df = spark.read.parquet(
            *map(str, data_dir.glob("out/working_sales/version-*"))
        )
        assert_rows_equal(
            stored_df.drop("property_address", "was_filled"),
            collect_rows(raw_df.drop("property_address")),
        )

    def test_late_arriving_sale_backfills_missing_address(self, spark, tmp_path):
        write_table(tmp_path, "housing_sales", [{"unique_id": 1, "parcel_id": "p"}])
        housing_jobs.housing_fill_addresses(spark, str(tmp_path), str(tmp_path / "out"))
        write_table(
            tmp_path,
            "housing_sales",
            [{"unique_id": 2, "parcel_id": "p", "property_address": "A"}],
            "later",
        )
        filled_df = housing_jobs.housing_fill_addresses(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_rows_equal(filled_df, [(1, "p", "A", True), (2, "p", "A", False)])


class TestMovies:
    def test_cleaning_reads_csv_and_report_counts_reconcile(
        self, spark, awkward_dir, tmp_path
    ):
        write_csv(read_table(spark, str(awkward_dir), "movies"), str(tmp_path / "list"))
        movies = movie_jobs.clean_movies(
            spark, str(tmp_path / "list"), str(tmp_path / "out")
        )
        assert_matches_sql(movies, movie_sql.CLEAN_MOVIES, awkward_dir)
        raw_rows = awkward_tables.build_raw_tables()["movies"]
        report = read_report(tmp_path / "out", "clean_movies_report")
        dropped_count = report["repeats_dropped"] + report["incomplete_dropped"]
        assert report["rows_read"] == len(raw_rows) == dropped_count + movies.count()
        assert report["nulls"]["title"] == sum(
            not movie.get("title") for movie in raw_rows
        )
        assert (
            report["listed_year_differs"]
            == movies.filter("listed_year != correct_year").count()
            > 0
        )

    def test_correlation_study_writes_full_symmetric_matrix(
        self, spark, awkward_dir, tmp_path
    ):
        movie_jobs.movie_correlation_study(spark, str(awkward_dir), str(tmp_path))
        matrix = {
            (a, b): r
            for a, b, r, _ in collect_rows(
                spark.read.parquet(str(tmp_path / "correlation_matrix"))
            )
        }
        assert len(matrix) == 15 * 15
        assert all(r == (1 if a == b else matrix[b, a]) for (a, b), r in matrix.items())


class TestSales:
    HEADER = "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address"

    def test_merge_preserves_dirty_rows_and_overwrites_output(self, spark, tmp_path):
        input_dir = tmp_path / "in"
        input_dir.mkdir()
        (input_dir / "jan.csv").write_text(
            f'{self.HEADER}\n1, Lamp ,NA,2,x,"1 St, ""A""\nTown"\n,,,,,\n'
        )
        (input_dir / "feb.csv").write_text(f"{self.HEADER}\n{self.HEADER}\n")
        for _ in range(2):
            merged_df = sales_jobs.merge_order_files(
                spark, str(input_dir), str(tmp_path / "out")
            )
        lamp_row = ("jan.csv", "1", " Lamp ", "NA", "2", "x", '1 St, "A"\nTown')
        assert_rows_equal(
            merged_df,
            [lamp_row, ("jan.csv", *[None] * 6), ("feb.csv", *self.HEADER.split(","))],
        )
        assert read_report(tmp_path / "out", "merge_report") == {
            "files_read": 2,
            "rows": 3,
            "malformed_rows": 0,
        }

    def test_merge_rejects_output_inside_input_dir(self, spark, tmp_path):
        with pytest.raises(ValueError, match="overlaps"):
            sales_jobs.merge_order_files(spark, str(tmp_path), str(tmp_path / "out"))

    def test_every_raw_row_is_kept_or_quarantined(self, spark, awkward_dir, tmp_path):
        for _ in range(2):
            valid_df = sales_jobs.clean_sales(spark, str(awkward_dir), str(tmp_path))
        rejected_df = spark.read.parquet(str(tmp_path / "rejected_rows"))
        assert_matches_sql(rejected_df, sales_sql.SALES_REJECTED_ROWS, awkward_dir)
        raw_ids = [
            (row["line_id"],)
            for row in awkward_tables.build_raw_tables()["order_lines"]
        ]
        assert_rows_equal(
            valid_df.select("line_id").union(rejected_df.select("line_id")), raw_ids
        )
        report = read_report(tmp_path, "clean_sales_report")
        assert report.pop("read") == len(raw_ids) == sum(report.values())
        assert all(
            report[status] > 0
            for status in ("blank", "header", "repeated", "unreadable", "kept")
        )

    def test_business_report_writes_all_result_tables(
        self, spark, awkward_dir, tmp_path
    ):
        sales_jobs.sales_business_report(spark, str(awkward_dir), str(tmp_path))
        table_names = [folder.name for folder in tmp_path.glob("[a-z]*/")]
        assert len(table_names) == 7
        assert_stored_tables_match_sql(
            spark, tmp_path, table_names, sales_sql, awkward_dir
        )


class TestVideos:
    def test_ingest_writes_linked_tables_catalog_gaps_and_failed_responses(
        self, spark, awkward_dir, tmp_path
    ):
        links = video_jobs.video_catalog_ingest(spark, str(awkward_dir), str(tmp_path))
        tables = {
            folder.name: spark.read.parquet(str(folder))
            for folder in tmp_path.glob("[a-z]*/")
        }
        assert_matches_sql(tables["channels"], video_sql.FLATTEN_CHANNELS, awkward_dir)
        assert_matches_sql(
            tables["catalog_gaps"], video_sql.VIDEO_CATALOG_GAPS, awkward_dir
        )
        assert_rows_equal(
            tables["videos"].select("video_id"),
            set(collect_rows(links.select("video_id"))),
        )
        assert_rows_equal(
            tables["comments"].select("video_id"),
            set(collect_rows(links.filter("has_comments").select("video_id"))),
        )
        failed_count_sql = f"SELECT sum(row_count)::BIGINT FROM ({video_sql.RESPONSE_AUDIT}) WHERE status <> 'usable'"
        assert_rows_equal(
            run_sql(failed_count_sql, awkward_dir),
            [(tables["failed_responses"].count(),)],
        )
        report = read_report(tmp_path, "catalog_report")
        assert (
            report["listed_videos"] - report["without_details"]
            == tables["videos"].count()
        )

    def test_engagement_report_reuses_base_tables_and_resumes_failed_refresh(
        self, spark, awkward_dir, empty_dir, tmp_path
    ):
        output_dir = tmp_path / "out"
        no_responses_dir = tmp_path / "no-responses"
        shutil.copytree(
            awkward_dir / "stop_words.parquet", no_responses_dir / "stop_words.parquet"
        )
        video_jobs.video_engagement_report(spark, str(empty_dir), str(output_dir))
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            video_jobs.video_engagement_report(
                spark, str(no_responses_dir), str(output_dir), refresh=True
            )
        counts = dict(
            collect_rows(
                video_jobs.video_engagement_report(
                    spark, str(awkward_dir), str(output_dir)
                )
            )
        )
        assert_rows_equal(
            video_jobs.video_engagement_report(
                spark, str(no_responses_dir), str(output_dir)
            ),
            counts.items(),
        )
        assert_stored_tables_match_sql(
            spark, output_dir, counts, video_sql, awkward_dir
        )
        null_report = read_report(output_dir, "video_features_nulls")
        assert "title" in null_report and "video_id" not in null_report


class TestCommandLine:
    def test_list_describes_every_command(self, capsys):
        cli.main(["list"])
        assert [
            line.split()[0] for line in capsys.readouterr().out.splitlines()
        ] == list(cli.discover_commands())

    def test_run_prints_and_writes_query_result(
        self, spark, awkward_dir, tmp_path, capsys, monkeypatch
    ):
        monkeypatch.setattr(cli, "build_session", lambda master: spark)
        cli.main(
            [
                "run",
                "global_summary",
                "--input",
                str(awkward_dir),
                "--output",
                str(tmp_path),
            ]
        )
        assert "death_percent" in capsys.readouterr().out
        assert_stored_tables_match_sql(
            spark, tmp_path, ["global_summary"], epidemic_sql, awkward_dir
        )

    def test_run_forwards_supported_options_and_rejects_others(
        self, spark, tmp_path, capsys, monkeypatch
    ):
        monkeypatch.setattr(cli, "build_session", lambda master: spark)
        write_table(
            tmp_path,
            "epidemic_deaths",
            [{"continent": "Oceania", "location_name": "Aland"}],
        )
        cli.main(
            [
                "run",
                "continent_codes",
                "--input",
                str(tmp_path),
                "--continent",
                "Oceania",
            ]
        )
        assert "Aland" in capsys.readouterr().out
        with pytest.raises(SystemExit):
            cli.main(
                [
                    "run",
                    "continent_codes",
                    "--input",
                    str(tmp_path),
                    "--start",
                    "2021-01-01",
                ]
            )
