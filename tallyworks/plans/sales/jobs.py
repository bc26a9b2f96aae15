"""Sales jobs that persist their results. Each can be safely rerun against the same output directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.sales import cleaning, orders, revenue
from tallyworks.sources import files
from tallyworks.sources.csv_folders import file_name, scan_csv_folder
from tallyworks.sources.results import ResultFolder, VerificationError, run_concurrently
from tallyworks.sources.tables import read_checked_table
from tallyworks.workspace import checkpoint


def merge_order_files(
    spark: SparkSession, csv_folder: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a directory of order files into one CSV dataset without cleaning, then read it back and return it.

    Rows with more fields than their header are also written in full to the ``malformed_order_rows`` table.
    """
    results = ResultFolder(spark, output_dir)
    files.validate_no_path_overlap(spark, csv_folder, results.path("merged_orders"))
    csv_scan = scan_csv_folder(spark, csv_folder, cleaning.ORDER_FIELDS)
    columns = [file_name("source_file"), *cleaning.ORDER_FIELDS]
    merged_df, counts = csv_scan.store(
        lambda df: results.export("merged_orders", df.select(*columns))
    )
    # The files are rescanned only if the first pass found malformed rows.
    malformed_df = csv_scan.rows.filter(
        F.lit(counts["malformed_rows"] > 0) & F.isnotnull("surplus_fields")
    )
    results.store("malformed_order_rows", malformed_df)
    results.report("merge_report", counts)
    return merged_df


def stack_order_exports(
    spark: SparkSession, csv_folder: str, output_dir: str | None = None
) -> DataFrame:
    """Union order files with different headers by column name into one table, then read it back and return it.

    Rows with more fields than their header are kept, flagged as ``malformed`` and copied to ``quarantined_rows``.
    """
    results = ResultFolder(spark, output_dir)
    files.validate_no_path_overlap(spark, csv_folder, results.path("stacked_orders"))
    columns = ["line_id", "source_file", *cleaning.ORDER_FIELDS]
    derived_columns = {
        "line_id": F.col("line_id").try_cast("bigint"),
        "malformed": F.isnotnull("surplus_fields"),
    }
    csv_scan = scan_csv_folder(spark, csv_folder, columns)
    stacked_df, counts = csv_scan.store(
        lambda df: results.store("stacked_orders", df.withColumns(derived_columns))
    )
    results.store("quarantined_rows", stacked_df.filter("malformed").drop("malformed"))
    results.report("stack_report", counts)
    return stacked_df.select(*columns, "malformed")


def sales_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order rows dropped during cleaning to a quarantine table, with their rejection reasons."""
    raw = read_checked_table(spark, data_dir, "order_lines")
    return ResultFolder(spark, output_dir).store(
        "rejected_rows", cleaning.rejected_rows(raw, cleaning.deduplicate_lines(raw))
    )


def clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed sales lines and the rejected rows, and reconcile their row counts with the input."""
    raw = read_checked_table(spark, data_dir, "order_lines")
    results = ResultFolder(spark, output_dir)
    deduplicated_df = checkpoint(cleaning.deduplicate_lines(raw))
    stored_tables = results.store_all(
        {
            "clean_sales": partial(cleaning.typed_lines, deduplicated_df, "line_id"),
            "rejected_rows": partial(cleaning.rejected_rows, raw, deduplicated_df),
        }
    )
    reason = F.col("reason")
    rejection_counts_df = stored_tables["rejected_rows"].agg(
        F.count_if(reason == "blank").alias("blank"),
        F.count_if(reason == "header").alias("header"),
        F.count_if(reason == "duplicate").alias("repeated"),
        F.count_if(reason.startswith("bad_")).alias("unreadable"),
    )
    counts = run_concurrently(
        spark,
        {
            "read": raw.count,
            "kept": stored_tables["clean_sales"].count,
            "rejected": rejection_counts_df.first,
        },
    )
    outcome_counts = {**counts["rejected"].asDict(), "kept": counts["kept"]}
    if sum(outcome_counts.values()) != counts["read"]:
        raise VerificationError(
            f"{counts['read']} order rows were read, but they ended as {outcome_counts}"
        )
    results.report("clean_sales_report", {"read": counts["read"], **outcome_counts})
    return stored_tables["clean_sales"]


def sales_business_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the orders once, write each report table and return a summary of the top results."""
    results = ResultFolder(spark, output_dir)
    sales = results.store(
        "clean_sales",
        cleaning.clean_sales(read_checked_table(spark, data_dir, "order_lines")),
    )
    report_queries = {
        "monthly_sales": partial(revenue.monthly_sales, sales),
        "city_sales": partial(revenue.city_sales, sales),
        "hourly_order_lines": partial(revenue.hourly_order_lines, sales),
        "product_quantity_price": partial(revenue.product_quantity_price, sales),
        "top_product_pairs": partial(orders.top_product_pairs, sales),
        "top_product_triples": partial(orders.top_product_triples, sales),
    }
    return revenue.summarize_top_results(results.store_all(report_queries))
