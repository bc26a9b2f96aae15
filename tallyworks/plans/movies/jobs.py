"""Movie jobs that persist their results. Each can be safely rerun against the same output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.linear_model import root_mean_squared_error
from tallyworks.plans.movies import cleaning, study
from tallyworks.sources import files
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.results import ResultFolder, run_concurrently
from tallyworks.sources.tables import SCHEMAS, read_checked_table


def clean_movies(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Read movies from a CSV file or directory, write the cleaned table and report dropped row counts."""
    results = ResultFolder(spark, output_dir)
    files.validate_no_path_overlap(spark, csv_path, results.path("clean_movies"))
    raw_df = read_csv(spark, csv_path, SCHEMAS["movies"])
    outputs = run_concurrently(
        spark,
        {
            "films": lambda: results.store(
                "clean_movies", cleaning.clean_movies(raw_df)
            ),
            "raw_counts": lambda: cleaning.raw_counts(raw_df)
            .first()
            .asDict(recursive=True),
        },
    )
    cleaned_df = outputs["films"]
    results.report(
        "clean_movies_report",
        outputs["raw_counts"]
        | cleaning.compute_cleaning_stats(cleaned_df).first().asDict(),
    )
    return cleaned_df


def movie_correlation_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and encode the movies, write the full correlation matrix and return the strongly correlated pairs."""
    movies = cleaning.clean_movies(read_checked_table(spark, data_dir, "movies"))
    matrix = ResultFolder(spark, output_dir).store(
        "correlation_matrix", study.encoded_correlation_matrix(movies)
    )
    return study.find_strong_correlations(matrix)


def movie_gross_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a gross model on older movies, save it with its error metrics and return predictions for recent movies."""
    movies = cleaning.clean_movies(read_checked_table(spark, data_dir, "movies"))
    results = ResultFolder(spark, output_dir)
    model, predictions = study.predict_recent_gross(movies)
    stored_tables = results.store_all(
        {
            "genre_intercepts": lambda: model.intercepts,
            "predicted_gross": lambda: predictions,
        }
    )
    metrics_df = stored_tables["predicted_gross"].agg(
        F.count("*").alias("recent_films"),
        F.count("predicted_gross").alias("predicted_films"),
        root_mean_squared_error("gross", "predicted_gross").alias(
            "root_mean_squared_error"
        ),
        F.avg(F.abs(F.col("predicted_gross") - F.col("gross"))).alias(
            "mean_absolute_error"
        ),
    )
    results.report(
        "gross_model_report", {"slopes": model.slopes, **metrics_df.first().asDict()}
    )
    return stored_tables["predicted_gross"]
