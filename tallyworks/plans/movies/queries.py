"""Analytical queries over the raw movies table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.correlation import correlation_matrix
from tallyworks.operators.encoding import encode_categories
from tallyworks.plans.movies import cleaning, study
from tallyworks.sources.tables import read_table


def _load_clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_movies(read_table(spark, data_dir, "movies"))


def top_grossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight highest-grossing movies."""
    return study.top_grossing(_load_clean_movies(spark, data_dir))


def budget_gross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of gross on budget."""
    return study.budget_gross_fit(_load_clean_movies(spark, data_dir))


def budget_gross_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confidence band for the regression of gross on budget, bootstrapped because gross is skewed."""
    return study.budget_gross_band(_load_clean_movies(spark, data_dir))


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate gross with the average score and gross of the director's earlier movies."""
    return study.director_track_record(_load_clean_movies(spark, data_dir))


def budget_gross_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return binned movie counts for a scatter plot of gross against budget."""
    return study.budget_gross_scatter(_load_clean_movies(spark, data_dir))


def movie_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full correlation matrix of the numeric columns, for a heatmap."""
    return correlation_matrix(_load_clean_movies(spark, data_dir))


def numeric_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric feature pairs by absolute correlation."""
    return study.numeric_feature_correlations(_load_clean_movies(spark, data_dir))


def strong_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strongly correlated feature pairs, including categorical features."""
    return study.find_strong_correlations(
        study.encoded_correlation_matrix(_load_clean_movies(spark, data_dir))
    )


def encode_movie_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the string columns of the raw movies table, assigning codes in alphabetical order."""
    return encode_categories(read_table(spark, data_dir, "movies"))
