"""Correlation and regression analysis of gross revenue on cleaned movie data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import safe_divide, decimal_sum
from tallyworks.operators.binning import summarize_scatter
from tallyworks.operators.bootstrap import compute_bootstrap_band
from tallyworks.operators.correlation import correlation_matrix, rank_correlations
from tallyworks.operators.encoding import encode_categories
from tallyworks.operators.linear_model import GroupedLinearModel, fit_grouped_model
from tallyworks.operators.ordering import top_k
from tallyworks.operators.regression import linear_fit
from tallyworks.operators.skew import GROUP_SIZE_COLUMN, group_size_agg, skew_aware_join
from tallyworks.workspace import checkpoint, checkpoint_with_count

TOP_MOVIE_COUNT = 8
STRONG_CORRELATION_THRESHOLD = 0.4
GROSS_FEATURES = ("budget", "votes", "score", "runtime")
FIRST_TEST_YEAR = 2015


def top_grossing(movies: DataFrame, k: int = TOP_MOVIE_COUNT) -> DataFrame:
    """Return the ``k`` highest-grossing movies, breaking ties by title, release and budget."""
    sort_order = [
        F.desc_nulls_last("gross"),
        *map(F.asc_nulls_last, ("title", "released", "budget")),
    ]
    return top_k(movies, sort_order, k).select(
        "rank_no", "title", "released", "correct_year", "budget", "gross"
    )


def budget_gross_fit(movies: DataFrame) -> DataFrame:
    """Return one row with the least-squares regression of gross on budget and its goodness of fit."""
    fit_df = linear_fit(movies, "budget", "gross").withColumnRenamed("n", "film_count")
    return fit_df.withColumn("r_squared", F.col("r") ** 2)


def budget_gross_band(movies: DataFrame) -> DataFrame:
    """Evaluate the ``budget_gross_fit`` regression at 100 budget values, with a 95% bootstrap confidence band."""
    points_df, row_count = checkpoint_with_count(
        movies.select("budget", "gross", F.lit("all").alias("films")).dropna()
    )
    band_df = compute_bootstrap_band(points_df, "budget", "gross", ["films"])
    film_count = F.lit(row_count).cast("bigint").alias("film_count")
    return band_df.select(
        "grid_no",
        film_count,
        F.col("grid_x").alias("grid_budget"),
        "fitted",
        "band_low",
        "band_high",
    )


def director_track_record(movies: DataFrame) -> DataFrame:
    """Add the director's mean score and gross over prior years to each movie, plus their correlations with gross.

    Movies are pre-aggregated by director and year, so each window partition has at most one row per year.
    """
    key_columns = ["director", "correct_year"]
    movie_columns = ["title", "released", "director", "correct_year", "gross"]
    movies = checkpoint(
        movies.dropna(subset=["correct_year", "gross"]).select(*movie_columns, "score")
    )
    yearly_df = movies.groupBy(*key_columns).agg(
        F.sum("score").alias("scores"),
        decimal_sum("gross").alias("grosses"),
        group_size_agg(),
    )
    prior_years_window = (
        Window.partitionBy("director")
        .orderBy("correct_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_count = F.zeroifnull(F.sum(GROUP_SIZE_COLUMN).over(prior_years_window))
    prior_stats = {
        "prior_films": prior_count,
        "prior_score": safe_divide(
            F.sum("scores").over(prior_years_window), prior_count
        ),
        "prior_gross": safe_divide(
            F.sum("grosses").over(prior_years_window), prior_count
        ),
    }
    enriched_df = skew_aware_join(
        movies.select(*movie_columns),
        yearly_df.withColumns(prior_stats).drop("scores", "grosses"),
        key_columns,
    )
    correlations = {
        f"{metric}_r": linear_fit(enriched_df, f"prior_{metric}", "gross")
        .select("r")
        .scalar()
        for metric in ("score", "gross")
    }
    return enriched_df.withColumns(correlations)


def budget_gross_scatter(movies: DataFrame) -> DataFrame:
    """Count the movies in each non-empty bin of a 2D histogram of budget and gross."""
    bins_df = summarize_scatter(movies, ["budget"], "gross")
    return bins_df.select("x_bin", "y_bin", "n").toDF(
        "budget_bin", "gross_bin", "film_count"
    )


def numeric_feature_correlations(movies: DataFrame) -> DataFrame:
    """Rank numeric feature pairs by descending absolute correlation, excluding the unreliable ``listed_year``."""
    return rank_correlations(correlation_matrix(movies.drop("listed_year"))).drop(
        "pair_count"
    )


def encoded_correlation_matrix(movies: DataFrame) -> DataFrame:
    """Correlate all features except ``listed_year``, label-encoding string values in alphabetical order."""
    return correlation_matrix(encode_categories(checkpoint(movies.drop("listed_year"))))


def find_strong_correlations(
    matrix: DataFrame, threshold: float = STRONG_CORRELATION_THRESHOLD
) -> DataFrame:
    """Return the ranked feature pairs whose absolute correlation exceeds ``threshold``."""
    return rank_correlations(matrix, threshold).drop("abs_r")


def predict_recent_gross(
    movies: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> tuple[GroupedLinearModel, DataFrame]:
    """Train a gross model with per-genre intercepts on movies before ``first_test_year`` and predict on the rest."""
    valid_df = movies.dropna(subset=["correct_year", "budget", "gross"])
    is_test = F.col("correct_year") >= first_test_year
    model = fit_grouped_model(
        valid_df.filter(~is_test), GROSS_FEATURES, "gross", "genre"
    )
    predictions = model.predict(valid_df.filter(is_test), "predicted_gross")
    return model, predictions.select(
        "title", "released", "genre", "gross", "predicted_gross"
    )
