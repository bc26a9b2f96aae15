"""Tests for results with no exact SQL reference: holdout accuracy, error bounds and recovery of known ground truth.

The video comments and texts used in these tests are synthetic.
"""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.cli import discover_commands
from tallyworks.plans.movies import jobs as movie_jobs
from tallyworks.plans.movies import sql as movie_sql
from tallyworks.plans.sales import queries as sales_queries
from tallyworks.plans.sales import sql as sales_sql
from tallyworks.plans.videos import forecast, topics
from tallyworks.plans.videos import jobs as video_jobs
from tallyworks.plans.videos import queries as video_queries
from tallyworks.plans.videos import sql as video_sql
from tests.support import (
    assert_rows_equal,
    read_report,
    collect_rows,
    run_sql,
    get_sample_dir,
    settings,
)


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward_dir):
    return (
        str(awkward_dir)
        if request.param == "awkward"
        else get_sample_dir(request.param)
    )


def test_gross_predictions_match_numpy_least_squares(spark, data_dir, tmp_path):
    movies = run_sql(movie_sql.CLEAN_MOVIES, data_dir).to_pandas().dropna()
    features = movies[["budget", "votes", "score", "runtime"]]
    design_matrix = np.column_stack(
        [features / features.std(), pd.get_dummies(movies.genre)]
    )
    is_train = (movies.correct_year < 2015).to_numpy()
    movies["predicted"] = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[is_train], movies.gross[is_train])[0]
    )
    train_genres = set(movies.genre[is_train])
    expected = [
        (
            row.title,
            row.released,
            row.genre,
            int(row.gross),
            row.predicted if row.genre in train_genres else None,
        )
        for row in movies[~is_train].itertuples()
    ]
    assert_rows_equal(
        movie_jobs.movie_gross_model(spark, data_dir, str(tmp_path)), expected
    )
    squared_errors = [(row[4] - row[3]) ** 2 for row in expected if row[4] is not None]
    report = read_report(tmp_path, "gross_model_report")
    assert report["root_mean_squared_error"] == pytest.approx(
        math.sqrt(np.mean(squared_errors))
    )
    assert list(report["slopes"]) == list(features)


def test_forecast_scores_all_holdout_videos_and_meets_baseline(
    spark, data_dir, tmp_path
):
    videos = (
        run_sql(video_sql.VIDEO_FEATURES, data_dir)
        .to_pandas()
        .dropna(subset=["published_at", "view_count"])
    )
    videos = videos.assign(
        y=np.log1p(videos.view_count), channel=videos.channel_title.map(repr)
    ).set_index("video_id")
    train = videos[videos.published_at < "2022"]
    holdout = videos[videos.published_at >= "2022"]
    baseline = holdout.channel.map(train.groupby("channel").y.mean()).fillna(
        train.y.mean()
    )
    actual = (
        video_jobs.video_views_forecast(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("video_id")
    )

    assert sorted(actual.index) == sorted(holdout.index)
    assert np.isfinite(actual.predicted_log_views).all()
    report = read_report(tmp_path, "forecast_report")
    assert report["baseline_error"] == pytest.approx(
        math.sqrt(((baseline - holdout.y) ** 2).mean())
    )
    assert report["model_error"] == pytest.approx(
        math.sqrt(((actual.predicted_log_views - holdout.y) ** 2).mean())
    )
    assert report["model_error"] < report["baseline_error"] * (
        1 if len(holdout) >= 100 else 1.05
    )


def test_forecast_has_no_target_leakage(spark, awkward_dir):
    videos = video_queries.video_features(spark, str(awkward_dir))
    is_holdout = F.col("published_at") >= forecast.TRAINING_END
    outcome_cols = (
        "view_count",
        "like_count",
        "comment_count",
        "like_ratio",
        "comment_ratio",
    )
    altered = videos.withColumns(
        {
            name: F.col(name) + F.when(is_holdout, 10**6).otherwise(0)
            for name in outcome_cols
        }
    )
    before, after = (
        forecast.forecast_views(v)[1].select("video_id", "predicted_log_views")
        for v in (videos, altered)
    )
    assert_rows_equal(after, collect_rows(before))
    untrained_predictions = forecast.forecast_views(videos.where(is_holdout))[1]
    assert {row.predicted_log_views for row in untrained_predictions.collect()} == {
        None
    }


def test_approx_distinct_buyers_are_close_to_exact_counts(spark, data_dir):
    exact = {
        month: counts
        for month, *counts in collect_rows(
            run_sql(sales_sql.EXACT_DISTINCT_BUYERS, data_dir)
        )
    }
    approx = {
        month: counts
        for month, *counts in collect_rows(
            sales_queries.approx_distinct_buyers(spark, data_dir)
        )
    }
    assert approx.keys() == exact.keys()
    for month, (line_count, *estimates) in approx.items():
        assert line_count == exact[month][0]
        assert estimates == pytest.approx(exact[month][1:], rel=0.03)


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = f"SELECT channel_title, list_sort(list(view_count)) FROM ({video_sql.VIDEO_FEATURES})"
    views = dict(
        collect_rows(
            run_sql(f"{query} WHERE view_count IS NOT NULL GROUP BY 1", data_dir)
        )
    )
    actual = collect_rows(video_queries.approx_views_quartiles(spark, data_dir))
    assert len(actual) == len(views)
    for channel, n, min_views, max_views, *quartiles in actual:
        assert (n, min_views, max_views) == (
            len(views[channel]),
            views[channel][0],
            views[channel][-1],
        )
        for q, value in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                value
                in views[channel][
                    max(math.floor((q - 0.01) * n) - 1, 0) : math.ceil((q + 0.01) * n)
                ]
            )


def test_bootstrap_band_contains_fitted_line(spark, data_dir):
    band = video_queries.engagement_bootstrap_band(spark, data_dir).toArrow()
    fit_cols = ["predictor", "grid_no", "grid_x", "fitted"]
    assert_rows_equal(
        band.select(fit_cols),
        collect_rows(run_sql(video_sql.ENGAGEMENT_VS_VIEWS, data_dir).select(fit_cols)),
    )
    assert all(
        lower < fitted < upper for *_, fitted, lower, upper in collect_rows(band)
    )


def test_topic_model_recovers_known_topics_and_ranks_highest_lift_first(spark):
    rng = Random(6)
    vocabularies = {
        name: [f"{name}{letter}" for letter in "abcdefghijkl"]
        for name in ("ship", "farm", "coin")
    }

    def make_video(index):
        topic = list(vocabularies)[index % 3]
        title, description, tags = (
            rng.choices([*vocabularies[topic], "the", "video"], k=k) for k in (4, 12, 3)
        )
        views = 10 ** (2 + index % 4) * (5 if topic == "coin" else 1)
        return (
            f"{topic}{index}",
            f"channel {index % 4}",
            views,
            " ".join(title),
            " ".join(description),
            tags,
        )

    edge_case_videos = [
        ("wordless", None, None, None, None, None),
        ("unique", None, 5, "zebra", "", [None]),
    ]
    schema = ["video_id", "channel_title", "view_count", "title", "description", "tags"]
    videos = spark.createDataFrame(
        [*map(make_video, range(240)), *edge_case_videos], schema
    )
    stop_words = spark.createDataFrame([("the", "english")], ["word", "list_name"])
    assignments = topics.assign_topics(videos, stop_words, topics=6)

    labels = dict(collect_rows(assignments.select("video_id", "topic_words")))
    assert labels.pop("unique") is labels.pop("wordless") is None
    assert sum(words[:4] == video_id[:4] for video_id, words in labels.items()) >= 230
    top_topic = topics.topic_performance(assignments).where("rank_no = 1").first()
    assert top_topic.topic_words.startswith("coin")
    assert 2 < top_topic.lift_low <= top_topic.views_lift <= top_topic.lift_high < 4


def test_topic_model_recovers_rare_word_topic_regardless_of_partitioning(spark):
    rng, num_rare_videos = Random(7), 60

    def make_video(index):
        """Build a video row. Across the corpus, 36,000 filler words occur about nine times each, rare words six."""
        if index < num_rare_videos:
            words = [
                f"rare{(index + offset) % num_rare_videos}"
                for offset in (0, 1, 4, 13, 24, 39)
            ]
        else:
            words = [f"filler{(index * 8 + offset) % 36_000}" for offset in range(8)]
            words += [f"subject{index % 3}word{rng.randrange(12)}" for _ in range(12)]
        return (
            f"v{index}",
            f"channel {index % 7}",
            5000 if index < num_rare_videos else 100,
            " ".join(words),
            "",
            [""],
        )

    columns = [
        "video_id",
        "channel_title",
        "view_count",
        "title",
        "description",
        "tags",
    ]
    videos = spark.createDataFrame(
        pa.table(list(zip(*map(make_video, range(42_000)))), columns)
    )
    stop_words = spark.createDataFrame([], "word string")
    rankings = []
    for num_partitions in (5, 12):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            ranking = topics.topic_performance(
                topics.assign_topics(
                    videos.repartition(num_partitions), stop_words, topics=6
                )
            )
            rankings.append(
                sorted(
                    collect_rows(
                        ranking.select(
                            "topic_no",
                            "topic_words",
                            "video_count",
                            F.col("rank_no") == 1,
                        )
                    )
                )
            )
    assert rankings[0] == rankings[1] and len(rankings[0]) == 6
    ((_, words, video_count, _),) = (topic for topic in rankings[0] if topic[-1])
    assert (
        all(word.startswith("rare") for word in words.split())
        and video_count == num_rare_videos
    )


def test_budget_gross_band_matches_numpy_bootstrap(spark):
    data_dir = get_sample_dir("sf0.01")
    budget, gross = np.array(
        collect_rows(
            run_sql(f"SELECT budget, gross FROM ({movie_sql.CLEAN_MOVIES})", data_dir)
        ),
        float,
    ).T
    resamples = np.random.default_rng(0).integers(len(budget), size=(4000, len(budget)))
    slopes, intercepts = np.array(
        [np.polyfit(budget[indices], gross[indices], 1) for indices in resamples]
    ).T
    band = sorted(
        collect_rows(discover_commands()["budget_gross_band"](spark, data_dir))
    )
    assert [row[2] for row in band] == pytest.approx(
        np.linspace(budget.min(), budget.max(), 100)
    )
    for _, count, grid_x, fitted, lower, upper in band:
        assert count == len(budget) and fitted == pytest.approx(
            np.polyval(np.polyfit(budget, gross, 1), grid_x)
        )
        assert 0.005 < (slopes * grid_x + intercepts < lower).mean() < 0.06
        assert 0.005 < (slopes * grid_x + intercepts > upper).mean() < 0.06
