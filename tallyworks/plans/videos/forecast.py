"""Predict ln(1 + views) from features available at upload time.

The channel explains most of the variance. Coefficients for age, duration, tags, title and weekday are fitted on
within-channel variation. Each channel's intercept is shrunk toward the global intercept, more strongly for
channels with fewer videos. Unseen channels use the global intercept.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.times import utc_weekday
from tallyworks.operators.linear_model import fit_grouped_model, weighted_sum
from tallyworks.operators.skew import null_safe_join, group_size_agg, skew_aware_join
from tallyworks.plans.videos.channels import CHANNEL_KEY
from tallyworks.workspace import checkpoint_with_metrics

TRAINING_END = datetime(2022, 1, 1, tzinfo=UTC)

# Ridge penalty, in pseudo-observations with zero effect. Keeps predictions near the baseline for small samples.
_RIDGE_PENALTY_ROWS = 50
# Weight of the global intercept, in pseudo-observations, when it is averaged with a channel's intercept.
_PRIOR_WEIGHT = 0.25
# Training targets are clipped to this distance from the channel mean: a factor of about 20 in views either way.
_OUTLIER_LOG_VIEWS = 3.0
_SECONDS_PER_YEAR = 365.25 * 86_400
_TYPICAL_DURATION_SECONDS = 600


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _build_upload_features(training_end: datetime) -> dict[str, Column]:
    """Build non-null, bounded features so that outliers cannot produce extreme predictions."""
    age_years = (
        training_end.timestamp() - F.unix_seconds("published_at")
    ) / _SECONDS_PER_YEAR
    duration_seconds = F.coalesce("duration_seconds", F.lit(_TYPICAL_DURATION_SECONDS))
    log_duration = _clamp(
        F.log((duration_seconds + 1) / _TYPICAL_DURATION_SECONDS), -3, 3
    )
    title = F.coalesce("title", F.lit(""))
    return {
        "log_age": F.log(2 + _clamp(age_years, -1, 20)),
        "log_duration": log_duration,
        "log_duration_squared": log_duration * log_duration,
        "log_tags": F.log1p(_clamp(F.col("tag_count"), 0, 50)),
        "title_size": _clamp(F.length(title), 0, 100) / 100,
        "title_asks": title.contains("?").cast("double"),
        "on_weekend": (utc_weekday("published_at") >= 5).cast("double"),
    }


def forecast_views(
    videos: DataFrame, training_end: datetime = TRAINING_END
) -> tuple[dict[str, float], DataFrame]:
    """Train on videos published before ``training_end`` and predict on the rest as a holdout set.

    Returns the slopes and one row per holdout video with ``log_views``, ``predicted_log_views`` and
    ``baseline_log_views``, the channel's training mean (or the global training mean for an unseen channel).
    """
    features = _build_upload_features(training_end)
    is_training = F.col("is_training")
    examples = videos.dropna(subset=["published_at", "view_count"]).select(
        "video_id",
        *CHANNEL_KEY,
        F.log1p("view_count").alias("log_views"),
        (F.col("published_at") < training_end).alias("is_training"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    training_mean = F.avg(F.when(is_training, F.col("log_views")))
    examples, global_metrics = checkpoint_with_metrics(examples, mean=training_mean)
    baselines = examples.groupBy(*CHANNEL_KEY).agg(
        training_mean.alias("baseline"), group_size_agg()
    )
    examples = skew_aware_join(examples, baselines, CHANNEL_KEY)

    clipped_residual = _clamp(
        F.col("log_views") - F.col("baseline"), -_OUTLIER_LOG_VIEWS, _OUTLIER_LOG_VIEWS
    )
    training_set = examples.filter(is_training).withColumn(
        "target", F.col("baseline") + clipped_residual
    )
    model = fit_grouped_model(
        training_set,
        list(features),
        "target",
        *CHANNEL_KEY,
        ridge_rows=_RIDGE_PENALTY_ROWS,
    )

    row_count = F.col("training_rows")
    intercept = F.col("intercept")
    global_intercept = F.lit(
        model.intercepts.agg(F.sum(row_count * intercept) / F.sum(row_count)).first()[0]
    ).cast("double")
    shrunk_intercept = (row_count * intercept + _PRIOR_WEIGHT * global_intercept) / (
        row_count + _PRIOR_WEIGHT
    )
    channel_intercepts = null_safe_join(
        baselines.drop("baseline"), model.intercepts, CHANNEL_KEY, "left"
    )
    holdout_set = skew_aware_join(
        examples.filter(~is_training),
        channel_intercepts,
        CHANNEL_KEY,
        salt_by="video_id",
    )
    return model.slopes, holdout_set.select(
        "video_id",
        *CHANNEL_KEY,
        "log_views",
        (
            F.coalesce(shrunk_intercept, global_intercept) + weighted_sum(model.slopes)
        ).alias("predicted_log_views"),
        F.coalesce("baseline", F.lit(global_metrics["mean"])).alias(
            "baseline_log_views"
        ),
    )
