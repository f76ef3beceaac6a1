"""Forecast a video's views during its guaranteed replay week from its first-day activity."""

from datetime import date, datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expm1,
    greatest,
    log1p,
    sqrt,
    stddev_pop,
    when,
)

from replaylake.functions.rules import null_as_false
from replaylake.functions.times import DAY, within
from replaylake.operators.catalogue import build_catalogue
from replaylake.operators.joins import skew_join
from replaylake.operators.viewing_log import deduplicate_viewings
from replaylake.policy import FIRST_DAY, GUARANTEED_REPLAY, NOW
from replaylake.session import materialize
from replaylake.sources.snapshots import Draft, Source, open_site


def first_week_views_forecast(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    first_day: date = FIRST_DAY,
    now: datetime = NOW,
    test_period: timedelta = timedelta(days=14),
) -> DataFrame:
    """Publish and return `forecasts` for the last `test_period` of releases with a complete first week.

    Trains a log-scale linear regression on releases whose first week ended before the test period began.
    The `quality` table reports the RMSE and the standard deviation of the actual values, both on the log scale.
    """
    site = open_site(spark, source)
    test_end = now - GUARANTEED_REPLAY
    is_test = within("released_at", test_end - test_period, test_end)
    is_train = within(
        "released_at", first_day, test_end - test_period - GUARANTEED_REPLAY
    )
    viewings = site["viewings"].filter(
        within("logged_at", min(first_day, (test_end - test_period).date()), now)
    )
    videos = materialize(
        _build_first_week_features(
            build_catalogue(site).filter(is_train | is_test), viewings
        )
    )

    forecasts = _predict(videos.filter(is_test), videos.filter(is_train))
    forecasts = forecasts.select(
        "content_id", "first_day_views", "first_week_views", "forecast"
    )
    log_actual = log1p("first_week_views")
    with Draft(spark, output_dir) as draft:
        forecasts = draft.write("forecasts", forecasts)
        metrics = forecasts.agg(
            count("*").alias("n_videos"),
            sqrt(avg((log1p("forecast") - log_actual) ** 2)).alias("log_error"),
            stddev_pop(log_actual).alias("log_spread"),
        )
        draft.write("quality", metrics)
    return forecasts


def _build_first_week_features(videos: DataFrame, viewings: DataFrame) -> DataFrame:
    """Return view counts, `label` and `features` per video. Features use only its attributes and first 24 hours."""
    video_age = col("logged_at") - col("released_at")
    view_counts = (
        deduplicate_viewings(viewings, "content_id", "user_id", "logged_at")
        .transform(skew_join, videos, "content_id")
        .filter((video_age >= timedelta(0)) & (video_age < GUARANTEED_REPLAY))
        .groupBy("content_id")
        .agg(
            count("*").alias("first_week_views"),
            count_if(video_age < DAY).alias("first_day_views"),
            count_if((video_age >= DAY / 2) & (video_age < DAY)).alias(
                "second_half_day_views"
            ),
            count_distinct(when(video_age < DAY, col("user_id"))).alias(
                "first_day_viewers"
            ),
        )
    )
    features = array(
        log1p("first_day_views"),
        log1p("second_half_day_views"),
        log1p("first_day_viewers"),
        (col("first_day_views") == 0).cast("double"),
        null_as_false(col("video_type") == "Episode").cast("double"),
    )
    return (
        videos.select("content_id", "released_at", "video_type")
        .join(view_counts, "content_id", "left")
        .fillna(0)
        .withColumns(
            {"features": array_to_vector(features), "label": log1p("first_week_views")}
        )
    )


def _predict(videos: DataFrame, training_data: DataFrame) -> DataFrame:
    """Fit the model and add `forecast`, with first-day views as a lower bound since the week includes that day.

    Falls back to first-day views if the training data has fewer than two distinct labels.
    """
    first_day_views = col("first_day_views").cast("double")
    if training_data.select("label").distinct().limit(2).count() < 2:
        return videos.withColumn("forecast", first_day_views)
    model = LinearRegression(regParam=0.01, solver="normal").fit(training_data)
    return model.transform(videos).withColumn(
        "forecast", greatest(expm1("prediction"), first_day_views)
    )
