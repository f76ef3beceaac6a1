"""Common deduplication and pre-aggregation steps that reduce the viewing log before joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from replaylake.functions.links import content_id
from replaylake.operators.joins import skew_join


def deduplicate_viewings(viewings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `view_id` with only the requested columns, which may include `content_id`.

    Redelivered viewings are exact duplicates, so the other columns do not need to be shuffled.
    """
    return (
        viewings.withColumn("content_id", content_id())
        .select("view_id", *columns)
        .distinct()
    )


def count_views_by_user_and_video(viewings: DataFrame) -> DataFrame:
    """Count rows per non-null `user_id` and `content_id` as `n_views`."""
    return (
        viewings.select("user_id", content_id())
        .filter(col("user_id").isNotNull() & col("content_id").isNotNull())
        .groupBy("user_id", "content_id")
        .agg(count("*").alias("n_views"))
    )


def get_user_video_pairs(viewings: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `content_id`) pairs."""
    return count_views_by_user_and_video(viewings).drop("n_views")


def get_video_viewers(
    viewings: DataFrame, videos: DataFrame, join_key: str
) -> DataFrame:
    """Return the distinct viewers of each video in `videos`, joining on `video_id` or `content_id`.

    The log is filtered first, so only matching viewings are deduplicated.
    """
    matched = skew_join(
        viewings.withColumn("content_id", content_id()), videos, join_key, "left_semi"
    )
    return matched.select("user_id", join_key).distinct()
