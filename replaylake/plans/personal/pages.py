"""Datasets for per-user pages: favourites, viewing history and the next episode to watch."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, lit, when

from replaylake.functions.links import content_id
from replaylake.functions.rules import is_expired, is_expiring_soon
from replaylake.functions.text import list_in_order
from replaylake.operators.catalogue import (
    LIVE_STATUS,
    build_catalogue,
    get_dated_episodes,
)
from replaylake.operators.joins import filter_by_users, skew_join
from replaylake.operators.ordering import (
    ROWS_PER_GROUP,
    with_preceding_aggregates,
    number_rows,
    split_by_group_size,
)
from replaylake.operators.viewing_log import get_video_viewers
from replaylake.policy import EXPIRY_NOTICE, NOW
from replaylake.session import materialize_as_table
from replaylake.sources.snapshots import Source, open_site


def user_favourites(
    spark: SparkSession, source: Source, *, users: DataFrame | None = None
) -> DataFrame:
    """Return each user's distinct favourite videos, with their status and expiry time."""
    site = open_site(spark, source)
    favourites = (
        filter_by_users(site["favourites"], users)
        .select("user_id", content_id())
        .distinct()
    )
    return skew_join(
        favourites,
        build_catalogue(site).select("content_id", "title", "status", "expires_at"),
        "content_id",
    )


def user_history(
    spark: SparkSession,
    source: Source,
    *,
    users: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_GROUP
) -> DataFrame:
    """Return each user's viewings of live or archived videos, numbered newest first with null `viewed_at` last.

    Titles are joined after row numbering. Users with more than `rows_per_task` rows get a distributed sort.
    """
    site = open_site(spark, source)
    titles = materialize_as_table(
        build_catalogue(site).select("content_id", "title", "status")
    )
    viewings = filter_by_users(
        site["viewings"].filter(col("user_id").isNotNull()), users
    )
    viewings = viewings.select("view_id", "user_id", "viewed_at", content_id())
    viewings = skew_join(
        viewings, titles.select("content_id"), "content_id", "left_semi"
    )

    newest_first = [desc_nulls_last("viewed_at"), desc("view_id")]
    regular_rows, hot_key_rows = split_by_group_size(viewings, "user_id", rows_per_task)
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy(*newest_first)
    )
    history = regular_rows.distinct().withColumn("place", row_number.cast("long"))
    if hot_key_rows is not None:
        history = history.unionByName(
            number_rows(hot_key_rows.distinct(), ["user_id"], newest_first, "place")
        )
    history_with_titles = skew_join(history, titles, "content_id")
    return history_with_titles.select(
        "user_id", "place", "view_id", "viewed_at", "content_id", "title", "status"
    )


def expiring_favourite_alerts(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = NOW,
    notice: timedelta = EXPIRY_NOTICE
) -> DataFrame:
    """Return one row per user with unwatched favourites about to expire, listing the videos in expiry order."""
    site = open_site(spark, source)
    expiring_videos = (
        site["videos"]
        .filter(is_expiring_soon(now, notice))
        .select(col("video_id").alias("content_id"), "expires_at")
    )
    expiring_favourites = skew_join(
        site["favourites"].select("user_id", content_id()),
        expiring_videos,
        "content_id",
    ).distinct()
    return (
        expiring_favourites.join(
            get_video_viewers(site["viewings"], expiring_videos, "content_id"),
            ["user_id", "content_id"],
            "left_anti",
        )
        .groupBy("user_id")
        .agg(
            count("*").cast("int").alias("n_videos"),
            F.min("expires_at").alias("first_expiry"),
            list_in_order("content_id", "expires_at").alias("video_ids"),
        )
        .join(site["site_users"], "user_id", "left_semi")
    )


def next_episode_to_watch(
    spark: SparkSession, source: Source, *, now: datetime = NOW
) -> DataFrame:
    """For each show a user has started, return the first available episode after the furthest one they watched.

    The result depends only on the furthest episode, so it is precomputed once per episode by scanning each
    show in reverse release order, then joined to each user's progress.
    """
    site = open_site(spark, source)
    watchable_id = when(
        (col("status") == LIVE_STATUS) & ~is_expired(now), col("content_id")
    )
    episodes = with_preceding_aggregates(
        get_dated_episodes(site),
        ["show_id"],
        [desc("released_at"), desc("content_id")],
        sums={"n_later": lit(1)},
        latest={"next_id": watchable_id},
    )
    positions = episodes.select("show_id", "content_id", "n_later")
    next_episode_lookup = skew_join(
        episodes,
        positions.toDF("show_id", "next_id", "n_after_next"),
        ["show_id", "next_id"],
    )
    return (
        site["viewings"]
        .filter(col("user_id").isNotNull())
        .select("user_id", content_id())
        .transform(skew_join, positions, "content_id")
        .groupBy("user_id", "show_id")
        .agg(F.min("n_later").alias("n_later"))
        .transform(skew_join, next_episode_lookup, ["show_id", "n_later"])
        .select(
            "user_id",
            "show_id",
            col("content_id").alias("furthest_id"),
            "next_id",
            (col("n_later") - col("n_after_next") - 1).cast("int").alias("n_skipped"),
        )
    )
