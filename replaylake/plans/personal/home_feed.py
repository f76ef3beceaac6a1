"""Build each user's home page recommendation feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from replaylake.operators.catalogue import get_videos_released_since
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.ordering import number_rows, top_per_group
from replaylake.operators.viewing_log import get_video_viewers
from replaylake.policy import (
    NEW_EPISODE_PERIOD,
    NOW,
    POPULARITY_PERIOD,
    VIDEOS_PER_CATEGORY,
)
from replaylake.session import (
    materialize,
    materialize_as_table,
    estimate_task_count_for_rows,
    tasks_sized_for,
)
from replaylake.sources.snapshots import Snapshot, Source, open_site


def user_home_feed(
    spark: SparkSession, source: Source, *, now: datetime = NOW, k: int = 10
) -> DataFrame:
    """Return up to `k` unwatched videos per user.

    New episodes of subscribed shows come first, then the top videos in followed categories.
    Within each `reason`, videos are ranked by `popularity`, their number of recent viewings.
    """
    site = open_site(spark, source)
    with tasks_sized_for(site["viewings"]):
        return materialize_as_table(_build_feed(site, now, k))


def _build_feed(site: Snapshot, now: datetime, k: int) -> DataFrame:
    popularity = materialize(
        site.viewings_from(now - POPULARITY_PERIOD)
        .groupBy("video_id")
        .agg(count_distinct("view_id").alias("popularity"))
        .join(site["videos"].select("video_id"), "video_id")
    )
    video_categories = (
        site["video_categories"].select("category_id", "video_id").distinct()
    )
    top_videos = top_per_group(
        video_categories.join(popularity, "video_id"),
        ["category_id"],
        _popularity_order(),
        VIDEOS_PER_CATEGORY,
    )
    recent_videos = get_videos_released_since(site, now - NEW_EPISODE_PERIOD).select(
        "video_id"
    )
    episodes = site["episodes"].select("show_id", "video_id").distinct()
    episodes = skew_join(
        episodes,
        recent_videos.join(popularity, "video_id", "left").fillna(0),
        "video_id",
    )
    watched = materialize(
        get_video_viewers(
            site["viewings"], union_by_name([recent_videos, top_videos]), "video_id"
        )
    )

    show_candidates = _get_candidate_episodes(
        site["subscriptions"].distinct(), episodes, watched, k
    )
    category_candidates = skew_join(
        site["user_categories"].distinct(), top_videos, "category_id"
    )
    candidates = union_by_name([show_candidates, category_candidates]).withColumn(
        "is_new", col("show_id").isNotNull()
    )
    n_rows = (
        k * site["subscriptions"].count()
        + VIDEOS_PER_CATEGORY * site["user_categories"].count()
        + watched.count()
    )
    # The joins fan out, so repartition before the aggregation buffers rows in memory. Rows per user are bounded by
    # the recent videos and the top videos, which limits skew.
    unwatched_candidates = (
        union_by_name(
            [
                candidates.select("user_id", "video_id", "is_new", "popularity"),
                watched.withColumn("seen", lit(True)),
            ]
        )
        .repartition(estimate_task_count_for_rows(site.spark, n_rows), "user_id")
        .groupBy("user_id", "video_id")
        .agg(*(F.max(name).alias(name) for name in ("is_new", "popularity", "seen")))
        .filter(col("seen").isNull())
    )
    feed = top_per_group(
        unwatched_candidates, ["user_id"], [desc("is_new"), *_popularity_order()], k
    )
    reason = when(col("is_new"), "new_episode").otherwise("popular").alias("reason")
    return feed.join(site["site_users"], "user_id").select(
        "user_id", "place", "video_id", reason, "popularity"
    )


def _popularity_order() -> list[Column]:
    return [desc("popularity"), asc("video_id")]


def _get_candidate_episodes(
    subscriptions: DataFrame, episodes: DataFrame, watched: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` episodes per subscription, plus one more for each episode the user has watched.

    Lower-ranked episodes cannot reach the feed. Pruning them avoids a Cartesian product of a show's subscribers
    and episodes.
    """
    ranked = number_rows(episodes, ["show_id"], _popularity_order(), "rank")
    extra_ranks = (
        skew_join(watched, ranked, "video_id")
        .groupBy("user_id", "show_id")
        .agg(count("*").alias("n_seen"))
        .join(subscriptions, ["user_id", "show_id"])
        .withColumn("rank", explode(sequence(lit(k + 1), k + col("n_seen"))))
    )
    top_k = skew_join(subscriptions, ranked.filter(col("rank") <= k), "show_id")
    return union_by_name([top_k, skew_join(extra_ranks, ranked, ["show_id", "rank"])])
