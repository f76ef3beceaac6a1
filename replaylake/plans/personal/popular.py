"""Popularity-based recommendations. Each category is ranked once, since all its followers get the same list."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    when,
)

from replaylake.functions.text import render, text_in_order
from replaylake.operators.catalogue import CARD_COLUMNS
from replaylake.operators.joins import filter_by_users, skew_join
from replaylake.operators.ordering import top_per_group
from replaylake.plans.personal import wording
from replaylake.policy import NOW, POPULARITY_PERIOD, VIDEOS_PER_CATEGORY
from replaylake.sources.snapshots import Draft, Snapshot, Source, open_site


def category_top_videos(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = NOW,
    period: timedelta = POPULARITY_PERIOD,
    k: int = VIDEOS_PER_CATEGORY,
) -> DataFrame:
    """Return the top `k` live videos per category by recent view count.

    Videos with identical `CARD_COLUMNS` count as one. Ties are broken by title and the other card columns.
    """
    site = open_site(spark, source)
    view_counts = (
        site.viewings_from(now - period)
        .groupBy("video_id")
        .agg(count("*").alias("n_views"))
    )
    scores = (
        skew_join(
            site["video_categories"],
            view_counts.join(site["videos"], "video_id"),
            "video_id",
        )
        .groupBy("category_id", *CARD_COLUMNS)
        .agg(F.sum("n_views").alias("n_views"))
    )
    return (
        top_per_group(
            scores,
            ["category_id"],
            [desc("n_views"), *map(asc_nulls_last, CARD_COLUMNS)],
            k,
        )
        .join(site["categories"].select("category_id"), "category_id")
        .select("category_id", "place", *CARD_COLUMNS, "n_views")
    )


def recommend_videos(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = NOW,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the top videos in every category each user follows, including videos they have already watched."""
    site = open_site(spark, source)
    top_videos = category_top_videos(spark, site, now=now).join(
        site["categories"], "category_id"
    )
    return skew_join(
        _get_followed_categories(site, users), top_videos, "category_id"
    ).select(
        "user_id", "category_id", "category_name", "place", *CARD_COLUMNS, "n_views"
    )


def recommendation_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
    users: DataFrame | None = None,
) -> DataFrame:
    """Publish and return `recommendation_reports`: each user's recommendations rendered as a text report.

    Each category section is rendered once. Users who follow no categories get `no_categories` and a null `body`.
    """
    site = open_site(spark, source)
    items = (
        category_top_videos(spark, site, now=now)
        .groupBy("category_id")
        .agg(text_in_order(render(wording.CATEGORY_ITEM), "place").alias("items"))
    )
    section = concat(
        render(wording.CATEGORY_HEADING), coalesce("items", lit(wording.CATEGORY_EMPTY))
    )
    sections = (
        site["categories"]
        .join(items, "category_id", "left")
        .select("category_id", section.alias("section"))
    )
    bodies = (
        skew_join(_get_followed_categories(site, users), sections, "category_id")
        .groupBy("user_id")
        .agg(text_in_order("section", "category_id").alias("body"))
    )
    outcome = when(col("body").isNull(), "no_categories").otherwise("ok")
    reports = filter_by_users(site["site_users"], users).join(bodies, "user_id", "left")
    with Draft(spark, output_dir) as draft:
        return draft.write(
            "recommendation_reports",
            reports.select("user_id", outcome.alias("outcome"), "body"),
        )


def _get_followed_categories(site: Snapshot, users: DataFrame | None) -> DataFrame:
    return filter_by_users(
        site["user_categories"].distinct(), filter_by_users(site["site_users"], users)
    )
