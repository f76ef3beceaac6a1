"""Standard audience reports by category, user and country."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    when,
    zeroifnull,
)

from replaylake.functions.links import content_id
from replaylake.operators.catalogue import (
    get_catalogue_rows,
    get_content_categories,
    get_video_status_flags,
)
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.ordering import with_rank
from replaylake.operators.viewing_log import deduplicate_viewings
from replaylake.policy import NOW, POPULARITY_PERIOD
from replaylake.session import materialize_as_table, tasks_sized_for
from replaylake.sources.snapshots import Source, open_site


def category_views(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = NOW,
    period: timedelta = POPULARITY_PERIOD,
) -> DataFrame:
    """Rank category names by recent views of their live videos. Categories with no views get 0.

    `n_views_with_archived` also includes archived videos. A video is counted once per category link.
    """
    site = open_site(spark, source)
    recent_views = (
        site.viewings_from(now - period)
        .groupBy(content_id())
        .agg(count("*").alias("n_recent"))
    )
    category_links = site["video_categories"].withColumn("content_id", content_id())
    is_live_link = col("video_id").isNotNull() & col("is_live")
    views_by_category = (
        skew_join(
            category_links,
            recent_views.join(get_video_status_flags(site), "content_id"),
            "content_id",
        )
        .groupBy("category_id")
        .agg(
            F.sum(when(is_live_link, col("n_recent"))).alias("n_live"),
            F.sum("n_recent").alias("n_all"),
        )
    )
    views_by_name = (
        site["categories"]
        .join(views_by_category, "category_id", "left")
        .groupBy("category_name")
        .agg(
            F.sum("n_live").alias("n_views"),
            F.sum("n_all").alias("n_views_with_archived"),
        )
        .fillna(0)
    )
    return with_rank(views_by_name, "n_views", descending=True).orderBy(
        "place", "category_name"
    )


def user_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count each user's distinct subscriptions, favourites, viewings and videos watched.

    Each table is aggregated before the join to avoid fan-out.
    """
    site = open_site(spark, source)
    subscriptions = (
        site["subscriptions"]
        .groupBy("user_id")
        .agg(count_distinct("show_id").alias("n_subscriptions"))
    )
    favourites = (
        site["favourites"]
        .unpivot("user_id", ["video_id", "archive_id"], "side", "id")
        .filter(col("id").isNotNull())
        .groupBy("user_id")
        .agg(count_distinct("side", "id").alias("n_favourites"))
    )
    viewings = (
        deduplicate_viewings(site["viewings"], "user_id", "content_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_views"),
            count_distinct("content_id").alias("n_videos_watched"),
        )
    )
    return (
        site["site_users"]
        .select("user_id", "login")
        .join(subscriptions, "user_id", "left")
        .join(favourites, "user_id", "left")
        .join(viewings, "user_id", "left")
        .fillna(0)
    )


def country_gap(
    spark: SparkSession,
    source: Source,
    *,
    first: str = "France",
    second: str = "Germany",
) -> DataFrame:
    """Rank titles by the absolute `gap` in views between two countries, largest first.

    Videos with the same title are aggregated together.
    """
    site = open_site(spark, source)
    country = col("country")
    viewers = (
        site["site_users"]
        .filter(country.isin(first, second))
        .select("user_id", (country == first).alias("first"))
    )
    views_by_video = (
        site["viewings"]
        .transform(skew_join, viewers, "user_id")
        .groupBy(content_id())
        .agg(
            count_if("first").alias("n_first"),
            count_if(~col("first")).alias("n_second"),
        )
    )
    views_by_title = (
        get_catalogue_rows(site)
        .join(views_by_video, "content_id", "left")
        .groupBy("title")
        .agg(
            F.sum(zeroifnull("n_first")).alias("n_first"),
            F.sum(zeroifnull("n_second")).alias("n_second"),
        )
        .withColumn("gap", F.abs(col("n_first") - col("n_second")))
    )
    renames = {
        "n_first": f"views_{first.lower()}",
        "n_second": f"views_{second.lower()}",
    }
    return (
        with_rank(views_by_title, "gap", descending=True)
        .withColumnsRenamed(renames)
        .orderBy("place", "title")
    )


def audience_by_country_and_category(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact view and viewer counts by country and category, with subtotals and a grand total.

    To avoid double counting videos with several categories, totals use an extra null category meaning "any".
    Each user has one country, so viewer counts are additive across countries and need no second distinct count.
    """
    site = open_site(spark, source)
    category_links = get_content_categories(site)
    links_with_rollup = union_by_name(
        [category_links, category_links.select("content_id").distinct()]
    )
    base_counts = (
        deduplicate_viewings(site["viewings"], "user_id", "content_id")
        .transform(skew_join, links_with_rollup, "content_id")
        .groupBy("user_id", "category_id")
        .agg(count("*").alias("n_views"))
        .join(site["site_users"], "user_id")
        .groupBy("country", "category_id")
        .agg(F.sum("n_views").alias("n_views"), count("*").alias("n_viewers"))
    )
    with tasks_sized_for(site["viewings"]):
        base_counts = materialize_as_table(base_counts)
    has_category = col("category_id").isNotNull()
    grain = (
        when(col("in_country") & has_category, "both")
        .when(col("in_country"), "country")
        .when(has_category, "category")
        .otherwise("total")
    )
    return (
        base_counts.groupingSets(
            [["country", "category_id"], ["category_id"]], "country", "category_id"
        )
        .agg(
            (grouping("country") == 0).alias("in_country"),
            F.sum("n_views").alias("n_views"),
            F.sum("n_viewers").alias("n_viewers"),
        )
        .select(grain.alias("grain"), "country", "category_id", "n_views", "n_viewers")
    )
