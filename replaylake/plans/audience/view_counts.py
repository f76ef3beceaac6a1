"""All-time view counts by video and show, and episodes that outperform their show's average.

Inputs are not deduplicated: duplicate viewings and episode links are all counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from replaylake.functions.links import content_id
from replaylake.operators.catalogue import get_catalogue_rows
from replaylake.operators.joins import with_exists_flag, skew_join
from replaylake.session import materialize
from replaylake.sources.snapshots import Snapshot, Source, open_site


def views_per_video(spark: SparkSession, source: Source) -> DataFrame:
    """Count views per watched video. Views that match no stored video are grouped under a null `content_id`."""
    site = open_site(spark, source)
    counts = (
        site["viewings"]
        .groupBy("video_id", "archive_id")
        .agg(count("*").alias("n_views"))
    )
    counts = with_exists_flag(
        counts, "video_id", site["videos"].select("video_id"), "is_live"
    )
    counts = with_exists_flag(
        counts,
        "archive_id",
        site["archived_videos"].select("archive_id"),
        "is_archived",
    )
    resolved_id = when(col("is_live"), col("video_id")).when(
        col("is_archived"), col("archive_id")
    )
    return counts.groupBy(resolved_id.alias("content_id")).agg(
        F.sum("n_views").alias("n_views")
    )


def views_per_show(spark: SparkSession, source: Source) -> DataFrame:
    """Sum episode views per show. The total is null if no episode was watched."""
    totals = _aggregate_show_totals(_count_episode_views(open_site(spark, source)))
    return totals.select("show_id", col("show_views").alias("n_views"))


def episodes_per_show(spark: SparkSession, source: Source) -> DataFrame:
    """Count live and archived episode links per show, omitting shows with no links."""
    return (
        open_site(spark, source)["episodes"]
        .groupBy("show_id")
        .agg(count(content_id()).alias("n_episodes"))
    )


def mean_views_per_show(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each show's mean views per episode, including unwatched episodes.

    The mean is null if no episode was watched, and 0 if the episode count is zero.
    """
    mean = when(col("n_episodes") > 0, col("show_views") / col("n_episodes")).otherwise(
        0.0
    )
    return _aggregate_show_totals(
        _count_episode_views(open_site(spark, source))
    ).select("show_id", mean.alias("mean_views"))


def breakout_episodes(
    spark: SparkSession, source: Source, *, factor: float = 2
) -> DataFrame:
    """Return episodes with at least `factor` times their show's mean views. The mean includes the episode itself."""
    site = open_site(spark, source)
    return (
        _get_watched_episodes(site)
        .filter(col("n_views") * col("n_episodes") >= factor * col("show_views"))
        .transform(skew_join, get_catalogue_rows(site), "content_id")
        .select(
            "show_id", "show_title", "content_id", "title", "description", "n_views"
        )
    )


def breakout_episodes_vs_others(
    spark: SparkSession, source: Source, *, factor: float = 2
) -> DataFrame:
    """Return episodes with at least `factor` times the mean views of their show's other episodes."""
    site = open_site(spark, source)
    n_other_episodes = col("n_episodes") - 1
    other_views = col("show_views") - col("n_views")
    return (
        _get_watched_episodes(site)
        .filter(
            (n_other_episodes > 0)
            & (col("n_views") * n_other_episodes >= factor * other_views)
        )
        .select(
            "show_id",
            "content_id",
            "n_views",
            (other_views / n_other_episodes).alias("others_mean"),
        )
        .distinct()
    )


def _count_episode_views(site: Snapshot) -> DataFrame:
    """Return every episode link with its video's `n_views`, which is null if unwatched."""
    counts = views_per_video(site.spark, site).filter(col("content_id").isNotNull())
    return skew_join(
        site["episodes"].select("show_id", content_id()), counts, "content_id", "left"
    )


def _aggregate_show_totals(episode_views: DataFrame) -> DataFrame:
    return episode_views.groupBy("show_id").agg(
        F.sum("n_views").alias("show_views"), count("content_id").alias("n_episodes")
    )


def _get_watched_episodes(site: Snapshot) -> DataFrame:
    """Return watched episode links with their show's title and totals, dropping links to missing shows."""
    episode_views = materialize(_count_episode_views(site))
    shows = site["shows"].select("show_id", col("title").alias("show_title"))
    totals = _aggregate_show_totals(episode_views).join(shows, "show_id")
    return skew_join(episode_views.filter(col("n_views") > 0), totals, "show_id")
