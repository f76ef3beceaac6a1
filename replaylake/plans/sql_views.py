"""Expose the site's tables and predefined views to Spark SQL."""

from pyspark.sql import SparkSession

from replaylake.plans.audience.view_counts import (
    episodes_per_show,
    mean_views_per_show,
    views_per_show,
    views_per_video,
)
from replaylake.plans.catalogue.listings import all_videos
from replaylake.sources.snapshots import Source, open_site


def register_views(spark: SparkSession, source: Source) -> None:
    """Create a temporary view for every table of the snapshot, and for the catalogue and its viewing counts."""
    site = open_site(spark, source)
    for name in site.locations:
        site[name].createOrReplaceTempView(name)
    for build_view in (
        all_videos,
        views_per_video,
        views_per_show,
        episodes_per_show,
        mean_views_per_show,
    ):
        build_view(spark, site).createOrReplaceTempView(build_view.__name__)
