"""Segment viewers by category preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    transform_values,
    zeroifnull,
)

from replaylake.operators.catalogue import get_content_categories
from replaylake.operators.joins import skew_join
from replaylake.operators.ordering import number_rows
from replaylake.operators.viewing_log import get_user_video_pairs
from replaylake.session import materialize
from replaylake.sources.snapshots import Draft, Source, open_site


def viewer_taste_segments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    n_segments: int = 8,
    seed: int = 7
) -> DataFrame:
    """Publish and return `viewer_segments`: k-means clusters of viewers by category distribution.

    A viewer's profile is each category's share of the `n_links` video-category pairs for the distinct videos
    they watched. The `segments` table holds each segment's size and centroid (a map from category id to share).
    """
    site = open_site(spark, source)
    category_indices = number_rows(
        site["categories"].select("category_id"), [], ["category_id"], "axis"
    )
    content_categories = skew_join(
        get_content_categories(site), category_indices, "category_id"
    )
    counts = map_from_entries(collect_list(struct("axis", "n_videos")))
    profiles = materialize(
        get_user_video_pairs(site["viewings"])
        .transform(skew_join, content_categories, "content_id")
        .groupBy("user_id", "axis")
        .agg(count("*").alias("n_videos"))
        .groupBy("user_id")
        .agg(F.sum("n_videos").alias("n_links"), counts.alias("counts"))
    )
    assignments = _cluster(profiles, site["categories"].count(), n_segments, seed)
    with Draft(spark, output_dir) as draft:
        draft.write("segments", _summarise_segments(assignments, category_indices))
        return draft.write(
            "viewer_segments", assignments.select("user_id", "n_links", "segment")
        )


def _cluster(
    profiles: DataFrame, n_categories: int, n_segments: int, seed: int
) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    indices = sequence(lit(1), lit(n_categories))
    shares = transform(
        indices, lambda index: zeroifnull(col("counts")[index]) / col("n_links")
    )
    features = profiles.withColumn("features", array_to_vector(shares))
    return (
        KMeans(k=n_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment")
        .fit(features)
        .transform(features)
    )


def _summarise_segments(
    assignments: DataFrame, category_indices: DataFrame
) -> DataFrame:
    """Compute segment sizes and centroids in one pass by counting each viewer only under their first category."""
    totals = map_from_entries(collect_list(struct("category_id", "total")))
    return (
        assignments.select(
            "segment",
            "n_links",
            posexplode("counts").alias("place", "axis", "n_videos"),
        )
        .groupBy("segment", "axis")
        .agg(
            F.sum(col("n_videos") / col("n_links")).alias("total"),
            count_if(col("place") == 0).alias("n"),
        )
        .join(category_indices, "axis")
        .groupBy("segment")
        .agg(F.sum("n").alias("n_viewers"), totals.alias("centre"))
        .withColumn(
            "centre",
            transform_values("centre", lambda _, total: total / col("n_viewers")),
        )
    )
