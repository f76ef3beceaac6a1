"""Related videos, clusters and frequent itemsets based on audience overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_sort, coalesce, col, lit

from replaylake.operators.components import connected_components
from replaylake.operators.joins import union_by_name
from replaylake.operators.minhash import find_similar_sets
from replaylake.operators.overlaps import find_frequent_triples, find_overlapping_pairs
from replaylake.operators.partners import find_top_partners
from replaylake.operators.viewing_log import get_user_video_pairs
from replaylake.plans.coviewing.audiences import (
    build_interactions,
    count_viewers_per_video,
)
from replaylake.session import materialize
from replaylake.sources.snapshots import Source, open_site


def also_watched(spark: SparkSession, source: Source, *, k: int = 5) -> DataFrame:
    """For each watched video, return the top `k` live videos by number of shared viewers."""
    site = open_site(spark, source)
    interactions = build_interactions(site)
    return (
        find_top_partners(interactions, site["videos"].select("video_id"), k)
        .join(count_viewers_per_video(interactions), "content_id")
        .select(
            "content_id",
            "place",
            "other_id",
            col("overlap").alias("n_users"),
            (col("overlap") / col("audience")).alias("audience_share"),
        )
    )


def approx_similar_audiences(
    spark: SparkSession,
    source: Source,
    *,
    min_similarity: float = 0.3,
    min_audience: int = 10,
) -> DataFrame:
    """Return video pairs whose audiences have a Jaccard similarity of at least `min_similarity`.

    Candidates come from MinHash signatures, which avoids a self-join of viewing histories. Similarities are exact,
    but the false negative rate is about 2% at the threshold, and lower above it.
    """
    audiences = get_user_video_pairs(open_site(spark, source)["viewings"]).select(
        "content_id", "user_id"
    )
    return find_similar_sets(audiences, min_similarity, min_audience).toDF(
        "video1", "video2", "similarity"
    )


def coview_clusters(
    spark: SparkSession,
    source: Source,
    *,
    min_users: int = 5,
    min_similarity: float = 0.2,
) -> DataFrame:
    """Cluster watched videos by the connected components of the co-viewing graph.

    An edge requires at least `min_users` shared viewers and a Jaccard similarity of at least `min_similarity`.
    Each cluster is labelled by its lowest id, and a video with no edges forms a singleton cluster.
    """
    interactions = build_interactions(open_site(spark, source))
    edges = find_overlapping_pairs(
        interactions, min_users, min_similarity=min_similarity
    ).drop("overlap")
    clusters = connected_components(edges).withColumnRenamed("id", "content_id")
    return (
        interactions.select("content_id")
        .distinct()
        .join(clusters, "content_id", "left")
        .select(
            "content_id",
            coalesce("component", "content_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def frequent_video_sets(
    spark: SparkSession, source: Source, *, min_users: int = 25
) -> DataFrame:
    """Return video pairs and triples co-viewed by at least `min_users` users. `video3` is null for pairs."""
    interactions = build_interactions(open_site(spark, source))
    pairs = materialize(find_overlapping_pairs(interactions, min_users))
    itemsets = union_by_name(
        [pairs, find_frequent_triples(interactions, pairs, min_users)]
    )
    sorted_ids = array_sort(array("content_id", "other_id", "third_id"))
    return itemsets.select(
        *(sorted_ids[i].alias(f"video{i + 1}") for i in range(3)),
        col("overlap").alias("n_users"),
    )
