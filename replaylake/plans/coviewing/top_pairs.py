"""Rankings of the most frequently co-viewed video pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, struct

from replaylake.functions.text import list_in_order
from replaylake.operators.overlaps import find_top_pairs
from replaylake.plans.coviewing.audiences import build_interactions
from replaylake.sources.snapshots import Source, open_site


def coviewed_pairs(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Return the top `k` pairs of videos, live or archived, by number of shared viewers."""
    return _rank_pairs(
        find_top_pairs(build_interactions(open_site(spark, source)), k), "n_users"
    )


def coviewed_pairs_by_viewings(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the top `k` pairs, weighting each user by the product of their view counts for the two videos."""
    return _rank_pairs(
        find_top_pairs(
            build_interactions(open_site(spark, source), count_rewatching=True), k
        ),
        "n_occurrences",
    )


def approx_coviewed_pairs(
    spark: SparkSession, source: Source, *, k: int = 100, tolerance: float = 0.08
) -> DataFrame:
    """Return the approximate top `k` pairs by shared viewers, at lower cost than the exact ranking.

    Counts are exact, but the selection is approximate: an omitted pair may exceed the lowest returned
    count by at most the fraction `tolerance`. This avoids evaluating large numbers of near ties.
    """
    pairs = find_top_pairs(
        build_interactions(open_site(spark, source)), k, tolerance=tolerance
    )
    return pairs.withColumnRenamed("overlap", "n_users")


def _rank_pairs(pairs: DataFrame, count_column: str) -> DataFrame:
    """Rank pairs by descending overlap. Expects a small input that is already limited to the top pairs."""
    ranked = pairs.agg(
        list_in_order(struct(*pairs.columns), -col("overlap")).alias("pairs")
    )
    return (
        ranked.select(posexplode("pairs").alias("index", "pair"))
        .select((col("index") + 1).alias("place"), "pair.*")
        .withColumnRenamed("overlap", count_column)
    )
