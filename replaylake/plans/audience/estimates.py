"""Approximate audience metrics that use fixed-size sketches to avoid shuffling the whole log."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from replaylake.functions.links import content_id
from replaylake.functions.times import following_days, seconds_between
from replaylake.operators.catalogue import build_catalogue, get_content_categories
from replaylake.operators.joins import skew_join
from replaylake.policy import FIRST_DAY, NOW, POPULARITY_PERIOD
from replaylake.sources.snapshots import Source, open_site

_DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def approx_trailing_reach(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    now: datetime = NOW,
    period: timedelta = POPULARITY_PERIOD,
    sketch_bits: int = 13,
) -> DataFrame:
    """Estimate the distinct viewers of each category over the `period` preceding each date.

    One HyperLogLog sketch is built per category and day, and the sketches are merged for each window. With 13
    bits the standard error is about 1%.
    """
    site = open_site(spark, source)
    daily_sketches = (
        site.viewings_from(first_day, now.date())
        .filter(col("user_id").isNotNull())
        .select("user_id", content_id(), "view_day")
        .transform(skew_join, get_content_categories(site), "content_id")
        .groupBy("category_id", "view_day")
        .agg(hll_sketch_agg("user_id", sketch_bits).alias("viewers"))
    )
    return (
        daily_sketches.withColumn(
            "window_end", explode(following_days("view_day", period.days))
        )
        .filter(col("window_end").between(first_day + period, now.date()))
        .groupBy("category_id", "window_end")
        .agg(hll_sketch_estimate(hll_union_agg("viewers")).alias("reach"))
    )


def approx_replay_delay(
    spark: SparkSession, source: Source, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate per-category quantiles of the delay, in seconds, between a video's release and its viewings.

    The relative rank error is at most 1 / `accuracy`. Viewings timestamped before the release or after
    their ingestion time indicate clock skew and are excluded.
    """
    site = open_site(spark, source)
    releases = get_content_categories(site).join(
        build_catalogue(site).select("content_id", "released_at"), "content_id"
    )
    viewings = (
        site["viewings"]
        .filter(col("viewed_at") <= col("logged_at"))
        .select(content_id(), "viewed_at")
    )
    delay = seconds_between("released_at", "viewed_at")
    return (
        skew_join(viewings, releases, "content_id")
        .filter(col("released_at") <= col("viewed_at"))
        .groupBy("category_id")
        .agg(
            count("*").alias("n_views"),
            percentile_approx(delay, list(_DELAY_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {
                name: col("quantiles")[index]
                for index, name in enumerate(_DELAY_QUANTILES)
            }
        )
        .drop("quantiles")
    )
