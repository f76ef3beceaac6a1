"""Evaluate the reliability of the two-week popularity metric used for recommendations."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    lead,
    sequence,
    unix_date,
    when,
)

from replaylake.functions.records import explode_records
from replaylake.functions.text import list_in_order
from replaylake.functions.times import DAY, timestamp_literal, date_range
from replaylake.operators.catalogue import get_content_categories
from replaylake.operators.ordering import top_per_group
from replaylake.operators.rate_limit import apply_rate_limit
from replaylake.operators.viewing_log import deduplicate_viewings
from replaylake.policy import FIRST_DAY, NOW, POPULARITY_PERIOD, VIDEOS_PER_CATEGORY
from replaylake.session import materialize, materialize_as_table
from replaylake.sources.snapshots import Source, open_site


def popularity_backtest(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    now: datetime = NOW,
    period: timedelta = POPULARITY_PERIOD,
    k: int = VIDEOS_PER_CATEGORY,
) -> DataFrame:
    """Return each category's top `k` videos as of the start of each day, and the views they received that day.

    The backtest runs from the first day with a full `period` of history to the last complete day.
    """
    site = open_site(spark, source)
    daily_counts = materialize(
        deduplicate_viewings(
            site.viewings_from(first_day, now.date()), "content_id", "view_day"
        )
        .groupBy("content_id", "view_day")
        .agg(count("*").alias("n_views"))
        .join(get_content_categories(site), "content_id")
    )
    group_keys = ["category_id", "view_day"]
    backtest_range = first_day + period, now.date() - DAY
    rolling_totals = _compute_rolling_totals(daily_counts, period.days).filter(
        col("view_day").between(*backtest_range)
    )
    top_videos = (
        top_per_group(rolling_totals, group_keys, [desc("popularity"), "content_id"], k)
        .join(daily_counts, [*group_keys, "content_id"], "left")
        .groupBy(*group_keys)
        .agg(
            list_in_order("content_id", "place").alias("top_ids"),
            F.sum("n_views").alias("n_hits"),
        )
    )
    return (
        site["categories"]
        .select("category_id", explode(date_range(*backtest_range)).alias("view_day"))
        .join(top_videos, group_keys, "left")
        .join(
            daily_counts.groupBy(*group_keys).agg(F.sum("n_views").alias("n_views")),
            group_keys,
            "left",
        )
        .select(
            *group_keys,
            coalesce("top_ids", array()).alias("top_ids"),
            "n_views",
            "n_hits",
        )
        .fillna(0)
    )


def spam_inflated_videos(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = NOW,
    period: timedelta = POPULARITY_PERIOD,
) -> DataFrame:
    """Return videos with recent viewings the rate limit would have rejected, and the number of users involved.

    The limit is applied to the whole log, since a burst may have begun before the recent period.
    """
    attempts = deduplicate_viewings(
        open_site(spark, source)["viewings"], "user_id", "viewed_at", "content_id"
    )
    return (
        apply_rate_limit(materialize_as_table(attempts))
        .filter(
            (col("viewed_at") >= timestamp_literal(now - period))
            & col("content_id").isNotNull()
        )
        .groupBy("content_id")
        .agg(
            count("*").alias("n_attempts"),
            count_if("over_limit").alias("n_refused"),
            count_distinct(when(col("over_limit"), col("user_id"))).alias(
                "n_refused_users"
            ),
        )
        .filter(col("n_refused") > 0)
    )


def _compute_rolling_totals(daily_counts: DataFrame, n_days: int) -> DataFrame:
    """Sum each video's views over the `n_days` before each `view_day` as `popularity`, omitting zero totals.

    Each daily count is added to a running total once and subtracted once, to avoid copying it into every window.
    """
    entry_delta = {"since": date_add("view_day", 1), "change": col("n_views")}
    exit_delta = {"since": date_add("view_day", n_days + 1), "change": -col("n_views")}
    video_window = Window.partitionBy("content_id", "category_id").orderBy("since")
    return (
        daily_counts.select(
            "content_id", "category_id", explode_records(entry_delta, exit_delta)
        )
        .withColumns(
            {
                "popularity": F.sum("change").over(video_window),
                "until": lead("since").over(video_window),
            }
        )
        .filter((col("popularity") > 0) & (col("until") > col("since")))
        .withColumn(
            "day_number", explode(sequence(unix_date("since"), unix_date("until") - 1))
        )
        .select(
            "content_id",
            "category_id",
            date_from_unix_date("day_number").alias("view_day"),
            "popularity",
        )
    )
