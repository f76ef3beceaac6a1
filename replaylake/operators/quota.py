"""Enforce the maximum number of favourites per user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from replaylake.functions.rules import null_as_false
from replaylake.operators.joins import skew_join
from replaylake.operators.ordering import top_per_group
from replaylake.policy import FAVOURITE_QUOTA
from replaylake.session import materialize


def favourites_held(favourites: DataFrame) -> DataFrame:
    """Count each user's favourites, including duplicate and archived ones."""
    return favourites.groupBy("user_id").agg(count("*").alias("n_held"))


def apply_quota(
    favourites: DataFrame,
    *,
    eligible: Column | None = None,
    held: DataFrame | None = None,
    quota: int = FAVOURITE_QUOTA,
) -> DataFrame:
    """Add an `over_quota` flag to each row. `held` provides the existing counts from `favourites_held`.

    Each user's `eligible` rows are ordered by `added_at`, `video_id` and `archive_id`, nulls last. Only the
    first row over the quota has to be found, which avoids ranking every row of a high-volume user.
    """
    eligible = lit(True) if eligible is None else eligible
    # `serial` breaks ties between identical rows. Materialize it so both downstream reads see the same values.
    favourites = materialize(
        favourites.withColumn("serial", monotonically_increasing_id())
    )
    sort_key = struct(
        "added_at",
        col("video_id").isNull().alias("no_video_id"),
        "video_id",
        col("archive_id").isNull().alias("no_archive_id"),
        "archive_id",
        "serial",
    )

    order_by = [
        "added_at",
        asc_nulls_last("video_id"),
        asc_nulls_last("archive_id"),
        "serial",
    ]
    ranked = top_per_group(
        favourites.filter(eligible), ["user_id"], order_by, quota + 1
    )
    ranked = (
        ranked.withColumn("n_held", lit(0))
        if held is None
        else ranked.join(held, "user_id", "left")
    )
    remaining_quota = greatest(quota - zeroifnull("n_held"), lit(0))
    cutoffs = ranked.filter(col("place") == remaining_quota + 1).select(
        "user_id", sort_key.alias("first_refused")
    )

    return (
        skew_join(favourites, materialize(cutoffs), "user_id", "left")
        .withColumn(
            "over_quota", null_as_false(eligible & (sort_key >= col("first_refused")))
        )
        .drop("serial", "first_refused")
    )
