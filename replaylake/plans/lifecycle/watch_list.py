"""Maintain favourites as a watch list by removing videos once they are watched."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc,
    lit,
    size,
    struct,
    when,
)

from replaylake.functions.links import content_id
from replaylake.functions.rules import first_match, rejection_code
from replaylake.functions.times import timestamp_literal
from replaylake.operators.folds import fold_in_order, bind_once
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.ordering import with_preceding_aggregates
from replaylake.operators.quota import favourites_held
from replaylake.policy import FAVOURITE_QUOTA
from replaylake.session import materialize, materialize_as_table
from replaylake.sources.schema import FAVOURITES
from replaylake.sources.snapshots import Draft, Source, open_site

_USER_VIDEO_KEY = ["user_id", "content_id"]


def clear_watched_favourites(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    quota: int = FAVOURITE_QUOTA
) -> DataFrame:
    """Remove favourites that the user has since watched, and publish the remaining ones.

    Favourites and viewings are processed in arrival order, viewings first on a tie. A favourite is permanently rejected
    if the user already has `quota` favourites when it is added. Returns every row with an outcome of `kept`, `removed`
    (with `removed_at`) or `quota`. Removed and rejected rows are appended to `cleared_favourites`.

    A favourite's removal time is independent of other favourites, so only users with more rows than the quota
    need a sequential fold, and viewings are excluded from it.
    """
    site = open_site(spark, source)
    favourites = materialize(_with_removal_times(site["favourites"], site["viewings"]))
    over_quota_users = materialize_as_table(
        favourites_held(favourites).filter(col("n_held") > quota).select("user_id")
    )
    quota_checked = _enforce_quota_in_order(
        skew_join(favourites, over_quota_users, "user_id", "left_semi"), quota
    )

    outcome = first_match(
        {"quota": col("refused"), "removed": col("removed_at").isNotNull()}, "kept"
    )
    removed_at = when(col("outcome") == "removed", col("removed_at")).alias(
        "removed_at"
    )
    outcomes = union_by_name(
        [skew_join(favourites, over_quota_users, "user_id", "left_anti"), quota_checked]
    ).withColumn("outcome", outcome)
    outcomes = materialize(
        outcomes.select(*FAVOURITES.columns, "outcome", rejection_code(), removed_at)
    )
    is_kept = col("outcome") == "kept"
    with Draft(spark, output_dir, site) as draft:
        draft.write_all(
            {"favourites": outcomes.filter(is_kept)},
            append={"cleared_favourites": outcomes.filter(~is_kept)},
        )
    return outcomes


def _with_removal_times(favourites: DataFrame, viewings: DataFrame) -> DataFrame:
    """Add `removed_at`: the time of the user's first viewing of the video after the favourite was added."""
    favourites = favourites.select("*", content_id(), col("added_at").alias("moment"))
    viewings = viewings.select(
        "user_id", content_id(), "logged_at", col("logged_at").alias("moment")
    )
    timeline = union_by_name(
        [
            favourites,
            skew_join(
                viewings,
                favourites.select(_USER_VIDEO_KEY).distinct(),
                _USER_VIDEO_KEY,
                "left_semi",
            ),
        ]
    )
    descending_order = [desc("moment"), asc_nulls_first("logged_at")]
    with_next_viewing = with_preceding_aggregates(
        materialize(timeline),
        _USER_VIDEO_KEY,
        descending_order,
        latest={"removed_at": col("logged_at")},
    )
    return with_next_viewing.filter(col("logged_at").isNull()).select(
        *FAVOURITES.columns, "removed_at"
    )


def _enforce_quota_in_order(favourites: DataFrame, quota: int) -> DataFrame:
    """Flag favourites over the quota as `refused`. The fold state tracks each active favourite's removal time."""

    def build_state(end_times: Column, is_rejected: bool) -> Column:
        return struct(end_times.alias("ends"), lit(is_rejected).alias("refused"))

    def update_state(state: Column, row: Column) -> Column:
        new_end_time = array(
            coalesce(row["removed_at"], timestamp_literal(datetime.max))
        )

        def apply_quota(end_times: Column) -> Column:
            return when(
                size(end_times) >= quota, build_state(end_times, True)
            ).otherwise(build_state(concat(end_times, new_end_time), False))

        return bind_once(
            F.filter(state["ends"], lambda end_time: end_time > row["added_at"]),
            apply_quota,
        )

    order_by = ["added_at", asc_nulls_last("video_id"), asc_nulls_last("archive_id")]
    initial_state = build_state(array().cast("array<timestamp_ntz>"), False)
    folded = fold_in_order(
        favourites,
        "user_id",
        order_by,
        initial_state,
        update_state,
        rows_per_segment=4096,
    )
    return folded.select(*favourites.columns, "state.refused")
