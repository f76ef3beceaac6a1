"""Streaming top videos per category: the most viewed live videos over a sliding two-week window."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_diff, desc, lit
from pyspark.sql.streaming import StreamingQuery

from replaylake.functions.rules import is_future_viewing
from replaylake.functions.times import timestamp_literal, to_date
from replaylake.operators.joins import union_by_name
from replaylake.operators.ordering import top_per_group
from replaylake.policy import POPULARITY_PERIOD, VIDEOS_PER_CATEGORY
from replaylake.session import new_checkpoint_path, materialize_as_table
from replaylake.sources.snapshots import (
    Draft,
    Snapshot,
    Source,
    load_latest_snapshot,
    open_site,
)
from replaylake.streaming.buckets import Buckets, size_buckets
from replaylake.streaming.exactly_once import (
    get_latest_arrival_time,
    deduplicate_batch,
    publish_batches,
)
from replaylake.streaming.replay import MIN_DELIVERIES, ReplayFeed, replay

_TABLE_SCHEMAS = {
    "top_videos": "category_id bigint, place int, video_id bigint, n_views bigint",
    "video_days": "video_id bigint, view_day date, n_views bigint",
}


def start_top_videos(
    viewings: DataFrame,
    site: Snapshot,
    output_dir: str,
    *,
    k: int = VIDEOS_PER_CATEGORY,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that refreshes `top_videos` after every micro-batch.

    The window ends on the day of the latest arrival. `video_days` stores daily counts for the window only, so late
    viewings within the window are always counted, and days that fall outside it are evicted from the state.

    Counts only increase within a day, so only videos in the buckets affected by a batch can overtake the current top
    k. All videos are re-ranked when the window advances, and in the first batch after startup, as `site` may be newer.
    """
    category_videos = site["video_categories"].join(
        site["categories"], "category_id", "left_semi"
    )
    category_videos = (
        category_videos.select("category_id", "video_id")
        .distinct()
        .join(site["videos"], "video_id", "left_semi")
    )
    category_videos, last_ranked_date = materialize_as_table(category_videos), None

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        nonlocal last_ranked_date
        new_views = deduplicate_batch(batch_df, draft).filter(~is_future_viewing())
        new_views = new_views.select(
            "video_id", to_date("viewed_at").alias("view_day"), lit(1).alias("n_views")
        ).dropna()
        window_end, state = get_latest_arrival_time(draft).date(), Buckets.by_hash(
            draft, "video_days", "video_id"
        )
        affected_buckets = (
            state.touched_by(new_views)
            if window_end == last_ranked_date
            else list(range(draft.notes["n_buckets"]))
        )

        daily_views = union_by_name([state.read(draft, affected_buckets), new_views])
        daily_views = daily_views.filter(
            date_diff(to_date(timestamp_literal(window_end)), "view_day")
            < POPULARITY_PERIOD.days
        )
        state.write(
            draft,
            daily_views.groupBy("video_id", "view_day").agg(
                F.sum("n_views").alias("n_views")
            ),
            affected_buckets,
        )
        totals = (
            state.read(draft, affected_buckets)
            .groupBy("video_id")
            .agg(F.sum("n_views").alias("n_views"))
        )
        candidates = union_by_name(
            [
                totals.join(category_videos, "video_id"),
                draft["top_videos"].filter(~state.bucket.isin(affected_buckets)),
            ]
        )
        top_videos = top_per_group(
            candidates, ["category_id"], [desc("n_views"), "video_id"], k
        )
        draft.write(
            "top_videos",
            top_videos.select("category_id", "place", "video_id", "n_views"),
        )
        last_ranked_date = window_end

    events, prepare = viewings.drop("archive_id", "user_id"), partial(
        size_buckets, keys=site["videos"]
    )
    return publish_batches(
        events, output_dir, _TABLE_SCHEMAS, process_batch, prepare=prepare, every=every
    )


def stream_category_top_videos(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay the viewings and return the final top videos for each category."""
    output_dir = output_dir or new_checkpoint_path(spark)
    site = open_site(spark, source)
    feed = ReplayFeed(site["viewings"], "logged_at", f"{output_dir}/_feed", deliveries)
    replay([feed], partial(start_top_videos, feed.stream, site, output_dir))
    return load_latest_snapshot(spark, output_dir)["top_videos"]
