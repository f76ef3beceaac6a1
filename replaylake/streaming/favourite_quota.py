"""Streaming enforcement of the per-user favourites quota."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from replaylake.functions.times import timestamp_literal
from replaylake.operators.joins import union_by_name
from replaylake.operators.quota import apply_quota, favourites_held
from replaylake.policy import FAVOURITE_QUOTA, FAVOURITES_STREAMED_FROM, REFUSAL_CODES
from replaylake.session import new_checkpoint_path, run_concurrently
from replaylake.sources.schema import FAVOURITES
from replaylake.sources.snapshots import Draft, Source, load_latest_snapshot, open_site
from replaylake.streaming.buckets import Buckets, size_buckets
from replaylake.streaming.exactly_once import publish_batches
from replaylake.streaming.replay import MIN_DELIVERIES, ReplayFeed, replay

_FAVOURITE_SCHEMA = (
    "user_id bigint, video_id bigint, archive_id bigint, added_at timestamp_ntz"
)
_TABLE_SCHEMAS = {
    "accepted_favourites": _FAVOURITE_SCHEMA,
    "refused_favourites": f"{_FAVOURITE_SCHEMA}, code int",
}


def start_favourite_quota(
    favourites: DataFrame,
    stored: DataFrame,
    output_dir: str,
    *,
    quota: int = FAVOURITE_QUOTA,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each row to `accepted_favourites`, or to `refused_favourites` with a refusal code.

    Per-user counts are initialized from `stored` and maintained in `favourites_held`, bucketed by user. Using a table
    instead of Spark's state store means counts never expire, and a burst from one user is distributed across tasks.
    """

    def initialize_state(draft: Draft) -> None:
        size_buckets(draft, favourites_held(stored))
        Buckets.by_hash(draft, "favourites_held", "user_id").write(
            draft, favourites_held(stored)
        )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        state = Buckets.by_hash(draft, "favourites_held", "user_id")
        bucket_ids = state.touched_by(batch)
        counts = state.read(draft, bucket_ids)
        flagged = apply_quota(batch, held=counts, quota=quota)
        accepted = flagged.filter(~col("over_quota")).select(*FAVOURITES.columns)
        refused = flagged.filter("over_quota").select(
            *FAVOURITES.columns, lit(REFUSAL_CODES["quota"]).alias("code")
        )
        counts = (
            counts.unionByName(favourites_held(accepted))
            .groupBy("user_id")
            .agg(F.sum("n_held").alias("n_held"))
        )
        append = partial(
            draft.write_all,
            append={"accepted_favourites": accepted, "refused_favourites": refused},
        )
        run_concurrently(
            draft.spark, [append, partial(state.write, draft, counts, bucket_ids)]
        )

    return publish_batches(
        favourites,
        output_dir,
        _TABLE_SCHEMAS,
        process_batch,
        prepare=initialize_state,
        every=every,
    )


def stream_favourite_quota(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    streamed_from: datetime = FAVOURITES_STREAMED_FROM,
    quota: int = FAVOURITE_QUOTA,
    deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay favourites added at or after `streamed_from` through the quota, using earlier ones as initial state.

    Returns the stored, accepted and refused counts and the first refusal time for each user with a streamed row.
    """
    output_dir = output_dir or new_checkpoint_path(spark)
    favourites = open_site(spark, source)["favourites"]
    is_streamed = col("added_at") >= timestamp_literal(streamed_from)
    stored = favourites.filter(~is_streamed)
    feed = ReplayFeed(
        favourites.filter(is_streamed), "added_at", f"{output_dir}/_feed", deliveries
    )
    replay(
        [feed],
        partial(start_favourite_quota, feed.stream, stored, output_dir, quota=quota),
    )

    snapshot = load_latest_snapshot(spark, output_dir)
    is_refused = col("code").isNotNull()
    return (
        union_by_name([snapshot["accepted_favourites"], snapshot["refused_favourites"]])
        .groupBy("user_id")
        .agg(
            count_if(~is_refused).alias("n_accepted"),
            count_if(is_refused).alias("n_refused"),
            F.min(when(is_refused, col("added_at"))).alias("first_refused_at"),
        )
        .join(favourites_held(stored), "user_id", "left")
        .select(
            "user_id",
            zeroifnull("n_held").alias("n_stored"),
            "n_accepted",
            "n_refused",
            "first_refused_at",
        )
    )
