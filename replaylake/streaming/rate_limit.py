"""Streaming enforcement of the viewing rate limit.

The limit applies in event-time order, but viewings arrive out of order. Each one is buffered until the watermark
passes it, then processed by the same operator as in the batch jobs. Besides the IDs kept for deduplication, the only
state is the `waiting_viewings` buffer and the `recent_viewings` accepted in the minute before it.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import StreamingQuery

from replaylake.functions.rules import is_future_viewing
from replaylake.functions.times import timestamp_literal
from replaylake.operators.admission import reject_invalid, finalize_outcomes, is_pending
from replaylake.operators.rate_limit import apply_rate_limit
from replaylake.policy import RATE_PERIOD
from replaylake.session import new_checkpoint_path, materialize_as_table
from replaylake.sources.snapshots import (
    Draft,
    Snapshot,
    Source,
    load_latest_snapshot,
    open_site,
)
from replaylake.streaming.exactly_once import (
    get_latest_arrival_time,
    deduplicate_batch,
    publish_batches,
)
from replaylake.streaming.replay import MIN_DELIVERIES, ReplayFeed, replay

ALLOWED_LATENESS = timedelta(minutes=10)

_TABLE_SCHEMAS = {
    "decisions": "view_id bigint, outcome string, code int",
    "waiting_viewings": "view_id bigint, user_id bigint, viewed_at timestamp_ntz, outcome string",
    "recent_viewings": "user_id bigint, viewed_at timestamp_ntz",
}


def start_rate_limit(
    viewings: DataFrame,
    output_dir: str,
    *,
    patience: timedelta = ALLOWED_LATENESS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each viewing's outcome to `decisions`: `future`, `late`, `rate_limit` or `accepted`.

    A viewing is late if it arrives more than `patience` after its event time. For a lagging source, lateness is
    measured against the latest arrival time across all sources. Only accepted viewings count towards the limit.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        rules = {
            "future": is_future_viewing(),
            "accepted": col("user_id").isNull() | col("viewed_at").isNull(),
            "late": greatest(
                "logged_at", timestamp_literal(get_latest_arrival_time(draft))
            )
            > col("viewed_at") + patience,
        }
        incoming = reject_invalid(deduplicate_batch(batch, draft), rules).drop(
            "logged_at"
        )
        if not incoming.isEmpty():
            watermark = get_latest_arrival_time(draft) - patience
            # Keep the batch first in the union so the work runs in this stream's session, whose config is isolated.
            _process_ready_attempts(
                incoming.unionByName(draft["waiting_viewings"]),
                watermark,
                watermark - RATE_PERIOD,
                draft,
            )

    return publish_batches(
        viewings.drop("video_id", "archive_id"),
        output_dir,
        _TABLE_SCHEMAS,
        process_batch,
        every=every,
    )


def finish_rate_limit(spark: SparkSession, output_dir: str) -> Snapshot:
    """Flush buffered viewings after the stream ends. Those accepted still count towards the limit if it resumes."""
    with Draft(spark, output_dir, load_latest_snapshot(spark, output_dir)) as draft:
        _process_ready_attempts(
            draft["waiting_viewings"], datetime.max, datetime.min, draft
        )
    return draft


def stream_view_rate_limit(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay the viewings through the rate limit, and return each `view_id` with its `outcome` and `code`."""
    output_dir = output_dir or new_checkpoint_path(spark)
    feed = ReplayFeed(
        open_site(spark, source)["viewings"],
        "logged_at",
        f"{output_dir}/_feed",
        deliveries,
    )
    replay([feed], partial(start_rate_limit, feed.stream, output_dir))
    return finish_rate_limit(spark, output_dir)["decisions"]


def _process_ready_attempts(
    attempts: DataFrame, watermark: datetime, retention_cutoff: datetime, draft: Draft
) -> None:
    """Buffer pending attempts with an event time at or after `watermark`, and write decisions for the rest."""
    should_buffer = is_pending() & (col("viewed_at") >= timestamp_literal(watermark))
    history = draft["recent_viewings"]
    flagged = apply_rate_limit(
        attempts.filter(~should_buffer), eligible=is_pending(), stored=history
    )
    decisions = finalize_outcomes(
        reject_invalid(flagged, {"rate_limit": col("over_limit")})
    )

    # State only needs the last few minutes of attempts minus those over the limit, so the subtraction stays small.
    is_recent = col("viewed_at") >= timestamp_literal(retention_cutoff)
    recent_attempts = materialize_as_table(attempts.filter(is_pending() & is_recent))
    refused = flagged.filter(col("over_limit") & is_recent).select(*history.columns)
    accepted = (
        recent_attempts.filter(~should_buffer)
        .select(*history.columns)
        .exceptAll(refused)
    )
    draft.write_all(
        {
            "waiting_viewings": recent_attempts.filter(should_buffer),
            "recent_viewings": history.filter(is_recent).unionByName(accepted),
        },
        append={"decisions": decisions.select("view_id", "outcome", "code")},
    )
