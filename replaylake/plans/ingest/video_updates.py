"""Update live videos from JSON edit requests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from replaylake.operators.admission import finalize_outcomes
from replaylake.operators.folds import fold_in_order
from replaylake.operators.joins import union_by_name
from replaylake.operators.ordering import top_per_group
from replaylake.operators.request_batch import RequestBatch
from replaylake.operators.video_edits import (
    apply_edit,
    to_events,
    edit_result,
    null_video,
)
from replaylake.policy import NOW
from replaylake.session import materialize
from replaylake.sources.requests import (
    REQUEST_ORDER,
    latest_first,
    parse_payloads,
    get_requested_ids,
    get_requests_by_kind,
)
from replaylake.sources.schema import VIDEO_ATTRIBUTES
from replaylake.sources.snapshots import Draft, Source, open_site


def update_videos(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW
) -> DataFrame:
    """Apply `edit_video` requests in order, and publish `videos` with `refused_edit_video`.

    Each payload is a partial update. If the updated row fails validation, the previous row is retained.
    Returns each request's `outcome` and `code`, with the video's title and dates immediately after that request.
    """
    site = open_site(spark, source)
    batch = RequestBatch(site, "edit_video")
    if batch.is_handled:
        return batch.last_report
    requests = get_requests_by_kind(site, "edit_video")
    existing = site["videos"].withColumnRenamed("video_id", "content_id")
    edited_ids = get_requested_ids(site, "edit_video", "content_id")
    has_content_id = col("content_id").isNotNull()
    edit_history = _apply_edits_in_order(
        existing.join(edited_ids, "content_id"), requests.filter(has_content_id), now
    )
    results = finalize_outcomes(
        union_by_name(
            [edit_history, requests.filter(~has_content_id).select("request_id")]
        ),
        "unknown_video",
    )

    latest_versions = top_per_group(
        edit_history.filter(col("video").isNotNull()), ["content_id"], latest_first(), 1
    )
    videos = existing.join(edited_ids, "content_id", "left_anti").unionByName(
        latest_versions.select("content_id", "video.*")
    )
    report = results.select(
        "request_id",
        "outcome",
        "code",
        "video.title",
        "video.released_at",
        "video.expires_at",
    )
    rejected = results.filter(col("outcome") != "applied")
    with Draft(spark, output_dir, site) as draft:
        tables = {"videos": videos.withColumnRenamed("content_id", "video_id")}
        return batch.close(draft, report, tables, screened=rejected)


def _apply_edits_in_order(
    videos: DataFrame, requests: DataFrame, now: datetime
) -> DataFrame:
    """Return each request's `outcome` and resulting `video`. Existing rows have a null request id, so sort first."""

    def apply_event(state: Column, event: Column) -> Column:
        existing_state = edit_result(lit(None), event["values"])
        return when(event["request_id"].isNull(), existing_state).otherwise(
            apply_edit(state["video"], event, now)
        )

    events = materialize(
        union_by_name(
            [
                to_events(videos),
                to_events(parse_payloads(requests, VIDEO_ATTRIBUTES), "malformed"),
            ]
        )
    )
    replayed = fold_in_order(
        events,
        "content_id",
        REQUEST_ORDER,
        edit_result(lit(None), null_video()),
        apply_event,
    )
    return replayed.filter(col("request_id").isNotNull()).select(
        "content_id", *REQUEST_ORDER, "state.*"
    )
