"""Editor-requested moves. Videos are never hard-deleted: eligible ones move between the live and archive tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by

from replaylake.functions.rules import (
    is_due_for_release,
    is_expired,
    null_as_false,
    invalid,
)
from replaylake.functions.times import timestamp_literal
from replaylake.operators.admission import reject_invalid, finalize_outcomes, is_pending
from replaylake.operators.joins import with_exists_flag, union_by_name, with_counts
from replaylake.operators.moves import (
    TO_ARCHIVE,
    TO_LIVE,
    MoveDirection,
    Tables,
    get_episode_ids,
    get_linked_ids,
    get_source_videos,
    move_videos,
    reject_move_conflicts,
    get_video_tables,
)
from replaylake.operators.request_batch import RequestBatch
from replaylake.policy import NOW
from replaylake.session import materialize
from replaylake.sources.requests import (
    parse_payloads,
    get_requested_ids,
    get_requests_by_kind,
    turn,
)
from replaylake.sources.schema import SHOWS
from replaylake.sources.snapshots import Draft, Snapshot, Source, open_site


def archive_requested_videos(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Process `delete_video` requests: archive expired videos and reject the other requests.

    Publishes the new snapshot with `archive_outcomes`. Returns each requested id with its `outcome`, its
    `code` and the number of link rows updated.
    """
    rules = {"not_expired": ~null_as_false(is_expired(now))}
    return _move_requested_videos(
        open_site(spark, source),
        output_dir,
        "delete_video",
        TO_ARCHIVE,
        rules,
        "archived",
    )


def restore_requested_videos(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
    only_on_time: bool = False,
) -> DataFrame:
    """Process `delete_archived` requests: restore videos due for release and reject the other requests.

    Publishes the new snapshot with `live_outcomes`. Returns each requested id with its `outcome`, its `code`
    and the number of link rows updated. Unlike the nightly release, this also restores episodes of archived shows.
    With `only_on_time`, a video is due only if it is released exactly at `now`.
    """
    is_due = (
        is_due_for_release(now) & (col("released_at") == timestamp_literal(now))
        if only_on_time
        else is_due_for_release(now)
    )
    rules = {"not_due": ~null_as_false(is_due)}
    return _move_requested_videos(
        open_site(spark, source),
        output_dir,
        "delete_archived",
        TO_LIVE,
        rules,
        "restored",
    )


def set_show_status(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Apply the latest valid `show_status` request for each show, and move its episodes.

    `ARCHIVE` archives all live episodes, expired or not. `ACTIVE` restores those due for release, unless they
    also belong to a show whose final status is archived. Publishes the new snapshot with `episode_outcomes` and
    `refused_show_status`. Returns each episode's `direction`, `outcome` and number of link rows updated.
    """
    site = open_site(spark, source)
    batch = RequestBatch(site, "show_status")
    if batch.is_handled:
        return batch.last_report
    input_tables = get_video_tables(site)
    requests = with_exists_flag(
        validate_status_changes(site),
        "show_id",
        site["shows"].select("show_id"),
        "known",
    )
    requests = materialize(reject_invalid(requests, {"unknown_show": ~col("known")}))
    latest_status = max_by("status", turn()).alias("new_status")
    changes = requests.filter(is_pending()).groupBy("show_id").agg(latest_status)
    shows = (
        site["shows"]
        .join(changes, "show_id", "left")
        .withColumn("status", coalesce("new_status", "status"))
    )

    def get_episodes(new_status: str, direction: MoveDirection) -> DataFrame:
        ids = get_episode_ids(
            input_tables, changes.filter(col("new_status") == new_status), direction
        )
        return get_source_videos(input_tables, direction).join(ids, "content_id")

    archived_show_episodes = get_episode_ids(
        input_tables, shows.filter(col("status") == "ARCHIVE"), TO_LIVE
    )
    candidates = [
        (TO_ARCHIVE, get_episodes("ARCHIVE", TO_ARCHIVE)),
        (
            TO_LIVE,
            get_episodes("ACTIVE", TO_LIVE)
            .filter(is_due_for_release(now))
            .join(archived_show_episodes, "content_id", "left_anti"),
        ),
    ]
    outcomes = union_by_name(
        reject_move_conflicts(videos, input_tables, direction).withColumn(
            "direction", lit(direction.name)
        )
        for direction, videos in candidates
    ).select("content_id", "direction", "outcome")

    is_moved = col("outcome") == "moved"
    with Draft(spark, output_dir, site) as draft:
        outcomes = draft.write(
            "episode_outcomes", outcomes.fillna({"outcome": "moved"})
        )
        tables, reports = input_tables, []
        for direction, _ in candidates:
            direction_outcomes = outcomes.filter(col("direction") == direction.name)
            tables = move_videos(tables, direction_outcomes.filter(is_moved), direction)
            reports.append(
                _with_link_total(direction_outcomes, input_tables, direction, is_moved)
            )
        return batch.close(
            draft, union_by_name(reports), {**tables, "shows": shows}, screened=requests
        )


def validate_status_changes(site: Snapshot) -> DataFrame:
    """Parse the `status` of each `show_status` request, and set an `outcome` on malformed or invalid ones."""
    fields = SHOWS.only("status")
    requests = parse_payloads(get_requests_by_kind(site, "show_status"), fields)
    return reject_invalid(
        requests, {"malformed": col("malformed"), "invalid": invalid(fields)}
    )


def _move_requested_videos(
    site: Snapshot,
    output_dir: str | None,
    kind: str,
    direction: MoveDirection,
    rules: dict[str, Column],
    success_outcome: str,
) -> DataFrame:
    batch = RequestBatch(site, kind)
    if batch.is_handled:
        return batch.last_report
    input_tables = get_video_tables(site)
    existing_videos = get_source_videos(input_tables, direction).withColumn(
        "exists", lit(True)
    )
    videos = get_requested_ids(site, kind, "content_id").join(
        existing_videos, "content_id", "left"
    )
    videos = reject_move_conflicts(
        reject_invalid(videos, {"unknown_video": col("exists").isNull(), **rules}),
        input_tables,
        direction,
    )
    outcomes = finalize_outcomes(videos, success_outcome).select(
        "content_id", "outcome", "code"
    )
    is_moved = col("outcome") == success_outcome
    with Draft(site.spark, output_dir, site) as draft:
        outcomes = draft.write(f"{direction.name}_outcomes", outcomes)
        report = _with_link_total(outcomes, input_tables, direction, is_moved)
        return batch.close(
            draft,
            report,
            move_videos(input_tables, outcomes.filter(is_moved), direction),
        )


def _with_link_total(
    outcomes: DataFrame, tables: Tables, direction: MoveDirection, is_moved: Column
) -> DataFrame:
    return with_counts(
        outcomes,
        "content_id",
        {"n_links": union_by_name(get_linked_ids(tables, direction).values())},
        only=is_moved,
    )
