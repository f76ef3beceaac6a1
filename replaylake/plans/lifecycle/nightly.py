"""Nightly jobs that archive expired videos and publish videos due for release."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from replaylake.functions.rules import is_available, is_expired, too_short
from replaylake.functions.times import timestamp_literal, to_date, midnights_between
from replaylake.operators.admission import reject_invalid
from replaylake.operators.joins import count_rows, with_exists_flag, with_counts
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
from replaylake.policy import LAST_RUN, NOW, REFUSAL_CODES
from replaylake.session import new_checkpoint_path
from replaylake.sources.snapshots import (
    Draft,
    Snapshot,
    Source,
    load_latest_snapshot,
    open_site,
)

_LINK_COUNT_COLUMNS = {
    "viewings": "n_viewings",
    "episodes": "n_episodes",
    "favourites": "n_favourites",
    "video_categories": "n_categories",
}
_NIGHTS_SCHEMA = "night date, n_archived bigint, n_published bigint, n_live bigint, n_live_viewings bigint"


def archive_expired_videos(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Move every expired live video to the archive, repoint its links and publish the new snapshot.

    Returns each expired video with its `outcome` and updated row count per link table. A video stays live if its
    id or title already exists in the archive. The outcomes are also published as `purge_outcomes`.
    """
    site = open_site(spark, source)
    tables = get_video_tables(site)
    with Draft(spark, output_dir, site) as draft:
        outcomes = draft.write("purge_outcomes", _get_purge_outcomes(tables, now))
        draft.write_all(
            move_videos(
                tables, outcomes.filter(col("outcome") == "archived"), TO_ARCHIVE
            )
        )
    return _with_link_counts(outcomes, tables, TO_ARCHIVE, "archived")


def publish_due_videos(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
    only_on_time: bool = False,
) -> DataFrame:
    """Move archived videos due for release to the live table, repoint their links and publish the new snapshot.

    Returns each due video with its `outcome` and updated row count per link table. Episodes of archived shows,
    videos whose replay window is too short and ids that are already live are not moved. The outcomes are also
    published as `release_outcomes`. With `only_on_time`, releases earlier than `now` are not backfilled.
    """
    site = open_site(spark, source)
    tables = get_video_tables(site)
    with Draft(spark, output_dir, site) as draft:
        outcomes = draft.write(
            "release_outcomes",
            _get_release_outcomes(tables, site["shows"], now, only_on_time),
        )
        draft.write_all(
            move_videos(tables, outcomes.filter(col("outcome") == "published"), TO_LIVE)
        )
    return _with_link_counts(outcomes, tables, TO_LIVE, "published")


def nightly_catch_up(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    last_run: datetime = LAST_RUN,
    now: datetime = NOW,
) -> DataFrame:
    """Run the purge and then the release for every midnight after `last_run`, up to `now`.

    Each night is published as a separate snapshot and marked complete in the same commit. A restart resumes
    from the first unprocessed night. Returns the `nights` table of per-night metrics.
    """
    output_dir = output_dir or new_checkpoint_path(spark)
    site = load_latest_snapshot(spark, output_dir)
    if site and "night" in site.notes:
        last_run = datetime.fromisoformat(site.notes["night"])
    else:
        site = open_site(spark, source)
    for night in midnights_between(last_run, now):
        site = _run_nightly_batch(site, output_dir, night)
    return (
        site["nights"]
        if "nights" in site
        else spark.createDataFrame([], _NIGHTS_SCHEMA)
    )


def _run_nightly_batch(site: Snapshot, output_dir: str, night: datetime) -> Snapshot:
    """Purge and release in one rewrite. Viewings are partitioned by day, so later runs reuse unchanged partitions."""
    tables = get_video_tables(site)
    with Draft(site.spark, output_dir, site, by_day=["viewings"]) as draft:
        archived = draft.write(
            "purge_outcomes", _get_purge_outcomes(tables, night)
        ).filter(col("outcome") == "archived")
        purged_tables = move_videos(tables, archived, TO_ARCHIVE)
        release_outcomes = draft.write(
            "release_outcomes",
            _get_release_outcomes(purged_tables, site["shows"], night),
        )
        published = release_outcomes.filter(col("outcome") == "published")
        draft.write_all(move_videos(purged_tables, published, TO_LIVE))
        count_sources = {
            "n_archived": archived,
            "n_published": published,
            "n_live": draft["videos"],
            "n_live_viewings": draft["viewings"].filter(col("video_id").isNotNull()),
        }
        draft.append(
            "nights",
            count_rows(count_sources).select(
                to_date(timestamp_literal(night)).alias("night"), "*"
            ),
        )
        draft.notes["night"] = night.isoformat()
    return draft


def _get_purge_outcomes(tables: Tables, now: datetime) -> DataFrame:
    videos = reject_move_conflicts(
        get_source_videos(tables, TO_ARCHIVE).filter(is_expired(now)),
        tables,
        TO_ARCHIVE,
    )
    return videos.select("content_id", "outcome").fillna({"outcome": "archived"})


def _get_release_outcomes(
    tables: Tables, shows: DataFrame, now: datetime, only_on_time: bool = False
) -> DataFrame:
    videos = get_source_videos(tables, TO_LIVE).filter(is_available(now))
    if only_on_time:
        videos = videos.filter(col("released_at") == timestamp_literal(now))
    archived_show_episodes = get_episode_ids(
        tables, shows.filter(col("status") == "ARCHIVE"), TO_LIVE
    )
    videos = with_exists_flag(
        videos, "content_id", archived_show_episodes, "is_withheld"
    )
    videos = reject_invalid(
        videos, {"show_archived": col("is_withheld"), "too_short": too_short()}
    )
    code = when(col("outcome") == "too_short", REFUSAL_CODES["not_due"])
    videos = reject_move_conflicts(videos, tables, TO_LIVE)
    return videos.select("content_id", "outcome", code.alias("code")).fillna(
        {"outcome": "published"}
    )


def _with_link_counts(
    outcomes: DataFrame, tables: Tables, direction: MoveDirection, success_outcome: str
) -> DataFrame:
    count_sources = {
        _LINK_COUNT_COLUMNS[name]: ids
        for name, ids in get_linked_ids(tables, direction).items()
    }
    report = with_counts(
        outcomes, "content_id", count_sources, only=col("outcome") == success_outcome
    )
    return report.withColumnRenamed("content_id", direction.origin.id_column)
