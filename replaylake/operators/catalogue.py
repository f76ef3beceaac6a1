"""A unified catalogue view over the live and archived video tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from replaylake.functions.links import content_id
from replaylake.functions.rules import is_due_for_release, null_as_false
from replaylake.functions.times import timestamp_literal
from replaylake.operators.joins import with_exists_flag, skew_join
from replaylake.sources.snapshots import Snapshot

# Availability labels shown on the site, for live and for archived videos.
LIVE_STATUS = "DISPONIBLE"
ARCHIVED_STATUS = "INDISPONIBLE"

# Video columns displayed in listings and suggestions.
CARD_COLUMNS = (
    "title",
    "description",
    "duration_min",
    "origin_country",
    "multilingual",
)


def get_catalogue_rows(snapshot: Snapshot) -> DataFrame:
    """Return all live and archived video rows with `content_id` and `status`. An id in both tables appears twice."""
    return _union_live_and_archived(snapshot["videos"], snapshot["archived_videos"])


def build_catalogue(snapshot: Snapshot) -> DataFrame:
    """Return one row per `content_id`, preferring the live row when an id is in both tables."""
    live_ids = snapshot["videos"].select(col("video_id").alias("archive_id"))
    return _union_live_and_archived(
        snapshot["videos"],
        snapshot["archived_videos"].join(live_ids, "archive_id", "left_anti"),
    )


def get_video_status_flags(snapshot: Snapshot) -> DataFrame:
    """Return one row per `content_id`, with `is_live` and `is_archived` flags."""
    return (
        get_catalogue_rows(snapshot)
        .groupBy("content_id")
        .agg(
            bool_or(col("status") == LIVE_STATUS).alias("is_live"),
            bool_or(col("status") == ARCHIVED_STATUS).alias("is_archived"),
        )
    )


def get_archive_exempt_ids(snapshot: Snapshot, now: datetime) -> DataFrame:
    """Return the ids that are exempt from the archive's validation rule for new rows.

    These are the videos awaiting the next nightly release and the episodes of archived shows.
    """
    archived_show_episodes = skew_join(
        snapshot["episodes"],
        snapshot["shows"].filter(col("status") == "ARCHIVE"),
        "show_id",
        "left_semi",
    )
    archive = with_exists_flag(
        snapshot["archived_videos"],
        "archive_id",
        archived_show_episodes.select("archive_id").distinct(),
        "withdrawn",
    )
    return (
        archive.filter(null_as_false(is_due_for_release(now)) | col("withdrawn"))
        .select("archive_id")
        .distinct()
    )


def get_videos_released_since(snapshot: Snapshot, start: datetime) -> DataFrame:
    """Return the live videos released at or after `start`."""
    return snapshot["videos"].filter(col("released_at") >= timestamp_literal(start))


def get_content_categories(snapshot: Snapshot) -> DataFrame:
    """Return the distinct (`content_id`, `category_id`) pairs whose category exists."""
    return (
        snapshot["video_categories"]
        .select(content_id(), "category_id")
        .filter(col("content_id").isNotNull())
        .join(snapshot["categories"], "category_id", "left_semi")
        .distinct()
    )


def get_dated_episodes(snapshot: Snapshot) -> DataFrame:
    """Return each show's distinct episodes that have a release time, with their dates and `status`."""
    dated_videos = build_catalogue(snapshot).filter(col("released_at").isNotNull())
    episodes = snapshot["episodes"].select("show_id", content_id()).distinct()
    return episodes.join(
        dated_videos.select("content_id", "released_at", "expires_at", "status"),
        "content_id",
    )


def _union_live_and_archived(live: DataFrame, archived: DataFrame) -> DataFrame:
    live = live.withColumnRenamed("video_id", "content_id").withColumn(
        "status", lit(LIVE_STATUS)
    )
    archived = archived.withColumnRenamed("archive_id", "content_id").withColumn(
        "status", lit(ARCHIVED_STATUS)
    )
    return live.unionByName(archived)
