"""Move videos between the live catalogue and the archive, preserving their ids and attributes."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from replaylake.operators.admission import reject_invalid, reject_duplicates
from replaylake.operators.joins import with_exists_flag, skew_join
from replaylake.operators.rewrites import update_where
from replaylake.sources.schema import ARCHIVED_VIDEOS, VIDEO_LINK_TABLES, VIDEOS, Table
from replaylake.sources.snapshots import Snapshot

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class MoveDirection:
    name: str
    origin: Table
    destination: Table


TO_ARCHIVE = MoveDirection("archive", VIDEOS, ARCHIVED_VIDEOS)
TO_LIVE = MoveDirection("live", ARCHIVED_VIDEOS, VIDEOS)


def get_video_tables(snapshot: Snapshot) -> Tables:
    """Return the six tables affected by a move."""
    tables = {
        name: snapshot[name]
        for name in (
            "videos",
            "archived_videos",
            "episodes",
            "favourites",
            "video_categories",
        )
    }
    return tables | {"viewings": snapshot.by_day("viewings")}


def get_source_videos(tables: Tables, direction: MoveDirection) -> DataFrame:
    """Return the source table of `direction`, with its id column renamed to `content_id`."""
    return tables[direction.origin.name].withColumnRenamed(
        direction.origin.id_column, "content_id"
    )


def get_episode_ids(
    tables: Tables, shows: DataFrame, direction: MoveDirection
) -> DataFrame:
    """Return the distinct `content_id`s that episodes of `shows` reference in the source table of `direction`."""
    episodes = skew_join(tables["episodes"], shows, "show_id", "left_semi")
    return episodes.select(
        col(direction.origin.id_column).alias("content_id")
    ).distinct()


def reject_move_conflicts(
    videos: DataFrame, tables: Tables, direction: MoveDirection
) -> DataFrame:
    """Reject videos whose id already exists in the destination or, when archiving, whose title does.

    If videos archived in the same batch share a title, the lowest id is accepted.
    """
    destination = tables[direction.destination.name]
    videos = with_exists_flag(
        videos,
        "content_id",
        destination.select(direction.destination.id_column),
        "id_is_taken",
    )
    videos = reject_invalid(videos, {"id_taken": col("id_is_taken")}).drop(
        "id_is_taken"
    )
    if direction is TO_ARCHIVE:
        return reject_duplicates(
            videos, ["title"], destination, ["content_id"], "title_taken"
        )
    return videos


def move_videos(tables: Tables, videos: DataFrame, direction: MoveDirection) -> Tables:
    """Return the tables from `get_video_tables` after moving each distinct `content_id` in `videos`."""
    source_col = direction.origin.id_column
    dest_col = direction.destination.id_column
    ids = videos.select(col("content_id").alias(source_col))
    source = tables[direction.origin.name]
    moved_videos = source.join(ids, source_col, "left_semi").withColumnRenamed(
        source_col, dest_col
    )
    return {
        direction.origin.name: source.join(ids, source_col, "left_anti"),
        direction.destination.name: tables[direction.destination.name].unionByName(
            moved_videos
        ),
        **{
            table.name: _repoint(tables[table.name], ids, source_col, dest_col)
            for table in VIDEO_LINK_TABLES
        },
    }


def get_linked_ids(tables: Tables, direction: MoveDirection) -> dict[str, DataFrame]:
    """For each link table, return one `content_id` per row that moving that video would update."""
    source_id = col(direction.origin.id_column)
    return {
        table.name: tables[table.name].select(source_id.alias("content_id"))
        for table in VIDEO_LINK_TABLES
    }


def _repoint(
    links: DataFrame, ids: DataFrame, source_col: str, dest_col: str
) -> DataFrame:
    flagged = with_exists_flag(links, source_col, ids, "moves")
    return update_where(
        flagged, col("moves"), {dest_col: col(source_col), source_col: None}
    ).drop("moves")
