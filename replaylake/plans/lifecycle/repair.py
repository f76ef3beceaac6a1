"""Repair stale references left by interrupted video moves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from replaylake.functions.links import bad_reference, content_id
from replaylake.operators.catalogue import get_video_status_flags
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.moves import get_video_tables
from replaylake.operators.rewrites import update_where
from replaylake.sources.schema import VIDEO_LINK_TABLES
from replaylake.sources.snapshots import Draft, Source, open_site

_VIDEO_COLUMNS = ("video_id", "archive_id")


def repoint_stale_references(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Repair links that reference the wrong video table (live or archive), and publish the new snapshot.

    Returns `stale_links`: per table and video, the column its id was `moved_to` and the updated row count.
    Links with both ids set or neither, and videos that exist in both tables or neither, are skipped.
    The small set of stale ids is computed first to avoid joining the viewing log to the whole catalogue.
    """
    site = open_site(spark, source)
    table_names = [table.name for table in VIDEO_LINK_TABLES]
    links = union_by_name(
        site[name]
        .filter(~bad_reference())
        .select(lit(name).alias("table_name"), *_VIDEO_COLUMNS)
        for name in table_names
    )
    unambiguous_videos = get_video_status_flags(site).filter(
        col("is_live") != col("is_archived")
    )
    stale_links = (
        links.groupBy(
            "table_name", content_id(), col("video_id").isNotNull().alias("points_live")
        )
        .agg(count("*").alias("n_rows"))
        .join(unambiguous_videos, "content_id")
        .filter(col("points_live") != col("is_live"))
        .withColumn(
            "moved_to", when(col("is_live"), "video_id").otherwise("archive_id")
        )
    )
    tables = get_video_tables(site)
    with Draft(spark, output_dir, site) as draft:
        stale_links = draft.write(
            "stale_links",
            stale_links.select("table_name", "content_id", "moved_to", "n_rows"),
        )
        draft.write_all(
            {
                name: _swap_ids(
                    tables[name], stale_links.filter(col("table_name") == name)
                )
                for name in table_names
            }
        )
    return stale_links


def _swap_ids(links: DataFrame, stale_links: DataFrame) -> DataFrame:
    stale_keys = [
        when(col("moved_to") != column, col("content_id")).alias(column)
        for column in _VIDEO_COLUMNS
    ]
    flagged = skew_join(
        links,
        stale_links.select(*stale_keys, lit(True).alias("is_stale")),
        _VIDEO_COLUMNS,
        "left",
        nulls_match=True,
    )
    return update_where(
        flagged,
        col("is_stale"),
        {"video_id": col("archive_id"), "archive_id": col("video_id")},
    )
