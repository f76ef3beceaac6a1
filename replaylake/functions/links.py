"""Column expressions for rows that reference a video by `video_id` or `archive_id`."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col


def content_id() -> Column:
    """Return the referenced video's id, which is stable across the live and archive tables."""
    return coalesce("video_id", "archive_id").alias("content_id")


def bad_reference() -> Column:
    """Return true unless exactly one of `video_id` and `archive_id` is set."""
    return col("video_id").isNull() == col("archive_id").isNull()
