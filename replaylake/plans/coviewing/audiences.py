"""User-video interactions, the shared input of the co-viewing jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from replaylake.operators.viewing_log import count_views_by_user_and_video
from replaylake.session import materialize
from replaylake.sources.snapshots import Snapshot


def build_interactions(site: Snapshot, *, count_rewatching: bool = False) -> DataFrame:
    """Return one row per user and watched video. `weight` is the view count if `count_rewatching`, otherwise 1."""
    weight = col("n_views") if count_rewatching else lit(1).cast("long")
    return materialize(
        count_views_by_user_and_video(site["viewings"]).select(
            "user_id", "content_id", weight.alias("weight")
        )
    )


def count_viewers_per_video(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("content_id").agg(count("*").alias("audience"))
