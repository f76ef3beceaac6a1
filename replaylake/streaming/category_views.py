"""Streaming view counts per category, over a two-week window that slides daily."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, when
from pyspark.sql.streaming import StreamingQuery

from replaylake.functions.links import content_id
from replaylake.functions.rules import null_as_false
from replaylake.functions.times import (
    to_date,
    following_days,
    start_of_day,
    period_index,
)
from replaylake.operators.joins import skew_join
from replaylake.policy import POPULARITY_PERIOD
from replaylake.session import (
    new_checkpoint_path,
    materialize,
    materialize_as_table,
    run_concurrently,
)
from replaylake.sources.snapshots import (
    Draft,
    Snapshot,
    Source,
    load_latest_snapshot,
    open_site,
)
from replaylake.streaming.buckets import Buckets
from replaylake.streaming.exactly_once import publish_batches
from replaylake.streaming.replay import MIN_DELIVERIES, ReplayFeed, replay

ALLOWED_LATENESS = timedelta(hours=24)

_TABLE_SCHEMAS = {
    "window_counts": "window_end timestamp_ntz, category_name string, n_views bigint",
    "dropped_viewings": "day date, n_dropped bigint",
}


def start_category_views(
    viewings: DataFrame,
    site: Snapshot,
    output_dir: str,
    *,
    patience: timedelta = ALLOWED_LATENESS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that incrementally updates `window_counts`, including windows that are still open.

    Viewings with a null or future timestamp, or that arrive more than `patience` after their event time, are dropped
    and counted by arrival date in `dropped_viewings`. All others are included, regardless of arrival order.

    Each batch is pre-aggregated by video and day. Category and sliding-window counts are derived from those
    aggregates, which avoids joining individual viewings or exploding each one into fourteen windows.
    """
    is_valid = null_as_false(
        col("viewed_at").between(col("logged_at") - patience, col("logged_at"))
    )
    day = to_date(when(is_valid, col("viewed_at")).otherwise(col("logged_at")))
    category_links = materialize_as_table(_count_category_links(site))

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        grouped = batch.groupBy(
            day.alias("day"),
            is_valid.alias("kept"),
            when(is_valid, content_id()).alias("content_id"),
        )
        daily_counts = materialize(grouped.agg(count("*").alias("n_rows")))
        deltas = {
            "window_counts": materialize(
                _aggregate_by_window(
                    skew_join(daily_counts, category_links, "content_id")
                )
            ),
            "dropped_viewings": daily_counts.filter(~col("kept")).select(
                "day", col("n_rows").alias("n_dropped")
            ),
        }
        run_concurrently(
            draft.spark,
            [partial(_upsert_counts, draft, name, df) for name, df in deltas.items()],
        )

    return publish_batches(
        viewings, output_dir, _TABLE_SCHEMAS, process_batch, every=every
    )


def stream_category_views(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay the viewings and return view counts per category name for the two weeks before each midnight."""
    output_dir = output_dir or new_checkpoint_path(spark)
    site = open_site(spark, source)
    feed = ReplayFeed(site["viewings"], "logged_at", f"{output_dir}/_feed", deliveries)
    replay([feed], partial(start_category_views, feed.stream, site, output_dir))
    return load_latest_snapshot(spark, output_dir)["window_counts"]


def _count_category_links(site: Snapshot) -> DataFrame:
    return (
        skew_join(site["video_categories"], site["videos"], "video_id", "left_semi")
        .transform(skew_join, site["categories"], "category_id")
        .groupBy(content_id(), "category_name")
        .agg(count("*").alias("n_links"))
    )


def _aggregate_by_window(daily_counts: DataFrame) -> DataFrame:
    return (
        daily_counts.groupBy("day", "category_name")
        .agg(F.sum(col("n_rows") * col("n_links")).alias("n_views"))
        .withColumn(
            "closing_day", explode(following_days("day", POPULARITY_PERIOD.days))
        )
        .groupBy(start_of_day("closing_day").alias("window_end"), "category_name")
        .agg(F.sum("n_views").alias("n_views"))
    )


def _upsert_counts(draft: Draft, name: str, increases: DataFrame) -> None:
    """Add deltas to a table stored in two-week buckets. The first column must be a time and the last a count."""
    time_col, *other_keys, count_col = increases.columns
    table = Buckets(name, period_index(start_of_day(time_col), POPULARITY_PERIOD))
    if bucket_ids := table.touched_by(increases):
        combined = table.read(draft, bucket_ids).unionByName(increases)
        table.write(
            draft,
            combined.groupBy(time_col, *other_keys).agg(
                F.sum(count_col).alias(count_col)
            ),
            bucket_ids,
        )
