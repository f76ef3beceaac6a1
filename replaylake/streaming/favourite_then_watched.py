"""Match the favourites and viewings streams to find favourites watched within a week of being added.

A stream-stream join would produce every favourite-viewing pair for each user and video, and drop rows behind its
watermark. Instead, a favourite's view count is the difference between two running counts, which scales linearly,
and each batch appends its deltas. Either stream may lag by any amount.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, desc, lit, when
from pyspark.sql.streaming import StreamingQuery

from replaylake.functions.links import content_id
from replaylake.functions.records import explode_records
from replaylake.functions.times import timestamp_literal
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.ordering import with_preceding_aggregates
from replaylake.session import new_checkpoint_path, materialize, materialize_as_table
from replaylake.sources.snapshots import (
    Draft,
    Snapshot,
    Source,
    load_latest_snapshot,
    open_site,
)
from replaylake.streaming.exactly_once import publish_batches
from replaylake.streaming.history import HistoryTable, Span
from replaylake.streaming.replay import MIN_DELIVERIES, ReplayFeed, replay

MATCH_PERIOD = timedelta(days=7)

_USER_VIDEO_KEY = ("user_id", "content_id")
_FAVOURITE_SCHEMA = "user_id bigint, content_id bigint, added_at timestamp_ntz"
_TABLE_SCHEMAS = {
    "seen_favourites": _FAVOURITE_SCHEMA,
    "seen_viewings": "user_id bigint, content_id bigint, view_id bigint, logged_at timestamp_ntz",
    "match_increases": f"{_FAVOURITE_SCHEMA}, n_views bigint, first_watched_at timestamp_ntz",
}


def start_favourite_matching(
    favourites: DataFrame,
    viewings: DataFrame,
    output_dir: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends per-batch deltas to `match_increases`, for `get_current_matches` to aggregate.

    Batches are append-only and read only the history directories within a week of their own time range. Viewings are
    stored as received, and only those that could match a favourite are deduplicated.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        events = materialize(batch.dropna(subset=list(_USER_VIDEO_KEY)))
        bounds = events.agg(
            *(
                array(F.min(column), F.max(column))
                for column in ("added_at", "logged_at")
            )
        ).first()
        added_span, logged_span = (
            Span(start, end) if start else Span() for start, end in bounds
        )
        seen_favourites = HistoryTable(draft, "seen_favourites", "added_at")
        seen_viewings = HistoryTable(draft, "seen_viewings", "logged_at")

        batch_favourites = (
            events.select(*_USER_VIDEO_KEY, "added_at").dropna().distinct()
        )
        new_favourites = materialize_as_table(
            batch_favourites.join(
                seen_favourites.within(added_span),
                batch_favourites.columns,
                "left_anti",
            )
        )
        old_favourites = seen_favourites.within(
            logged_span.widened(before=MATCH_PERIOD)
        )
        batch_viewings = events.select(
            *_USER_VIDEO_KEY, "view_id", "logged_at"
        ).dropna()
        old_viewings = seen_viewings.within(
            logged_span, added_span.widened(after=MATCH_PERIOD)
        )

        candidate_viewings = materialize(
            _semi_join_on_user_video(
                _union_with_new_flag(batch_viewings, old_viewings),
                union_by_name([new_favourites, old_favourites]),
            )
        )
        affected_favourites = _semi_join_on_user_video(
            old_favourites, candidate_viewings.filter("is_new")
        )
        deltas = _count_viewings(
            _build_timeline(
                _union_with_new_flag(new_favourites, affected_favourites),
                _drop_duplicate_viewings(candidate_viewings),
            )
        )
        draft.write_all(
            append={
                "seen_favourites": new_favourites,
                "seen_viewings": batch_viewings,
                "match_increases": deltas,
            }
        )
        seen_favourites.note_append(added_span)
        seen_viewings.note_append(logged_span)

    favourites = favourites.select("user_id", content_id(), "added_at")
    viewings = viewings.select("user_id", content_id(), "view_id", "logged_at")
    return publish_batches(
        union_by_name([favourites, viewings]),
        output_dir,
        _TABLE_SCHEMAS,
        process_batch,
        every=every,
    )


def get_current_matches(snapshot: Snapshot) -> DataFrame:
    """Aggregate the deltas into each favourite's current `n_views` and `first_watched_at`."""
    aggregates = F.sum("n_views").alias("n_views"), F.min("first_watched_at").alias(
        "first_watched_at"
    )
    return (
        snapshot["match_increases"]
        .groupBy(*_USER_VIDEO_KEY, "added_at")
        .agg(*aggregates)
    )


def stream_favourite_then_watched(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay both tables and publish `matches`: each distinct favourite with its view count in the following week."""
    output_dir = output_dir or new_checkpoint_path(spark)
    site = open_site(spark, source)
    favourites = ReplayFeed(
        site["favourites"], "added_at", f"{output_dir}/_feed/favourites", deliveries
    )
    viewings = ReplayFeed(
        site["viewings"], "logged_at", f"{output_dir}/_feed/viewings", deliveries
    )
    replay(
        [favourites, viewings],
        partial(
            start_favourite_matching, favourites.stream, viewings.stream, output_dir
        ),
    )
    with Draft(spark, output_dir, load_latest_snapshot(spark, output_dir)) as draft:
        return draft.write("matches", get_current_matches(draft))


def _semi_join_on_user_video(left: DataFrame, right: DataFrame) -> DataFrame:
    return skew_join(
        left, right.select(*_USER_VIDEO_KEY).distinct(), _USER_VIDEO_KEY, "left_semi"
    )


def _union_with_new_flag(new: DataFrame, old: DataFrame) -> DataFrame:
    return union_by_name(
        [new.withColumn("is_new", lit(True)), old.withColumn("is_new", lit(False))]
    )


def _drop_duplicate_viewings(viewings: DataFrame) -> DataFrame:
    """Deduplicate viewings, keeping `is_new` true only for those not seen in an earlier batch."""
    return viewings.groupBy(*_USER_VIDEO_KEY, "view_id", "logged_at").agg(
        bool_and("is_new").alias("is_new")
    )


def _build_timeline(favourites: DataFrame, viewings: DataFrame) -> DataFrame:
    """Union the candidate viewings with start and end events for each favourite's match window."""
    window_start = {"moment": col("added_at"), "sign": 1}
    window_end = {"moment": col("added_at") + MATCH_PERIOD, "sign": -1}
    viewings = viewings.withColumns({"moment": col("logged_at"), "sign": lit(0)})
    return union_by_name(
        [
            favourites.select("*", explode_records(window_start, window_end)),
            viewings.drop("view_id"),
        ]
    )


def _count_viewings(timeline: DataFrame) -> DataFrame:
    """Count viewings per match window as the reverse running count at its start minus that at its end.

    New favourites count all viewings. Existing ones count only new viewings, as the rest are already counted.
    """
    is_new = col("is_new")
    is_viewing = col("sign") == 0
    running_counts = with_preceding_aggregates(
        materialize(timeline),
        _USER_VIDEO_KEY,
        [desc("moment"), "sign"],
        sums={
            "n_later": is_viewing.cast("int"),
            "n_later_new": (is_viewing & is_new).cast("int"),
        },
        latest={"next_viewing": col("logged_at")},
    )
    n_later = when(is_new, col("n_later")).otherwise(col("n_later_new"))
    is_in_window = col("next_viewing") <= col("added_at") + MATCH_PERIOD
    return (
        running_counts.filter(~is_viewing)
        .groupBy(*_USER_VIDEO_KEY, "added_at")
        .agg(
            F.sum(col("sign") * n_later).alias("n_views"),
            F.min(when(is_in_window, col("next_viewing"))).alias("first_watched_at"),
        )
    )
