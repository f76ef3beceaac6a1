"""Viewing behaviour reports: sessions, peak concurrency and episode retention."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    make_dt_interval,
    min_by,
    row_number,
    struct,
    when,
)

from replaylake.functions.links import content_id
from replaylake.functions.records import explode_records
from replaylake.functions.rules import null_as_false
from replaylake.functions.times import (
    DAY,
    timestamp_literal,
    to_date,
    date_range,
    start_of_day,
    period_index,
)
from replaylake.operators.catalogue import build_catalogue, get_dated_episodes
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.ordering import (
    ROWS_PER_GROUP,
    with_preceding_aggregates,
    number_rows,
    split_by_group_size,
)
from replaylake.operators.viewing_log import deduplicate_viewings, get_user_video_pairs
from replaylake.policy import FIRST_DAY, NOW
from replaylake.session import materialize
from replaylake.sources.snapshots import Source, open_site


def viewing_sessions(
    spark: SparkSession,
    source: Source,
    *,
    gap: timedelta = timedelta(hours=2),
    rows_per_task: int = ROWS_PER_GROUP
) -> DataFrame:
    """Sessionize each user's viewings in time order. Inactivity longer than `gap` starts a new session.

    The log is shuffled once, by user. Users with more than `rows_per_task` viewings are pre-aggregated into time
    buckets of length `gap`. Viewings in one bucket always share a session, so the buckets are sessionized instead,
    and their number is bounded by the time range.
    """
    viewings = open_site(spark, source)["viewings"].filter(col("user_id").isNotNull())
    viewings = viewings.select("view_id", "user_id", "viewed_at", content_id())
    regular, skewed = split_by_group_size(viewings, "user_id", rows_per_task)
    has_timestamp = col("viewed_at").isNotNull()
    sessions = _summarise_sessions(
        _assign_session_numbers(
            regular.filter(has_timestamp).distinct(), "viewed_at", "viewed_at", gap
        )
    )
    if skewed is None:
        return sessions

    skewed = materialize(
        skewed.filter(has_timestamp)
        .distinct()
        .withColumn("period", period_index("viewed_at", gap))
    )
    intervals = skewed.groupBy("user_id", "period").agg(
        F.min("viewed_at").alias("first"), F.max("viewed_at").alias("last")
    )
    sessionized = skew_join(
        skewed,
        _assign_session_numbers(intervals, "first", "last", gap),
        ["user_id", "period"],
    )
    return sessions.unionByName(_summarise_sessions(sessionized))


def peak_concurrent_viewings(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    now: datetime = NOW
) -> DataFrame:
    """Return the peak number of concurrent viewings for each complete day, and when it was first reached.

    Each viewing is assumed to last the video's full duration. Start and end deltas are summed per timestamp,
    so the running total has at most one row per timestamp, regardless of the number of viewings.
    """
    site = open_site(spark, source)
    durations = (
        build_catalogue(site)
        .filter(col("duration_min") > 0)
        .select("content_id", "duration_min")
    )
    ends_at = col("viewed_at") + make_dt_interval(mins="duration_min")
    deltas = (
        deduplicate_viewings(
            site["viewings"].filter(col("viewed_at") < timestamp_literal(now.date())),
            "content_id",
            "viewed_at",
        )
        .transform(skew_join, durations, "content_id")
        .select(
            explode_records(
                {"instant": col("viewed_at"), "change": 1},
                {"instant": ends_at, "change": -1},
            )
        )
        .filter(col("instant") < timestamp_literal(now.date()))
    )
    days = spark.range(1).select(
        explode(date_range(first_day, now.date() - DAY)).alias("day")
    )
    day_starts = days.select(
        start_of_day("day").alias("instant"), lit(0).alias("change")
    )
    net_deltas = (
        union_by_name([deltas, day_starts])
        .groupBy(greatest("instant", timestamp_literal(first_day)).alias("instant"))
        .agg(F.sum("change").alias("change"))
    )
    concurrency = col("playing_before") + col("change")
    return (
        with_preceding_aggregates(
            net_deltas, [], ["instant"], sums={"playing_before": col("change")}
        )
        .groupBy(to_date("instant").alias("view_day"))
        .agg(
            F.max(concurrency).alias("peak"),
            min_by("instant", struct(-concurrency, "instant")).alias("peak_at"),
        )
    )


def episode_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count each episode's viewers, and how many watched the previous or all earlier episodes in release order."""
    site = open_site(spark, source)
    episodes = number_rows(
        get_dated_episodes(site),
        ["show_id"],
        ["released_at", "content_id"],
        "episode_no",
    )
    episodes = episodes.select("show_id", col("episode_no").cast("int"), "content_id")
    # Each window partition covers one user and show, so its size is bounded by the show's episode count.
    episode_window = Window.partitionBy("show_id", "user_id").orderBy("episode_no")
    viewer_counts = (
        get_user_video_pairs(site["viewings"])
        .transform(skew_join, episodes, "content_id")
        .withColumn(
            "saw_previous",
            lag("episode_no").over(episode_window) == col("episode_no") - 1,
        )
        .withColumn("saw_all", row_number().over(episode_window) == col("episode_no"))
        .groupBy("show_id", "episode_no")
        .agg(
            count("*").alias("n_viewers"),
            count_if("saw_previous").alias("n_from_previous"),
            count_if("saw_all").alias("n_unbroken"),
        )
    )
    return (
        episodes.join(viewer_counts, ["show_id", "episode_no"], "left")
        .fillna(0)
        .withColumn(
            "n_from_previous", when(col("episode_no") > 1, col("n_from_previous"))
        )
    )


def _assign_session_numbers(
    intervals: DataFrame, start_column: str, end_column: str, gap: timedelta
) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy(start_column)
    flagged = intervals.withColumn(
        "opens_session",
        ~null_as_false(col(start_column) <= lag(end_column).over(user_window) + gap),
    )
    return flagged.withColumn(
        "session_no", count_if("opens_session").over(user_window).cast("int")
    )


def _summarise_sessions(viewings: DataFrame) -> DataFrame:
    return viewings.groupBy("user_id", "session_no").agg(
        F.min("viewed_at").alias("started_at"),
        F.max("viewed_at").alias("last_started_at"),
        count("*").alias("n_views"),
        count_distinct("content_id").alias("n_videos"),
    )
