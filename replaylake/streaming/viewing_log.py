"""Ingest the stream of viewings into a log partitioned by day."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from replaylake.functions.links import bad_reference
from replaylake.functions.rules import first_match, is_future_viewing
from replaylake.functions.times import to_date
from replaylake.operators.joins import union_by_name
from replaylake.session import new_checkpoint_path
from replaylake.sources.schema import VIEWINGS
from replaylake.sources.snapshots import Draft, Source, load_latest_snapshot, open_site
from replaylake.streaming.exactly_once import deduplicate_batch, publish_batches
from replaylake.streaming.replay import MIN_DELIVERIES, ReplayFeed, replay


def start_viewing_log(
    viewings: DataFrame, output_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated viewings to `log`, partitioned by day, or to `quarantine` with a `reason` if invalid."""
    reason = first_match(
        {"bad_reference": bad_reference(), "future": is_future_viewing()}
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        deduplicated_df = deduplicate_batch(batch_df, draft)
        invalid_df = deduplicated_df.filter(reason.isNotNull()).withColumn(
            "reason", reason
        )
        draft.write_all(
            append={
                "log": deduplicated_df.filter(reason.isNull()),
                "quarantine": invalid_df,
            }
        )

    table_schemas = {
        "log": VIEWINGS.schema,
        "quarantine": VIEWINGS.schema.add("reason", "string"),
    }
    return publish_batches(
        viewings, output_dir, table_schemas, process_batch, by_day=("log",), every=every
    )


def stream_viewings_to_log(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay the viewings into the log and return the logged and quarantined counts per viewing day.

    `n_late` counts the logged viewings that arrived on a later day than they were watched.
    """
    output_dir = output_dir or new_checkpoint_path(spark)
    feed = ReplayFeed(
        open_site(spark, source)["viewings"],
        "logged_at",
        f"{output_dir}/_feed",
        deliveries,
    )
    replay([feed], partial(start_viewing_log, feed.stream, output_dir))

    snapshot = load_latest_snapshot(spark, output_dir)
    is_logged = col("reason").isNull()
    return (
        union_by_name([snapshot["log"], snapshot["quarantine"]])
        .groupBy(to_date("viewed_at").alias("view_day"))
        .agg(
            count_if(is_logged).alias("n_logged"),
            count_if(~is_logged).alias("n_quarantined"),
            count_if(is_logged & (to_date("logged_at") > to_date("viewed_at"))).alias(
                "n_late"
            ),
        )
    )
