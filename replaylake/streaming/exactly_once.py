"""Exactly-once processing for streaming jobs: input deduplication and idempotent commits."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from replaylake.functions.times import timestamp_literal
from replaylake.session import materialize
from replaylake.sources.snapshots import (
    Draft,
    Snapshot,
    load_latest_snapshot,
    with_empty_tables,
)


def deduplicate_batch(batch: DataFrame, draft: Draft) -> DataFrame:
    """Deduplicate viewings within and across micro-batches, recording new IDs in `seen_viewings`.

    No watermark is used, so viewings are kept however far their source lags. A duplicate has the same `logged_at` as
    the original, so only IDs within the batch's `logged_at` range need to be checked.
    """
    viewings = materialize(batch.distinct())
    start, end = viewings.agg(F.min("logged_at"), F.max("logged_at")).first()
    if start is None:
        return viewings
    if "seen_viewings" in draft and start <= get_latest_arrival_time(draft):
        seen = draft["seen_viewings"].filter(
            col("logged_at").between(timestamp_literal(start), timestamp_literal(end))
        )
        viewings = materialize(viewings.join(seen, "view_id", "left_anti"))
    draft.append("seen_viewings", viewings.select("view_id", "logged_at"))
    draft.notes["clock"] = max(end, get_latest_arrival_time(draft)).isoformat()
    return viewings


def get_latest_arrival_time(snapshot: Snapshot) -> datetime:
    """Return the latest `logged_at` seen by `deduplicate_batch`, or `datetime.min` if there is none."""
    return (
        datetime.fromisoformat(snapshot.notes["clock"])
        if "clock" in snapshot.notes
        else datetime.min
    )


def publish_batches(
    stream: DataFrame,
    output_dir: str,
    schemas: Mapping[str, StructType | str],
    process_batch: Callable[[DataFrame, Draft], None],
    *,
    prepare: Callable[[Draft], None] | None = None,
    base: Snapshot | None = None,
    by_day: tuple[str, ...] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes one snapshot per micro-batch, built from the previous one by `process_batch`.

    `every` is the trigger interval; without it, the query processes the available data and stops. A new `output_dir`
    is initialized with the tables in `base`, empty tables for `schemas`, and anything `prepare` writes. Each batch's
    writes are committed atomically with its ID, so a committed batch is skipped if Spark retries it after a restart.
    """
    spark = stream.sparkSession
    previous = load_latest_snapshot(spark, output_dir)
    if previous is None:
        with Draft(
            spark, output_dir, with_empty_tables(base or Snapshot(spark), schemas)
        ) as previous:
            if prepare:
                prepare(previous)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal previous
        if previous.notes.get("batch_id", -1) >= batch_id:
            # Upstream stateful operators only commit their state if the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with Draft(spark, output_dir, previous, by_day) as draft:
            draft.notes["batch_id"] = batch_id
            process_batch(batch, draft)
        previous = draft

    writer = stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    ).foreachBatch(commit_batch)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
