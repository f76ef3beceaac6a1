"""Incrementally maintain a table of view counts per video and day."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit

from replaylake.functions.rules import first_match
from replaylake.functions.times import DAY, timestamp_literal, to_date, within
from replaylake.operators.viewing_log import deduplicate_viewings
from replaylake.policy import LAST_RUN
from replaylake.session import new_checkpoint_path, materialize_as_table
from replaylake.sources.snapshots import (
    Draft,
    Snapshot,
    Source,
    load_latest_snapshot,
    open_site,
)

_TABLE_NAME = "daily_view_counts"
_KEY_COLUMNS = ["content_id", "view_day"]


def merge_daily_view_counts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    last_run: datetime = LAST_RUN
) -> DataFrame:
    """Upsert new counts into `daily_view_counts` and return the table with each row's merge `outcome`.

    The first run backfills viewings ingested before `last_run`. Each later ingestion day is then merged by
    event date, rewriting only the affected partitions. Every merge is committed with its ingestion-time
    watermark, so a restart resumes from there. More rows may still arrive at exactly the watermark, so the ids
    already counted at that timestamp are stored in `last_arrivals` to prevent data loss and double counting.
    """
    output_dir = output_dir or new_checkpoint_path(spark)
    viewings = open_site(spark, source).by_day("viewings")
    viewings = deduplicate_viewings(viewings, *_KEY_COLUMNS, "logged_at").dropna(
        subset=_KEY_COLUMNS
    )
    snapshot = load_latest_snapshot(spark, output_dir)
    if snapshot is None or _TABLE_NAME not in snapshot:
        snapshot = _initialise_table(viewings, output_dir, last_run)

    new_viewings = viewings.filter(
        col("logged_at")
        >= timestamp_literal(datetime.fromisoformat(snapshot.notes["merged_until"]))
    )
    new_viewings = materialize_as_table(
        new_viewings.join(snapshot["last_arrivals"], "view_id", "left_anti")
    )
    ingestion_days = new_viewings.groupBy(to_date("logged_at")).agg(
        F.max("logged_at"), collect_set("view_day")
    )
    for ingestion_day, watermark, view_days in sorted(ingestion_days.collect()):
        batch = new_viewings.filter(
            within("logged_at", ingestion_day, ingestion_day + DAY)
        )
        merged = (
            snapshot.on_days(_TABLE_NAME, view_days)
            .unionByName(
                batch.select(
                    *_KEY_COLUMNS, lit(1).alias("n_views"), lit(1).alias("n_merged")
                )
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(F.sum("n_views").alias("n_views"), F.sum("n_merged").alias("n_merged"))
        )
        processed_ids = snapshot["last_arrivals"].unionByName(
            batch.select("view_id", "logged_at")
        )
        with Draft(spark, output_dir, snapshot, by_day=[_TABLE_NAME]) as snapshot:
            snapshot.replace_days(_TABLE_NAME, merged)
            snapshot.write(
                "last_arrivals",
                processed_ids.filter(col("logged_at") == timestamp_literal(watermark)),
            )
            snapshot.notes["merged_until"] = watermark.isoformat()

    n_merged = col("n_merged")
    outcome = first_match(
        {"kept": n_merged == 0, "inserted": n_merged == col("n_views")}, "updated"
    )
    return snapshot[_TABLE_NAME].withColumn("outcome", outcome)


def _initialise_table(
    viewings: DataFrame, output_dir: str, last_run: datetime
) -> Snapshot:
    counts = (
        viewings.filter(col("logged_at") < timestamp_literal(last_run))
        .groupBy(*_KEY_COLUMNS)
        .agg(count("*").alias("n_views"))
    )
    with Draft(viewings.sparkSession, output_dir, by_day=[_TABLE_NAME]) as draft:
        empty_df = viewings.select("view_id", "logged_at").limit(0)
        draft.write_all(
            {
                _TABLE_NAME: counts.withColumn("n_merged", lit(0).cast("long")),
                "last_arrivals": empty_df,
            }
        )
        draft.notes["merged_until"] = last_run.isoformat()
    return draft
