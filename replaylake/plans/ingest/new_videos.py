"""Ingestion of videos from JSON requests into the live catalogue or the archive."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from replaylake.functions.rules import date_rules, invalid
from replaylake.operators.admission import (
    accepted,
    null_if_rejected,
    reject_invalid,
    reject_duplicates,
    require_all_accepted,
    finalize_outcomes,
)
from replaylake.operators.catalogue import get_catalogue_rows
from replaylake.operators.request_batch import RequestBatch
from replaylake.policy import NOW
from replaylake.session import materialize
from replaylake.sources.requests import (
    REQUEST_ORDER,
    parse_insert_payloads,
    get_requests_by_kind,
)
from replaylake.sources.schema import ARCHIVED_VIDEOS, VIDEO_ATTRIBUTES, VIDEOS, Table
from replaylake.sources.snapshots import Draft, Snapshot, Source, open_site

_REQUEST_KIND_BY_TABLE = {
    VIDEOS.name: "add_video",
    ARCHIVED_VIDEOS.name: "add_archived",
}


def ingest_videos(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
    strict: bool = False
) -> DataFrame:
    """Append videos from `add_video` requests to the live catalogue, and publish it with `refused_add_video`.

    A video must be released, be available for over a week, satisfy the declared constraints and have an unused id.
    Returns each request's `outcome` and `code`, plus selected columns if it was accepted. With `strict`, any
    rejection raises `BatchRejectedError` and nothing is written.
    """
    report_columns = ("title", "released_at", "expires_at", "multilingual")
    return _insert_videos(
        open_site(spark, source), VIDEOS, report_columns, output_dir, now, strict
    )


def ingest_archived_videos(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
    strict: bool = False
) -> DataFrame:
    """Append videos from `add_archived` requests to the archive, and publish it with `refused_add_archived`.

    A video must be expired or upcoming, satisfy the declared constraints and have an unused id and title.
    Returns each request's `outcome` and `code`, plus selected columns if it was accepted. With `strict`, any
    rejection raises `BatchRejectedError` and nothing is written.
    """
    report_columns = ("title", "released_at", "multilingual")
    return _insert_videos(
        open_site(spark, source),
        ARCHIVED_VIDEOS,
        report_columns,
        output_dir,
        now,
        strict,
    )


def validate_new_videos(site: Snapshot, table: Table, now: datetime) -> DataFrame:
    """Parse a video table's insert requests and set `outcome` on those that fail row-level validation."""
    requests = parse_insert_payloads(
        get_requests_by_kind(site, _REQUEST_KIND_BY_TABLE[table.name]),
        VIDEO_ATTRIBUTES,
        now,
    )
    is_invalid = col("content_id").isNull() | invalid(VIDEO_ATTRIBUTES)
    return reject_invalid(
        requests,
        {
            "malformed": col("malformed"),
            **date_rules(table, now),
            "invalid": is_invalid,
        },
    )


def _insert_videos(
    site: Snapshot,
    table: Table,
    report_columns: Sequence[str],
    output_dir: str | None,
    now: datetime,
    strict: bool,
) -> DataFrame:
    batch = RequestBatch(site, _REQUEST_KIND_BY_TABLE[table.name])
    if batch.is_handled:
        return batch.last_report
    requests = materialize(validate_new_videos(site, table, now))
    requests = reject_duplicates(
        requests, ["content_id"], get_catalogue_rows(site), REQUEST_ORDER, "id_taken"
    )
    if table is ARCHIVED_VIDEOS:
        requests = reject_duplicates(
            requests, ["title"], site[table.name], REQUEST_ORDER, "title_taken"
        )
    requests = materialize(requests)
    results = finalize_outcomes(requests)
    if strict:
        require_all_accepted(results)
    new_videos = results.filter(accepted()).withColumnRenamed(
        "content_id", table.id_column
    )
    report = results.select(
        "request_id", "outcome", "code", *null_if_rejected(*report_columns)
    )
    with Draft(site.spark, output_dir, site) as draft:
        return batch.close(
            draft, report, append={table.name: new_videos}, screened=requests
        )
