"""Upsert submitted show records into the `shows` table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from replaylake.functions.rules import has_invalid_date_range, default_value, invalid
from replaylake.operators.admission import (
    reject_invalid,
    reject_unknown_references,
    is_pending,
)
from replaylake.operators.ordering import top_per_group
from replaylake.operators.request_batch import RequestBatch
from replaylake.policy import NOW
from replaylake.session import materialize
from replaylake.sources.requests import (
    latest_first,
    parse_insert_payloads,
    get_requests_by_kind,
)
from replaylake.sources.schema import SHOWS
from replaylake.sources.snapshots import Draft, Snapshot, Source, open_site


def upsert_shows(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW
) -> DataFrame:
    """Upsert `put_show` requests into `shows`, and publish it with `refused_put_show`.

    The latest valid request per show overwrites every column except `status`, which has its own request kind.
    Returns every show after the merge as `inserted`, `updated` or `kept`.
    """
    site = open_site(spark, source)
    batch = RequestBatch(site, "put_show")
    if batch.is_handled:
        return batch.last_report
    requests = materialize(validate_show_records(site, now))
    latest_requests = top_per_group(
        requests.filter(is_pending()), ["show_id"], latest_first(), 1
    )

    (status_field,) = SHOWS.only("status")
    is_new = col("outcome").isNull()
    existing_statuses = site["shows"].select(
        "show_id", "status", lit("updated").alias("outcome")
    )
    upserted = (
        latest_requests.drop("outcome")
        .join(existing_statuses, "show_id", "left")
        .withColumn(
            "status",
            when(is_new, default_value(status_field, now)).otherwise(col("status")),
        )
        .fillna({"outcome": "inserted"})
        .select(*SHOWS.columns, "outcome")
    )
    unchanged = (
        site["shows"]
        .join(latest_requests, "show_id", "left_anti")
        .withColumn("outcome", lit("kept"))
    )
    merged = materialize(upserted.unionByName(unchanged))
    with Draft(spark, output_dir, site) as draft:
        return batch.close(draft, merged, {"shows": merged}, screened=requests)


def validate_show_records(site: Snapshot, now: datetime) -> DataFrame:
    """Parse `put_show` requests, setting `outcome` on those that are invalid or reference an unknown category."""
    fields = SHOWS.without("show_id", "status", "category_id")
    rules = {
        "malformed": col("malformed"),
        "invalid": col("show_id").isNull() | invalid(fields),
        "date_order": has_invalid_date_range(),
    }
    return reject_unknown_references(
        reject_invalid(
            parse_insert_payloads(get_requests_by_kind(site, "put_show"), fields, now),
            rules,
        ),
        SHOWS,
        site,
    )
