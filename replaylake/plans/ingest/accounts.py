"""Bulk account registration."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from replaylake.functions.rules import invalid
from replaylake.operators.admission import (
    assign_ids,
    reject_invalid,
    reject_duplicates,
    get_rejected_requests,
    is_pending,
)
from replaylake.operators.joins import union_by_name
from replaylake.operators.request_batch import RequestBatch
from replaylake.policy import NOW
from replaylake.session import materialize
from replaylake.sources.requests import (
    REQUEST_ORDER,
    parse_insert_payloads,
    get_requests_by_kind,
)
from replaylake.sources.schema import SITE_USERS
from replaylake.sources.snapshots import Draft, Snapshot, Source, open_site


def register_users(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Append accounts from `add_user` requests to `site_users`, and publish it with `refused_add_user`.

    An account must satisfy the declared constraints, and its email and credentials must not already be taken.
    Accepted accounts get sequential ids in request order, so reruns are deterministic. Returns each request's
    `outcome`, plus the new id and selected columns if it was accepted. Reports never include password hashes.
    """
    site = open_site(spark, source)
    batch = RequestBatch(site, "add_user")
    if batch.is_handled:
        return batch.last_report
    requests = materialize(validate_registrations(site, now))
    for rule, columns in SITE_USERS.unique.items():
        requests = reject_duplicates(
            requests, columns, site["site_users"], REQUEST_ORDER, f"{rule}_taken"
        )
    requests = materialize(requests)

    accounts = assign_ids(
        requests.filter(is_pending()), "user_id", site["site_users"], REQUEST_ORDER
    )
    results = union_by_name(
        [
            accounts.withColumn("outcome", lit("accepted")),
            get_rejected_requests(requests),
        ]
    )
    report = results.select(
        "request_id", "outcome", "user_id", "email", "registered_at", "newsletter"
    )
    with Draft(spark, output_dir, site) as draft:
        return batch.close(
            draft, report, append={"site_users": accounts}, screened=requests
        )


def validate_registrations(site: Snapshot, now: datetime) -> DataFrame:
    """Parse `add_user` requests and set `outcome` on those that fail row-level validation."""
    fields = SITE_USERS.without("user_id")
    requests = parse_insert_payloads(
        get_requests_by_kind(site, "add_user"), fields, now
    )
    return reject_invalid(
        requests, {"malformed": col("malformed"), "invalid": invalid(fields)}
    )
