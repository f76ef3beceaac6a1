"""Job that runs every integrity audit on one snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from replaylake.operators.catalogue import get_archive_exempt_ids
from replaylake.operators.joins import union_by_name
from replaylake.plans.audits.dates import audit_catalogue_dates
from replaylake.plans.audits.keys import audit_primary_keys, audit_unique_values
from replaylake.plans.audits.links import audit_exclusive_references, audit_foreign_keys
from replaylake.plans.audits.values import (
    audit_allowed_values,
    audit_required_values,
    audit_text_widths,
)
from replaylake.policy import NOW
from replaylake.sources.snapshots import Draft, Source, open_site


class AuditFailedError(ValueError):
    """Raised when a strict audit run finds violations."""


def integrity_audit_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
    strict: bool = False,
) -> DataFrame:
    """Run the eight constraint audits, publish their findings atomically and return `n_findings` per audit.

    Archived videos that are awaiting release or were archived with their show are exempt from the date audit.
    With `strict`, any finding raises `AuditFailedError` after publishing, so a scheduler can stop downstream jobs.
    """
    site = open_site(spark, source)
    date_violations = audit_catalogue_dates(spark, site, now=now)
    is_exempt = (col("table_name") == "archived_videos") & (
        col("row_id") == col("archive_id")
    )
    findings = {
        "required_values": audit_required_values(spark, site),
        "text_widths": audit_text_widths(spark, site),
        "allowed_values": audit_allowed_values(spark, site),
        "primary_keys": audit_primary_keys(spark, site),
        "unique_values": audit_unique_values(spark, site),
        "exclusive_references": audit_exclusive_references(spark, site),
        "foreign_keys": audit_foreign_keys(spark, site),
        "catalogue_dates": date_violations.join(
            get_archive_exempt_ids(site, now), is_exempt, "left_anti"
        ),
    }
    with Draft(spark, output_dir) as draft:
        draft.write_all(findings)
    if strict and (
        failed_audits := [name for name in findings if not draft[name].isEmpty()]
    ):
        raise AuditFailedError(f"See {', '.join(failed_audits)} in {draft.folder}.")
    return union_by_name(
        draft[name].agg(lit(name).alias("audit"), count("*").alias("n_findings"))
        for name in findings
    )
