"""Audits of release and expiry timestamps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit

from replaylake.functions.rules import (
    all_matches,
    has_invalid_date_range,
    not_archivable,
    rejection_code,
    too_short,
    unreleased,
)
from replaylake.operators.catalogue import build_catalogue
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.viewing_log import deduplicate_viewings
from replaylake.policy import NOW
from replaylake.sources.schema import TABLES
from replaylake.sources.snapshots import Source, open_site


def audit_catalogue_dates(
    spark: SparkSession, source: Source, *, now: datetime = NOW
) -> DataFrame:
    """Return every date rule violation in videos, archived videos and shows. Null dates are not violations."""
    site = open_site(spark, source)
    rules_by_table = {
        "videos": {
            "date_order": has_invalid_date_range(),
            "too_short": too_short(),
            "unreleased": unreleased(now),
        },
        "archived_videos": {"not_archivable": not_archivable(now)},
        "shows": {"date_order": has_invalid_date_range()},
    }
    violations = union_by_name(
        site[name].select(
            lit(name).alias("table_name"),
            col(TABLES[name].id_column).alias("row_id"),
            explode(all_matches(table_rules)).alias("rule"),
        )
        for name, table_rules in rules_by_table.items()
    )
    return violations.withColumn("code", rejection_code("rule"))


def audit_replay_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return videos watched before release (`n_early`), or at or after expiry (`n_overdue`)."""
    site = open_site(spark, source)
    return (
        deduplicate_viewings(
            site["viewings"].filter(col("viewed_at").isNotNull()),
            "content_id",
            "viewed_at",
        )
        .transform(skew_join, build_catalogue(site), "content_id")
        .groupBy("content_id")
        .agg(
            count("*").alias("n_views"),
            count_if(col("viewed_at") < col("released_at")).alias("n_early"),
            count_if(col("viewed_at") >= col("expires_at")).alias("n_overdue"),
        )
        .filter(col("n_early") + col("n_overdue") > 0)
    )
