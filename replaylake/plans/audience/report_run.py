"""Job that publishes the five standard audience reports atomically."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from replaylake.operators.joins import union_by_name
from replaylake.plans.audience.reports import category_views, country_gap, user_activity
from replaylake.plans.audience.view_counts import breakout_episodes
from replaylake.plans.coviewing.top_pairs import coviewed_pairs
from replaylake.policy import NOW
from replaylake.session import run_concurrently
from replaylake.sources.snapshots import Draft, Source, open_site

# The metric column of each report that is summed in the run summary.
_TOTAL_COLUMN_BY_REPORT = {
    "category_views": "n_views",
    "user_activity": "n_views",
    "country_gap": "gap",
    "breakout_episodes": "n_views",
    "coviewed_pairs": "n_users",
}


def audience_report_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW
) -> DataFrame:
    """Compute the five reports from one snapshot and publish them atomically.

    Returns the row count and the sum of the main metric for each written report.
    """
    site = open_site(spark, source)
    with Draft(spark, output_dir) as draft:
        run_concurrently(
            spark,
            [
                lambda: draft.write(
                    "category_views", category_views(spark, site, now=now)
                ),
                lambda: draft.write("user_activity", user_activity(spark, site)),
                lambda: draft.write("country_gap", country_gap(spark, site)),
                lambda: draft.write(
                    "breakout_episodes", breakout_episodes(spark, site)
                ),
                lambda: draft.write("coviewed_pairs", coviewed_pairs(spark, site)),
            ],
        )
    return union_by_name(
        _summarise_report(name, draft[name]) for name in _TOTAL_COLUMN_BY_REPORT
    )


def _summarise_report(name: str, report: DataFrame) -> DataFrame:
    total = zeroifnull(F.sum(_TOTAL_COLUMN_BY_REPORT[name]))
    return report.agg(
        lit(name).alias("report"), count("*").alias("n_rows"), total.alias("total")
    )
