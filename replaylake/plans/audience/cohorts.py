"""User retention by signup cohort."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    explode,
    greatest,
    lit,
    sequence,
    trunc,
    zeroifnull,
)

from replaylake.functions.times import MICROSECOND, timestamp_literal, to_date
from replaylake.operators.joins import skew_join
from replaylake.policy import FIRST_DAY, NOW
from replaylake.sources.snapshots import Source, open_site


def signup_cohort_retention(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    now: datetime = NOW
) -> DataFrame:
    """Return the fraction of each weekly signup cohort with a viewing in each week since the log's `first_day`.

    Weeks are labelled by their Monday, and inactive weeks are included. Viewings before the user's registration are
    ignored. The log is pre-aggregated to each user's latest viewing per week before it is joined to the users.
    """
    site = open_site(spark, source)
    users = site["site_users"].filter(col("registered_at") < timestamp_literal(now))
    users = users.select(
        "user_id", "registered_at", _week_start("registered_at").alias("cohort_week")
    )
    active_counts = (
        site.viewings_from(first_day, now)
        .groupBy("user_id", _week_start("viewed_at").alias("view_week"))
        .agg(F.max("viewed_at").alias("last_viewed_at"))
        .transform(skew_join, users, "user_id")
        .filter(col("last_viewed_at") >= col("registered_at"))
        .groupBy("cohort_week", "view_week")
        .agg(count("*").alias("n_active"))
    )
    first_week = greatest("cohort_week", _week_start(timestamp_literal(first_day)))
    last_week = _week_start(timestamp_literal(now - MICROSECOND))
    n_active = zeroifnull("n_active")
    return (
        users.groupBy("cohort_week")
        .agg(count("*").alias("n_accounts"))
        .filter(first_week <= last_week)
        .withColumn(
            "view_week",
            explode(sequence(first_week, last_week, lit(timedelta(weeks=1)))),
        )
        .join(active_counts, ["cohort_week", "view_week"], "left")
        .select(
            "cohort_week",
            "view_week",
            (date_diff("view_week", "cohort_week") / 7)
            .cast("int")
            .alias("weeks_since"),
            "n_accounts",
            n_active.alias("n_active"),
            (n_active / col("n_accounts")).alias("retention"),
        )
    )


def _week_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "week")
