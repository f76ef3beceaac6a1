"""Audits of primary key and unique constraints. Findings include ids but never the compared values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from replaylake.operators.components import connected_components
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.sources.schema import SITE_USERS, STORED_TABLES, Table
from replaylake.sources.snapshots import Snapshot, Source, open_site


def audit_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate primary keys, and video ids that are both live and archived."""
    site = open_site(spark, source)
    duplicate_keys = (
        site[table.name]
        .groupBy(
            *(
                col(column).alias(f"key{position}")
                for position, column in enumerate(table.key, 1)
            )
        )
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
        .withColumns({"rule": lit("repeated_key"), "table_name": lit(table.name)})
        for table in STORED_TABLES
        if table.key
    )
    conflicting_ids = (
        site["videos"]
        .select(col("video_id").alias("key1"))
        .join(site["archived_videos"], col("key1") == col("archive_id"), "left_semi")
        .withColumns(
            {
                "rule": lit("live_and_archived"),
                "table_name": lit("videos"),
                "n_rows": lit(2),
            }
        )
    )
    return union_by_name([*duplicate_keys, conflicting_ids]).select(
        "rule", "table_name", "key1", "key2", "n_rows"
    )


def audit_unique_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return rows with duplicate emails, credentials or archive titles, with each group's lowest id and size."""
    site = open_site(spark, source)
    return union_by_name(
        _find_unique_violations(site, table, rule)
        for table in STORED_TABLES
        for rule in table.unique
    )


def duplicate_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts into connected components by shared email or credentials, labelled by their lowest id.

    Each account is linked only to the lowest id with the same value, so n duplicates produce only n edges.
    """
    site = open_site(spark, source)
    edges = union_by_name(
        _find_unique_violations(site, SITE_USERS, rule) for rule in SITE_USERS.unique
    )
    return connected_components(edges.select("row_id", "first_id")).toDF(
        "user_id", "group_id", "group_size"
    )


def _find_unique_violations(site: Snapshot, table: Table, rule: str) -> DataFrame:
    columns = table.unique[rule]
    df = (
        site[table.name].select(col(table.id_column).alias("row_id"), *columns).dropna()
    )
    groups = df.groupBy(*columns).agg(
        F.min("row_id").alias("first_id"), count("*").alias("n_rows")
    )
    duplicates = skew_join(df, groups.filter(col("n_rows") > 1), columns)
    return duplicates.select(lit(rule).alias("rule"), "row_id", "first_id", "n_rows")
