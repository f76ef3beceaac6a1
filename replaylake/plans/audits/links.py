"""Audits of referential integrity between tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from replaylake.functions.links import bad_reference
from replaylake.functions.records import explode_records
from replaylake.operators.joins import union_by_name
from replaylake.sources.schema import (
    ENTITY_TABLES,
    STORED_TABLES,
    VIDEO_LINK_TABLES,
    Table,
)
from replaylake.sources.snapshots import Snapshot, Source, open_site


def audit_exclusive_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count links that reference `both` a live and an archived video, or `neither`, by owner and video ids."""
    site = open_site(spark, source)
    violations = union_by_name(
        site[table.name]
        .filter(bad_reference())
        .select(
            lit(table.name).alias("table_name"),
            col(table.without("video_id", "archive_id")[0].name).alias("owner_id"),
            "video_id",
            "archive_id",
            when(col("video_id").isNull(), "neither").otherwise("both").alias("rule"),
        )
        for table in VIDEO_LINK_TABLES
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("n_rows"))


def audit_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return foreign key values missing from their parent table, with the number of orphaned rows for each.

    Each table is scanned once for all its foreign keys, and ids are aggregated before the anti join.
    """
    site = open_site(spark, source)
    foreign_keys = union_by_name(
        _unpivot_ids(site, table) for table in STORED_TABLES if table.parents
    )
    parent_keys = union_by_name(
        site[table.name].select(
            lit(table.name).alias("parent"), col(table.id_column).alias("id")
        )
        for table in ENTITY_TABLES
    )
    return (
        foreign_keys.groupBy(*foreign_keys.columns)
        .agg(count("*").alias("n_rows"))
        .join(parent_keys, ["parent", "id"], "left_anti")
        .select("table_name", "column_name", col("id").alias("missing_id"), "n_rows")
    )


def _unpivot_ids(site: Snapshot, table: Table) -> DataFrame:
    records = (
        {
            "table_name": table.name,
            "column_name": field.name,
            "parent": field.parent,
            "id": col(field.name),
        }
        for field in table.fields
        if field.parent
    )
    return (
        site[table.name].select(explode_records(*records)).filter(col("id").isNotNull())
    )
