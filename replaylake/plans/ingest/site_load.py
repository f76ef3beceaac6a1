"""Initial load: validate raw copies of the site's tables and publish them as a snapshot."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from replaylake.functions.rules import all_matches, any_of, row_rules
from replaylake.operators.joins import union_by_name
from replaylake.session import run_concurrently
from replaylake.sources.files import Folder
from replaylake.sources.schema import (
    STORED_TABLES,
    SUBSCRIPTIONS,
    USER_CATEGORIES,
    VIEWINGS,
    Table,
)
from replaylake.sources.snapshots import Draft, Snapshot, Source, open_site

# Tables with at-least-once delivery need deduplication. In the other link tables, duplicate rows are legitimate.
_AT_LEAST_ONCE_TABLES = (VIEWINGS, SUBSCRIPTIONS, USER_CATEGORIES)


class SchemaMismatchError(ValueError):
    """Raised when a table's files do not match its declared column names and types."""


def load_site_snapshot(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the eleven stored tables as one snapshot, with `viewings` partitioned by day.

    Rows that fail validation go to `<table>_quarantine`, with `broken_rules` added and secret columns dropped.
    Returns per-table counts of rows read, quarantined, dropped as duplicates and loaded.
    """
    if (
        isinstance(source, str)
        and output_dir
        and Folder(spark, source).path == Folder(spark, output_dir).path
    ):
        raise ValueError(
            "The snapshot needs a folder of its own, or it would hide the raw tables."
        )
    raw = open_site(spark, source)
    run_concurrently(
        spark, [partial(_check_schema, raw, table) for table in STORED_TABLES]
    )

    outputs = {}
    for table in STORED_TABLES:
        rules = row_rules(table)
        is_invalid = any_of(rules.values())
        valid_rows = raw[table.name].filter(~is_invalid)
        outputs[table.name] = (
            valid_rows.distinct() if table in _AT_LEAST_ONCE_TABLES else valid_rows
        )
        quarantined = (
            raw[table.name]
            .filter(is_invalid)
            .withColumn("broken_rules", all_matches(rules))
        )
        outputs[f"{table.name}_quarantine"] = quarantined.drop(*table.secret_columns)
    with Draft(spark, output_dir, raw, by_day=["viewings"]) as loaded:
        loaded.write_all(outputs)
    return _summarise_load(raw, loaded)


def _check_schema(raw: Snapshot, table: Table) -> None:
    """Validate the Parquet files' schema, since reading with the declared one fills missing columns with nulls."""
    reader = raw.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    actual_schema = reader.parquet(*raw.locations[table.name].paths).schema
    if {field.name: field.dataType for field in actual_schema} != {
        field.name: field.type for field in table.fields
    }:
        raise SchemaMismatchError(
            f"{table.name} is {actual_schema.simpleString()}, but declared as {table.schema.simpleString()}."
        )


def _summarise_load(raw: Snapshot, loaded: Snapshot) -> DataFrame:
    """Return per-table row counts from the Parquet files, which requires no column reads."""
    table_names = [table.name for table in STORED_TABLES]
    tagged = [
        df.select(lit(name).alias("table_name"), lit(role).alias("role"))
        for name in table_names
        for role, df in (
            ("read", raw[name]),
            ("quarantined", loaded[f"{name}_quarantine"]),
            ("loaded", loaded[name]),
        )
    ]
    empty_table_placeholders = raw.spark.range(1).select(
        explode(lit(table_names)).alias("table_name")
    )
    n_read, n_quarantined, n_loaded = (
        count_if(col("role") == role) for role in ("read", "quarantined", "loaded")
    )
    return (
        union_by_name([*tagged, empty_table_placeholders])
        .groupBy("table_name")
        .agg(
            n_read.alias("n_read"),
            n_quarantined.alias("n_quarantined"),
            (n_read - n_quarantined - n_loaded).alias("n_repeats"),
            n_loaded.alias("n_loaded"),
        )
    )
