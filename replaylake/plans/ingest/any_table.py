"""Generic table inserts and updates from DataFrames, and two data cleansing jobs built on them."""

from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, lower, trim, when

from replaylake.functions.rules import any_of
from replaylake.operators.admission import accepted, require_all_accepted
from replaylake.operators.catalogue import get_archive_exempt_ids
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.table_changes import (
    validate_inserts,
    validate_link_updates,
    validate_updates,
)
from replaylake.policy import NOW
from replaylake.session import materialize, run_concurrently, tasks_sized_for
from replaylake.sources.schema import (
    ENTITY_TABLES,
    STORED_TABLES,
    TABLES,
    VIEWINGS,
    Field,
    Table,
)
from replaylake.sources.snapshots import (
    Draft,
    Snapshot,
    Source,
    open_site,
    with_empty_tables,
)


def insert_rows(
    site: Snapshot,
    table_name: str,
    rows: DataFrame,
    output_dir: str,
    *,
    now: datetime = NOW,
    strict: bool = False,
) -> DataFrame:
    """Append the valid `rows` to a table, and publish it with the rejected rows in `refused_<table>`.

    Returns each row with its `outcome` and `code`. With `strict`, any rejection raises `BatchRejectedError`.
    """
    table = TABLES[table_name]
    results = materialize(
        validate_inserts(
            materialize(rows) if table is VIEWINGS else rows, table, site, now
        )
    )
    if strict:
        require_all_accepted(results)
    with Draft(site.spark, output_dir, site) as draft:
        _write_inserts(results, table, draft)
    return results.drop(*table.secret_columns)


def update_rows(
    site: Snapshot,
    table_name: str,
    changes: DataFrame,
    output_dir: str,
    *,
    now: datetime = NOW,
    strict: bool = False,
) -> DataFrame:
    """Update a table's rows by key, and publish it with the rejected changes in `refused_<table>_updates`.

    Returns each changed row with its `outcome` and `code`. With `strict`, any rejection raises `BatchRejectedError`.
    """
    table = TABLES[table_name]
    results = materialize(validate_updates(changes, table, site, now))
    if strict:
        require_all_accepted(results)
    with Draft(site.spark, output_dir, site) as draft:
        _write_updates(results, table, draft)
    return results.drop(*table.secret_columns)


def update_links(
    site: Snapshot,
    table_name: str,
    changes: DataFrame,
    output_dir: str,
    *,
    now: datetime = NOW,
    strict: bool = False,
) -> DataFrame:
    """Update a link table's foreign keys, and publish it with the rejected changes in `refused_<table>_updates`.

    `changes` identifies each link by its id columns and supplies new ids as `new_<column>`. Returns each matching
    row with its `outcome` and `code`. With `strict`, any rejection raises `BatchRejectedError`.
    """
    table = TABLES[table_name]
    results = materialize(validate_link_updates(changes, table, site, now))
    if strict:
        require_all_accepted(results)
    keys = table.link_columns
    unchanged = skew_join(
        site[table_name],
        changes.select(keys).distinct(),
        keys,
        "left_anti",
        nulls_match=True,
    )
    merged = union_by_name(
        [
            unchanged,
            results.filter(accepted()),
            results.filter(~accepted()).select("old.*"),
        ]
    )
    with Draft(site.spark, output_dir, site) as draft:
        draft.write_all(
            {
                table_name: merged,
                f"refused_{table_name}_updates": _get_rejected_rows(
                    results.drop("old"), table
                ),
            }
        )
    return results


def load_consistent_site(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Load all raw tables into an empty site in dependency order, and publish a snapshot with no violations.

    In addition to the row-level checks of `load_site_snapshot`, this enforces primary keys, uniqueness, date rules,
    limits and foreign keys, so rejections cascade from parent to child rows. Archived videos that are awaiting
    release or were archived with their show are retained. Returns row counts by table and outcome.
    """
    raw_site = open_site(spark, source)
    empty_site = with_empty_tables(
        raw_site, {table.name: table.schema for table in STORED_TABLES}
    )
    dependency_graph = TopologicalSorter(
        {table.name: table.parents for table in STORED_TABLES}
    )
    # Load live videos first so they take precedence when an id exists in both video tables.
    dependency_graph.add("archived_videos", "videos", "shows")
    dependency_graph.prepare()

    def with_loaded_shows() -> Snapshot:
        return Snapshot(spark, raw_site.locations | {"shows": draft.locations["shows"]})

    def load_table(name: str) -> DataFrame:
        date_exempt_ids = (
            get_archive_exempt_ids(with_loaded_shows(), now)
            if name == "archived_videos"
            else None
        )
        results = validate_inserts(
            raw_site[name], TABLES[name], draft, now, date_exempt_ids
        )
        # The rate limit check has already materialized the viewings.
        results = results if name == "viewings" else materialize(results)
        _write_inserts(results, TABLES[name], draft)
        return results.select(lit(name).alias("table_name"), "outcome")

    outcomes = []
    with tasks_sized_for(raw_site["viewings"]), Draft(
        spark, output_dir, empty_site, by_day=["viewings"]
    ) as draft:
        while ready_tables := dependency_graph.get_ready():
            outcomes += run_concurrently(
                spark, [partial(load_table, name) for name in ready_tables]
            )
            dependency_graph.done(*ready_tables)
    return (
        union_by_name(outcomes)
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("n_rows"))
    )


def repair_listed_values(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Normalise flags, types and statuses that differ from an allowed value only by case or surrounding spaces.

    Left as is, `y` excludes an account from the newsletter, and `Archive` lets a show's episodes be released. Each
    correction is validated as a regular update, so a row with other violations is rejected and left unchanged.
    Publishes the new snapshot, and returns each affected row's `outcome` and `code`.
    """
    site = open_site(spark, source)

    def repair_table(table: Table) -> DataFrame:
        normalised = {
            field.name: _normalise_allowed_value(field)
            for field in table.fields
            if field.allowed
        }
        needs_repair = any_of(col(name) != value for name, value in normalised.items())
        changes = (
            site[table.name]
            .filter(needs_repair)
            .withColumns(normalised)
            .select(*table.key, *normalised)
        )
        results = materialize(validate_updates(changes, table, site, now))
        _write_updates(results, table, draft)
        row_id = col(table.id_column).alias("row_id")
        return results.select(
            lit(table.name).alias("table_name"), row_id, "outcome", "code"
        )

    tables = (
        table for table in ENTITY_TABLES if any(field.allowed for field in table.fields)
    )
    with Draft(spark, output_dir, site) as draft:
        return union_by_name(
            run_concurrently(spark, [partial(repair_table, table) for table in tables])
        )


def _normalise_allowed_value(field: Field) -> Column:
    normalised = lower(trim(field.name))
    return coalesce(
        *(when(normalised == value.lower(), value) for value in field.allowed),
        col(field.name),
    )


def _get_rejected_rows(results: DataFrame, table: Table) -> DataFrame:
    return results.filter(~accepted()).drop(*table.secret_columns)


def _write_inserts(results: DataFrame, table: Table, draft: Draft) -> None:
    draft.write_all(
        append={
            table.name: results.filter(accepted()),
            f"refused_{table.name}": _get_rejected_rows(results, table),
        }
    )


def _write_updates(results: DataFrame, table: Table, draft: Draft) -> None:
    updates = results.filter(accepted()).select(*table.columns)
    merged = (
        draft[table.name]
        .join(updates, list(table.key), "left_anti")
        .unionByName(updates)
    )
    draft.write_all(
        {
            table.name: merged,
            f"refused_{table.name}_updates": _get_rejected_rows(results, table),
        }
    )
