"""Validate inserts and updates against all constraints of the target table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from replaylake.functions.rules import date_rules, row_rules
from replaylake.operators.admission import (
    apply_defaults,
    assign_ids,
    reject_invalid,
    reject_duplicates,
    reject_unknown_references,
    finalize_outcomes,
    is_pending,
)
from replaylake.operators.catalogue import get_catalogue_rows
from replaylake.operators.joins import (
    with_exists_flag,
    filter_by_users,
    skew_join,
    union_by_name,
)
from replaylake.operators.quota import apply_quota, favourites_held
from replaylake.operators.rate_limit import apply_rate_limit
from replaylake.session import materialize, materialize_as_table
from replaylake.sources.schema import (
    ARCHIVED_VIDEOS,
    FAVOURITES,
    VIDEOS,
    VIEWINGS,
    Table,
)
from replaylake.sources.snapshots import Snapshot


def validate_inserts(
    df: DataFrame,
    table: Table,
    site: Snapshot,
    now: datetime,
    date_exempt_ids: DataFrame | None = None,
) -> DataFrame:
    """Return `df` with all columns of `table`, plus the `outcome` and `code` of inserting each row into `site`.

    Missing columns get their defaults, and a missing id column gets the next available ids. Checks run in order:
    dates, values, foreign keys, primary key, unique constraints, then the rate limit or quota. Conflicts are resolved
    in ascending column order, so the lowest id is kept. Rows in `date_exempt_ids` skip the date checks.

    Viewings have the highest volume, so they are read several times to save shuffles and must be deterministic.
    """
    if len(table.key) == 1 and table.id_column not in df.columns:
        df = assign_ids(
            df, table.id_column, _get_existing_keys(table, site), df.columns
        )
    incoming = apply_defaults(df, table, now).to(table.schema)
    df = _validate_rows(
        incoming, table, site, now, date_exempt_ids, ids_first=table is VIEWINGS
    )
    if table is VIEWINGS:
        existing_keys = _get_existing_keys(table, site)
        key_counts = (
            union_by_name([incoming.select(*table.key), existing_keys])
            .groupBy(*table.key)
            .count()
        )
        duplicate_keys = materialize_as_table(
            key_counts.filter(col("count") > 1).drop("count")
        )
        unique_rows, conflicts = (
            skew_join(df, duplicate_keys, table.key, how)
            for how in ("left_anti", "left_semi")
        )
        df = union_by_name(
            [
                unique_rows,
                materialize_as_table(
                    _reject_duplicate_keys(conflicts, table, existing_keys, "id_taken")
                ),
            ]
        )
    elif table.key:
        df = _reject_duplicate_keys(
            df, table, _get_existing_keys(table, site), "id_taken"
        )
    for constraint, columns in table.unique.items():
        df = reject_duplicates(
            materialize(df), columns, site[table.name], table.key, f"{constraint}_taken"
        )
    if table is VIEWINGS:
        users = incoming.select("user_id").distinct()
        df = apply_rate_limit(
            df, eligible=is_pending(), stored=filter_by_users(site[table.name], users)
        )
        df = reject_invalid(df, {"rate_limit": col("over_limit")})
    if table is FAVOURITES:
        df = apply_quota(
            df, eligible=is_pending(), held=favourites_held(site[table.name])
        )
        df = reject_invalid(df, {"quota": col("over_quota")})
    return finalize_outcomes(df).select(*table.columns, "outcome", "code")


def validate_updates(
    changes: DataFrame, table: Table, site: Snapshot, now: datetime
) -> DataFrame:
    """Return the target rows with `changes` applied, plus the `outcome` and `code` of each update.

    `changes` contains the primary key and the columns to update, with one row per key. The entire updated row is
    validated. Unique values must not already exist in another row, and the rate limit does not apply.
    """
    if not table.key:
        raise ValueError(f"{table.name} has no key; change its rows with update_links.")
    key = list(table.key)
    existing = (
        site[table.name]
        .drop(*set(changes.columns) - set(key))
        .withColumn("exists", lit(True))
    )
    df = reject_invalid(
        changes.join(existing, key, "left"), {"unknown_row": col("exists").isNull()}
    )
    df = _validate_rows(df.to(table.schema.add("outcome", "string")), table, site, now)
    empty_df = site[table.name].limit(0)
    df = _reject_duplicate_keys(df, table, empty_df, "changed_twice")
    for constraint, columns in table.unique.items():
        row_id = col(table.id_column)
        id_bounds = (
            site[table.name]
            .groupBy(*columns)
            .agg(F.min(row_id).alias("lowest"), F.max(row_id).alias("highest"))
        )
        has_conflict = (col("lowest") != row_id) | (col("highest") != row_id)
        df = reject_invalid(
            skew_join(df, id_bounds, columns, "left"),
            {f"{constraint}_taken": has_conflict},
        )
        df = reject_duplicates(
            materialize(df.drop("lowest", "highest")),
            columns,
            empty_df,
            key,
            f"{constraint}_taken",
        )
    return finalize_outcomes(df).select(*table.columns, "outcome", "code")


def validate_link_updates(
    changes: DataFrame, table: Table, site: Snapshot, now: datetime
) -> DataFrame:
    """Return the matching link table rows with `changes` applied, plus the `old` row, `outcome` and `code`.

    `changes` contains the link's id columns and a `new_<column>` for each column to update. Reassigning a favourite
    is subject to the new user's quota. If the table has a primary key, a changed key must not already exist.
    """
    join_keys = table.link_columns
    new_values = {
        name: col(f"new_{name}")
        for name in join_keys
        if f"new_{name}" in changes.columns
    }
    changes = changes.select(*join_keys, *new_values.values()).distinct()
    updates = changes.groupBy(*join_keys).agg(
        F.min(struct(*new_values.values())).alias("wish"), count("*").alias("n")
    )
    df = skew_join(
        site[table.name],
        updates.select(*join_keys, "wish.*", "n"),
        join_keys,
        nulls_match=True,
    )
    df = df.withColumn("old", struct(*table.columns)).withColumns(new_values)
    df = _validate_rows(
        reject_invalid(df, {"changed_twice": col("n") > 1}), table, site, now
    )
    if table.key:
        is_unchanged = struct(*table.columns) == col("old")
        df = union_by_name(
            [
                df.filter(is_unchanged),
                _reject_duplicate_keys(
                    df.filter(~is_unchanged), table, site[table.name], "id_taken"
                ),
            ]
        )
    if table is FAVOURITES:
        is_reassigned = is_pending() & (col("user_id") != col("old.user_id"))
        df = apply_quota(
            df, eligible=is_reassigned, held=favourites_held(site[table.name])
        )
        df = reject_invalid(df, {"quota": col("over_quota")})
    typed_columns = (col(field.name).cast(field.type) for field in table.fields)
    return finalize_outcomes(df).select(*typed_columns, "old", "outcome", "code")


def _validate_rows(
    df: DataFrame,
    table: Table,
    site: Snapshot,
    now: datetime,
    date_exempt_ids: DataFrame | None = None,
    *,
    ids_first: bool = False,
) -> DataFrame:
    date_checks = date_rules(table, now)
    if date_exempt_ids is not None:
        df = with_exists_flag(df, table.id_column, date_exempt_ids, "is_exempt")
        date_checks = {
            name: rule & ~col("is_exempt") for name, rule in date_checks.items()
        }
    return reject_unknown_references(
        reject_invalid(df, date_checks | row_rules(table)),
        table,
        site,
        ids_first=ids_first,
    )


def _get_existing_keys(table: Table, site: Snapshot) -> DataFrame:
    """Return the primary keys already in use. Live and archived videos share one id space."""
    if table in (VIDEOS, ARCHIVED_VIDEOS):
        return get_catalogue_rows(site).select(col("content_id").alias(table.id_column))
    return site[table.name].select(*table.key)


def _reject_duplicate_keys(
    df: DataFrame, table: Table, existing: DataFrame, outcome: str
) -> DataFrame:
    # `serial` breaks ties between identical rows. Materialize it so both downstream reads see the same values.
    df = materialize(df.withColumn("serial", monotonically_increasing_id()))
    order_by = [*(field.name for field in table.without(*table.key)), "serial"]
    return reject_duplicates(df, table.key, existing, order_by, outcome).drop("serial")
