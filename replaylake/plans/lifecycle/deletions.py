"""Process delete requests for accounts, shows and categories, cascading to dependent rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from replaylake.functions.rules import first_match
from replaylake.operators.joins import with_exists_flag, skew_join, with_counts
from replaylake.operators.request_batch import RequestBatch
from replaylake.operators.rewrites import anonymise
from replaylake.sources.requests import get_requested_ids
from replaylake.sources.snapshots import Draft, Snapshot, Source, open_site

_TABLE_BY_COUNT_COLUMN = {
    "n_categories": "user_categories",
    "n_favourites": "favourites",
    "n_subscriptions": "subscriptions",
    "n_viewings": "viewings",
}


def delete_users(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete the accounts in `delete_user` requests, and publish the new snapshot.

    The delete cascades to follows, favourites and subscriptions. Viewings are anonymised to preserve view
    counts. Returns `deleted_users` with each user's row counts in those four tables.
    """
    site = open_site(spark, source)
    batch = RequestBatch(site, "delete_user")
    if batch.is_handled:
        return batch.last_report
    existing_ids = get_requested_ids(site, "delete_user", "user_id").join(
        site["site_users"], "user_id", "left_semi"
    )
    with Draft(spark, output_dir, site) as draft:
        deleted_ids = draft.write("deleted_users", existing_ids)
        remaining = _exclude_deleted_rows(
            site,
            ["site_users", "user_categories", "favourites", "subscriptions"],
            deleted_ids,
            "user_id",
        )
        report = with_counts(
            deleted_ids,
            "user_id",
            {column: site[name] for column, name in _TABLE_BY_COUNT_COLUMN.items()},
        )
        return batch.close(
            draft,
            report,
            {**remaining, "viewings": anonymise(site.by_day("viewings"), deleted_ids)},
        )


def delete_shows(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete the shows in `delete_show` requests, unless they have a category, and publish the new snapshot.

    The delete cascades to episode links and subscriptions, but not to videos. Returns `show_outcomes` with
    the deleted row counts.
    """
    site = open_site(spark, source)
    batch = RequestBatch(site, "delete_show")
    if batch.is_handled:
        return batch.last_report
    outcome = when(col("category_id").isNotNull(), "has_category").otherwise("deleted")
    existing_shows = site["shows"].select("show_id", outcome.alias("outcome"))
    outcomes = get_requested_ids(site, "delete_show", "show_id").join(
        existing_shows, "show_id", "left"
    )
    is_deleted = col("outcome") == "deleted"
    with Draft(spark, output_dir, site) as draft:
        outcomes = draft.write(
            "show_outcomes", outcomes.fillna({"outcome": "unknown_show"})
        )
        remaining = _exclude_deleted_rows(
            site,
            ["shows", "episodes", "subscriptions"],
            outcomes.filter(is_deleted),
            "show_id",
        )
        count_sources = {
            "n_episodes": site["episodes"],
            "n_subscriptions": site["subscriptions"],
        }
        return batch.close(
            draft,
            with_counts(outcomes, "show_id", count_sources, only=is_deleted),
            remaining,
        )


def delete_categories(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete the categories in `delete_category` requests, unless in use, and publish the new snapshot.

    A category is in use while a video or show references it. The delete cascades to follows. Returns
    `category_outcomes` with each category's reference counts and the number of follows removed.
    """
    site = open_site(spark, source)
    batch = RequestBatch(site, "delete_category")
    if batch.is_handled:
        return batch.last_report
    referencing_tables = {
        "n_video_links": site["video_categories"],
        "n_shows": site["shows"],
    }
    requested = with_counts(
        get_requested_ids(site, "delete_category", "category_id"),
        "category_id",
        referencing_tables,
    )
    requested = with_exists_flag(
        requested, "category_id", site["categories"].select("category_id"), "known"
    )
    in_use = col("n_video_links") + col("n_shows") > 0
    outcome = first_match(
        {"unknown_category": ~col("known"), "in_use": in_use}, "deleted"
    )
    is_deleted = col("outcome") == "deleted"
    with Draft(spark, output_dir, site) as draft:
        outcomes = requested.select(
            "category_id", outcome.alias("outcome"), "n_video_links", "n_shows"
        )
        outcomes = draft.write("category_outcomes", outcomes)
        remaining = _exclude_deleted_rows(
            site,
            ["categories", "user_categories"],
            outcomes.filter(is_deleted),
            "category_id",
        )
        count_sources = {"n_follows_removed": site["user_categories"]}
        return batch.close(
            draft,
            with_counts(outcomes, "category_id", count_sources, only=is_deleted),
            remaining,
        )


def _exclude_deleted_rows(
    site: Snapshot, table_names: Iterable[str], deleted: DataFrame, join_key: str
) -> dict[str, DataFrame]:
    return {
        name: skew_join(site[name], deleted.select(join_key), join_key, "left_anti")
        for name in table_names
    }
