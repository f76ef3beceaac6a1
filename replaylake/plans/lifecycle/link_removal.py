"""Remove favourites, followed categories, subscriptions, video categories and episode links.

A link is the set of rows in one of these tables whose id columns match under null-safe equality.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from replaylake.functions.rules import any_of, first_match
from replaylake.operators.catalogue import get_video_status_flags
from replaylake.operators.joins import with_exists_flag, skew_join, union_by_name
from replaylake.session import materialize, materialize_as_table, run_concurrently
from replaylake.sources.schema import FAVOURITES, LINK_TABLES, TABLES, Table
from replaylake.sources.snapshots import Draft, Snapshot, Source, open_site

_VIDEO_COLUMNS = ("video_id", "archive_id")
_REPORT_COLUMNS = (
    "table_name",
    "user_id",
    "show_id",
    "category_id",
    *_VIDEO_COLUMNS,
    "reason",
    "n_removed",
    "kept_added_at",
)


def remove_links(
    site: Snapshot, table_name: str, links: DataFrame, output_dir: str
) -> DataFrame:
    """Delete all rows matching `links` from a table, append them to `removed_<table>` and publish both tables.

    Removed favourites no longer count towards the quota. Returns the removed rows; unmatched links are ignored.
    """
    if TABLES[table_name] not in LINK_TABLES:
        raise ValueError(f"{table_name} is not a table of links.")
    join_keys = TABLES[table_name].link_columns
    join_links = partial(
        skew_join,
        site[table_name],
        links.select(join_keys).distinct(),
        join_keys,
        nulls_match=True,
    )
    removed = join_links("left_semi").withColumn("reason", lit("requested"))
    with Draft(site.spark, output_dir, site) as draft:
        draft.write_all(
            {table_name: join_links("left_anti")},
            append={f"removed_{table_name}": removed},
        )
    return removed


def prune_links(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Remove orphaned and duplicate links, and publish the five tables with their removed rows in `removed_<table>`.

    A link is orphaned (`dead`) and fully removed if its user, show or category is missing, or if neither video id is in
    either video table. Other duplicate (`repeated`) links are deduplicated to one row, the earliest for favourites.
    Returns each affected link with its `reason`, `n_removed` and, for a retained favourite, `kept_added_at`.
    """
    site = open_site(spark, source)
    video_ids = materialize_as_table(get_video_status_flags(site).select("content_id"))

    def prune_table(table: Table) -> DataFrame:
        # `serial` distinguishes identical rows. It is nondeterministic, so materialize it for both consumers.
        df = materialize(
            site[table.name].withColumn("serial", monotonically_increasing_id())
        )
        invalid_links = materialize_as_table(
            _find_invalid_links(df, table, site, video_ids)
        )
        df = skew_join(df, invalid_links, table.link_columns, "left", nulls_match=True)
        should_remove = col("reason").isNotNull() & ~col("serial").eqNullSafe(
            col("kept.serial")
        )
        removed = {
            f"removed_{table.name}": df.filter(should_remove).select(
                *table.columns, "reason"
            )
        }
        draft.write_all({table.name: df.filter(~should_remove)}, append=removed)
        return invalid_links.withColumns(
            {"table_name": lit(table.name), "kept_added_at": col("kept.added_at")}
        )

    with Draft(spark, output_dir, site) as draft:
        return union_by_name(
            run_concurrently(
                spark, [partial(prune_table, table) for table in LINK_TABLES]
            )
        ).select(*_REPORT_COLUMNS)


def _find_invalid_links(
    df: DataFrame, table: Table, site: Snapshot, video_ids: DataFrame
) -> DataFrame:
    added_at = (
        col("added_at") if table is FAVOURITES else lit(None).cast("timestamp_ntz")
    )
    first_row = F.min(struct(added_at.alias("added_at"), "serial"))
    links = df.groupBy(table.link_columns).agg(
        count("*").alias("n_rows"), first_row.alias("first")
    )
    for field in table.only(*table.link_columns):
        parent_ids = (
            video_ids
            if field.name in _VIDEO_COLUMNS
            else site[field.parent].select(field.name)
        )
        links = with_exists_flag(links, field.name, parent_ids, f"has_{field.name}")

    orphan_conditions = [
        ~col(f"has_{name}") for name in table.link_columns if name not in _VIDEO_COLUMNS
    ]
    if table.links_video:
        orphan_conditions.append(~any_of(col(f"has_{name}") for name in _VIDEO_COLUMNS))
    is_orphaned = any_of(orphan_conditions)
    return links.select(
        *table.link_columns,
        first_match({"dead": is_orphaned, "repeated": col("n_rows") > 1}).alias(
            "reason"
        ),
        (col("n_rows") - (~is_orphaned).cast("int")).alias("n_removed"),
        when(~is_orphaned, col("first")).alias("kept"),
    ).filter(col("reason").isNotNull())
