"""Merge duplicate user accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from replaylake.functions.records import explode_records
from replaylake.functions.rules import rejection_code
from replaylake.operators.admission import reject_invalid, reject_duplicates, is_pending
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.ordering import number_rows
from replaylake.operators.quota import favourites_held
from replaylake.operators.rewrites import update_where
from replaylake.plans.audits.keys import duplicate_account_groups
from replaylake.policy import FAVOURITE_QUOTA
from replaylake.session import materialize, materialize_as_table
from replaylake.sources.schema import SUBSCRIPTIONS, USER_CATEGORIES
from replaylake.sources.snapshots import Draft, Source, open_site


def merge_duplicate_accounts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    quota: int = FAVOURITE_QUOTA,
) -> DataFrame:
    """Merge each of the `duplicate_account_groups` into its lowest user id, and publish the new snapshot.

    Rows are reassigned to the surviving account in order of their original user id. All viewings are reassigned.
    A favourite is dropped once the survivor has reached its `quota`, and a subscription or followed category if the
    survivor already has it. Dropped rows are appended to `dropped_<table>` with their `outcome` and `code`.
    Returns `survivor_id`, `n_moved` and `n_dropped` for each removed account and each of the four tables.
    """
    site = open_site(spark, source)
    duplicates = duplicate_account_groups(spark, site).filter(
        col("user_id") != col("group_id")
    )
    id_mapping = materialize_as_table(
        duplicates.select("user_id", col("group_id").alias("survivor_id"))
    )
    survivors = id_mapping.select(col("survivor_id").alias("user_id")).distinct()

    def get_reassigned_rows(name: str) -> DataFrame:
        df = skew_join(site[name], id_mapping, "user_id")
        return df.withColumnRenamed("user_id", "member_id").withColumnRenamed(
            "survivor_id", "user_id"
        )

    def get_survivor_rows(name: str) -> DataFrame:
        return skew_join(site[name], survivors, "user_id", "left_semi")

    outcomes_by_table = {
        "favourites": _enforce_quota(
            get_reassigned_rows("favourites"), get_survivor_rows("favourites"), quota
        )
    }
    for table in (SUBSCRIPTIONS, USER_CATEGORIES):
        # `serial` distinguishes identical rows. It is nondeterministic, so materialize it for both consumers.
        df = materialize(
            get_reassigned_rows(table.name).withColumn(
                "serial", monotonically_increasing_id()
            )
        )
        df = df.withColumn("outcome", lit(None).cast("string"))
        df = reject_duplicates(
            df,
            table.key,
            get_survivor_rows(table.name),
            ["member_id", "serial"],
            "already_held",
        )
        outcomes_by_table[table.name] = materialize(df)

    tables = {"site_users": site["site_users"].join(id_mapping, "user_id", "left_anti")}
    dropped = {}
    for name, df in outcomes_by_table.items():
        tables[name] = union_by_name(
            [
                skew_join(site[name], id_mapping, "user_id", "left_anti"),
                df.filter(is_pending()),
            ]
        )
        rejected = df.filter(~is_pending()).withColumn("user_id", col("member_id"))
        dropped[f"dropped_{name}"] = rejected.select(
            *site[name].columns, "outcome", rejection_code()
        )
    viewings = skew_join(site.by_day("viewings"), id_mapping, "user_id", "left")
    tables["viewings"] = update_where(
        viewings, col("survivor_id").isNotNull(), {"user_id": col("survivor_id")}
    )
    with Draft(spark, output_dir, site) as draft:
        draft.write_all(tables, append=dropped)
    return _report(
        id_mapping, outcomes_by_table | {"viewings": get_reassigned_rows("viewings")}
    )


def _enforce_quota(favourites: DataFrame, existing: DataFrame, quota: int) -> DataFrame:
    order_by = [
        "member_id",
        "added_at",
        asc_nulls_last("video_id"),
        asc_nulls_last("archive_id"),
    ]
    ranked = number_rows(favourites, ["user_id"], order_by, "place")
    ranked_with_counts = skew_join(ranked, favourites_held(existing), "user_id", "left")
    return materialize(
        reject_invalid(
            ranked_with_counts, {"quota": zeroifnull("n_held") + col("place") > quota}
        )
    )


def _report(
    id_mapping: DataFrame, outcomes_by_table: dict[str, DataFrame]
) -> DataFrame:
    counts = (
        union_by_name(
            df.withColumn("table_name", lit(name))
            for name, df in outcomes_by_table.items()
        )
        .groupBy(col("member_id").alias("user_id"), "table_name")
        .agg(
            count_if(is_pending()).alias("n_moved"), count("outcome").alias("n_dropped")
        )
    )
    user_table_pairs = id_mapping.select(
        "*", explode_records(*({"table_name": name} for name in outcomes_by_table))
    )
    return user_table_pairs.join(counts, ["user_id", "table_name"], "left").fillna(
        0, ["n_moved", "n_dropped"]
    )
