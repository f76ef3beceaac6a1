"""Validation steps applied to rows before they are inserted into a table.

Each step sets `outcome` on the rows it rejects and preserves any existing outcome. The first failed rule therefore
determines the outcome, and a rejected row never reserves a unique key or counts towards a limit.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from replaylake.functions.rules import default_value, first_match, rejection_code
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.ordering import SortOrder, number_rows
from replaylake.session import materialize_as_table
from replaylake.sources.schema import TABLES, Table
from replaylake.sources.snapshots import Snapshot

_UNKNOWN_PARENT_OUTCOMES = {
    "site_users": "unknown_user",
    "shows": "unknown_show",
    "categories": "unknown_category",
}


class BatchRejectedError(ValueError):
    """Raised when a job in strict mode rejects any rows. Nothing is written."""


def is_pending() -> Column:
    return col("outcome").isNull()


def accepted() -> Column:
    return col("outcome") == "accepted"


def null_if_rejected(*columns: str) -> list[Column]:
    """Return the named columns, set to null for rejected rows."""
    return [when(accepted(), col(column)).alias(column) for column in columns]


def reject_invalid(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Reject rows that violate any of `rules`, setting `outcome` to the name of the first violated rule."""
    existing_outcome = [col("outcome")] if "outcome" in df.columns else []
    return df.withColumn("outcome", coalesce(*existing_outcome, first_match(rules)))


def reject_unknown_references(
    df: DataFrame, table: Table, snapshot: Snapshot, *, ids_first: bool = False
) -> DataFrame:
    """Reject rows for `table` whose foreign keys are missing from `snapshot`.

    Video references are checked before user, show and category references.

    Use `ids_first` for large inputs that are cheap to rescan. It looks up the distinct ids first and joins the rows
    only to the missing ones, which are usually few enough to avoid shuffling the input.
    """
    input_df = df

    def mark_missing(df: DataFrame, lookup: DataFrame, nulls_match: bool) -> DataFrame:
        join_keys = lookup.columns
        if ids_first:
            missing_ids = skew_join(
                input_df.select(join_keys).distinct(),
                lookup,
                join_keys,
                "left_anti",
                nulls_match=nulls_match,
            )
            lookup = materialize_as_table(missing_ids)
            nulls_match = True
        joined = skew_join(
            df,
            lookup.withColumn("listed", lit(True)),
            join_keys,
            "left",
            nulls_match=nulls_match,
        )
        return joined.withColumn(
            "missing", col("listed").isNotNull() == ids_first
        ).drop("listed")

    if table.links_video:
        # A valid reference sets exactly one of its ids, so a single null-safe join covers live and archived videos.
        video_keys = union_by_name(
            [
                snapshot["videos"].select("video_id"),
                snapshot["archived_videos"].select("archive_id"),
            ]
        )
        df = reject_invalid(
            mark_missing(df, video_keys, True), {"unknown_video": col("missing")}
        ).drop("missing")
    for field in table.fields:
        if field.parent in _UNKNOWN_PARENT_OUTCOMES:
            requires_parent = lit(field.required) | col(field.name).isNotNull()
            df = mark_missing(
                df,
                snapshot[field.parent]
                .select(TABLES[field.parent].id_column)
                .toDF(field.name),
                False,
            )
            df = reject_invalid(
                df,
                {
                    _UNKNOWN_PARENT_OUTCOMES[field.parent]: requires_parent
                    & col("missing")
                },
            ).drop("missing")
    return df


def reject_duplicates(
    df: DataFrame,
    key_columns: Sequence[str],
    existing: DataFrame,
    order: SortOrder,
    outcome: str,
) -> DataFrame:
    """Reject rows whose `key_columns` match a row in `existing` or a pending row earlier in `order`.

    Keys that contain a null are never duplicates. `order` must be a total ordering, with no ties.
    """
    sort_key = struct(*order)
    all_keys = union_by_name(
        [
            df.filter(is_pending()).select(*key_columns, sort_key.alias("turn")),
            existing.select(*key_columns),
        ]
    )
    duplicate_keys = (
        all_keys.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("n_claims"),
            bool_or(col("turn").isNull()).alias("is_stored"),
            F.min("turn").alias("first_turn"),
        )
        .filter((col("n_claims") > 1) & col("first_turn").isNotNull())
    )
    is_duplicate = col("is_stored") | (sort_key != col("first_turn"))
    joined = skew_join(df, duplicate_keys, key_columns, "left")
    return reject_invalid(joined, {outcome: is_duplicate}).drop(
        "n_claims", "is_stored", "first_turn"
    )


def finalize_outcomes(df: DataFrame, outcome: str = "accepted") -> DataFrame:
    """Set `outcome` on the rows that are still pending and add the rejection `code`."""
    return df.fillna({"outcome": outcome}).withColumn("code", rejection_code())


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the id, `outcome` and `code` of each rejected request. Payloads are omitted as they may hold secrets."""
    return requests.filter(~is_pending()).select(
        "request_id", "outcome", rejection_code()
    )


def require_all_accepted(outcomes: DataFrame) -> None:
    """Raise `BatchRejectedError`, with a count for each outcome, if any row was rejected."""
    counts = dict(outcomes.filter(~accepted()).groupBy("outcome").count().collect())
    if counts:
        raise BatchRejectedError(
            ", ".join(
                f"{outcome}: {count}" for outcome, count in sorted(counts.items())
            )
        )


def apply_defaults(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Add the columns of `table` missing from `df`, set to their default or null. Existing nulls are preserved."""
    return df.withColumns(
        {field.name: default_value(field, now) for field in table.without(*df.columns)}
    )


def assign_ids(
    df: DataFrame, id_column: str, existing: DataFrame, order: SortOrder
) -> DataFrame:
    """Assign consecutive ids in `order`, starting after the maximum id in `existing`, or at 1 if there is none."""
    max_id = existing.agg(F.max(id_column)).first()[0] or 0
    numbered = number_rows(df.drop(id_column), [], order, id_column)
    return numbered.withColumn(id_column, col(id_column) + max_id)
