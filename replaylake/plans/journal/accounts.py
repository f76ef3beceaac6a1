"""Replay the journal's `add_user`, `edit_user` and `delete_user` requests."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct

from replaylake.functions.records import explode_records
from replaylake.functions.rules import null_as_false
from replaylake.operators.account_edits import (
    apply_changes,
    edits_to_changes,
    merge_changes,
    validate_edits,
)
from replaylake.operators.admission import (
    assign_ids,
    reject_invalid,
    finalize_outcomes,
    is_pending,
)
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.ordering import with_preceding_aggregates
from replaylake.plans.ingest.accounts import validate_registrations
from replaylake.session import materialize, materialize_as_table
from replaylake.sources.requests import REQUEST_ORDER, get_requests_by_kind, turn
from replaylake.sources.schema import SITE_USERS
from replaylake.sources.snapshots import Snapshot


@dataclass(frozen=True)
class AccountHistory:
    """Result of replaying account requests.

    `lifetimes` holds the journal positions where each account was `opened` and `closed`, null if outside the journal.
    """

    outcomes: DataFrame
    site_users: DataFrame
    lifetimes: DataFrame

    @property
    def deleted(self) -> DataFrame:
        return self.lifetimes.filter(col("closed").isNotNull()).select("user_id")


def replay_accounts(site: Snapshot, now: datetime) -> AccountHistory:
    """Replay account requests. Later requests can edit or delete a new account, and ids are never reused."""
    existing = site["site_users"]
    deletions = get_requests_by_kind(site, "delete_user")
    validated = materialize(validate_registrations(site, now))
    rejections, lifetimes = _resolve_registrations(
        existing, validated.filter(is_pending()), deletions
    )
    registrations = validated.join(rejections, "request_id", "left").withColumn(
        "outcome", coalesce("outcome", "taken")
    )
    new_accounts = validated.drop("user_id").join(
        lifetimes.select("user_id", "opened.request_id"), "request_id"
    )
    accounts = union_by_name([existing, new_accounts.select(*SITE_USERS.columns)])

    edits = materialize(
        validate_edits(
            reject_unknown_users(get_requests_by_kind(site, "edit_user"), lifetimes)
        )
    )
    remaining_accounts = accounts.join(
        lifetimes.filter(col("closed").isNotNull()), "user_id", "left_anti"
    )
    deletions = reject_unknown_users(deletions, lifetimes)
    results = [
        finalize_outcomes(registrations),
        finalize_outcomes(edits, "applied"),
        finalize_outcomes(deletions, "deleted"),
    ]
    return AccountHistory(
        outcomes=union_by_name(df.select("request_id", "outcome") for df in results),
        site_users=apply_changes(
            remaining_accounts,
            merge_changes(edits_to_changes(edits.filter(is_pending()))),
        ),
        lifetimes=lifetimes,
    )


def reject_unknown_users(requests: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Reject requests whose account does not exist as of their journal position."""
    joined = skew_join(
        requests, lifetimes.withColumn("exists", lit(True)), "user_id", "left"
    )
    is_unknown = (
        col("exists").isNull() | (turn() < col("opened")) | (turn() > col("closed"))
    )
    return reject_invalid(joined, {"unknown_user": is_unknown}).drop(
        "exists", "opened", "closed"
    )


def _resolve_registrations(
    existing: DataFrame, requests: DataFrame, deletions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requests whose unique key is `taken` by a non-deleted account, and all account lifetimes.

    The two are interdependent: a rejection shifts the ids of later accounts, which changes the account a deletion
    targets. Starting with no rejections, both are recomputed until they reach a fixed point. Each iteration corrects
    at least the earliest wrong decision, and any number of requests for the same key needs at most two iterations.
    """
    requested_keys = materialize(_unpivot_unique_keys(requests, *REQUEST_ORDER))
    existing_keys = materialize(
        skew_join(
            _unpivot_unique_keys(existing, "user_id"),
            requested_keys.select("value").distinct(),
            "value",
        )
    )
    positions = requests.select(*REQUEST_ORDER)
    rejections = requests.select("request_id", col("outcome").alias("taken")).limit(0)
    while True:
        new_accounts = assign_ids(
            positions.join(rejections, "request_id", "left_anti"),
            "user_id",
            existing,
            REQUEST_ORDER,
        )
        new_accounts = _with_close_times(
            new_accounts.select("user_id", turn().alias("opened")), deletions
        )
        key_lifetimes = union_by_name(
            [
                _with_close_times(
                    existing_keys.withColumn("opened", lit(None)), deletions
                ),
                requested_keys.select("request_id", "value").join(
                    new_accounts.select("*", "opened.request_id"), "request_id"
                ),
            ]
        )
        previous_rejections = rejections
        rejections = materialize_as_table(
            _find_unique_conflicts(requested_keys, materialize(key_lifetimes))
        )
        if (
            union_by_name([previous_rejections, rejections])
            .groupBy("request_id")
            .count()
            .filter(col("count") == 1)
            .isEmpty()
        ):
            existing_lifetimes = _with_close_times(
                existing.select("user_id", lit(None).alias("opened")), deletions
            )
            return rejections, materialize(
                union_by_name([existing_lifetimes, new_accounts])
            )


def _unpivot_unique_keys(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each row into one key `value` per unique constraint. Values sort in constraint evaluation order."""
    key_structs = (
        struct(
            lit(index).alias("number"),
            lit(f"{constraint}_taken").alias("taken"),
            array(*columns).alias("parts"),
        )
        for index, (constraint, columns) in enumerate(SITE_USERS.unique.items())
    )
    return df.select(*id_columns, explode(array(*key_structs)).alias("value"))


def _with_close_times(accounts: DataFrame, deletions: DataFrame) -> DataFrame:
    """Add `closed`, the journal position of the first deletion after the account was `opened`."""
    first_deletions = (
        skew_join(deletions, accounts.select("user_id", "opened"), "user_id")
        .filter(~null_as_false(turn() < col("opened")))
        .groupBy("user_id")
        .agg(F.min(turn()).alias("closed"))
    )
    return accounts.join(first_deletions, "user_id", "left")


def _find_unique_conflicts(
    requested_keys: DataFrame, key_lifetimes: DataFrame
) -> DataFrame:
    """Return the first unique constraint violation for each conflicting request.

    A request sorts before the key lifetime it starts, so it can only conflict with older accounts.
    """
    acquire_event = {"moment": col("opened"), "change": 1}
    release_event = {"moment": col("closed"), "change": -1}
    changes = key_lifetimes.select(
        "value", explode_records(acquire_event, release_event)
    )
    changes = changes.filter((col("change") > 0) | col("moment").isNotNull())
    timeline = union_by_name(
        [
            changes,
            requested_keys.select(
                "value", turn().alias("moment"), lit(0).alias("change")
            ),
        ]
    )
    return (
        with_preceding_aggregates(
            timeline, ["value"], ["moment", "change"], sums={"n_holders": col("change")}
        )
        .filter((col("change") == 0) & (col("n_holders") > 0))
        .groupBy("moment.request_id")
        .agg(F.min("value")["taken"].alias("taken"))
    )
