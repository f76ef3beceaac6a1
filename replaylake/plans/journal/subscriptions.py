"""Replay the journal's `subscribe` and `unsubscribe` requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from replaylake.operators.admission import reject_invalid, finalize_outcomes
from replaylake.operators.joins import with_exists_flag, skew_join, union_by_name
from replaylake.operators.ordering import with_preceding_aggregates, top_per_group
from replaylake.plans.journal.accounts import AccountHistory, reject_unknown_users
from replaylake.plans.journal.shows import ShowHistory
from replaylake.session import materialize
from replaylake.sources.requests import (
    REQUEST_ORDER,
    latest_first,
    get_requests_by_kind,
    turn,
)
from replaylake.sources.schema import SUBSCRIPTIONS
from replaylake.sources.snapshots import Snapshot


def replay_subscriptions(
    site: Snapshot, accounts: AccountHistory, shows: ShowHistory
) -> tuple[DataFrame, DataFrame]:
    """Replay subscription requests and return their outcomes and the final subscriptions.

    A request's account and show must both exist as of its journal position. Deleting either removes the subscription.
    """
    requests = get_requests_by_kind(site, "subscribe", "unsubscribe").select(
        *SUBSCRIPTIONS.key, *REQUEST_ORDER, "kind"
    )
    requests = _reject_unknown_shows(
        reject_unknown_users(requests, accounts.lifetimes), site, shows
    )
    requests = materialize(finalize_outcomes(requests, "applied"))

    existing = site["subscriptions"].withColumn("kind", lit("subscribe"))
    events = union_by_name([existing, requests.filter(col("outcome") == "applied")])
    active_subscriptions = top_per_group(
        events, SUBSCRIPTIONS.key, latest_first(), 1
    ).filter(col("kind") == "subscribe")
    subscriptions = (
        skew_join(active_subscriptions, shows.deletions, "show_id", "left")
        .filter(col("last_deleted").isNull() | (turn() > col("last_deleted")))
        .transform(skew_join, accounts.deleted, "user_id", "left_anti")
    )
    return requests.select("request_id", "outcome"), subscriptions


def _reject_unknown_shows(
    requests: DataFrame, site: Snapshot, shows: ShowHistory
) -> DataFrame:
    requests = with_exists_flag(
        requests, "show_id", site["shows"].select("show_id"), "was_stored"
    )
    timeline = union_by_name(
        [requests, shows.events.select("show_id", *REQUEST_ORDER, "exists")]
    )
    requests = with_preceding_aggregates(
        timeline, ["show_id"], REQUEST_ORDER, latest={"existed": col("exists")}
    )
    return reject_invalid(
        requests.filter(col("kind").isNotNull()),
        {"unknown_show": ~coalesce("existed", "was_stored")},
    )
