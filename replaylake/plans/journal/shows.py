"""Replay the journal's `put_show`, `show_status`, `delete_show` and `delete_category` requests.

Show and category requests are interdependent: a category cannot be deleted while a show references it, and a show
cannot reference a deleted category.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from replaylake.functions.rules import first_match, null_as_false
from replaylake.operators.admission import reject_invalid, is_pending
from replaylake.operators.folds import fold_in_order
from replaylake.operators.joins import with_exists_flag, skew_join, union_by_name
from replaylake.operators.ordering import with_preceding_aggregates, top_per_group
from replaylake.plans.ingest.shows import validate_show_records
from replaylake.plans.journal.conflicts import replay_until_consistent
from replaylake.plans.lifecycle.requested_moves import validate_status_changes
from replaylake.session import materialize
from replaylake.sources.requests import (
    REQUEST_ORDER,
    latest_first,
    get_requests_by_kind,
    turn,
)
from replaylake.sources.schema import SHOWS
from replaylake.sources.snapshots import Snapshot


@dataclass(frozen=True)
class ShowHistory:
    """Result of replaying show and category requests.

    `events` holds each show request's `outcome`, whether the show `exists` afterwards, and its old and new status.
    """

    outcomes: DataFrame
    shows: DataFrame
    events: DataFrame
    deleted_categories: DataFrame

    @property
    def deletions(self) -> DataFrame:
        """The `first_deleted` and `last_deleted` journal positions per show. A deleted show can be recreated."""
        deletions_by_show = self.events.filter(col("outcome") == "deleted").groupBy(
            "show_id"
        )
        return deletions_by_show.agg(
            F.min(turn()).alias("first_deleted"), F.max(turn()).alias("last_deleted")
        )


def replay_shows(site: Snapshot, now: datetime) -> ShowHistory:
    """Replay each show's requests on top of its existing row, and determine when each category can be deleted."""
    requests = materialize(_validate_requests(site, now))
    valid_requests = requests.filter(is_pending())
    existing = (
        site["shows"]
        .join(valid_requests.select("show_id").distinct(), "show_id")
        .withColumn("kind", lit("stored"))
    )

    def find_deleted_category_references(replayed: DataFrame) -> DataFrame:
        upserts = replayed.filter(col("kind") == "put_show")
        return skew_join(
            upserts, _resolve_category_deletions(site, replayed), "category_id"
        ).filter(turn() > col("deleted"))

    events = replay_until_consistent(
        union_by_name([existing, valid_requests]).select(
            "show_id", *REQUEST_ORDER, "kind", "status", "category_id"
        ),
        "show_id",
        _fold_events,
        find_deleted_category_references,
    )
    deleted_categories = materialize(_resolve_category_deletions(site, events))
    results = [
        requests.filter(~is_pending()),
        events.filter(~is_pending()),
        _get_category_outcomes(site, deleted_categories),
    ]
    return ShowHistory(
        outcomes=union_by_name(df.select("request_id", "outcome") for df in results),
        shows=_build_final_shows(site["shows"], valid_requests, events),
        events=events,
        deleted_categories=deleted_categories.select("category_id"),
    )


def _validate_requests(site: Snapshot, now: datetime) -> DataFrame:
    requests = union_by_name(
        [
            validate_show_records(site, now),
            validate_status_changes(site),
            get_requests_by_kind(site, "delete_show"),
        ]
    )
    requests = reject_invalid(requests, {"unknown_show": col("show_id").isNull()})
    return requests.select(*REQUEST_ORDER, "kind", *SHOWS.columns, "outcome")


def _fold_events(events: DataFrame) -> DataFrame:
    replayed = fold_in_order(
        events,
        "show_id",
        REQUEST_ORDER,
        _build_state(None, _null_show(), _null_show()),
        _apply_event,
    )
    return replayed.select(
        *events.columns,
        "state.outcome",
        col("state.after").isNotNull().alias("exists"),
        col("state.before.status").alias("old_status"),
        col("state.after.status").alias("new_status"),
        col("state.before.category_id").alias("old_category_id"),
    )


def _null_show() -> Column:
    return lit(None).cast("struct<status: string, category_id: bigint>")


def _build_state(outcome: str | None, before: Column, after: Column) -> Column:
    return struct(
        lit(outcome).cast("string").alias("outcome"),
        before.alias("before"),
        after.alias("after"),
    )


def _apply_event(state: Column, event: Column) -> Column:
    kind, show = event["kind"], state["after"]

    def build_next_state(
        outcome: str | None, status: Column, category_id: Column
    ) -> Column:
        return _build_state(
            outcome,
            show,
            struct(status.alias("status"), category_id.alias("category_id")),
        )

    return (
        when(
            kind == "stored",
            build_next_state(None, event["status"], event["category_id"]),
        )
        .when(event["blocked"], _build_state("unknown_category", show, show))
        .when(
            (kind == "put_show") & show.isNull(),
            build_next_state("inserted", lit("ACTIVE"), event["category_id"]),
        )
        .when(
            kind == "put_show",
            build_next_state("updated", show["status"], event["category_id"]),
        )
        .when(show.isNull(), _build_state("unknown_show", show, show))
        .when(
            kind == "show_status",
            build_next_state("applied", event["status"], show["category_id"]),
        )
        .when(show["category_id"].isNotNull(), _build_state("has_category", show, show))
        .otherwise(_build_state("deleted", show, _null_show()))
    )


def _filter_accepted_upserts(events: DataFrame) -> DataFrame:
    return events.filter(col("outcome").isin("inserted", "updated"))


def _resolve_category_deletions(site: Snapshot, events: DataFrame) -> DataFrame:
    """Return the journal position at which each category is `deleted`.

    This is its first delete request made while no video or show references it.
    """
    delete_requests = (
        get_requests_by_kind(site, "delete_category")
        .transform(skew_join, site["categories"], "category_id", "left_semi")
        .transform(
            skew_join,
            site["video_categories"].select("category_id").distinct(),
            "category_id",
            "left_anti",
        )
        .select("category_id", *REQUEST_ORDER)
    )
    upserts = _filter_accepted_upserts(events)
    timeline = union_by_name(
        [
            site["shows"].groupBy("category_id").agg(count("*").alias("change")),
            upserts.select("category_id", *REQUEST_ORDER, lit(1).alias("change")),
            upserts.select(
                col("old_category_id").alias("category_id"),
                *REQUEST_ORDER,
                lit(-1).alias("change"),
            ),
            delete_requests,
        ]
    )
    return (
        with_preceding_aggregates(
            timeline, ["category_id"], REQUEST_ORDER, sums={"n_shows": col("change")}
        )
        .filter(col("change").isNull() & (col("n_shows") == 0))
        .groupBy("category_id")
        .agg(F.min(turn()).alias("deleted"))
    )


def _get_category_outcomes(site: Snapshot, deletions: DataFrame) -> DataFrame:
    requests = get_requests_by_kind(site, "delete_category")
    requests = with_exists_flag(
        requests, "category_id", site["categories"].select("category_id"), "known"
    )
    rules = {
        "unknown_category": ~col("known") | (turn() > col("deleted")),
        "deleted": turn() == col("deleted"),
    }
    return skew_join(requests, deletions, "category_id", "left").withColumn(
        "outcome", first_match(rules, "in_use")
    )


def _build_final_shows(
    existing: DataFrame, requests: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each remaining show's latest accepted record, or its existing row if none, with its final status."""
    records = union_by_name(
        [
            existing,
            requests.join(_filter_accepted_upserts(events), "request_id", "left_semi"),
        ]
    )
    final_states = top_per_group(events, ["show_id"], latest_first(), 1).select(
        "show_id", "exists", "new_status"
    )
    return (
        top_per_group(records, ["show_id"], latest_first(), 1)
        .join(final_states, "show_id", "left")
        .filter(~null_as_false(~col("exists")))
        .withColumn("status", coalesce("new_status", "status"))
    )
