"""Merge the stream of newsletter and country changes into the accounts table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from replaylake.operators.account_edits import (
    apply_changes,
    edits_to_changes,
    merge_changes,
    validate_edits,
)
from replaylake.operators.admission import (
    reject_invalid,
    get_rejected_requests,
    is_pending,
)
from replaylake.operators.joins import with_exists_flag
from replaylake.session import new_checkpoint_path, materialize, run_concurrently
from replaylake.sources.requests import get_requests_by_kind
from replaylake.sources.snapshots import (
    Draft,
    Snapshot,
    Source,
    load_latest_snapshot,
    open_site,
)
from replaylake.streaming.buckets import Buckets, size_buckets
from replaylake.streaming.exactly_once import publish_batches
from replaylake.streaming.replay import MIN_DELIVERIES, ReplayFeed, replay

_TIMESTAMPED_VALUE_TYPE = (
    "struct<requested_at: timestamp_ntz, request_id: bigint, value: string>"
)
_TABLE_SCHEMAS = {
    "account_changes": f"user_id bigint, new_newsletter {_TIMESTAMPED_VALUE_TYPE}, new_country {_TIMESTAMPED_VALUE_TYPE}, n_edits bigint",
    "refused_edit_user": "request_id bigint, outcome string, code int",
}


def start_user_edits(
    requests: DataFrame, site: Snapshot, output_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Publish `site` after every micro-batch, with valid edits in `site_users` and rejects in `refused_edit_user`.

    `account_changes` tracks which request set each value, so an out-of-order request cannot overwrite a newer value.
    Both `account_changes` and `site_users` are bucketed by `user_id`.
    """

    def initialize_buckets(draft: Draft) -> None:
        size_buckets(draft, site["site_users"])
        Buckets.by_hash(draft, "site_users", "user_id").write(draft, site["site_users"])

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        user_state, change_state = (
            Buckets.by_hash(draft, name, "user_id")
            for name in ("site_users", "account_changes")
        )
        affected_buckets = user_state.touched_by(batch_df)
        users = user_state.read(draft, affected_buckets)
        batch_df = with_exists_flag(
            batch_df, "user_id", users.select("user_id"), "known"
        )
        edits = materialize(
            validate_edits(reject_invalid(batch_df, {"unknown_user": ~col("known")}))
        )
        changes = merge_changes(
            change_state.read(draft, affected_buckets).unionByName(
                edits_to_changes(edits.filter(is_pending()))
            )
        )
        writes = [
            partial(
                user_state.write,
                draft,
                apply_changes(users, changes).drop("n_edits"),
                affected_buckets,
            ),
            partial(change_state.write, draft, changes, affected_buckets),
            partial(draft.append, "refused_edit_user", get_rejected_requests(edits)),
        ]
        run_concurrently(draft.spark, writes)

    edits = requests.filter(col("kind") == "edit_user")
    return publish_batches(
        edits,
        output_dir,
        _TABLE_SCHEMAS,
        process_batch,
        prepare=initialize_buckets,
        base=site,
        every=every,
    )


def stream_user_edits(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay the `edit_user` requests in arrival order and return each account's settings and `n_edits`."""
    output_dir = output_dir or new_checkpoint_path(spark)
    site = open_site(spark, source)
    feed = ReplayFeed(
        get_requests_by_kind(site, "edit_user"),
        "request_id",
        f"{output_dir}/_feed",
        deliveries,
    )
    replay([feed], partial(start_user_edits, feed.stream, site, output_dir))
    snapshot = load_latest_snapshot(spark, output_dir)
    accounts = snapshot["site_users"].join(
        snapshot["account_changes"], "user_id", "left"
    )
    return accounts.select(
        "user_id", "newsletter", "country", zeroifnull("n_edits").alias("n_edits")
    )
