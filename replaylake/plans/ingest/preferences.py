"""Ingest user preferences: favourites and subscriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, max_by, zeroifnull

from replaylake.functions.links import bad_reference
from replaylake.functions.rules import first_match
from replaylake.operators.admission import (
    accepted,
    reject_invalid,
    reject_unknown_references,
    require_all_accepted,
    finalize_outcomes,
    is_pending,
)
from replaylake.operators.joins import union_by_name
from replaylake.operators.quota import apply_quota
from replaylake.operators.request_batch import RequestBatch
from replaylake.policy import FAVOURITE_QUOTA
from replaylake.session import materialize
from replaylake.sources.requests import get_requests_by_kind, turn
from replaylake.sources.schema import FAVOURITES, SUBSCRIPTIONS
from replaylake.sources.snapshots import Draft, Source, open_site


def ingest_favourites(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    quota: int = FAVOURITE_QUOTA,
    strict: bool = False,
) -> DataFrame:
    """Validate raw favourites, load them into an empty table, and publish it with `refused_favourites`.

    A favourite must reference exactly one existing video and an existing user. Only each user's earliest `quota`
    valid rows are accepted. Returns all input rows and previously rejected rows with their `outcome` and `code`.
    If `strict` is set, any rejection raises `BatchRejectedError` and nothing is written.
    """
    site = open_site(spark, source)
    candidates = reject_unknown_references(
        reject_invalid(site["favourites"], {"bad_reference": bad_reference()}),
        FAVOURITES,
        site,
    )
    candidates = apply_quota(candidates, eligible=is_pending(), quota=quota)
    results = finalize_outcomes(
        reject_invalid(candidates, {"quota": col("over_quota")})
    ).drop("over_quota")
    if strict:
        require_all_accepted(results)
    with Draft(spark, output_dir, site) as draft:
        rejected_tables = {"refused_favourites": results.filter(~accepted())}
        draft.write_all(
            {"favourites": results.filter(accepted())}, append=rejected_tables
        )
    return union_by_name(
        [
            draft["favourites"].withColumn("outcome", lit("accepted")),
            draft["refused_favourites"],
        ]
    )


def merge_subscriptions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge `subscribe` and `unsubscribe` requests into `subscriptions`, deduplicated by (user, show) pair.

    The latest request per pair wins. Requests for unknown users or shows are appended to `refused_subscribe`.
    Returns every existing or requested pair as `added`, `removed`, `kept` or `absent`, with its `n_requests`.
    """
    site = open_site(spark, source)
    batch = RequestBatch(site, "subscribe", "unsubscribe")
    if batch.is_handled:
        return batch.last_report
    requests = reject_unknown_references(
        get_requests_by_kind(site, "subscribe", "unsubscribe"), SUBSCRIPTIONS, site
    )
    requested_states = (
        requests.filter(is_pending())
        .groupBy(*SUBSCRIPTIONS.key)
        .agg(
            max_by(col("kind") == "subscribe", turn()).alias("wanted"),
            count("*").alias("n_requests"),
        )
    )
    was_subscribed = col("stored").isNotNull()
    is_subscribed = coalesce("wanted", was_subscribed)
    outcome = first_match(
        {
            "kept": was_subscribed & is_subscribed,
            "added": is_subscribed,
            "removed": was_subscribed,
        },
        "absent",
    )
    merged = materialize(
        site["subscriptions"]
        .distinct()
        .withColumn("stored", lit(True))
        .join(requested_states, list(SUBSCRIPTIONS.key), "full")
        .select(
            *SUBSCRIPTIONS.key,
            outcome.alias("outcome"),
            zeroifnull("n_requests").alias("n_requests"),
        )
    )
    with Draft(spark, output_dir, site) as draft:
        active_subscriptions = merged.filter(col("outcome").isin("added", "kept"))
        return batch.close(
            draft, merged, {"subscriptions": active_subscriptions}, screened=requests
        )
