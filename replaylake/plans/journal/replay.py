"""Job that replays the full request journal."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from replaylake.operators.admission import finalize_outcomes
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.rewrites import anonymise
from replaylake.plans.journal.accounts import replay_accounts
from replaylake.plans.journal.shows import replay_shows
from replaylake.plans.journal.subscriptions import replay_subscriptions
from replaylake.plans.journal.videos import replay_videos
from replaylake.policy import NOW
from replaylake.session import run_concurrently
from replaylake.sources.snapshots import Draft, Source, open_site


def replay_request_journal(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    now: datetime = NOW
) -> DataFrame:
    """Apply all pending inserts, updates and deletes in (`requested_at`, `request_id`) order, and publish the result.

    The result is equivalent to serial execution, where each request sees the effects of all earlier ones, with date
    rules evaluated at `now`. Processing is set-based, however. Accounts and shows depend on no other requests, so
    their histories are computed first, and subscriptions and videos are then validated against them. Deleting an
    account releases its email and credentials. A show's existing video links are resolved only once.

    Returns `request_outcomes`: each request's `kind`, `outcome` and `code`. Read-only requests, such as `get_video`,
    are marked `left_pending` and are the only ones retained in the new snapshot's journal. The job is therefore
    idempotent: an interrupted run can be retried, and rerunning on its own output applies nothing twice.
    """
    site = open_site(spark, source)
    accounts, shows = run_concurrently(
        spark, [lambda: replay_accounts(site, now), lambda: replay_shows(site, now)]
    )
    (subscription_outcomes, subscriptions), videos = run_concurrently(
        spark,
        [
            lambda: replay_subscriptions(site, accounts, shows),
            lambda: replay_videos(site, shows, now),
        ],
    )

    def exclude_deleted_users(df: DataFrame) -> DataFrame:
        return skew_join(df, accounts.deleted, "user_id", "left_anti")

    def exclude_deleted_categories(df: DataFrame) -> DataFrame:
        return skew_join(df, shows.deleted_categories, "category_id", "left_anti")

    outcomes = union_by_name(
        [accounts.outcomes, shows.outcomes, subscription_outcomes, videos.outcomes]
    )
    requests = finalize_outcomes(
        site["site_requests"].join(outcomes, "request_id", "left"), "left_pending"
    )
    tables = {
        **videos.tables,
        "site_users": accounts.site_users,
        "shows": shows.shows,
        "subscriptions": subscriptions,
        "categories": exclude_deleted_categories(site["categories"]),
        "user_categories": exclude_deleted_categories(
            exclude_deleted_users(site["user_categories"])
        ),
        "episodes": videos.repoint(
            skew_join(site["episodes"], shows.deletions, "show_id", "left_anti")
        ),
        "video_categories": videos.repoint(site["video_categories"]),
        "favourites": videos.repoint(exclude_deleted_users(site["favourites"])),
        "viewings": videos.repoint(
            anonymise(site.by_day("viewings"), accounts.deleted)
        ),
        "site_requests": requests.filter(col("outcome") == "left_pending"),
        "request_outcomes": requests.select("request_id", "kind", "outcome", "code"),
        "video_moves": videos.moves,
    }
    with Draft(spark, output_dir, site) as draft:
        draft.write_all(tables)
    return draft["request_outcomes"]
