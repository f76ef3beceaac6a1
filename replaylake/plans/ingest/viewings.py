"""Ingest viewings into the viewing log, which is partitioned by day."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from replaylake.functions.links import bad_reference
from replaylake.functions.rules import is_future_viewing
from replaylake.functions.times import timestamp_literal, to_date
from replaylake.operators.admission import (
    accepted,
    reject_invalid,
    reject_unknown_references,
    require_all_accepted,
    finalize_outcomes,
    is_pending,
)
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.rate_limit import apply_rate_limit
from replaylake.policy import LAST_RUN, RATE_PERIOD
from replaylake.session import new_checkpoint_path, materialize, tasks_sized_for
from replaylake.sources.schema import VIEWINGS
from replaylake.sources.snapshots import (
    Draft,
    Snapshot,
    Source,
    load_latest_snapshot,
    open_site,
    with_empty_tables,
)


def ingest_viewings(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Validate raw viewings, load them into an empty log, and publish it with `refused_viewings`.

    A viewing must reference exactly one existing video and either an existing user or none, and its event time must
    not be after its arrival time. The rate limit is applied last so that invalid rows do not count towards it.
    Returns each `view_id`, including previously rejected ones, with its `outcome` and `code`. If `strict` is set,
    any rejection raises `BatchRejectedError` and nothing is written.
    """
    site = open_site(spark, source)
    with tasks_sized_for(site["viewings"]):
        candidates = reject_invalid(
            site["viewings"], {"bad_reference": bad_reference()}
        )
        candidates = reject_invalid(
            reject_unknown_references(candidates, VIEWINGS, site, ids_first=True),
            {"future": is_future_viewing()},
        )
        candidates = apply_rate_limit(
            candidates, eligible=is_pending(), drop_copies=True
        )
        candidates = reject_invalid(candidates, {"rate_limit": col("over_limit")})
        # Filters before `finalize_outcomes` are pushed down to Parquet, so scanning for rejections skips files with none.
        accepted_viewings = finalize_outcomes(candidates.filter(is_pending()))
        rejected_viewings = finalize_outcomes(candidates.filter(~is_pending()))
        if strict:
            require_all_accepted(rejected_viewings)
        with Draft(spark, output_dir, site, by_day=["viewings"]) as draft:
            draft.write_all(
                {"viewings": accepted_viewings},
                append={"refused_viewings": _get_rejected_viewings(rejected_viewings)},
            )
    logged = draft["viewings"].withColumn("outcome", lit("accepted"))
    return union_by_name([logged, draft["refused_viewings"]]).select(
        "view_id", "outcome", "code"
    )


def append_new_viewings(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    last_run: datetime = LAST_RUN
) -> DataFrame:
    """Append viewings that arrived since `last_run` to the log in `output_dir`, enforcing the rate limit.

    The first run bootstraps the log from earlier arrivals without validating them, and stages any later ones already
    in the table, since they have not been checked yet. Returns each new `view_id` with the count of prior viewings in
    its one-minute window (`n_recent`), its `accepted` flag and its `code`.
    """
    output_dir = output_dir or new_checkpoint_path(spark)
    site = open_site(spark, source)
    is_new = col("logged_at") >= timestamp_literal(last_run)
    snapshot = load_latest_snapshot(spark, output_dir)
    if snapshot is None or "unjudged_viewings" not in snapshot:
        base = snapshot if snapshot and "viewings" in snapshot else site
        with Draft(spark, output_dir, base, by_day=["viewings"]) as snapshot:
            existing = base["viewings"].distinct()
            snapshot.write_all(
                {
                    "viewings": existing.filter(~is_new),
                    "unjudged_viewings": existing.filter(is_new),
                }
            )
    batch = site["viewings"].filter(is_new).unionByName(snapshot["unjudged_viewings"])
    snapshot = append_viewings(
        batch,
        with_empty_tables(snapshot, {"unjudged_viewings": VIEWINGS.schema}),
        output_dir,
    )
    return snapshot["viewing_decisions"].filter(is_new).drop("logged_at")


def append_viewings(batch: DataFrame, snapshot: Snapshot, output_dir: str) -> Snapshot:
    """Publish `snapshot` with a batch appended to its `viewings`, `refused_viewings` and `viewing_decisions`.

    A late-arriving viewing is rate-limited against existing viewings in its one-minute event-time window, however
    old. Only the day partitions relevant to the batch are read, and existing files are never modified. Viewings
    that are already stored or processed are skipped.
    """
    affected_days = explode(
        array(to_date("viewed_at"), to_date(col("viewed_at") - RATE_PERIOD))
    )
    partition_viewings = snapshot.on_days(
        "viewings", [day for (day,) in batch.select(affected_days).distinct().collect()]
    )
    min_logged_at = batch.agg(F.min("logged_at")).first()[0] or datetime.max

    def exclude_existing(table_name: str, viewings: DataFrame) -> DataFrame:
        if table_name not in snapshot:
            return viewings
        return viewings.join(
            snapshot[table_name].filter(
                col("logged_at") >= timestamp_literal(min_logged_at)
            ),
            "view_id",
            "left_anti",
        )

    new_viewings = materialize(
        exclude_existing(
            "viewing_decisions",
            batch.distinct().join(partition_viewings, "view_id", "left_anti"),
        )
    )
    existing = skew_join(
        partition_viewings,
        new_viewings.select("user_id", affected_days.alias("view_day")).distinct(),
        ["user_id", "view_day"],
    )
    results = finalize_outcomes(
        reject_invalid(
            apply_rate_limit(new_viewings, stored=existing),
            {"rate_limit": col("over_limit")},
        )
    )
    appends = {
        "viewings": results.filter(accepted()),
        "refused_viewings": exclude_existing(
            "refused_viewings", _get_rejected_viewings(results)
        ),
        "viewing_decisions": results.select(
            "view_id", "n_recent", accepted().alias("accepted"), "code", "logged_at"
        ),
    }
    with Draft(snapshot.spark, output_dir, snapshot, by_day=["viewings"]) as draft:
        draft.write_all(append=appends)
    return draft


def _get_rejected_viewings(results: DataFrame) -> DataFrame:
    return results.filter(~accepted()).select(*VIEWINGS.columns, "outcome", "code")
