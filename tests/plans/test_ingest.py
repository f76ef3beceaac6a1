"""Tests for the rows that ingestion jobs write, reject and leave unchanged."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from replaylake.operators.admission import BatchRejectedError
from replaylake.plans.ingest.accounts import register_users
from replaylake.plans.ingest.new_videos import ingest_archived_videos, ingest_videos
from replaylake.plans.ingest.preferences import ingest_favourites, merge_subscriptions
from replaylake.plans.ingest.shows import upsert_shows
from replaylake.plans.ingest.site_load import SchemaMismatchError, load_site_snapshot
from replaylake.plans.ingest.video_updates import update_videos
from replaylake.plans.ingest.viewings import append_new_viewings, ingest_viewings
from replaylake.sources.snapshots import open_site
from tests.support.compare import to_multiset, collect_column, to_sorted_tuples
from tests.support.row_by_row import BulkRegistrationSite
from tests.support.rows import (
    archived,
    day,
    make_journal,
    read_site,
    request,
    user,
    video,
    make_viewing,
)


@pytest.mark.parametrize(
    ("job", "table", "kinds"),
    [
        (register_users, "site_users", ["add_user"]),
        (ingest_videos, "videos", ["add_video"]),
        (update_videos, "videos", ["edit_video"]),
        (upsert_shows, "shows", ["put_show"]),
        (merge_subscriptions, "subscriptions", ["subscribe", "unsubscribe"]),
    ],
)
def test_published_table_and_rejections_match_reference(
    spark, awkward_site, output, job, table, kinds
):
    tables = read_site(awkward_site)
    job_requests = [row for row in tables["site_requests"] if row["kind"] in kinds]
    model = BulkRegistrationSite(tables | {"site_requests": job_requests})
    success_outcomes = {"accepted", "applied", "inserted", "updated"}
    expected_rejections = {
        n: outcome
        for n, outcome in model.apply_journal().items()
        if outcome not in success_outcomes
    }

    job(spark, awkward_site, output)
    published = open_site(spark, output)
    assert to_multiset(published[table]) == to_multiset(model.tables()[table])
    assert (
        dict(
            to_sorted_tuples(published[f"refused_{kinds[0]}"], "request_id", "outcome")
        )
        == expected_rejections
    )
    assert not {"payload", "password_hash"} & set(
        published[f"refused_{kinds[0]}"].columns
    )


@pytest.mark.parametrize(
    ("job", "table"), [(upsert_shows, "shows"), (merge_subscriptions, "subscriptions")]
)
def test_merge_is_idempotent(spark, awkward_site, output, job, table):
    job(spark, awkward_site, output)
    merged = to_multiset(open_site(spark, output)[table])
    job(spark, output, output)
    assert to_multiset(open_site(spark, output)[table]) == merged


@pytest.mark.parametrize(
    "job", [ingest_viewings, ingest_favourites, ingest_videos, ingest_archived_videos]
)
def test_strict_mode_writes_nothing_if_any_row_is_rejected(
    spark, awkward_site, output, job
):
    with pytest.raises(BatchRejectedError):
        job(spark, awkward_site, output, strict=True)
    assert not Path(output).exists()


def test_availability_window_must_exceed_one_week(spark, make_site):
    periods = [(day(-7), day(0)), (day(-7), day(0, 1)), (day(1), day(10))]
    requests = (
        request("add_video", video(0, released_at=start, expires_at=end), content_id=n)
        for n, (start, end) in enumerate(periods)
    )
    outcomes_df = ingest_videos(spark, make_site(site_requests=make_journal(*requests)))
    assert collect_column(outcomes_df, "code", by="request_id") == [
        -20109,
        None,
        -20110,
    ]


def test_archive_accepts_only_expired_and_upcoming_videos(spark, make_site, output):
    periods = [(day(0), day(1)), (day(-7), day(0)), (day(1), day(8)), (day(1), day(9))]
    requests = (
        request(
            "add_archived", video(n, released_at=start, expires_at=end), content_id=n
        )
        for n, (start, end) in enumerate(periods)
    )
    outcomes_df = ingest_archived_videos(
        spark,
        make_site(archived_videos=[archived(9)], site_requests=make_journal(*requests)),
        output,
    )
    assert collect_column(outcomes_df, "code", by="request_id") == [
        -20106,
        None,
        -20106,
        None,
    ]
    assert to_sorted_tuples(
        open_site(spark, output)["archived_videos"], "archive_id"
    ) == [(1,), (3,), (9,)]


def test_viewings_are_partitioned_by_day_and_not_duplicated_on_rerun(
    spark, make_site, output, stop_at_publish
):
    simultaneous_viewings = [make_viewing(n, 1, 1, day(-1)) for n in range(1, 5)]
    other_viewings = [
        make_viewing(5, 1, 1, day(1), logged_at=day(0)),
        make_viewing(6, None, 1, None),
    ]
    site = make_site(
        site_users=[user(1)],
        videos=[video(1)],
        viewings=simultaneous_viewings * 2 + other_viewings,
    )
    stop_at_publish(1, afterwards=True)
    with pytest.raises(InterruptedError):
        ingest_viewings(spark, site, output)

    ingest_viewings(spark, site, output)
    published = open_site(spark, output)
    assert to_sorted_tuples(published["viewings"], "view_id") == [
        (1,),
        (2,),
        (3,),
        (6,),
    ]
    assert any(
        "/view_day=2024-01-30/" in path for path in published["viewings"].inputFiles()
    )
    assert to_sorted_tuples(
        published["refused_viewings"], "view_id", "outcome", "code"
    ) == [
        (4, "rate_limit", -20105),
        (5, "future", -20108),
    ]


def test_late_arriving_viewings_are_checked_against_existing_rows_and_appended_once(
    spark, make_site, output
):
    existing_viewings = [make_viewing(n, 1, 1, day(-30, -n)) for n in range(1, 5)]
    batch = [
        make_viewing(n, 1, 1, viewed_at, logged_at=day(-1))
        for n, viewed_at in enumerate([day(-30, 10), day(-30, 58), None], 5)
    ]
    site = make_site(viewings=existing_viewings + batch)
    for _ in range(2):
        assert to_sorted_tuples(append_new_viewings(spark, site, output)) == [
            (5, 4, False, -20105),
            (6, 2, True, None),
            (7, 0, True, None),
        ]
        published = open_site(spark, output)
        first_run_flags_df = published["viewings"].select(
            "view_id", input_file_name().contains("run=0000000001")
        )
        assert to_sorted_tuples(first_run_flags_df) == [
            (1, True),
            (2, True),
            (3, True),
            (4, True),
            (6, False),
            (7, False),
        ]
        assert to_sorted_tuples(published["refused_viewings"], "view_id") == [(5,)]


def test_quarantine_lists_all_violations_and_omits_sensitive_columns(
    spark, make_site, output
):
    load_site_snapshot(
        spark,
        make_site(site_users=[user(1), user(2, email=None, newsletter="Yes")]),
        output,
    )
    loaded = open_site(spark, output)
    assert to_sorted_tuples(loaded["site_users"], "user_id") == [(1,)]
    (row,) = loaded["site_users_quarantine"].collect()
    assert row.broken_rules == [
        "email_missing",
        "newsletter_too_wide",
        "newsletter_unlisted",
    ]
    assert "password_hash" not in row


def test_load_fails_on_missing_column_or_same_input_and_output_path(
    spark, make_site, output
):
    site = make_site(videos=[video(1)])
    with pytest.raises(ValueError, match="folder of its own"):
        load_site_snapshot(spark, site, f"{site}/")
    pq.write_table(
        pq.read_table(f"{site}/videos.parquet").drop_columns("title"),
        f"{site}/videos.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="videos"):
        load_site_snapshot(spark, site, output)
    assert not Path(output).exists()


def test_ingest_favourites_enforces_per_user_quota(spark, awkward_site, output):
    ingest_favourites(spark, awkward_site, output)
    assert (
        max(
            Counter(
                to_sorted_tuples(open_site(spark, output)["favourites"], "user_id")
            ).values()
        )
        == 300
    )
