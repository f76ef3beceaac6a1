"""Compare the tables published by the move and delete jobs with the row-by-row reference model."""

import pytest
from pyspark.sql.functions import input_file_name, regexp_extract

from replaylake.plans.audits.audit_run import integrity_audit_run
from replaylake.plans.ingest.site_load import load_site_snapshot
from replaylake.plans.lifecycle.deletions import (
    delete_categories,
    delete_shows,
    delete_users,
)
from replaylake.plans.lifecycle.nightly import (
    archive_expired_videos,
    nightly_catch_up,
    publish_due_videos,
)
from replaylake.plans.lifecycle.repair import repoint_stale_references
from replaylake.plans.lifecycle.requested_moves import (
    archive_requested_videos,
    restore_requested_videos,
    set_show_status,
)
from replaylake.policy import NOW
from replaylake.sources.snapshots import open_site
from tests.support.compare import collect_stored_tables, to_sorted_tuples
from tests.support.row_by_row import LINK_TABLES, ReferenceSite, get_outcome
from tests.support.rows import (
    archived,
    day,
    make_viewing_histories,
    make_journal,
    read_site,
    request,
    show,
    user,
    video,
    make_viewing,
)


@pytest.fixture
def model(awkward_site) -> ReferenceSite:
    return ReferenceSite(read_site(awkward_site))


def assert_published(spark, output, model, awkward_site):
    published = collect_stored_tables(open_site(spark, output))
    assert published == collect_stored_tables(model.tables())
    assert published != collect_stored_tables(read_site(awkward_site))


@pytest.mark.parametrize(
    ("job", "step", "success"),
    [
        (archive_expired_videos, ReferenceSite.purge, "archived"),
        (publish_due_videos, ReferenceSite.release, "published"),
    ],
)
def test_nightly_job_matches_reference_and_is_idempotent(
    spark, awkward_site, output, model, job, step, success
):
    job(spark, awkward_site, output)
    step(model, NOW)
    assert_published(spark, output, model, awkward_site)
    assert (success,) not in to_sorted_tuples(job(spark, output, output), "outcome")


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (archive_requested_videos, "delete_video"),
        (restore_requested_videos, "delete_archived"),
        (delete_users, "delete_user"),
        (delete_shows, "delete_show"),
        (delete_categories, "delete_category"),
    ],
)
def test_requested_changes_match_reference(
    spark, awkward_site, output, model, job, kind
):
    job(spark, awkward_site, output)
    for row in sorted(
        model.rows["site_requests"], key=lambda row: row["content_id"] or 0
    ):
        if row["kind"] == kind:
            get_outcome(getattr(model, kind), row)
    assert_published(spark, output, model, awkward_site)


def test_catch_up_resumes_from_first_incomplete_night(
    spark, awkward_site, output, model, stop_at_publish
):
    stop_at_publish(2)
    with pytest.raises(InterruptedError):
        nightly_catch_up(spark, awkward_site, output)
    assert to_sorted_tuples(open_site(spark, output)["nights"], "night") == [
        (day(-2).date(),)
    ]

    expected = []
    for night in (day(-2), day(-1), day(0)):
        move_counts = model.purge(night), model.release(night)
        n_live_viewings = sum(
            row["video_id"] is not None for row in model.rows["viewings"]
        )
        expected.append((night.date(), *move_counts, len(model.live), n_live_viewings))
    for _ in range(2):
        assert (
            to_sorted_tuples(nightly_catch_up(spark, awkward_site, output)) == expected
        )
    assert open_site(spark, output).version == 3
    assert_published(spark, output, model, awkward_site)


def test_stale_link_repair_matches_reference_and_is_idempotent(
    spark, awkward_site, output, model
):
    repoint_stale_references(spark, awkward_site, output)
    stale_refs = {(n, None) for n in model.archive.keys() - model.live.keys()}
    stale_refs |= {(None, n) for n in model.live.keys() - model.archive.keys()}
    for row in (row for name in LINK_TABLES for row in model.rows[name]):
        if (row["video_id"], row["archive_id"]) in stale_refs:
            row["video_id"], row["archive_id"] = row["archive_id"], row["video_id"]
    assert_published(spark, output, model, awkward_site)
    assert repoint_stale_references(spark, output, output).isEmpty()


def test_only_changed_viewing_partitions_are_rewritten(spark, make_site, output):
    site = make_site(
        site_users=[user(1), user(2)],
        videos=[video(1, expires_at=day(-1)), video(2)],
        viewings=[
            *make_viewing_histories([1, 2]),
            make_viewing(3, 1, 2, day(-4)),
            make_viewing(4, 2, 2, None),
        ],
        site_requests=make_journal(request("delete_user", user_id=2)),
    )
    for job in (
        load_site_snapshot,
        archive_expired_videos,
        delete_users,
        repoint_stale_references,
    ):
        job(spark, site, output)
        site = output

    run_number = regexp_extract(input_file_name(), r"run=0*(\d+)", 1).cast("int")
    viewings_df = open_site(spark, output)["viewings"].select(
        "view_id", "user_id", "video_id", "archive_id", run_number
    )
    assert to_sorted_tuples(viewings_df) == [
        (3, 1, 2, None, 1),
        (4, None, 2, None, 3),
        (1000, 1, None, 1, 2),
        (1001, 1, 2, None, 2),
    ]


def test_only_on_time_leaves_overdue_releases_archived(spark, make_site):
    site = make_site(
        archived_videos=[
            archived(n, released_at=day(0, -n), expires_at=day(20)) for n in (0, 1)
        ],
        site_requests=make_journal(
            *(request("delete_archived", content_id=n) for n in (0, 1))
        ),
    )
    assert to_sorted_tuples(
        publish_due_videos(spark, site, only_on_time=True), "archive_id", "outcome"
    ) == [(0, "published")]
    outcomes_df = restore_requested_videos(spark, site, only_on_time=True)
    assert to_sorted_tuples(outcomes_df, "content_id", "outcome") == [
        (0, "restored"),
        (1, "not_due"),
    ]


def test_archived_show_stays_unpublished_until_reactivated(spark, make_site, output):
    tables = {
        "site_users": [user(1)],
        "shows": [show(1)],
        "videos": [video(5)],
        "episodes": [{"show_id": 1, "video_id": 5}],
        "viewings": make_viewing_histories([5]),
    }

    def make_site_with_status_requests(*statuses):
        requests = make_journal(
            *(
                request("show_status", {"status": status}, show_id=1)
                for status in statuses
            )
        )
        return open_site(spark, make_site(**tables, site_requests=requests))

    original = make_site_with_status_requests("ARCHIVE", "Active")
    assert to_sorted_tuples(set_show_status(spark, original, output)) == [
        (5, "archive", "moved", 2)
    ]
    assert to_sorted_tuples(open_site(spark, output)["refused_show_status"]) == [
        (2, "invalid", None)
    ]
    integrity_audit_run(spark, output, strict=True)
    assert to_sorted_tuples(publish_due_videos(spark, output, output), "outcome") == [
        ("show_archived",)
    ]

    after_archival = open_site(spark, output)
    after_archival.locations["site_requests"] = make_site_with_status_requests(
        "ACTIVE"
    ).locations["site_requests"]
    assert to_sorted_tuples(set_show_status(spark, after_archival, output)) == [
        (5, "live", "moved", 2)
    ]
    assert collect_stored_tables(open_site(spark, output)) == collect_stored_tables(
        original
    )
    integrity_audit_run(spark, output, strict=True)
