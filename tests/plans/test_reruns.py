"""Idempotency tests: interrupt each job right after it publishes, then rerun it on its own output."""

import shutil

import pytest

from replaylake.jobs import all_jobs
from replaylake.plans.ingest.accounts import register_users
from replaylake.plans.ingest.site_load import load_site_snapshot
from replaylake.plans.ingest.video_updates import update_videos
from replaylake.plans.ingest.viewings import append_new_viewings
from replaylake.sources.snapshots import Draft, open_site
from tests.support.background import run_cases
from tests.support.compare import (
    to_multiset,
    collect_column,
    collect_stored_tables,
    to_sorted_tuples,
)
from tests.support.rows import day, make_journal, request, user, video, make_viewing

IDEMPOTENT_REPORT_JOBS = """
    append_new_viewings archive_requested_videos delete_categories delete_shows delete_users ingest_archived_videos
    ingest_favourites ingest_videos ingest_viewings merge_daily_view_counts merge_subscriptions nightly_catch_up
    register_users restore_requested_videos set_show_status update_videos upsert_shows
""".split()

# These jobs report the changes they made, so a rerun reports fewer.
IDEMPOTENT_TABLES_ONLY_JOBS = """
    archive_expired_videos clear_watched_favourites load_consistent_site merge_duplicate_accounts prune_links
    publish_due_videos repair_listed_values replay_request_journal repoint_stale_references
""".split()


@pytest.fixture(scope="module")
def runs(request, spark, awkward_site, tmp_path_factory):
    """Collect each job's report and tables after a clean run, and after an interrupted run plus an in-place rerun."""
    publish = Draft.publish
    dirs_to_interrupt = set()
    jobs = all_jobs()
    root = tmp_path_factory.mktemp("reruns")

    def publish_and_interrupt(draft: Draft) -> None:
        publish(draft)
        if draft.folder in dirs_to_interrupt:
            dirs_to_interrupt.remove(draft.folder)
            raise InterruptedError

    def run_baseline_and_rerun(name: str) -> list[tuple]:
        session = spark.newSession()
        baseline_dir = f"{root}/{name}/plain"
        rerun_dir = f"{root}/{name}/in-place"
        for site_dir in (baseline_dir, rerun_dir):
            shutil.copytree(awkward_site, site_dir)
        dirs_to_interrupt.add(f"file:{rerun_dir}")
        with pytest.raises(InterruptedError):
            jobs[name](session, rerun_dir, rerun_dir)
        return [
            (
                to_multiset(jobs[name](session, site_dir, site_dir)),
                collect_stored_tables(open_site(session, site_dir)),
            )
            for site_dir in (baseline_dir, rerun_dir)
        ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Draft, "publish", publish_and_interrupt)
        return run_cases(request, "name", run_baseline_and_rerun)


@pytest.mark.parametrize("name", IDEMPOTENT_REPORT_JOBS + IDEMPOTENT_TABLES_ONLY_JOBS)
def test_in_place_rerun_is_idempotent(runs, name):
    (report, tables), (rerun_report, rerun_tables) = runs[name].result()
    assert rerun_tables == tables
    assert name in IDEMPOTENT_TABLES_ONLY_JOBS or rerun_report == report


def test_rejected_edit_stays_rejected_when_rerun_after_another_job(spark, make_site):
    requests = make_journal(
        request("edit_video", {"title": "Refused"}, content_id=1),
        request("edit_video", {"description": "Mended"}, content_id=1),
        request("add_user", user(1, email=None)),
    )
    site = make_site(videos=[video(1, description=None)], site_requests=requests)
    for job in (update_videos, register_users, update_videos):
        report_df = job(spark, site, site)
    assert collect_column(report_df, "outcome", by="request_id") == [
        "invalid",
        "applied",
    ]
    published = open_site(spark, site)
    assert to_multiset(published["videos"]) == to_multiset(
        [video(1, description="Mended")]
    )
    assert to_sorted_tuples(published["refused_edit_video"], "request_id") == [(1,)]
    assert to_sorted_tuples(published["refused_add_user"], "request_id") == [(3,)]


def test_new_viewings_are_validated_even_if_already_loaded(spark, make_site, output):
    load_site_snapshot(
        spark,
        make_site(viewings=[make_viewing(n, 1, 1, day(-1, n)) for n in range(5)]),
        output,
    )
    assert (
        collect_column(
            append_new_viewings(spark, output, output), "accepted", by="view_id"
        )
        == [True] * 3 + [False] * 2
    )
    published = open_site(spark, output)
    assert to_sorted_tuples(published["viewings"], "view_id") == [(0,), (1,), (2,)]
    assert to_sorted_tuples(published["refused_viewings"], "view_id") == [(3,), (4,)]
