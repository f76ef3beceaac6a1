import pytest

from replaylake.plans.journal.conflicts import replay_until_consistent
from replaylake.plans.journal.replay import replay_request_journal
from replaylake.sources.snapshots import load_latest_snapshot, open_site
from tests.support.compare import (
    collect_column,
    collect_stored_tables,
    to_sorted_tuples,
)
from tests.support.row_by_row import ReferenceSite
from tests.support.rows import (
    archived,
    make_video_attributes,
    category,
    day,
    make_journal,
    read_site,
    request,
    show,
    user,
    video,
)


def assert_matches_reference(spark, site_path, output):
    outcomes = dict(
        to_sorted_tuples(
            replay_request_journal(spark, site_path, output), "request_id", "outcome"
        )
    )
    model = ReferenceSite(read_site(site_path))
    assert outcomes == model.apply_journal()
    assert collect_stored_tables(open_site(spark, output)) == collect_stored_tables(
        model.tables()
    )


def test_sample_journal_replay_matches_reference(spark, sample_site, output):
    assert_matches_reference(spark, sample_site, output)


def test_edge_case_journal_replay_matches_reference(
    spark, awkward_site, as_on_a_cluster, output
):
    assert_matches_reference(spark, awkward_site, output)


def test_replay_respects_cross_row_dependencies_between_requests(
    spark, make_site, output, stop_at_publish
):
    steps = [
        (request("add_user", user(9, email="user1@mail.test")), "email_taken"),
        (request("delete_user", user_id=1), "deleted"),
        (request("subscribe", user_id=2, show_id=1), "unknown_user"),
        (request("add_user", user(9, email="user1@mail.test")), "accepted"),
        (request("subscribe", user_id=2, show_id=1), "applied"),
        (request("delete_category", category_id=1), "in_use"),
        (request("put_show", make_video_attributes("Show"), show_id=1), "updated"),
        (request("delete_category", category_id=1), "deleted"),
        (
            request(
                "put_show", make_video_attributes("Show"), show_id=1, category_id=1
            ),
            "unknown_category",
        ),
        (request("delete_show", show_id=1), "deleted"),
        (request("subscribe", user_id=2, show_id=1), "unknown_show"),
        (request("put_show", make_video_attributes("Show"), show_id=1), "inserted"),
        (request("delete_video", content_id=1), "not_expired"),
        (request("edit_video", {"expires_at": day(-1)}, content_id=1), "applied"),
        (request("delete_video", content_id=1), "title_taken"),
        (request("delete_archived", content_id=2), "restored"),
        (request("delete_video", content_id=1), "archived"),
        (request("edit_video", {}, content_id=1), "unknown_video"),
        (request("get_video", content_id=1), "left_pending"),
    ]
    site = make_site(
        categories=[category(1)],
        site_users=[user(1)],
        shows=[show(1, category_id=1)],
        videos=[video(1, title="Same")],
        archived_videos=[
            archived(2, title="Same", released_at=day(-1), expires_at=day(20))
        ],
        site_requests=make_journal(*(row for row, _ in steps)),
    )
    stop_at_publish(1)
    with pytest.raises(InterruptedError):
        replay_request_journal(spark, site, output)
    assert load_latest_snapshot(spark, output) is None

    outcomes_df = replay_request_journal(spark, site, output)
    assert collect_column(outcomes_df, "outcome", by="request_id") == [
        outcome for _, outcome in steps
    ]
    published = open_site(spark, output)
    assert published["subscriptions"].isEmpty()

    assert to_sorted_tuples(replay_request_journal(spark, output, output), "kind") == [
        ("get_video",)
    ]
    assert collect_stored_tables(open_site(spark, output)) == collect_stored_tables(
        published
    )


def test_email_and_credential_uniqueness_applies_only_to_active_accounts(
    spark, make_site, output
):
    steps = [
        (request("add_user", user(1, email="new@mail.test")), "credentials_taken"),
        (request("add_user", user(7, email="new@mail.test")), "accepted"),
        (request("add_user", user(7, email="new@mail.test")), "email_taken"),
        (request("delete_user", user_id=3), "unknown_user"),
        (request("delete_user", user_id=2), "deleted"),
        (request("add_user", user(7, email="new@mail.test")), "accepted"),
        (request("add_user", user(7)), "credentials_taken"),
        (request("delete_user", user_id=3), "deleted"),
        (request("add_user", user(7)), "accepted"),
    ]
    site = make_site(
        site_users=[user(1)], site_requests=make_journal(*(row for row, _ in steps))
    )
    outcomes_df = replay_request_journal(spark, site, output)
    assert collect_column(outcomes_df, "outcome", by="request_id") == [
        outcome for _, outcome in steps
    ]
    assert collect_column(
        open_site(spark, output)["site_users"], "user_id", by="email"
    ) == [1, 4]


def test_conflict_resolution_replays_only_keys_with_changed_flags(spark):
    events_df = spark.createDataFrame(
        [(n // 10, n) for n in (10, 11, 20, 21, 30, 31)], "key int, request_id int"
    )
    replayed_keys = []

    def replay_spy(flagged_df):
        replayed_keys.append({row.key for row in flagged_df.collect()})
        return flagged_df

    replayed_df = replay_until_consistent(
        events_df, "key", replay_spy, lambda df: df.filter("request_id = 21")
    )
    assert collect_column(replayed_df, "blocked", by="request_id") == [
        False,
        False,
        False,
        True,
        False,
        False,
    ]
    assert replayed_keys == [{1, 2, 3}, {2}]
