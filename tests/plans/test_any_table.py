import pytest

from replaylake.operators.admission import BatchRejectedError
from replaylake.plans.audits.audit_run import AuditFailedError, integrity_audit_run
from replaylake.plans.ingest.any_table import (
    insert_rows,
    load_consistent_site,
    repair_listed_values,
    update_rows,
)
from replaylake.plans.lifecycle.nightly import publish_due_videos
from replaylake.policy import NOW
from replaylake.sources.schema import FAVOURITES, STORED_TABLES, VIDEOS, VIEWINGS
from replaylake.sources.snapshots import open_site
from tests.support.compare import to_multiset, collect_column, to_sorted_tuples
from tests.support.rows import archived, day, show, user, video, make_viewing


def test_insert_fills_defaults_and_assigns_ids_above_live_and_archived_max(
    spark, make_site, output
):
    site = open_site(spark, make_site(videos=[video(3)], archived_videos=[archived(8)]))
    videos_df = spark.createDataFrame(
        [
            video(0, title="B"),
            video(0, title="A"),
            video(0, title="C", video_type="Clip"),
        ],
        VIDEOS.schema,
    )
    videos_df = videos_df.drop("video_id", "released_at", "multilingual")
    with pytest.raises(BatchRejectedError, match="video_type_unlisted: 1"):
        insert_rows(site, "videos", videos_df, output, strict=True)

    insert_rows(site, "videos", videos_df, output)
    inserted_df = open_site(spark, output)["videos"].filter("video_id > 3")
    assert to_sorted_tuples(
        inserted_df, "video_id", "title", "released_at", "multilingual"
    ) == [
        (9, "A", NOW, "N"),
        (10, "B", NOW, "N"),
    ]


def test_insert_checks_keys_and_limits_against_existing_rows(spark, make_site, output):
    favourite = {"user_id": 1, "video_id": 1, "added_at": day(-1)}
    existing_viewings = [make_viewing(n, 1, 1, day(-1, n)) for n in (1, 2)]
    site = open_site(
        spark,
        make_site(
            site_users=[user(1)],
            videos=[video(1)],
            viewings=existing_viewings,
            favourites=[favourite] * 299,
        ),
    )

    new_viewings = [
        make_viewing(2, 1, 1, day(-1, 3)),
        make_viewing(3, 1, 9, day(-1, 4)),
        *(make_viewing(n, 1, 1, day(-1, 5)) for n in (4, 5)),
    ]
    outcomes_df = insert_rows(
        site, "viewings", spark.createDataFrame(new_viewings, VIEWINGS.schema), output
    )
    assert collect_column(outcomes_df, "outcome", by="view_id") == [
        "id_taken",
        "unknown_video",
        "accepted",
        "rate_limit",
    ]

    outcomes_df = insert_rows(
        site,
        "favourites",
        spark.createDataFrame([favourite] * 2, FAVOURITES.schema),
        output,
    )
    assert to_sorted_tuples(outcomes_df, "outcome", "code") == [
        ("accepted", None),
        ("quota", -20104),
    ]


def test_rejected_update_leaves_row_unchanged(spark, make_site, output):
    site = open_site(spark, make_site(site_users=[user(n) for n in range(1, 6)]))
    emails = [
        "user1@mail.test",
        "user1@mail.test",
        "new@mail.test",
        "new@mail.test",
        None,
        "other@mail.test",
    ]
    outcomes_df = update_rows(
        site,
        "site_users",
        spark.createDataFrame(list(enumerate(emails, 1)), "user_id long, email string"),
        output,
    )

    assert collect_column(outcomes_df, "outcome", by="user_id") == [
        "accepted",
        "email_taken",
        "accepted",
        "email_taken",
        "email_missing",
        "unknown_row",
    ]
    assert "password_hash" not in outcomes_df.columns
    expected = [user(1), user(2), user(3, email="new@mail.test"), user(4), user(5)]
    assert to_multiset(open_site(spark, output)["site_users"]) == to_multiset(expected)


def test_repair_only_normalizes_case_and_whitespace_in_otherwise_valid_rows(
    spark, make_site, output
):
    site = make_site(
        site_users=[
            user(1, newsletter="y"),
            user(2, newsletter="Yes"),
            user(3, newsletter="n ", country=None),
        ],
        videos=[video(1, video_type="movie", multilingual="n"), video(2)],
        shows=[show(1, status="Archive")],
    )
    assert to_sorted_tuples(
        repair_listed_values(spark, site, output), "table_name", "row_id", "outcome"
    ) == [
        ("shows", 1, "accepted"),
        ("site_users", 1, "accepted"),
        ("site_users", 3, "country_missing"),
        ("videos", 1, "accepted"),
    ]
    repaired = open_site(spark, output)
    assert collect_column(repaired["site_users"], "newsletter", by="user_id") == [
        "Y",
        "Yes",
        "n ",
    ]
    assert to_multiset(repaired["videos"]) == to_multiset([video(1), video(2)])


def test_consistent_load_accounts_for_all_rows_and_passes_audits(
    spark, awkward_site, output
):
    with pytest.raises(AuditFailedError, match="foreign_keys"):
        integrity_audit_run(spark, awkward_site, strict=True)

    summary = to_sorted_tuples(load_consistent_site(spark, awkward_site, output))
    assert {
        n for _, n in to_sorted_tuples(integrity_audit_run(spark, output, strict=True))
    } == {0}

    raw = open_site(spark, awkward_site)
    loaded = open_site(spark, output)
    for table in STORED_TABLES:
        public_columns = [
            name for name in table.columns if name not in table.secret_columns
        ]
        accepted, rejected = (
            to_multiset(loaded[name].select(public_columns))
            for name in (table.name, f"refused_{table.name}")
        )
        assert accepted + rejected == to_multiset(
            raw[table.name].select(public_columns)
        )
        assert (table.name, "accepted", accepted.total()) in summary


def test_consistent_load_keeps_pending_releases_and_episodes_of_archived_shows(
    spark, make_site, output
):
    site = make_site(
        archived_videos=[
            archived(n, released_at=day(-1), expires_at=day(end))
            for n, end in enumerate((20, 2, 2))
        ],
        shows=[show(1, status="ARCHIVE")],
        episodes=[{"show_id": 1, "archive_id": 1}],
    )
    load_consistent_site(spark, site, output)
    assert to_sorted_tuples(
        open_site(spark, output)["refused_archived_videos"], "archive_id", "outcome"
    ) == [(2, "bad_dates")]
    outcomes_df = publish_due_videos(spark, output, output)
    assert collect_column(outcomes_df, "outcome", by="archive_id") == [
        "published",
        "show_archived",
    ]
