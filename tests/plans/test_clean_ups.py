"""Tests for removing and updating links, merging duplicate accounts and clearing watched favourites."""

import random
from collections import defaultdict

import pytest

from replaylake.plans.audits.keys import duplicate_account_groups
from replaylake.plans.ingest.any_table import insert_rows, update_links
from replaylake.plans.lifecycle.account_merge import merge_duplicate_accounts
from replaylake.plans.lifecycle.link_removal import prune_links, remove_links
from replaylake.plans.lifecycle.watch_list import clear_watched_favourites
from replaylake.sources.schema import FAVOURITES, LINK_TABLES
from replaylake.sources.snapshots import open_site
from tests.support.compare import to_multiset, collect_stored_tables, to_sorted_tuples
from tests.support.rows import category, day, read_site, user, video, make_viewing

LINK_SCHEMA = "user_id long, video_id long, archive_id long"


def make_favourite(user_id: int, video_id: int, seconds: int = 0) -> dict:
    return {
        "user_id": user_id,
        "video_id": video_id,
        "archive_id": None,
        "added_at": day(-1, seconds),
    }


@pytest.fixture
def full_list(spark, make_site):
    favourites = [make_favourite(1, 1)] * 299 + [
        make_favourite(1, 2),
        make_favourite(2, 1),
        make_favourite(2, 2),
        make_favourite(2, 3),
    ]
    site_path = make_site(
        site_users=[user(1), user(2)],
        videos=[*map(video, (1, 2, 3))],
        favourites=favourites,
    )
    return open_site(spark, site_path)


def test_removing_favourite_frees_quota(spark, full_list, output):
    new_favourites_df = spark.createDataFrame(
        [make_favourite(1, 3)] * 2, FAVOURITES.schema
    )
    links_df = spark.createDataFrame([(1, 2, None), (1, 9, None)] * 2, LINK_SCHEMA)
    removed_df = remove_links(full_list, "favourites", links_df, output)
    assert to_multiset(removed_df) == to_multiset(
        [make_favourite(1, 2) | {"reason": "requested"}]
    )
    assert to_sorted_tuples(
        insert_rows(open_site(spark, output), "favourites", new_favourites_df, output),
        "outcome",
    ) == [
        ("accepted",),
        ("quota",),
    ]


def test_link_update_checks_quota_only_when_user_changes(spark, full_list, output):
    updates = [
        (1, 2, None, 1, 3),
        (2, 1, None, 1, 1),
        (2, 2, None, 2, 9),
        (2, 3, None, 2, 1),
        (2, 3, None, 2, 2),
    ]
    updates = spark.createDataFrame(
        updates, f"{LINK_SCHEMA}, new_user_id int, new_video_id int"
    )
    assert to_sorted_tuples(
        update_links(full_list, "favourites", updates, output),
        "old.user_id",
        "old.video_id",
        "outcome",
    ) == [
        (1, 2, "accepted"),
        (2, 1, "quota"),
        (2, 2, "unknown_video"),
        (2, 3, "changed_twice"),
    ]
    expected = (
        to_multiset(full_list["favourites"])
        - to_multiset([make_favourite(1, 2)])
        + to_multiset([make_favourite(1, 3)])
    )
    assert to_multiset(open_site(spark, output)["favourites"]) == expected


def test_link_update_enforces_key_uniqueness(spark, make_site, output):
    follows = [{"user_id": 1, "category_id": n} for n in (1, 2, 3)]
    site = make_site(
        site_users=[user(1)],
        categories=[*map(category, range(1, 5))],
        user_categories=follows,
    )
    updates_df = spark.createDataFrame(
        [(1, 1, 2), (1, 2, 2), (1, 3, 4)], ["user_id", "category_id", "new_category_id"]
    )
    update_links(open_site(spark, site), "user_categories", updates_df, output)
    updated = open_site(spark, output)
    assert to_sorted_tuples(updated["user_categories"]) == [(1, 1), (1, 2), (1, 4)]
    assert to_sorted_tuples(updated["refused_user_categories_updates"], "outcome") == [
        ("id_taken",)
    ]


def test_prune_links_accounts_for_all_rows_and_is_idempotent(
    spark, awkward_site, output
):
    n_removed = sum(
        row.n_removed for row in prune_links(spark, awkward_site, output).collect()
    )
    raw = open_site(spark, awkward_site)
    pruned = open_site(spark, output)
    removed = {
        table.name: to_multiset(pruned[f"removed_{table.name}"].drop("reason"))
        for table in LINK_TABLES
    }
    assert all(
        to_multiset(pruned[name]) + rows == to_multiset(raw[name])
        for name, rows in removed.items()
    )
    assert sum(rows.total() for rows in removed.values()) == n_removed
    assert prune_links(spark, output, output).isEmpty()
    assert collect_stored_tables(open_site(spark, output)) == collect_stored_tables(
        pruned
    )


def test_account_merge_leaves_no_references_to_removed_ids_and_is_idempotent(
    spark, awkward_site, output
):
    report = merge_duplicate_accounts(spark, awkward_site, output, quota=8).collect()
    raw = open_site(spark, awkward_site)
    merged = open_site(spark, output)
    for name in ("viewings", "favourites", "subscriptions", "user_categories"):
        n_dropped = sum(row.n_dropped for row in report if row.table_name == name)
        user_ids = to_sorted_tuples(merged[name], "user_id")
        assert len(user_ids) == raw[name].count() - n_dropped
        assert not {(row.user_id,) for row in report} & set(user_ids)
    assert set(to_sorted_tuples(merged["dropped_favourites"], "outcome", "code")) == {
        ("quota", -20104)
    }
    assert duplicate_account_groups(spark, output).isEmpty()
    assert merge_duplicate_accounts(spark, output, output).isEmpty()
    assert collect_stored_tables(open_site(spark, output)) == collect_stored_tables(
        merged
    )


def reference_clear_favourites(tables: dict, quota: int) -> list[dict]:
    def get_content_id(row: dict) -> int | None:
        return row["archive_id"] if row["video_id"] is None else row["video_id"]

    def get_sort_key(row: dict) -> tuple:
        ids = (
            (row[name] is None, row[name] or 0) for name in ("video_id", "archive_id")
        )
        return (
            (row["added_at"], 1, *ids) if "added_at" in row else (row["logged_at"], 0)
        )

    favourites = [
        row | {"outcome": "kept", "code": None, "removed_at": None}
        for row in tables["favourites"]
    ]
    favourites_by_user = defaultdict(list)
    for row in sorted(favourites + tables["viewings"], key=get_sort_key):
        user_favourites = favourites_by_user[row["user_id"]]
        if "logged_at" in row:
            for favourite in user_favourites:
                if get_content_id(row) is not None and get_content_id(
                    favourite
                ) == get_content_id(row):
                    favourite.update(outcome="removed", removed_at=row["logged_at"])
            user_favourites[:] = [
                favourite
                for favourite in user_favourites
                if favourite["outcome"] == "kept"
            ]
        elif len(user_favourites) < quota:
            user_favourites.append(row)
        else:
            row.update(outcome="quota", code=-20104)
    return favourites


@pytest.fixture
def busy_site(make_site) -> str:
    """Create a skewed site where one user has more favourites than a task processes in one batch."""
    rng = random.Random(1)
    return make_site(
        favourites=[
            make_favourite(1, rng.randrange(60), rng.randrange(5000))
            for _ in range(10_000)
        ],
        viewings=[
            make_viewing(n, 1, rng.randrange(60), day(-1, rng.randrange(5000)))
            for n in range(4000)
        ],
    )


@pytest.mark.parametrize(
    ("folder", "quota"),
    [("sample_site", 300), ("awkward_site", 300), ("busy_site", 20)],
)
def test_clear_watched_favourites_matches_reference(
    spark, request, as_on_a_cluster, output, folder, quota
):
    site = request.getfixturevalue(folder)
    expected = reference_clear_favourites(read_site(site), quota)
    assert to_multiset(
        clear_watched_favourites(spark, site, output, quota=quota)
    ) == to_multiset(expected)
    published = open_site(spark, output)
    retained_rows = [
        {name: row[name] for name in FAVOURITES.columns}
        for row in expected
        if row["outcome"] == "kept"
    ]
    assert to_multiset(published["favourites"]) == to_multiset(retained_rows)
    assert to_multiset(published["cleared_favourites"]) == to_multiset(
        row for row in expected if row["outcome"] != "kept"
    )
