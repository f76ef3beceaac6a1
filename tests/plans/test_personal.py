import hashlib
from pathlib import Path

import pytest
from replaylake.plans.personal.home_feed import user_home_feed
from replaylake.plans.personal.popular import category_top_videos
from tests.support.compare import collect_column, to_sorted_tuples
from tests.support.rows import category, make_viewing_histories, show, user, video


@pytest.fixture
def site(make_site) -> str:
    return make_site(
        site_users=[user(1), user(2, newsletter="N"), user(3)],
        categories=[category(1, "Drama"), category(2, "Empty")],
        videos=[video(n, title=title) for n, title in enumerate("FEDCBA", 1)],
        video_categories=[{"video_id": n, "category_id": 1} for n in range(1, 7)],
        user_categories=[
            {"user_id": 1, "category_id": 2},
            {"user_id": 3, "category_id": 1},
        ],
        shows=[show(1), show(2)],
        episodes=[{"show_id": 2, "video_id": 6}],
        subscriptions=[
            {"user_id": user_id, "show_id": n} for user_id in (1, 2) for n in (1, 2)
        ],
        viewings=make_viewing_histories([1, 2, 3, 4, 5, 6]),
    )


def read_written_body(output_dir: str, md5: str) -> bytes:
    return b"".join(
        path.read_bytes()
        for path in sorted(Path(output_dir).glob(f"body_{md5}/*/part-*"))
    )


def test_tied_videos_rank_by_title(spark, site):
    assert collect_column(
        category_top_videos(spark, site), "title", by="place"
    ) == list("ABCDE")


def test_home_feed_fills_top_k_with_unwatched_episodes_of_long_show(spark, make_site):
    site = make_site(
        site_users=[user(1), user(2)],
        videos=[video(n) for n in range(1, 30)],
        episodes=[{"show_id": 1, "video_id": n} for n in range(1, 30)],
        subscriptions=[{"user_id": n, "show_id": 1} for n in (1, 2)],
        viewings=make_viewing_histories([21, 22, 23, 24, 25]),
    )
    feed = to_sorted_tuples(
        user_home_feed(spark, site, k=3), "user_id", "place", "video_id"
    )
    assert feed == [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 21), (2, 2, 22), (2, 3, 23)]
