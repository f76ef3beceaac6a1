"""Tests for late and out-of-order data, and for the read and write cost of small micro-batches."""

from functools import partial

import pytest
from replaylake.sources.schema import TABLES
from replaylake.sources.snapshots import open_site
from replaylake.streaming.category_views import start_category_views
from replaylake.streaming.favourite_quota import start_favourite_quota
from replaylake.streaming.favourite_then_watched import (
    get_current_matches,
    start_favourite_matching,
)
from replaylake.streaming.rate_limit import start_rate_limit
from replaylake.streaming.top_videos import start_top_videos
from replaylake.streaming.user_edits import start_user_edits
from replaylake.streaming.viewing_log import start_viewing_log
from tests.support.compare import to_multiset, to_sorted_tuples
from tests.support.reads import count_rows_read
from tests.support.rows import (
    category,
    day,
    make_journal,
    request,
    user,
    video,
    make_viewing,
    write_site,
)

IDS = range(1, 201)


class StreamingJobHarness:
    """Run a streaming job and feed it batches through its source directories."""

    def __init__(self, spark, base_dir):
        self._spark = spark
        self._folder = base_dir
        self._n_deliveries = 0
        self.query = None

    def stream(self, name: str):
        (self._folder / name).mkdir()
        return self._spark.readStream.schema(TABLES[name].schema).parquet(
            str(self._folder / name)
        )

    def start(self, job) -> None:
        self.query = job(str(self._folder / "output"), every="20 milliseconds")

    def deliver(self, **tables):
        self._n_deliveries += 1
        write_site(self._folder, **tables)
        for name in tables:
            (self._folder / f"{name}.parquet").rename(
                self._folder / name / f"{self._n_deliveries}.parquet"
            )
        self.query.processAllAvailable()
        return open_site(self._spark, str(self._folder / "output"))


@pytest.fixture
def live(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path)
    yield harness
    harness.query.stop()


@pytest.fixture
def site(spark, make_site):
    links = [{"video_id": n, "category_id": 1} for n in IDS]
    tables = {
        "site_users": [*map(user, IDS)],
        "videos": [*map(video, IDS)],
        "video_categories": links,
    }
    return open_site(spark, make_site(categories=[category(1)], **tables))


def make_favourite(n: int, added_at) -> dict:
    return {"user_id": n, "video_id": n, "added_at": added_at}


def assert_mostly_in_old_files(spark, before, after, *table_names: str) -> None:
    for name in table_names:
        new_files = set(after[name].inputFiles()) - set(before[name].inputFiles())
        assert spark.read.parquet(*new_files).count() < after[name].count() / 3


def test_late_viewing_is_written_exactly_once(live):
    live.start(partial(start_viewing_log, live.stream("viewings")))
    on_time = make_viewing(1, 1, 1, day(-1))
    late = make_viewing(2, 1, 1, day(-1, -7200))
    for batch in (
        [on_time],
        [make_viewing(3, 1, 1, day(-1, 5))],
        [late, on_time],
        [late],
    ):
        output = live.deliver(viewings=batch)
    assert to_sorted_tuples(output["log"], "view_id") == [(1,), (2,), (3,)]


def test_rate_limit_flags_late_viewing(live):
    live.start(partial(start_rate_limit, live.stream("viewings")))
    live.deliver(viewings=[make_viewing(1, 1, 1, day(-1))])
    assert to_sorted_tuples(
        live.deliver(viewings=[make_viewing(2, 1, 1, day(-1, -7200))])["decisions"]
    ) == [(2, "late", None)]


def test_rate_limit_updates_state_without_rereading_decisions(spark, live):
    live.start(partial(start_rate_limit, live.stream("viewings")))
    viewings = [make_viewing(n, n, n, day(-n, 60 * n)) for n in IDS]
    assert count_rows_read(
        spark, partial(live.deliver, viewings=viewings)
    ) < 2.75 * len(IDS)


def test_rate_limit_history_holds_only_deduplicated_accepted_viewings(live):
    live.start(partial(start_rate_limit, live.stream("viewings")))
    burst = [make_viewing(n, 1, 1, day(-1)) for n in range(5)]
    rows_with_nulls = [make_viewing(5, None, 1, day(-1)), make_viewing(6, 1, 1, None)]
    future = make_viewing(7, 2, 1, day(5), logged_at=day(-1))
    late = make_viewing(8, 2, 1, day(-1), logged_at=day(-1, 601))
    output = live.deliver(
        viewings=[
            *burst * 2,
            *rows_with_nulls,
            future,
            late,
            make_viewing(9, 1, 1, day(-1, 630)),
        ]
    )
    assert to_sorted_tuples(output["recent_viewings"]) == [(1, day(-1))] * 3
    assert to_sorted_tuples(output["waiting_viewings"], "view_id") == [(9,)]


def test_late_viewing_updates_top_videos_and_rewrites_one_bucket(spark, live, site):
    live.start(partial(start_top_videos, live.stream("viewings"), site, k=2))
    before = live.deliver(viewings=[make_viewing(n, n, n, day(-1)) for n in IDS])
    after = live.deliver(viewings=[make_viewing(999, 1, 77, day(-3))])
    assert to_sorted_tuples(after["top_videos"]) == [(1, 1, 77, 2), (1, 2, 1, 1)]
    assert_mostly_in_old_files(spark, before, after, "video_days")


def test_late_viewing_updates_only_affected_windows(spark, live, site):
    live.start(partial(start_category_views, live.stream("viewings"), site))
    before = live.deliver(viewings=[make_viewing(n, n, n, day(-n)) for n in IDS])
    after = live.deliver(viewings=[make_viewing(999, 1, 1, day(-100))])
    assert to_sorted_tuples(
        after["window_counts"].filter("n_views = 15"), "window_end"
    ) == [(day(n),) for n in range(-99, -85)]
    assert_mostly_in_old_files(spark, before, after, "window_counts")


def test_favourites_and_viewings_match_regardless_of_arrival_order(spark, live):
    live.start(
        partial(
            start_favourite_matching, live.stream("favourites"), live.stream("viewings")
        )
    )
    viewings = [make_viewing(1, 500, 500, day(-50)), make_viewing(2, 9, 9, day(-1))]
    before = live.deliver(
        favourites=[make_favourite(n, day(-n)) for n in IDS], viewings=viewings
    )
    late_viewings = [
        make_viewing(3, 60, 60, day(-53)),
        make_viewing(4, 60, 60, day(-53, 1)),
        viewings[0],
    ]
    after = live.deliver(
        favourites=[make_favourite(500, day(-51)), make_favourite(60, day(-60))],
        viewings=late_viewings,
    )
    watched_df = get_current_matches(after).filter("n_views > 0")
    assert to_sorted_tuples(watched_df, "user_id", "n_views", "first_watched_at") == [
        (60, 1, day(-53)),
        (500, 1, day(-50)),
    ]
    assert_mostly_in_old_files(
        spark, before, after, "match_increases", "seen_favourites"
    )


def test_matching_reads_new_viewings_once_and_skips_earlier_weeks(spark, live):
    live.start(
        partial(
            start_favourite_matching, live.stream("favourites"), live.stream("viewings")
        )
    )
    for day_offset in (-30, -1):
        live.deliver(favourites=[make_favourite(1, day(day_offset))])
        viewings = [
            make_viewing(n - 1000 * day_offset, n, n, day(day_offset, n)) for n in IDS
        ]
        assert (
            len(IDS)
            <= count_rows_read(spark, partial(live.deliver, viewings=viewings))
            < 1.5 * len(IDS)
        )


def test_matching_deduplicates_and_ignores_rows_with_nulls(live, as_on_a_cluster):
    live.start(
        partial(
            start_favourite_matching, live.stream("favourites"), live.stream("viewings")
        )
    )
    first = make_viewing(1, 1, 1, day(-8))
    second = make_viewing(2, 1, 1, day(-9))
    same_id = make_viewing(2, 1, 1, day(-7))
    rows_with_nulls = [
        first | {"view_id": 3, column: None}
        for column in ("view_id", "user_id", "video_id", "logged_at")
    ]
    earlier = make_favourite(1, day(-10))
    later = make_favourite(1, day(-8))
    live.deliver(
        favourites=[earlier, earlier, *(earlier | {column: None} for column in earlier)]
    )
    live.deliver(viewings=[first, first, *rows_with_nulls])
    live.deliver(viewings=[])
    live.deliver(viewings=[first, second, second, same_id])
    output = live.deliver(favourites=[earlier, later], viewings=[first])
    matches = to_sorted_tuples(
        get_current_matches(output), "added_at", "n_views", "first_watched_at"
    )
    assert matches == [(day(-10), 3, day(-9)), (day(-8), 2, day(-8))]


def test_one_favourite_rewrites_one_bucket_of_counts(spark, live, site):
    live.start(
        partial(start_favourite_quota, live.stream("favourites"), site["favourites"])
    )
    before = live.deliver(favourites=[make_favourite(n, day(-2)) for n in IDS])
    after = live.deliver(favourites=[make_favourite(7, day(-1))])
    assert to_sorted_tuples(after["favourites_held"]) == [
        (n, 1 + (n == 7)) for n in IDS
    ]
    assert_mostly_in_old_files(spark, before, after, "favourites_held")


def test_one_edit_rewrites_one_bucket_of_accounts(spark, live, site):
    live.start(partial(start_user_edits, live.stream("site_requests"), site))
    country_edits = [request("edit_user", {"country": "Spain"}, user_id=n) for n in IDS]
    *earlier, last = make_journal(
        *country_edits, request("edit_user", {"country": "Italy"}, user_id=7)
    )
    before = live.deliver(site_requests=earlier)
    after = live.deliver(site_requests=[last])
    assert to_multiset(after["site_users"]) == to_multiset(
        user(n, country="Italy" if n == 7 else "Spain") for n in IDS
    )
    assert_mostly_in_old_files(spark, before, after, "site_users", "account_changes")
