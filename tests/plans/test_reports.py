"""Example-based tests for the read-only reports and the output of the report jobs."""

import json
from pathlib import Path

import pytest

from replaylake.jobs import all_jobs
from replaylake.plain_sql import get_equivalent_sql
from replaylake.plans.audience.behaviour import viewing_sessions
from replaylake.plans.audience.daily_counts import merge_daily_view_counts
from replaylake.plans.audience.report_run import audience_report_run
from replaylake.plans.audience.reports import category_views, country_gap, user_activity
from replaylake.plans.audience.view_counts import (
    breakout_episodes,
    breakout_episodes_vs_others,
)
from replaylake.plans.catalogue.json_export import export_video_json
from replaylake.plans.coviewing.top_pairs import (
    coviewed_pairs,
    coviewed_pairs_by_viewings,
)
from replaylake.plans.personal.pages import user_history
from replaylake.plans.sql_views import register_views
from replaylake.sources.snapshots import open_site
from tests.support.compare import to_multiset, run_sql, to_sorted_tuples
from tests.support.rows import (
    archived,
    category,
    day,
    make_viewing_histories,
    show,
    user,
    video,
    make_viewing,
)


@pytest.fixture
def shows_site(make_site) -> str:
    views_by_show = {1: [4, 1, 1], 2: [6, 2, 2], 3: [5], 4: [0, 0], 5: [3, 0]}
    views = {
        10 * show_id + n: count
        for show_id, counts in views_by_show.items()
        for n, count in enumerate(counts)
    }
    return make_site(
        shows=[show(show_id) for show_id in views_by_show],
        videos=[video(video_id) for video_id in views],
        episodes=[
            {"show_id": video_id // 10, "video_id": video_id} for video_id in views
        ],
        viewings=make_viewing_histories(
            [video_id for video_id, count in views.items() for _ in range(count)]
        ),
    )


def test_category_views_window_starts_exactly_two_weeks_ago(spark, make_site):
    site = make_site(
        categories=[category(1, "Drama"), category(2, "Unused")],
        videos=[video(1)],
        archived_videos=[archived(2)],
        video_categories=[{"category_id": 1, "video_id": 1}] * 2
        + [{"category_id": 1, "archive_id": 2}],
        viewings=[
            make_viewing(1, 1, 1, day(-14)),
            make_viewing(2, 1, 1, day(-14, -1)),
            make_viewing(3, 1, None, day(-1), archive_id=2),
        ],
    )
    assert [tuple(row) for row in category_views(spark, site).collect()] == [
        ("Drama", 2, 3, 1),
        ("Unused", 0, 0, 2),
    ]
    assert to_sorted_tuples(category_views(spark, site, now=day(-1)))[0] == (
        "Drama",
        4,
        5,
        1,
    )


def test_user_activity_aggregates_each_table_independently(spark, make_site):
    site = make_site(
        site_users=[user(1), user(2)],
        subscriptions=[{"user_id": 1, "show_id": n} for n in (1, 2)],
        favourites=[{"user_id": 1, "video_id": 5, "added_at": day(-n)} for n in (1, 2)],
        viewings=make_viewing_histories([5, 5, 5]),
    )
    assert to_sorted_tuples(user_activity(spark, site)) == [
        (1, "login1", 2, 1, 3, 1),
        (2, "login2", 0, 0, 0, 0),
    ]


def test_country_gap_groups_by_title_and_compares_any_two_countries(spark, make_site):
    site = make_site(
        site_users=[user(1), user(2, country="Germany"), user(3, country="Spain")],
        videos=[video(1, title="Same"), video(2, title="Same")],
        viewings=make_viewing_histories([1], [2], [1, 2, 2]),
    )
    assert to_sorted_tuples(country_gap(spark, site)) == [("Same", 1, 1, 0, 1)]
    assert to_sorted_tuples(
        country_gap(spark, site, second="Spain"), "views_france", "views_spain", "gap"
    ) == [(1, 3, 2)]


def test_breakouts_with_episode_included_in_and_excluded_from_mean(spark, shows_site):
    assert to_sorted_tuples(breakout_episodes(spark, shows_site), "content_id") == [
        (10,),
        (50,),
    ]
    assert to_sorted_tuples(
        breakout_episodes_vs_others(spark, shows_site), "content_id"
    ) == [(10,), (20,), (50,)]


def test_registered_views_are_available_in_sql(spark, shows_site):
    session = spark.newSession()
    register_views(session, shows_site)
    result_df = session.sql(
        "SELECT * FROM views_per_show JOIN mean_views_per_show USING (show_id) WHERE show_id > 3"
    )
    assert to_sorted_tuples(result_df) == [(4, None, None), (5, 3, 1.5)]


def test_coviewed_pairs_by_users_and_by_viewings(spark, make_site):
    anonymous_viewings = [make_viewing(n, None, n, day(-1)) for n in (1, 2)]
    site = make_site(
        viewings=make_viewing_histories([1, 1, 2], [1, 2, 3]) + anonymous_viewings
    )
    assert to_sorted_tuples(coviewed_pairs(spark, site)) == [
        (1, 1, 2, 2),
        (2, 1, 3, 1),
        (3, 2, 3, 1),
    ]
    assert to_sorted_tuples(coviewed_pairs_by_viewings(spark, site, k=1)) == [
        (1, 1, 2, 3)
    ]


def test_json_export_round_trips_special_characters(spark, make_site, output):
    title = ' "Été" \\ {🎬}\t\n\r\x1f  '
    export_video_json(
        spark, make_site(videos=[video(1, title=title, description=None)]), output
    )
    (line,) = [
        line
        for path in Path(output).glob("video_json/*/part-*")
        for line in path.read_bytes().splitlines()
    ]
    assert list(json.loads(line).items()) == [
        ("id", 1),
        ("nom", title),
        ("description", None),
        ("duree", 30),
        ("dateSortie", "2024-01-21T00:00:00"),
        ("paysOrigin", "France"),
        ("multiLangue", "N"),
        ("dateExpiree", "2024-02-10T00:00:00"),
        ("statut", "DISPONIBLE"),
    ]


def test_report_run_publishes_five_reports_with_rows_in_rank_order(
    spark, sample_site, output
):
    summary = to_sorted_tuples(audience_report_run(spark, sample_site, output))
    assert len(summary) == 5
    for name, n_rows, total in summary:
        expected = run_sql(sample_site, get_equivalent_sql(all_jobs()[name]))
        actual = run_sql(
            sample_site,
            f"FROM read_parquet('{output}/{name}/*/*.parquet', hive_partitioning = false)",
        )
        assert to_multiset(actual) == to_multiset(expected)
        metric_column = {"country_gap": "gap", "coviewed_pairs": "n_users"}.get(
            name, "n_views"
        )
        assert (n_rows, total) == (
            expected.num_rows,
            sum(expected[metric_column].to_pylist()),
        )
        if "place" in actual.column_names:
            assert actual["place"].to_pylist() == sorted(actual["place"].to_pylist())


def test_publishing_reports_to_source_directory_preserves_source_tables(
    spark, shows_site
):
    export_video_json(spark, shows_site, shows_site)
    merge_daily_view_counts(spark, shows_site, shows_site)
    site = open_site(spark, shows_site)
    assert [
        site[name].count() for name in ("videos", "video_json", "daily_view_counts")
    ] == [11, 11, 8]


def test_daily_counts_resume_without_double_counting(
    spark, make_site, output, stop_at_publish
):
    offsets = [(-9, -9), (-5, -5), (-5, -3), (-3, -3), (-3, -2), (-5, -1)]
    site = make_site(
        viewings=[
            make_viewing(n, 1, 7, day(viewed), logged_at=day(logged))
            for n, (viewed, logged) in enumerate(offsets)
        ]
    )
    stop_at_publish(3, afterwards=True)
    with pytest.raises(InterruptedError):
        merge_daily_view_counts(spark, site, output)

    expected = [
        (day(-9).date(), 1, 0, "kept"),
        (day(-5).date(), 3, 2, "updated"),
        (day(-3).date(), 2, 2, "inserted"),
    ]
    for _ in range(2):
        assert (
            to_sorted_tuples(
                merge_daily_view_counts(spark, site, output).drop("content_id")
            )
            == expected
        )
    (unchanged_file,) = [
        path
        for path in open_site(spark, output)["daily_view_counts"].inputFiles()
        if "2024-01-22" in path
    ]
    assert "run=0000000001" in unchanged_file


def test_daily_counts_include_new_rows_at_high_watermark(spark, make_site, output):
    tied_viewings = [make_viewing(n, 1, 1, day(-1)) for n in range(3)]
    for n_arrived in (2, 3, 3):
        counts_df = merge_daily_view_counts(
            spark, make_site(viewings=tied_viewings[:n_arrived]), output
        )
        assert to_sorted_tuples(counts_df, "n_views") == [(n_arrived,)]


@pytest.mark.parametrize("report", [viewing_sessions, user_history])
def test_report_matches_sql_when_skewed_users_span_tasks(
    spark, awkward_site, as_on_a_cluster, report
):
    assert to_multiset(report(spark, awkward_site, rows_per_task=40)) == to_multiset(
        run_sql(awkward_site, get_equivalent_sql(report))
    )
