"""Compare approximate results with exact values computed in SQL."""

from bisect import bisect_left, bisect_right

import pytest

from replaylake.plans.audience.estimates import (
    approx_replay_delay,
    approx_trailing_reach,
)
from replaylake.plans.coviewing.related import approx_similar_audiences
from replaylake.plans.coviewing.top_pairs import approx_coviewed_pairs
from tests.support.compare import run_sql, to_sorted_tuples

CATEGORISED_VIEWINGS_SQL = """
    (SELECT *, coalesce(video_id, archive_id) AS content_id FROM viewings)
    JOIN (SELECT DISTINCT coalesce(video_id, archive_id) AS content_id, category_id FROM video_categories)
        USING (content_id)
    JOIN categories USING (category_id)
"""


@pytest.fixture(params=["sample_site", "awkward_site"])
def site(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_values(site: str, sql: str) -> dict:
    """Run the query and return its last column, keyed by a tuple of the other columns."""
    rows = [tuple(row.values()) for row in run_sql(site, sql).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def test_trailing_reach_is_within_tolerance(spark, site):
    exact_reach = query_exact_values(
        site,
        f"""
        SELECT category_id, viewed_at::DATE + days_later::INT AS window_end, count(DISTINCT user_id)
        FROM {CATEGORISED_VIEWINGS_SQL}, generate_series(1, 14) AS windows (days_later)
        WHERE user_id IS NOT NULL AND window_end BETWEEN DATE '2023-11-15' AND DATE '2024-01-31'
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row[2] for row in to_sorted_tuples(approx_trailing_reach(spark, site))
    }
    assert estimates.keys() == exact_reach.keys()
    assert all(
        abs(estimates[key] - n) <= max(0.05 * n, 2) for key, n in exact_reach.items()
    )


def test_replay_delay_quantile_rank_error_is_within_half_percent(spark, site):
    delays = query_exact_values(
        site,
        f"""
        WITH releases AS (
            SELECT video_id AS content_id, released_at FROM videos
            UNION ALL
            SELECT archive_id, released_at FROM archived_videos WHERE archive_id NOT IN (SELECT video_id FROM videos)
        )
        SELECT category_id, list_sort(list(date_diff('second', released_at, viewed_at)))
        FROM {CATEGORISED_VIEWINGS_SQL} JOIN releases USING (content_id)
        WHERE viewed_at BETWEEN released_at AND logged_at
        GROUP BY ALL
        """,
    )
    estimates = to_sorted_tuples(approx_replay_delay(spark, site))
    assert [row[:2] for row in estimates] == sorted(
        (key, len(values)) for (key,), values in delays.items()
    )
    for category_id, n, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(delays[category_id,], value) + 1
            max_rank = bisect_right(delays[category_id,], value)
            assert (
                min_rank <= max_rank
                and min_rank - 0.005 * n - 1
                <= probability * n
                <= max_rank + 0.005 * n + 1
            )


def test_omitted_pairs_do_not_exceed_top_k_cutoff_beyond_tolerance(spark, site):
    exact_counts = query_exact_values(
        site,
        """
        WITH watched AS (SELECT DISTINCT user_id, coalesce(video_id, archive_id) AS content_id FROM viewings)
        SELECT a.content_id AS video1, b.content_id AS video2, count(*)
        FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.content_id < b.content_id
        GROUP BY ALL
        """,
    )
    actual = {
        row[:2]: row[2] for row in to_sorted_tuples(approx_coviewed_pairs(spark, site))
    }
    assert len(actual) == 100 and actual.items() <= exact_counts.items()
    assert max(
        n for pair, n in exact_counts.items() if pair not in actual
    ) <= 1.08 * min(actual.values())


def test_similar_audiences_have_exact_scores_and_high_recall(spark, site):
    exact_similarities = query_exact_values(
        site,
        """
        WITH watched AS (
            SELECT DISTINCT user_id, coalesce(video_id, archive_id) AS content_id FROM viewings WHERE user_id NOT NULL
        ), audiences AS (
            SELECT *, count(*) OVER (PARTITION BY content_id) AS audience FROM watched QUALIFY audience >= 10
        )
        SELECT a.content_id AS video1, b.content_id AS video2, count(*) / (a.audience + b.audience - count(*))
        FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.content_id < b.content_id
        GROUP BY a.content_id, b.content_id, a.audience, b.audience
        HAVING 10 * count(*) >= 3 * (a.audience + b.audience - count(*))
        """,
    )
    actual = {
        row[:2]: row[2]
        for row in to_sorted_tuples(approx_similar_audiences(spark, site))
    }
    assert actual.items() <= exact_similarities.items()
    assert len(actual) >= 0.95 * len(exact_similarities) > 0
