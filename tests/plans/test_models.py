"""Check each model's holdout metrics against the values its job reports, and check for data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from replaylake.plans.models.categories import learned_video_categories
from replaylake.plans.models.forecast import first_week_views_forecast
from replaylake.plans.models.lapse import viewer_lapse_risk
from replaylake.plans.models.segments import viewer_taste_segments
from replaylake.sources.snapshots import open_site
from tests.support.compare import to_sorted_tuples
from tests.support.rows import day, read_site


@pytest.fixture(scope="module")
def tables(sample_site) -> dict[str, list[dict]]:
    return read_site(sample_site)


def content(row: dict) -> int | None:
    return row["archive_id"] if row["video_id"] is None else row["video_id"]


def get_category_labels(tables) -> dict[int, set[int]]:
    category_ids = {row["category_id"] for row in tables["categories"]}
    labels = defaultdict(set)
    for row in tables["video_categories"]:
        labels[content(row)] |= {row["category_id"]} & category_ids
    labels.pop(None, None)
    return labels


def get_videos_in_arrival_order(tables) -> dict[int, list[int]]:
    """Return each user's distinct videos, ordered by their earliest `logged_at`."""
    histories = defaultdict(dict)
    viewings = (
        row
        for row in tables["viewings"]
        if row["user_id"] is not None and content(row) is not None
    )
    for row in sorted(viewings, key=lambda row: (row["logged_at"], content(row))):
        histories[row["user_id"]].setdefault(content(row))
    return {user_id: list(videos) for user_id, videos in histories.items()}


def test_category_classifier_is_accurate_without_label_leakage(
    spark, sample_site, tables, make_site, output
):
    labels = get_category_labels(tables)
    predictions = to_sorted_tuples(learned_video_categories(spark, sample_site, output))
    holdout = {
        video: predicted for video, subset, predicted in predictions if subset == "test"
    }
    assert all(
        bool(labels[video]) == (subset == "test") for video, subset, _ in predictions
    )
    accuracy = np.mean(
        [predicted in labels[video] for video, predicted in holdout.items()]
    )
    assert accuracy >= 0.4
    assert to_sorted_tuples(open_site(spark, output)["quality"]) == [
        (len(holdout), pytest.approx(accuracy))
    ]

    relabelled = [
        row | {"category_id": 1} if content(row) in holdout else row
        for row in tables["video_categories"]
    ]
    retrained_df = learned_video_categories(
        spark, make_site(**tables | {"video_categories": relabelled})
    )
    assert to_sorted_tuples(retrained_df) == predictions


def test_segments_are_compact_and_report_sizes_and_centroids(
    spark, sample_site, tables, output
):
    labels = get_category_labels(tables)
    histories = get_videos_in_arrival_order(tables)
    category_ids = sorted(row["category_id"] for row in tables["categories"])
    counts = {
        user_id: Counter(label for video in videos for label in labels[video])
        for user_id, videos in histories.items()
    }
    members = to_sorted_tuples(viewer_taste_segments(spark, sample_site, output))
    assert [row[:2] for row in members] == sorted(
        (user_id, n.total()) for user_id, n in counts.items() if n
    )

    profiles = np.array(
        [
            [counts[user_id][label] / n_links for label in category_ids]
            for user_id, n_links, _ in members
        ]
    )
    segments = np.array([segment for *_, segment in members])
    centroids = np.array([profiles[segments == n].mean(axis=0) for n in range(8)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.98
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    for segment, n_viewers, centroid in open_site(spark, output)["segments"].collect():
        assert n_viewers == (segments == segment).sum()
        assert [centroid.get(label, 0) for label in category_ids] == pytest.approx(
            centroids[segment]
        )


def test_lapse_risk_meets_auc_threshold_without_leakage_past_cutoff(
    spark, sample_site, tables, make_site, output
):
    risks = (
        viewer_lapse_risk(spark, sample_site, output).toPandas().set_index("user_id")
    )
    user_ids = {row["user_id"] for row in tables["site_users"]}
    viewings = {
        row["view_id"]: row for row in tables["viewings"] if row["user_id"] in user_ids
    }.values()
    recent_view_counts = Counter(
        row["user_id"] for row in viewings if day(-42) <= row["logged_at"] < day(-14)
    )
    retained_users = {
        row["user_id"] for row in viewings if row["logged_at"] >= day(-14)
    }
    assert risks.n_recent_views.to_dict() == recent_view_counts
    assert set(risks.index[risks.lapsed]) == recent_view_counts.keys() - retained_users

    margins = (
        risks.risk[risks.lapsed].values[:, None] - risks.risk[~risks.lapsed].values
    )
    auc = (1 + np.sign(margins).mean()) / 2
    assert auc >= 0.75
    assert open_site(spark, output)["quality"].first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )

    pre_cutoff_viewings = [
        row for row in tables["viewings"] if row["logged_at"] < day(-14)
    ]
    retrained_df = viewer_lapse_risk(
        spark, make_site(**tables | {"viewings": pre_cutoff_viewings})
    )
    assert dict(to_sorted_tuples(retrained_df, "user_id", "risk")) == pytest.approx(
        risks.risk.to_dict(), abs=1e-9
    )


def test_forecast_is_accurate_without_leakage_past_first_day(
    spark, sample_site, tables, make_site, output
):
    forecasts = (
        first_week_views_forecast(spark, sample_site, output)
        .toPandas()
        .set_index("content_id")
    )
    releases = {
        row["archive_id"]: row["released_at"] for row in tables["archived_videos"]
    }
    releases |= {row["video_id"]: row["released_at"] for row in tables["videos"]}
    releases = {
        video: ts for video, ts in releases.items() if ts and day(-21) <= ts < day(-7)
    }

    def days_since_release(row: dict) -> int | None:
        return (
            (row["logged_at"] - releases[content(row)]).days
            if content(row) in releases
            else None
        )

    for column, days in (("first_day_views", range(1)), ("first_week_views", range(7))):
        counts = Counter(
            {
                row["view_id"]: content(row)
                for row in tables["viewings"]
                if days_since_release(row) in days
            }.values()
        )
        assert forecasts[column].to_dict() == {
            video: counts[video] for video in releases
        }
    log_actuals = np.log1p(forecasts.first_week_views)
    rmsle = np.sqrt(np.mean((np.log1p(forecasts.forecast) - log_actuals) ** 2))
    assert rmsle <= 0.7 * log_actuals.std(ddof=0)
    assert open_site(spark, output)["quality"].first().log_error == pytest.approx(rmsle)

    truncated_viewings = [
        row for row in tables["viewings"] if days_since_release(row) in (None, 0)
    ]
    retrained_df = first_week_views_forecast(
        spark, make_site(**tables | {"viewings": truncated_viewings})
    )
    assert dict(
        to_sorted_tuples(retrained_df, "content_id", "forecast")
    ) == pytest.approx(forecasts.forecast.to_dict())
