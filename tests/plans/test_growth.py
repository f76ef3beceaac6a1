"""Scalability tests for read and shuffle volume per viewing, and for task counts growing with the viewing log."""

import random

import pytest

from replaylake import session
from replaylake.plans.audience.behaviour import viewing_sessions
from replaylake.plans.ingest.viewings import ingest_viewings
from tests.support import shuffles
from tests.support.reads import count_rows_read
from tests.support.rows import category, make_viewing_histories, user, video, write_site

N_USERS, N_VIDEOS, HISTORY = 400, 200, 50
N_VIEWINGS = N_USERS * HISTORY


@pytest.fixture(scope="module")
def site(tmp_path_factory) -> str:
    rng = random.Random(3)
    user_ids = range(1, N_USERS + 1)
    video_ids = range(N_VIDEOS)
    return write_site(
        tmp_path_factory.mktemp("busy"),
        categories=[category(1)],
        site_users=[user(n) for n in user_ids],
        videos=[video(n) for n in video_ids],
        video_categories=[{"video_id": n, "category_id": 1} for n in video_ids],
        user_categories=[{"user_id": n, "category_id": 1} for n in user_ids],
        viewings=make_viewing_histories(
            *(rng.sample(video_ids, HISTORY) for _ in user_ids)
        ),
    )


@pytest.fixture(autouse=True)
def eight_cores(spark, monkeypatch) -> None:
    """Pin the default parallelism so task counts are the same on every machine."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)


def measure_shuffle_bytes_per_viewing(spark, site, job) -> float:
    return (
        shuffles.measure_shuffle_bytes(spark, lambda: job(spark, site).toArrow())
        / N_VIEWINGS
    )


@pytest.fixture
def n_small_tasks(monkeypatch) -> int:
    """Lower `ROWS_PER_TASK` so the viewing log needs more tasks than the session has shuffle partitions or cores."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", N_VIEWINGS // 80, raising=False)
    return 80


def test_viewing_sessions_partition_count_scales_with_input(spark, site, n_small_tasks):
    assert viewing_sessions(spark, site).rdd.getNumPartitions() >= n_small_tasks


@pytest.mark.parametrize("strict", [False, True])
def test_ingest_viewings_has_bounded_read_amplification(spark, site, strict):
    assert (
        count_rows_read(spark, lambda: ingest_viewings(spark, site, strict=strict))
        / N_VIEWINGS
        < 7
    )
