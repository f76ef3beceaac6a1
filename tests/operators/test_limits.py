from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_if, when

from replaylake.operators.quota import apply_quota
from replaylake.operators.rate_limit import apply_rate_limit
from replaylake.sources.schema import FAVOURITES
from tests.support.compare import collect_column, to_sorted_tuples
from tests.support.rows import day


def create_attempts_df(spark, events):
    """Create one attempt per (user_id, seconds after midnight) pair, assigning view IDs in input order."""
    rows = [
        (n, user_id, None if second is None else day(0, second))
        for n, (user_id, second) in enumerate(events)
    ]
    return spark.createDataFrame(
        rows, "view_id long, user_id long, viewed_at timestamp_ntz"
    )


def test_rate_limit_rejects_expected_attempts(spark):
    cases_by_user = {
        1: ([30], [0, 10, 20, 30, 61, 71]),
        2: ([60], [0, 1, 2, 60]),
        3: ([], [0, 1, 2, 61]),
        4: ([30, 40], [10, 20, 30, 5, 40]),
        5: ([1], [-50, -40, -1, 1]),
        6: ([], [None] * 5),
        7: ([], [0.25, 1, 2, 60.5]),
        None: ([], [0] * 5),
    }
    events = [
        (user_id, second)
        for user_id, (_, seconds) in cases_by_user.items()
        for second in seconds
    ]
    over_limit_flags = collect_column(
        apply_rate_limit(create_attempts_df(spark, events)), "over_limit", by="view_id"
    )
    assert over_limit_flags == [
        second in cases_by_user[user_id][0] for user_id, second in events
    ]


def test_rate_limit_counts_adjacent_attempts_at_all_bucket_offsets_and_extreme_dates(
    spark,
):
    period = timedelta(seconds=0.5)
    base_times = [
        datetime(2, 1, 1),
        datetime(1969, 12, 31, 23, 59, 50),
        datetime(9999, 12, 31),
    ]
    start_times = [
        base_time + n * period for base_time in base_times for n in range(64)
    ]
    rows = [
        (2 * user_id + n, user_id, str(start + n * period))
        for user_id, start in enumerate(start_times)
        for n in (0, 1)
    ]
    attempts_df = spark.createDataFrame(
        rows, "view_id long, user_id long, viewed_at string"
    )
    attempts_df = attempts_df.withColumn(
        "viewed_at", col("viewed_at").cast("timestamp_ntz")
    )
    over_limit_flags = collect_column(
        apply_rate_limit(attempts_df, limit=1, period=period),
        "over_limit",
        by="view_id",
    )
    assert over_limit_flags == [False, True] * len(start_times)


@pytest.mark.parametrize("drop_copies", [False, True])
def test_rate_limit_passes_through_exempt_attempts(spark, as_on_a_cluster, drop_copies):
    exempt_df = create_attempts_df(
        spark, [(None, 0), (1, None), (None, None), *[(1, 0)] * 4, *[(2, 0)] * 4]
    )
    null_or_false = when(col("user_id") == 2, False)
    result_df = apply_rate_limit(
        exempt_df.union(exempt_df), eligible=null_or_false, drop_copies=drop_copies
    )
    assert result_df.columns == [*exempt_df.columns, "n_recent", "over_limit"]
    expected = [
        (n, 0, False) for n in range(11) for _ in range(1 if drop_copies else 2)
    ]
    assert to_sorted_tuples(result_df, "view_id", "n_recent", "over_limit") == expected


def test_rate_limit_handles_empty_input_and_preserves_session_config(spark):
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    assert apply_rate_limit(
        create_attempts_df(spark, []), stored=create_attempts_df(spark, [(1, 0)])
    ).isEmpty()
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


events = st.lists(
    st.tuples(st.integers(1, 2), st.integers(-20, 20).map(lambda n: 10 * n)),
    min_size=15,
    max_size=120,
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(new=events, stored=events, limit=st.integers(1, 6))
def test_rate_limit_matches_sequential_reference(
    spark, as_on_a_cluster, new, stored, limit
):
    accepted, expected = list(stored), {}
    for view_id, (user_id, second) in sorted(
        enumerate(new), key=lambda entry: entry[1][1]
    ):
        expected[view_id] = sum(
            other_user_id == user_id and second - 60 <= accepted_at <= second
            for other_user_id, accepted_at in accepted
        )
        if expected[view_id] < limit:
            accepted.append((user_id, second))
    result_df = apply_rate_limit(
        create_attempts_df(spark, new),
        stored=create_attempts_df(spark, stored),
        limit=limit,
    )
    assert dict(to_sorted_tuples(result_df, "view_id", "n_recent")) == expected


def test_rate_limit_accepts_first_three_per_period_under_sustained_load(
    spark, as_on_a_cluster
):
    attempts_df = create_attempts_df(spark, [(1, n // 6) for n in range(6000)])
    accepted_df = apply_rate_limit(attempts_df, period=timedelta(seconds=30)).filter(
        ~col("over_limit")
    )
    assert to_sorted_tuples(accepted_df, "view_id") == [
        (6 * second + n,) for second in range(0, 1000, 31) for n in range(3)
    ]


@pytest.mark.parametrize("n_segments", [8, 32])
def test_rate_limit_bounds_segment_reprocessing_under_sustained_load(
    spark, segments_walked, n_segments
):
    attempts_df = create_attempts_df(spark, [(1, second) for second in range(6400)])
    accepted_df = apply_rate_limit(
        attempts_df, instants_per_task=6400 // n_segments
    ).filter(~col("over_limit"))
    assert to_sorted_tuples(accepted_df, "view_id") == [
        (second,) for second in range(6400) if second % 61 < 3
    ]
    assert sum(segments_walked) < 3 * n_segments


def test_quota_counts_duplicate_rows_individually_and_includes_existing_usage(spark):
    rows = [(user_id, 5, None, day(-1)) for user_id in (1, 2, 3) for _ in range(6)]
    usage_df = spark.createDataFrame([(2, 3), (3, 9)], "user_id long, n_held long")
    result_df = apply_quota(
        spark.createDataFrame(rows, FAVOURITES.schema), held=usage_df, quota=4
    )
    assert to_sorted_tuples(
        result_df.groupBy("user_id").agg(count_if(~col("over_quota")), count("*"))
    ) == [
        (1, 4, 6),
        (2, 1, 6),
        (3, 0, 6),
    ]
