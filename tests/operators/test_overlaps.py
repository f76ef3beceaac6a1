"""Compare pruned searches with brute-force counts, using histories above and below the `long_history` threshold."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import prod

import pytest
from pyspark.sql.functions import col, explode, lit

from replaylake.operators.overlaps import (
    canonicalize_pairs,
    find_frequent_triples,
    find_overlapping_pairs,
    find_top_pairs,
)
from replaylake.operators.partners import find_top_partners
from tests.support.compare import to_sorted_tuples


def generate_histories(*, weighted: bool) -> list[dict[int, int]]:
    rng = random.Random(11)
    lengths = [60, 60, 55, 40, 30, 25, 20, *(rng.randint(1, 12) for _ in range(90))]
    samples = [
        rng.sample(range(max(length, rng.choice([15, 60]))), length)
        for length in lengths
    ]
    return [
        {video: rng.choice([1, 1, 2, 9]) if weighted else 1 for video in videos}
        for videos in samples
    ]


def create_interactions_df(spark, histories):
    rows = [
        (user, video, weight)
        for user, history in enumerate(histories)
        for video, weight in history.items()
    ]
    return spark.createDataFrame(
        rows, "user_id long, content_id long, weight long"
    ).checkpoint()


def brute_force_overlaps(histories, size=2) -> Counter:
    overlaps = Counter()
    for history in histories:
        for videos in combinations(sorted(history), size):
            overlaps[videos] += prod(history[video] for video in videos)
    return overlaps


@pytest.mark.parametrize(
    ("weighted", "min_overlap", "min_similarity"),
    [(False, 1, 0), (False, 9, 0), (False, 5, 0.4), (True, 120, 0)],
)
def test_overlapping_pairs_match_brute_force(
    spark, weighted, min_overlap, min_similarity
):
    histories = generate_histories(weighted=weighted)
    audience_sizes = brute_force_overlaps(histories, size=1)
    expected = [
        (a, b, n)
        for (a, b), n in sorted(brute_force_overlaps(histories).items())
        if n >= min_overlap
        and n
        >= Fraction(str(min_similarity)) * (audience_sizes[a,] + audience_sizes[b,] - n)
    ]
    pairs_df = find_overlapping_pairs(
        create_interactions_df(spark, histories),
        min_overlap,
        min_similarity=min_similarity,
        long_history=8,
    )
    assert expected and to_sorted_tuples(canonicalize_pairs(pairs_df)) == expected


@pytest.mark.parametrize("weighted", [False, True])
def test_top_pairs_match_brute_force(spark, weighted):
    histories = generate_histories(weighted=weighted)
    expected = sorted(
        brute_force_overlaps(histories).items(), key=lambda entry: (-entry[1], entry[0])
    )[:7]
    actual = find_top_pairs(create_interactions_df(spark, histories), 7).collect()
    assert [((row.video1, row.video2), row.overlap) for row in actual] == expected


def test_top_pairs_finds_pair_outside_most_watched_videos(spark):
    single_video_histories = [{video: 1} for video in range(400) for _ in range(6)]
    histories = [*single_video_histories, {0: 1, 1: 1}, *[{1000: 1, 1001: 1}] * 3]
    assert to_sorted_tuples(
        find_top_pairs(create_interactions_df(spark, histories), 1, tolerance=0.08)
    ) == [(1000, 1001, 3)]


@pytest.mark.parametrize("long_history", [2, 22, 100])
def test_top_partners_match_brute_force(spark, long_history):
    histories = generate_histories(weighted=False)
    overlaps = brute_force_overlaps(histories)
    expected = []
    for video in range(60):
        partners = [
            (-overlaps[min(video, other), max(video, other)], other)
            for other in range(0, 60, 2)
        ]
        expected += [
            (video, rank, other, -n)
            for rank, (n, other) in enumerate(sorted(partners)[:3], 1)
            if n
        ]
    partners_df = find_top_partners(
        create_interactions_df(spark, histories),
        spark.range(0, 60, 2),
        3,
        long_history=long_history,
        most_per_tally=200,
    )
    assert (
        to_sorted_tuples(partners_df, "content_id", "place", "other_id", "overlap")
        == expected
    )


def test_frequent_triples_match_brute_force(spark):
    histories = generate_histories(weighted=False)
    interactions_df = create_interactions_df(spark, histories)
    actual = to_sorted_tuples(
        find_frequent_triples(
            interactions_df, find_overlapping_pairs(interactions_df, 8), 8
        )
    )
    expected = sorted(
        (triple, n)
        for triple, n in brute_force_overlaps(histories, size=3).items()
        if n >= 8
    )
    assert (
        expected
        and sorted((tuple(sorted(row[:3])), row[3]) for row in actual) == expected
    )


def test_chunked_itemset_counting_handles_64_bit_ids_and_long_histories(spark):
    video_triples = [
        [(3 * triple_index + n - 60) << 33 for n in range(3)]
        for triple_index in range(40)
    ]
    histories = [
        dict.fromkeys(videos, 1)
        for videos in [
            *video_triples,
            *video_triples,
            *video_triples[:20],
            sum(video_triples, []),
        ]
    ]
    interactions_df = create_interactions_df(spark, histories)
    limits = {"long_history": 8, "most_per_tally": 40}
    pairs_df = find_overlapping_pairs(interactions_df, 3, **limits).checkpoint()
    triples_df = find_frequent_triples(interactions_df, pairs_df, 3, **limits)
    for size, actual_df in ((2, pairs_df), (3, triples_df)):
        expected = sorted(
            (videos, n)
            for videos, n in brute_force_overlaps(histories, size).items()
            if n >= 3
        )
        assert (
            expected
            and sorted(
                (tuple(sorted(row[:-1])), row[-1])
                for row in to_sorted_tuples(actual_df)
            )
            == expected
        )


def test_long_histories_do_not_cause_pair_explosion(spark):
    """Self-joining three 100,000-video histories would yield 30 billion rows, so completing is the main check."""
    heavy_users_df = spark.range(100_000).select(
        explode(lit([100, 101, 102])), "id", lit(1)
    )
    interactions_df = (
        create_interactions_df(spark, [{70_000: 1, 80_000: 1}] * 2)
        .union(heavy_users_df)
        .checkpoint()
    )

    assert to_sorted_tuples(
        canonicalize_pairs(find_overlapping_pairs(interactions_df, 5))
    ) == [(70_000, 80_000, 5)]
    assert to_sorted_tuples(find_top_pairs(interactions_df, 3)) == [
        (0, 1, 3),
        (0, 2, 3),
        (70_000, 80_000, 5),
    ]
    partners_df = find_top_partners(interactions_df, spark.range(100_000), 2).filter(
        col("content_id").isin(0, 70_000)
    )
    assert to_sorted_tuples(
        partners_df, "content_id", "place", "other_id", "overlap"
    ) == [
        (0, 1, 1, 3),
        (0, 2, 2, 3),
        (70_000, 1, 80_000, 5),
        (70_000, 2, 0, 3),
    ]
