import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc

from replaylake.operators.ordering import (
    with_preceding_aggregates,
    number_rows,
    range_partition_and_sort,
    top_per_group,
    with_rank,
)
from tests.support.compare import collect_column, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    rng = random.Random(3)
    keys = [7] * 10 + [None, None, 1, 2, 8, 9]
    return [
        (rng.choice(keys), n, n if rng.random() < 0.005 else None) for n in range(2000)
    ]


def test_hot_key_is_split_into_balanced_partitions(spark, skewed_rows):
    partitioned_df = range_partition_and_sort(
        spark.createDataFrame(skewed_rows, "key int, n int, value int"), ["key", "n"]
    )
    assert (
        max(Counter(to_sorted_tuples(partitioned_df, "slice")).values())
        < len(skewed_rows) / 5
    )


def test_preceding_aggregates_span_partition_boundaries(spark, skewed_rows):
    totals = defaultdict(int)
    latest = {}
    expected = []
    for key, n, value in skewed_rows:
        expected.append((n, totals[key], latest.get(key)))
        if value is not None:
            totals[key] += value
            latest[key] = value

    df = spark.createDataFrame(skewed_rows, "key int, n int, value int")
    result_df = with_preceding_aggregates(
        df,
        ["key"],
        ["n"],
        sums={"total": col("value")},
        latest={"latest": col("value")},
    )
    assert to_sorted_tuples(result_df, "n", "total", "latest") == expected


def test_rows_are_numbered_globally_without_partition_keys(spark):
    numbered_df = number_rows(spark.range(500), [], [desc("id")], "number")
    assert collect_column(numbered_df, "number", by="id") == list(range(500, 0, -1))


@pytest.mark.parametrize("k", [3, 1001])
def test_top_per_group_for_small_and_large_k(spark, k):
    top_k_df = top_per_group(
        spark.range(3000).withColumn("key", col("id") % 2), ["key"], ["id"], k
    )
    assert to_sorted_tuples(top_k_df, "id", "place") == [
        (n, n // 2 + 1) for n in range(2 * k)
    ]


def test_tied_scores_get_same_rank(spark):
    scores_df = spark.createDataFrame([(5,), (9,), (5,), (0,), (9,)], "score int")
    assert to_sorted_tuples(with_rank(scores_df, "score", descending=True)) == [
        (0, 5),
        (5, 3),
        (5, 3),
        (9, 1),
        (9, 1),
    ]
