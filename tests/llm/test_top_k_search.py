import random

import pytest
from pyspark.sql.functions import col

from replaylake.llm.queries import exact_top_k
from replaylake.llm.top_k_search import quantize, search_top_k
from replaylake.plain_sql import get_equivalent_sql
from tests.llm.corpus import create_df, run_sql, with_passthrough_columns
from tests.support.compare import to_multiset, collect_column, to_sorted_tuples

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def filter_valid_rows(rows):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    hits = []
    for query_id, query in set(filter_valid_rows(queries)):
        neg_scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in filter_valid_rows(candidates)
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(
    ("k", "options"),
    [(10, {}), (4, {"block_components": 90, "merge_fan_in": 3}), (500, {})],
)
def test_top_k_matches_brute_force_with_ties_and_edge_case_rows(
    spark, as_on_a_cluster, k, options
):
    rng = random.Random(1)
    rows = [(n - 100, rng.choices(range(-2, 3), k=3)) for n in range(250)]
    edge_case_rows = [(None, [1, 1, 1]), (200, None), (201, [1, None, 1]), (202, [])]
    edge_case_rows += [(203, [9]), (204, [1, 1, 1, 50]), (0, [0, 7])]
    candidates = [*rows, *edge_case_rows, *[(205, [2, 2, 3])] * 120]
    queries = [*rows[::7], *edge_case_rows, *edge_case_rows, (999, [1, 0, -1])]
    input_dfs = (
        with_passthrough_columns(
            create_df(spark, data, SCHEMA), "shard", "score", "n_rows"
        )
        for data in (queries, candidates)
    )
    assert to_sorted_tuples(
        search_top_k(*input_dfs, k, **options)
    ) == brute_force_top_k(queries, candidates, k)


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(n, [2**30, 2**30 + 1, n]) for n in range(1, 6)]
    vectors_df = create_df(spark, rows, SCHEMA)
    assert to_sorted_tuples(
        search_top_k(vectors_df, vectors_df, 2)
    ) == brute_force_top_k(rows, rows, 2)
    overflow_df = create_df(spark, [(1, [2**62]), (2, [-(2**62)])], SCHEMA)
    assert (
        collect_column(
            search_top_k(overflow_df, overflow_df, 1), "score", by="query_id"
        )
        == [1 - 2**63] * 2
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.0001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("inf")],
        [0.0, float("-inf")],
    ]
    quantized_df = create_df(
        spark, list(enumerate(vectors)), "n int, x array<float>"
    ).withColumn("x", quantize(col("x"), 1024))
    assert collect_column(quantized_df, "x", by="n") == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
        None,
    ]


def test_returns_no_hits_for_empty_input_or_self_match(spark):
    empty_df = create_df(spark, [], SCHEMA)
    single_row_df = create_df(spark, [(1, [1])], SCHEMA)
    assert all(
        search_top_k(*input_dfs, 3).isEmpty()
        for input_dfs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    )


def test_top_k_matches_equivalent_sql_on_sample_embeddings(spark, sample_site):
    actual = exact_top_k(spark, sample_site).toArrow()
    expected = run_sql(sample_site, "embeddings", get_equivalent_sql(exact_top_k))
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
