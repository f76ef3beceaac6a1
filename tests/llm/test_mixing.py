import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from replaylake.llm.mixing import mix_sources, plan_mix
from replaylake.llm.queries import MIX, source_mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    preserves_passthrough_columns,
    with_passthrough_columns,
    words_of,
)
from tests.support.compare import to_multiset, to_sorted_tuples

SCHEMA = "doc_id long, source string, text string"


def compute_expected_targets(
    sizes: dict, weights: dict, total: float, max_epochs: int
) -> dict:
    capped = {}
    while active_weights := {
        source: weights[source]
        for source in sizes
        if source not in capped and weights[source]
    }:
        shares = {
            source: (total - sum(capped.values())) * w / sum(active_weights.values())
            for source, w in active_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | capped | shares
        capped |= newly_capped
    return dict.fromkeys(sizes, 0) | capped


def assert_meets_targets(
    plan: list, weights, total_share: float, max_epochs: int
) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    if not isinstance(weights, dict):
        weights = dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle(weights),
            )
        )
    targets = compute_expected_targets(
        sizes, defaultdict(int, weights), total_share * sum(sizes.values()), max_epochs
    )
    for source, rows in by_source.items():
        max_size = max(row.size * n for row, n in Counter(rows).items())
        assert (
            abs(sum(row.taken for row in rows) - targets[source]) <= max_size / 2 + 1e-6
        )
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.taken == row.copies * row.size and row.copies <= max_epochs
            assert not row.size or abs(row.copies - targets[source] / sizes[source]) < 1


@pytest.fixture(scope="module")
def uneven_rows() -> list[tuple]:
    rng = random.Random(1)
    counts = {
        "hot": 600,
        "Zoo": 3,
        "a": 150,
        "é": 40,
        "\uff5e": 90,
        "\U0001f3ac": 200,
        "": 120,
        None: 60,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, source, "w " * int(rng.paretovariate(1.5) * 400))
        for n, source in enumerate(sources)
    ]
    edge_cases = [(5000 + n, "hot", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    edge_cases += [
        rows[0],
        rows[0],
        (None, "a", "no id"),
        (None, None, None),
        (1, "a", "taken id"),
        (2, "mute", ""),
    ]
    return rows + edge_cases


@pytest.mark.parametrize(
    "mix",
    [
        MIX,
        {
            "weights": {"hot": 0.1, "a": 0.7, None: 0.2, "absent": 5},
            "total_share": 0.6,
            "max_epochs": 4,
        },
        {"weights": [1], "total_share": 9, "max_epochs": 3},
    ],
)
def test_each_source_is_within_half_a_document_of_its_target(
    spark, as_on_a_cluster, uneven_rows, mix
):
    plan = plan_mix(create_df(spark, uneven_rows, SCHEMA), **mix).collect()
    sizes = Counter((doc_id, len(words_of(text))) for doc_id, _, text in uneven_rows)
    assert Counter((row.doc_id, row.size) for row in plan) == sizes
    assert_meets_targets(plan, **mix)


def test_sample_documents_meet_source_targets(spark, sample_site):
    assert_meets_targets(source_mixing(spark, sample_site).collect(), **MIX)


def test_mix_matches_plan_in_any_row_order_and_preserves_passthrough_columns(
    spark, uneven_rows
):
    plan = plan_mix(create_df(spark, uneven_rows, SCHEMA), **MIX).collect()
    passthrough_cols = ("row", "copies", "copy", "size", "target", "joined_row_")
    mixed = mix_sources(
        with_passthrough_columns(
            create_df(spark, uneven_rows[::-1], SCHEMA, 5), *passthrough_cols
        ),
        **MIX,
    )
    expected_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter(to_sorted_tuples(mixed, "doc_id", "source")) == expected_counts
    assert preserves_passthrough_columns(mixed, *passthrough_cols)


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    docs = create_df(spark, [(n, "only", "w") for n in range(6000)], SCHEMA)
    first_plan, second_plan = (
        plan_mix(docs, [1], total_share=0.4, preference=1 + col("doc_id") % 3, seed=n)
        for n in (1, 2)
    )
    sampled_counts = to_sorted_tuples(
        first_plan.groupBy(F.round("inclusion", 6)).agg(F.sum("copies"))
    )
    assert sampled_counts == [
        (prob, pytest.approx(2000 * prob, abs=60)) for prob in (0.2, 0.4, 0.6)
    ]
    assert sum(n for _, n in sampled_counts) == 2400
    assert to_multiset(first_plan) != to_multiset(second_plan)


@pytest.mark.parametrize("rows", [[], [(1, None, None)] * 70_000])
def test_handles_empty_input_and_many_duplicate_empty_rows(spark, rows):
    assert to_sorted_tuples(
        plan_mix(create_df(spark, rows, SCHEMA), **MIX), "target", "taken"
    ) == [(0, 0)] * len(rows)
