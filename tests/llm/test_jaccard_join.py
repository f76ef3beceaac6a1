import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from replaylake.llm import jaccard_join as operator
from replaylake.llm.divide_skip import BlockIndex, merge_skip
from replaylake.llm.jaccard_join import drop_near_duplicates, near_duplicate_components
from replaylake.llm.queries import jaccard_join
from replaylake.plain_sql import get_equivalent_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_df,
    preserves_passthrough_columns,
    generate_text,
    run_sql,
    with_passthrough_columns,
    words_of,
)
from tests.support.compare import to_multiset, collect_column, to_sorted_tuples

weighted_lists_strategy = st.lists(
    st.tuples(st.sets(st.integers(0, 11)).map(sorted), st.integers(1, 9)), max_size=12
)
deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def sum_weights(posting_lists) -> Counter:
    return Counter(
        value
        for values, weight in posting_lists
        for value in values
        for _ in range(weight)
    )


@deterministic_settings
@given(weighted_lists_strategy, st.integers(1, 40))
def test_merge_skip_matches_brute_force(posting_lists, threshold):
    matches = merge_skip(
        [values for values, _ in posting_lists],
        [weight for _, weight in posting_lists],
        threshold,
    )
    assert list(matches) == sorted(
        entry for entry in sum_weights(posting_lists).items() if entry[1] >= threshold
    )


@deterministic_settings
@given(
    weighted_lists_strategy,
    st.lists(st.tuples(st.integers(1, 40), st.booleans()), min_size=12, max_size=12),
)
def test_divide_skip_matches_brute_force(posting_lists, doc_criteria):
    terms_by_doc = [
        [-1, *(term for term, (docs, _) in enumerate(posting_lists) if doc in docs)]
        for doc in range(12)
    ]
    index = BlockIndex(
        np.concatenate(terms_by_doc), np.array([*map(len, terms_by_doc)])
    )
    weights, (thresholds, is_candidate) = np.array(
        [weight for _, weight in posting_lists]
    ), map(np.array, zip(*doc_criteria))
    expected = [
        doc
        for doc in range(12)
        if is_candidate[doc] and sum_weights(posting_lists)[doc] >= thresholds[doc]
    ]
    assert (
        index.search(
            np.arange(len(posting_lists)), weights, thresholds, is_candidate
        ).tolist()
        == expected
    )


def build_shingles(text: str | None, n: int) -> set[tuple]:
    words = words_of((text or "").encode().lower().decode())
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def find_similar_pairs(sets: list[set], min_percent: int) -> list[tuple[int, int]]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= min_percent * (len(sets[a]) + len(sets[b]) - n)
    ]


def brute_force_components(
    texts: list[str | None], shingle_words: int = 5, min_percent: int = 75
) -> list[tuple]:
    shingle_sets, components = [
        build_shingles(text, shingle_words) for text in texts
    ], list(range(len(texts)))
    for a, b in find_similar_pairs(shingle_sets, min_percent):
        low, high = sorted((components[a], components[b]))
        components = [
            low if component == high else component for component in components
        ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component)
        for doc_id, component in enumerate(components)
    ]


def generate_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate clusters near the threshold, edit chains, exact duplicates, and texts dominated by a shared passage."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, None, "", "ONE", "one two", "One  two", "école"]
    for _ in range(12):
        base = generate_text(rng, rng.randint(20, 150))
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 6))
            for _ in range(rng.randint(1, 25))
        ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = generate_text(rng, 60)
    for _ in range(70):
        texts.append(
            f"{generate_text(rng, rng.randint(0, 14))} {passage} {generate_text(rng, rng.randint(4, 14))}"
        )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("seed", "options"),
    [
        (1, {}),
        (2, {"batch_bytes": 40_000, "block_postings": 2000}),
        (
            3,
            {
                "shingle_words": 2,
                "min_percent": 90,
                "batch_bytes": 100_000,
                "block_postings": 600,
            },
        ),
    ],
)
def test_components_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, seed, options
):
    monkeypatch.setattr(operator, "_QUERIES_PER_TASK", 20)
    texts = generate_near_duplicate_texts(seed)
    expected = brute_force_components(
        texts, options.get("shingle_words", 5), options.get("min_percent", 75)
    )
    assert (
        to_sorted_tuples(near_duplicate_components(documents(spark, texts), **options))
        == expected
    )


def test_link_counts_match_brute_force(spark):
    texts = generate_near_duplicate_texts(5)
    n_links = Counter(
        doc
        for link in find_similar_pairs([build_shingles(text, 5) for text in texts], 75)
        for doc in link
    )
    result = near_duplicate_components(
        documents(spark, texts), count_links=True, block_postings=3000
    )
    assert collect_column(result, "n_links", by="doc_id") == [
        n_links[doc] for doc in range(len(texts))
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(4 + size))
        for prefix, size in zip("aabb", (75, 100, 75, 101))
    ]
    assert collect_column(
        near_duplicate_components(documents(spark, texts)), "component_id", by="doc_id"
    ) == [0, 0, 2, 3]


def test_large_duplicate_cluster_is_not_expanded_into_all_pairs(spark, monkeypatch):
    rng, edge_counts = random.Random(4), []
    base = generate_text(rng, 150)
    connected_components = operator.connected_components
    monkeypatch.setattr(
        operator,
        "connected_components",
        lambda edges: edge_counts.append(edges.count()) or connected_components(edges),
    )
    texts = [apply_random_edits(rng, base, n % 2) for n in range(1500)]
    result = near_duplicate_components(documents(spark, texts), block_postings=20_000)
    assert set(collect_column(result, "component_id", by="doc_id")) == {0}
    assert sum(edge_counts) < 3 * len(texts)


def test_sample_documents_match_equivalent_sql(spark, sample_site):
    assert to_multiset(jaccard_join(spark, sample_site)) == to_multiset(
        run_sql(sample_site, "documents", get_equivalent_sql(jaccard_join))
    )


def test_keeps_one_row_per_component_with_edge_cases_and_column_name_collisions(spark):
    a, b, c = (generate_text(random.Random(seed), 60) for seed in range(3))
    expected = [(None, b), (-(2**62), a), (3, None), (4, None), (5, ""), (6, c)]
    duplicates = [
        (None, b),
        (-(2**62), a),
        (2**62, f"{a} more"),
        (7, c.upper()),
        (7, "the same id"),
    ]
    passthrough_cols = ("key", "place", "component_id", "size", "group", "number")
    result = drop_near_duplicates(
        with_passthrough_columns(
            create_df(spark, duplicates + expected, "doc_id long, text string"),
            *passthrough_cols,
        )
    )
    assert to_sorted_tuples(result, "doc_id", "text") == expected
    assert preserves_passthrough_columns(result, *passthrough_cols)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    assert to_sorted_tuples(
        near_duplicate_components(documents(spark, texts))
    ) == brute_force_components(texts)
