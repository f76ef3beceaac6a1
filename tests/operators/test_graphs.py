import random
from itertools import pairwise

import numpy as np
import pytest

from replaylake.operators.components import connected_components
from tests.support.compare import to_sorted_tuples


def solve_stationary_distribution(
    edges: list[tuple], damping: float
) -> dict[int, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: n for n, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    probabilities = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, probabilities))


def test_connected_components_of_long_chains_star_and_cycle(spark):
    shuffled = random.Random(2).sample(range(100, 300), 200)
    ascending = range(1000, 9000)
    leaves = range(500, 600)
    star_edges = [(700, leaf) for leaf in leaves]
    cycle_edges = pairwise([1, 2, 3, 1, 1, 2])
    edges = [*pairwise(shuffled), *pairwise(ascending), *star_edges, *cycle_edges]
    components = [shuffled, ascending, [*leaves, 700], [1, 2, 3]]
    expected = sorted(
        (node, min_id, len(component))
        for component, min_id in zip(components, map(min, components))
        for node in component
    )
    assert (
        to_sorted_tuples(
            connected_components(
                spark.createDataFrame([*edges, (9, 9)], "a long, b long")
            )
        )
        == expected
    )
