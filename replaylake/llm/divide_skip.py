"""T-occurrence search over weighted inverted lists using the DivideSkip algorithm.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008.
A list with weight w is equivalent to w identical lists.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from replaylake.llm.arrays import expand_ranges, search_sorted_keys, find_runs

# Cost of a binary search probe relative to a heap operation (mu in the paper).
_PROBE_COST = 0.002
_PROBE_BATCH_SIZE = 1 << 18


def merge_skip(
    lists: Sequence[Sequence[int]], weights: Sequence[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Heap-merge ascending lists, yielding (value, total weight) for each value whose weight reaches `threshold`."""
    heap = sorted(
        (values[0], list_idx, 0) for list_idx, values in enumerate(lists) if values
    )
    while heap:
        min_value, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == min_value:
            popped.append(heapq.heappop(heap))
            weight += weights[popped[-1][1]]
        if weight >= threshold:
            yield min_value, weight
            next_value = min_value + 1
        else:
            # Lists whose combined weight is below the threshold can skip ahead to the next value on the heap.
            while heap and weight + weights[heap[0][1]] < threshold:
                popped.append(heapq.heappop(heap))
                weight += weights[popped[-1][1]]
            if not heap:
                return
            next_value = heap[0][0]
        for _, list_idx, position in popped:
            position = bisect_left(lists[list_idx], next_value, position)
            if position < len(lists[list_idx]):
                heapq.heappush(heap, (lists[list_idx][position], list_idx, position))


class BlockIndex:
    """Inverted index over a block of documents numbered from 0, built from their concatenated list IDs in `lists`."""

    def __init__(self, lists: np.ndarray, n_lists: np.ndarray):
        order = np.argsort(lists, kind="stable")
        self._n_docs = len(n_lists)
        self._docs = np.repeat(np.arange(len(n_lists)), n_lists)[order]
        self._starts, self._lengths = find_runs(lists[order])
        self._names = lists[order[self._starts]]
        self._postings = (
            np.repeat(np.arange(len(self._names)), self._lengths) * self._n_docs
            + self._docs
        )

    def search(
        self,
        lists: np.ndarray,
        weights: np.ndarray,
        min_overlaps: np.ndarray,
        is_candidate: np.ndarray,
    ) -> np.ndarray:
        """Return the candidate documents whose weighted overlap with the query's `lists` meets their threshold.

        `min_overlaps` holds one threshold per document, each of which must be at least 1.
        """
        list_indices, present = search_sorted_keys(self._names, lists)
        if not (present.any() and is_candidate.any()):
            return np.empty(0, np.int64)
        longest_first = np.argsort(-self._lengths[list_indices[present]])
        list_indices = list_indices[present][longest_first]
        weights = weights[present][longest_first].astype(np.int64)

        threshold = min_overlaps[is_candidate].min()
        long_weight = min(
            threshold / (_PROBE_COST * math.log2(self._lengths[list_indices[0]]) + 1),
            threshold - 1,
        )
        n_long = np.searchsorted(np.cumsum(weights), long_weight, "right")
        short_threshold = int(threshold - weights[:n_long].sum())
        matches = merge_skip(
            self._members(list_indices[n_long:], is_candidate),
            weights[n_long:].tolist(),
            short_threshold,
        )
        docs, overlaps = np.array(list(matches), np.int64).reshape(-1, 2).T

        step = max(_PROBE_BATCH_SIZE // max(len(docs), 1), 1)
        for start in range(0, n_long, step):
            batch = slice(start, min(start + step, n_long))
            overlaps += (
                weights[batch]
                @ search_sorted_keys(
                    self._postings, list_indices[batch, None] * self._n_docs + docs
                )[1]
            )
        return docs[overlaps >= min_overlaps[docs]]

    def _members(
        self, list_indices: np.ndarray, is_candidate: np.ndarray
    ) -> list[list[int]]:
        docs = self._docs[
            expand_ranges(self._starts[list_indices], self._lengths[list_indices])
        ]
        positions = np.flatnonzero(is_candidate[docs])
        candidates = docs[positions].tolist()
        ends = np.searchsorted(
            positions, np.cumsum(self._lengths[list_indices])
        ).tolist()
        return [candidates[start:end] for start, end in zip([0, *ends], ends)]
