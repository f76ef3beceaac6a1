"""Vectorized byte-pair encoding (BPE) merges over a batch of words, using contiguous rank arrays."""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from replaylake.llm.arrays import search_sorted_keys

MAX_SHORT_WORD = 96

_NO_MERGE = np.iinfo(np.int32).max
_REMOVED = -1


class MergeTable:
    """A tokenizer's BPE merge rules. Earlier pairs have a lower rank and are merged first."""

    def __init__(self, pairs: Sequence[Sequence[str]], vocabulary: Mapping[str, int]):
        self._rank_of = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._pairs, self._ranks = np.array(
            [(-1, _NO_MERGE), *sorted(self._rank_of.items())]
        ).T.copy()
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to the words concatenated in `symbols`. Return the token ids and their start offsets."""
        tokens = symbols.astype(np.int32)
        starts = np.cumsum(lengths) - lengths
        is_short = lengths <= MAX_SHORT_WORD
        self._merge_short_words(tokens, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            tokens[start : start + length] = self._merge_long_word(
                tokens[start : start + length].tolist()
            )
        boundaries = np.flatnonzero(tokens != _REMOVED)
        return tokens[boundaries], boundaries

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        positions, found = search_sorted_keys(
            self._pairs, left.astype(np.int64) << 32 | right
        )
        return np.where(found, self._ranks[positions], _NO_MERGE).astype(np.int32)

    def _merge_short_words(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in place, with one row of token `boundaries` and adjacent-pair `ranks` per word.

        Each iteration finds the lowest rank in every row (leftmost on a tie), deletes that boundary and recomputes the
        two adjacent ranks. The rows shrink by one token, and words of that initial length are then added to the batch.
        """
        max_length = max(lengths.max(initial=0), 1)
        boundaries = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.int32)
        for n_tokens in range(max_length, 1, -1):
            new_boundaries = (
                starts[lengths == n_tokens, None] + np.arange(n_tokens)
            ).astype(np.int32)
            boundaries = np.concatenate([boundaries, new_boundaries])
            ranks = np.concatenate(
                [
                    ranks,
                    self._rank(
                        tokens[new_boundaries[:, :-1]], tokens[new_boundaries[:, 1:]]
                    ),
                ]
            )

            merge_idx = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(merge_idx)), merge_idx] != _NO_MERGE
            boundaries = boundaries[can_merge]
            ranks = ranks[can_merge]
            merge_idx = merge_idx[can_merge]
            word_idx = np.arange(len(merge_idx))
            tokens[boundaries[word_idx, merge_idx]] = self._merged[
                ranks[word_idx, merge_idx]
            ]
            tokens[boundaries[word_idx, merge_idx + 1]] = _REMOVED
            boundaries = _delete_entry_per_row(boundaries, merge_idx + 1)
            ranks = _delete_entry_per_row(ranks, merge_idx)

            for pair_idx in (merge_idx - 1, merge_idx):
                in_bounds = (pair_idx >= 0) & (pair_idx < n_tokens - 2)
                rows = word_idx[in_bounds]
                left = pair_idx[in_bounds]
                ranks[rows, left] = self._rank(
                    tokens[boundaries[rows, left]], tokens[boundaries[rows, left + 1]]
                )

    def _merge_long_word(self, tokens: list[int]) -> list[int]:
        """Merge one long word using a min-heap of ranks, because repeated scanning is quadratic in word length."""
        end = len(tokens)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))

        def get_pair_rank(left: int) -> int | None:
            has_pair = left >= 0 and tokens[left] != _REMOVED and next_idx[left] < end
            return (
                self._rank_of.get(tokens[left] << 32 | tokens[next_idx[left]])
                if has_pair
                else None
            )

        heap = sorted(
            (rank, left)
            for left in range(end)
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if rank == get_pair_rank(left):
                right = next_idx[left]
                tokens[left], tokens[right] = int(self._merged[rank]), _REMOVED
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                for neighbour in (prev_idx[left], left):
                    if (rank := get_pair_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return tokens


def _delete_entry_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Delete one entry from each row."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < columns[:, None], matrix[:, :-1], matrix[:, 1:]
    )
