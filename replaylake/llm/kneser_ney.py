"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) for a single shard of n-gram counts.

N-grams are stored in an array of 64-bit word codes, with one column per n-gram and one row per word position. They are
sharded by their last context word, so each shard has all the counts it needs above the unigram level.
"""

from dataclasses import dataclass

import numpy as np

from replaylake.llm.arrays import search_sorted_keys, mix, find_runs

N_DISCOUNTS = 3
# Counts are bucketed as 1, 2, 3, 4, and 5 or more.
N_COUNT_CLASSES = N_DISCOUNTS + 2

# Discounts for counts of 1, 2, and 3 or more, used when the data is too sparse for a valid estimate.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts 0 to 3 from the number of n-grams with each count from 1 to 4."""
    if count_of_counts.all():
        counts = np.arange(1, N_DISCOUNTS + 1)
        base_discount = count_of_counts[0] / (
            count_of_counts[0] + 2 * count_of_counts[1]
        )
        discounts = (
            counts
            - (counts + 1) * base_discount * count_of_counts[1:] / count_of_counts[:-1]
        )
        if (discounts > 0).all():
            return np.array([0, *discounts])
    return np.array([0, *_FALLBACK_DISCOUNTS])


def sum_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams, sorted lexicographically by word code, and the total count of each."""
    order = np.lexsort(ngrams[::-1])
    starts, _ = find_runs(*ngrams[:, order])
    return ngrams[:, order[starts]], np.add.reduceat(counts[order], starts)


def counts_by_order(ngrams: np.ndarray, counts: np.ndarray) -> dict[int, tuple]:
    """Return the n-grams and counts for each order from 2 upwards.

    Orders below the highest use continuation counts: the number of distinct preceding words.
    """
    levels = {}
    for order in range(len(ngrams), 1, -1):
        ngrams, counts = levels[order] = sum_by_ngram(ngrams[-order:], counts)
        counts = np.ones_like(counts)
    return levels


class Smoothing:
    """Smoothing parameters shared by all shards, estimated from `count_of_counts` (one row per order, from 1).

    The discounted unigram mass is distributed uniformly over the training vocabulary plus one unknown word, or over
    `min_words` words if that is larger.
    """

    def __init__(self, count_of_counts: np.ndarray, min_words: int):
        self.discounts = {
            order: estimate_discounts(row[:-1])
            for order, row in enumerate(count_of_counts, 1)
        }
        discounted_mass = count_of_counts[0] @ self.taken(
            1, np.arange(1, N_COUNT_CLASSES + 1)
        )
        self._even_share = (discounted_mass or 1) / max(
            count_of_counts[0].sum() + 1, min_words
        )
        self._n_bigrams = count_of_counts[1].sum() or 1

    def taken(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[order][np.minimum(counts, N_DISCOUNTS)]

    def unigram_probabilities(self, n_before: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities of words with continuation counts `n_before`."""
        return (n_before - self.taken(1, n_before) + self._even_share) / self._n_bigrams


class _NgramLookup:
    """Lookup table keyed by 64-bit n-gram hash that returns `default` for unseen n-grams."""

    def __init__(self, ngrams: np.ndarray, values: np.ndarray, default: float):
        self._keys, first_indices = np.unique(hash_ngrams(ngrams), return_index=True)
        self._values = values[first_indices]
        self._default = default

    def __getitem__(self, ngrams: np.ndarray) -> np.ndarray:
        indices, found = search_sorted_keys(self._keys, hash_ngrams(ngrams))
        return np.where(found, self._values[indices], self._default)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = ngrams[0].astype(np.uint64)
    for words in ngrams[1:]:
        hashes = mix(hashes) + words.astype(np.uint64)
    return hashes


@dataclass(frozen=True)
class _NgramLevel:
    backoffs: _NgramLookup
    relative_shares: _NgramLookup


class ShardModel:
    """Kneser-Ney model for a single shard, which must contain at least one n-gram.

    `n_before` holds the continuation count (distinct preceding words) of each n-gram's last word, across all shards.
    `context_n_before` holds the same for `context_words`, the last context words assigned to this shard.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        n_before: np.ndarray,
        context_words: np.ndarray,
        context_n_before: np.ndarray,
        smoothing: Smoothing,
    ):
        unknown_prob = smoothing.unigram_probabilities(0)
        self._unigrams = _NgramLookup(
            context_words[None],
            smoothing.unigram_probabilities(context_n_before),
            unknown_prob,
        )
        last_word_probs = _NgramLookup(
            ngrams[-1:], smoothing.unigram_probabilities(n_before), unknown_prob
        )
        self._levels = {}
        for order, (ngrams, counts) in reversed(
            counts_by_order(ngrams, counts).items()
        ):
            starts, lengths = find_runs(*ngrams[:-1])
            discounts = smoothing.taken(order, counts)
            totals = np.add.reduceat(counts, starts)
            discounted_probs = (counts - discounts) / np.repeat(totals, lengths)
            backoffs = np.add.reduceat(discounts, starts) / totals
            self._levels[order] = _NgramLevel(
                _NgramLookup(ngrams[:-1, starts], backoffs, 1),
                _NgramLookup(
                    ngrams, discounted_probs / last_word_probs[ngrams[-1:]], 0
                ),
            )

    def factors(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one factor per n-gram, such that their product over a whole text is the text's probability.

        Each factor is the n-gram's probability divided by the unigram probability of its last word and multiplied by
        that of its last context word, which is available in this shard. Every word in a text, and the boundary token,
        appears once in each role, so these terms cancel. Unseen contexts back off to the lower-order probability.
        """
        ratios = np.ones(ngrams.shape[1])
        for order, level in self._levels.items():
            ratios = (
                ratios * level.backoffs[ngrams[-order:-1]]
                + level.relative_shares[ngrams[-order:]]
            )
        return ratios * self._unigrams[ngrams[-2:-1]]
