"""Train an n-gram model as a sharded count table, and score documents by joining against it.

The vocabulary and counts grow with the training data and are never collected or broadcast. Only a fixed-length
vector is broadcast, which assigns short codes to frequent words. This saves bytes without introducing collisions.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from replaylake.llm.arrays import (
    hash_to_bucket,
    expand_ranges,
    mix,
    find_runs,
    sum_by_key,
)
from replaylake.llm.bucket_counts import count_buckets
from replaylake.llm.documents import sort_partitions_deterministically
from replaylake.llm.kneser_ney import (
    N_COUNT_CLASSES,
    ShardModel,
    Smoothing,
    counts_by_order,
    hash_ngrams,
    sum_by_ngram,
)
from replaylake.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageRouter,
    Entries,
    concat_message_entries,
    messages_to_table,
    iter_message_entries,
    serialize_entries,
    unpack,
)
from replaylake.llm.texts import MEGABYTE, Texts, slices_by_size
from replaylake.session import materialize, clean_up_shuffle_files

_BOUNDARY = 0
_BATCH_BYTES = 6 * MEGABYTE
_VOTE_SCHEMA = "first_slot long, votes binary"
_SLOTS_PER_ROW = 1 << 14
# Adjacent n-grams share a salt so that they stay in the same message.
_NGRAMS_PER_SALT = 1 << 16
# Surprisal is summed as fixed-point integers so that totals do not depend on partitioning.
_UNITS_PER_NAT = 1 << 16


@dataclass(frozen=True)
class Layout:
    """Word encoding and sharding scheme for the n-grams of a corpus.

    Words are identified by 64-bit hashes, whose low `word_bits` bits select a slot. A word's code is its hash with
    those bits replaced by the slot's descending frequency rank, and the high bits XORed so that they are zero for the
    slot's most frequent word. Distinct hashes therefore get distinct codes, and most codes in a text are short.

    N-grams are sharded by their last context word. A hot shard, such as the one for "the", is replicated across
    several addresses, from `first_address[shard]` up to but excluding the next shard's first address.
    """

    order: int
    word_bits: int
    flips: Broadcast
    first_address: np.ndarray

    @classmethod
    def of_corpus(
        cls, docs: DataFrame, order: int, word_bits: int, words_per_task: int
    ) -> "Layout":
        if order < 2:
            raise ValueError("The order must be at least 2.")
        texts = docs.select("text")
        n_slots = 1 << word_bits
        counts = count_buckets(
            texts,
            lambda batch: (words & (n_slots - 1) for words in _iter_word_hashes(batch)),
            n_slots,
        )
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        n_shards = min(counts.sum() * 2 // words_per_task + 1, len(counts))
        n_replicas = (
            np.bincount(ranks % n_shards, counts).astype(np.int64) // words_per_task + 1
        )
        first_address = np.concatenate([[0], np.cumsum(n_replicas)])
        xor_masks = _estimate_frequent_words(texts, n_slots) ^ ranks
        return cls(
            order,
            word_bits,
            docs.sparkSession.sparkContext.broadcast(xor_masks),
            first_address,
        )

    @property
    def n_addresses(self) -> int:
        return int(self.first_address[-1])

    @property
    def n_shards(self) -> int:
        return len(self.first_address) - 1

    def slot_of(self, words: np.ndarray) -> np.ndarray:
        return words & ((1 << self.word_bits) - 1)

    def shard_of(self, words: np.ndarray) -> np.ndarray:
        return self.slot_of(words) % self.n_shards

    def ngrams(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams ending at each word and end-of-text boundary, and the n-gram count per text."""
        results = []
        for chunk in slices_by_size(column):
            hashes, n_words = _hash_words_with_boundaries(
                Texts(column[chunk]), self.order - 1
            )
            n_ngrams = n_words + (n_words > 0)
            padded_lengths = n_words + self.order - 1
            starts = expand_ranges(np.cumsum(padded_lengths) - padded_lengths, n_ngrams)
            words = hashes ^ self.flips.value[self.slot_of(hashes)]
            results.append(
                (np.stack([words[starts + n] for n in range(self.order)]), n_ngrams)
            )
        return tuple(map(np.hstack, zip(*results)))

    def as_columns(self, ngrams: np.ndarray) -> Entries:
        return {f"word_{n}": words for n, words in enumerate(ngrams)}

    def from_columns(self, entries: Entries) -> np.ndarray:
        return np.stack(
            [entries[f"word_{n}"] for n in range(self.order)], dtype=np.int64
        )

    def without_shard(self, words: np.ndarray) -> np.ndarray:
        """Shorten word codes by removing the shard id, which can be recovered from the address."""
        slots = self.slot_of(words)
        return words - slots + slots // self.n_shards

    def with_shard(self, words: np.ndarray, addresses: np.ndarray) -> np.ndarray:
        slots = self.slot_of(words)
        return (
            words
            - slots
            + slots * self.n_shards
            + np.searchsorted(self.first_address, addresses, "right")
            - 1
        )


@dataclass(frozen=True)
class NgramModel:
    """A trained model. `shards` has one row per `shard`, with serialized n-gram `counts` and unigram counts (`words`)."""

    layout: Layout
    shards: DataFrame
    smoothing: Smoothing


def train_ngram_model(docs: DataFrame, layout: Layout) -> NgramModel:
    """Count all n-grams in `text` and estimate the discounts from them, without pruning.

    Counts are aggregated within each batch, then by n-gram hash, and only then grouped by shard. This limits the skew
    from a frequent word to its number of distinct n-grams. An intermediate shuffle routes each n-gram to the shard of
    its last word to compute that word's continuation count (the number of distinct preceding words).
    """
    router = MessageRouter(layout.n_addresses)

    def send_counts(
        addresses: np.ndarray, ngrams: np.ndarray, **counts: np.ndarray
    ) -> pa.RecordBatch:
        return router.send(
            "counts", {"address": addresses, **layout.as_columns(ngrams), **counts}
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(batch["text"], _BATCH_BYTES):
                ngrams, _ = layout.ngrams(batch["text"][chunk])
                ngrams, counts = sum_by_ngram(ngrams, np.ones_like(ngrams[0]))
                yield send_counts(
                    hash_to_bucket(mix(hash_ngrams(ngrams)), layout.n_addresses),
                    ngrams,
                    n=counts,
                )

    def merge_counts(messages: pa.Table) -> pa.Table:
        entries = concat_message_entries(messages, "counts")
        ngrams, counts = sum_by_ngram(layout.from_columns(entries)[::-1], entries["n"])
        return messages_to_table(
            [send_counts(layout.shard_of(ngrams[0]), ngrams[::-1], n=counts)]
        )

    def count_continuations(messages: pa.Table) -> pa.Table:
        entries = concat_message_entries(messages, "counts")
        reversed_ngrams, counts = sum_by_ngram(
            layout.from_columns(entries)[::-1], entries["n"]
        )
        words, continuation_counts = np.unique(
            reversed_ngrams[0, find_runs(*reversed_ngrams[:2])[0]], return_counts=True
        )
        ngram_continuations = np.repeat(
            continuation_counts, find_runs(reversed_ngrams[0])[1]
        )
        unigrams = router.send(
            "words",
            {
                "address": layout.shard_of(words),
                "word": words,
                "n_before": continuation_counts,
            },
        )
        return messages_to_table(
            [
                unigrams,
                send_counts(
                    layout.shard_of(reversed_ngrams[1]),
                    reversed_ngrams[::-1],
                    n=counts,
                    n_before=ngram_continuations,
                ),
            ]
        )

    def build_shard(messages: pa.Table) -> pa.Table:
        payloads = {
            kind: [serialize_entries(concat_message_entries(messages, kind))]
            for kind in ("counts", "words")
        }
        return pa.table({"shard": messages["route"][:1], **payloads})

    messages = sort_partitions_deterministically(docs.select("text")).mapInArrow(
        count_ngrams, MESSAGE_SCHEMA
    )
    for step in (merge_counts, count_continuations):
        messages = router.by_address(messages).applyInArrow(step, MESSAGE_SCHEMA)
    shard_rows = router.by_address(messages).applyInArrow(
        build_shard, "shard long, counts binary, words binary"
    )
    shards = materialize(shard_rows)
    clean_up_shuffle_files(shard_rows)
    return NgramModel(
        layout,
        shards,
        Smoothing(
            _compute_count_of_counts(shards, layout), min_words=1 << layout.word_bits
        ),
    )


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Compute `log_perplexity` over all words and end-of-text boundaries for each integer `key` whose `text` has a word.

    Document n-grams are cogrouped with the counts by shard, and each shard returns one subtotal per document.
    """
    layout, smoothing = model.layout, model.smoothing
    router = MessageRouter(layout.n_addresses)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_replicas = np.diff(layout.first_address)
        for batch in batches:
            for chunk in slices_by_size(batch["text"], _BATCH_BYTES):
                ngrams, n_ngrams = layout.ngrams(batch["text"][chunk])
                shards = layout.shard_of(ngrams[-2])
                keys = np.repeat(batch["key"][chunk].to_numpy(), n_ngrams)
                salts = mix(
                    keys[::_NGRAMS_PER_SALT] + ngrams[-1, ::_NGRAMS_PER_SALT]
                ).view(np.int64)
                salts = np.repeat(salts, _NGRAMS_PER_SALT)[: len(keys)]
                addresses = layout.first_address[shards] + salts % n_replicas[shards]
                ngrams[-2] = layout.without_shard(ngrams[-2])
                # Short codes compress much better when sent separately from long ones.
                is_long = (ngrams != ngrams.astype(np.int32)).any(axis=0)
                for kind, mask, dtype in (
                    ("short", ~is_long, np.int32),
                    ("long", is_long, np.int64),
                ):
                    words = layout.as_columns(ngrams[:, mask].astype(dtype))
                    yield router.send(
                        kind, {"address": addresses[mask], "key": keys[mask], **words}
                    )

    def replicate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shard in enumerate(batch["shard"].to_pylist()):
                payloads = {
                    kind: batch[kind][row : row + 1] for kind in ("counts", "words")
                }
                for address in range(*layout.first_address[shard : shard + 2]):
                    yield pa.record_batch({"address": [address], **payloads})

    def build_factor_lookup(shard: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        if not len(shard):
            return lambda ngrams: smoothing.unigram_probabilities(
                np.zeros_like(ngrams[-2])
            )
        counts, words = (unpack(shard[kind][0].as_py()) for kind in ("counts", "words"))
        ngrams = layout.from_columns(counts)
        return ShardModel(
            ngrams,
            counts["n"],
            counts["n_before"],
            words["word"],
            words["n_before"],
            smoothing,
        ).factors

    def score_requests(messages: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(messages):
            return messages_to_table([])
        get_factors = build_factor_lookup(shard)
        subtotals = []
        for request in chain(
            iter_message_entries(messages, "short"),
            iter_message_entries(messages, "long"),
        ):
            ngrams = layout.from_columns(request)
            ngrams[-2] = layout.with_shard(ngrams[-2], request["address"])
            surprisal = np.rint(-np.log(get_factors(ngrams)) * _UNITS_PER_NAT).astype(
                np.int64
            )
            subtotals.append(
                sum_by_key(request["key"], surprisal, np.ones_like(surprisal))
            )
        keys, surprisal, n = sum_by_key(*map(np.concatenate, zip(*subtotals)))
        addresses = hash_to_bucket(mix(keys >> 8), layout.n_addresses)
        return messages_to_table(
            [
                router.send(
                    "subtotals",
                    {"address": addresses, "key": keys, "surprise": surprisal, "n": n},
                )
            ]
        )

    def aggregate_scores(messages: pa.Table) -> pa.Table:
        subtotals = concat_message_entries(messages, "subtotals")
        keys, surprisal, n = sum_by_key(
            subtotals["key"], subtotals["surprise"], subtotals["n"]
        )
        return pa.table({"key": keys, "log_perplexity": surprisal / n / _UNITS_PER_NAT})

    requests = router.by_address(
        sort_partitions_deterministically(docs.select("key", "text")).mapInArrow(
            build_requests, MESSAGE_SCHEMA
        )
    )
    shards = model.shards.mapInArrow(
        replicate_shards, "address long, counts binary, words binary"
    ).groupBy("address")
    subtotals = requests.cogroup(shards).applyInArrow(score_requests, MESSAGE_SCHEMA)
    return router.by_address(subtotals).applyInArrow(
        aggregate_scores, "key long, log_perplexity double"
    )


def _hash_words_with_boundaries(
    texts: Texts, n_boundaries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes padded with boundaries before, between and after the texts, and the word count per text."""
    words = texts.words()
    hashes = np.full(len(words.hashes) + (len(texts) + 1) * n_boundaries, _BOUNDARY)
    hashes[np.arange(len(words.hashes)) + (words.rows + 1) * n_boundaries] = (
        words.hashes.view(np.int64)
    )
    return hashes, words.counts


def _iter_word_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for chunk in slices_by_size(batch["text"]):
        yield _hash_words_with_boundaries(Texts(batch["text"][chunk]), 1)[0][1:]


def _estimate_frequent_words(texts: DataFrame, n_slots: int) -> np.ndarray:
    """Estimate each slot's most frequent word hash with a streaming vote. A wrong estimate only hurts compression."""

    def find_heavy_hitters(
        word_counts: Iterable[Iterable[np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        candidates = np.zeros(n_slots, np.int64)
        votes = np.zeros(n_slots, np.int64)
        for words, counts in word_counts:
            slots = words & (n_slots - 1)
            counts = counts + np.where(candidates[slots] == words, votes[slots], 0)
            np.maximum.at(votes, slots, counts)
            is_max = counts == votes[slots]
            candidates[slots[is_max]] = words[is_max]
        for first_slot in range(0, n_slots, _SLOTS_PER_ROW):
            if len(
                slots := first_slot
                + np.flatnonzero(votes[first_slot : first_slot + _SLOTS_PER_ROW])
            ):
                payload = serialize_entries(
                    {"word": candidates[slots], "n": votes[slots]}
                )
                yield pa.record_batch({"first_slot": [first_slot], "votes": [payload]})

    def find_local_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return find_heavy_hitters(
            np.unique(words, return_counts=True)
            for batch in batches
            for words in _iter_word_hashes(batch)
        )

    def merge_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_heavy_hitters(
            unpack(payload.as_py()).values()
            for batch in batches
            for payload in batch["votes"]
        )

    frequent_words = np.arange(n_slots)
    heavy_hitters = (
        texts.mapInArrow(find_local_candidates, _VOTE_SCHEMA)
        .repartition("first_slot")
        .mapInArrow(merge_candidates, _VOTE_SCHEMA)
    )
    for _, payload in heavy_hitters.collect():
        words = unpack(payload)["word"]
        frequent_words[words & (n_slots - 1)] = words
    clean_up_shuffle_files(heavy_hitters)
    return frequent_words


def _compute_count_of_counts(shards: DataFrame, layout: Layout) -> np.ndarray:
    """Count the n-grams in each count class, for each order starting at 1."""

    def iter_buckets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for counts_payload, words_payload in zip(batch["counts"], batch["words"]):
            shard = unpack(counts_payload.as_py())
            words = unpack(words_payload.as_py())
            order_counts = counts_by_order(layout.from_columns(shard), shard["n"]) | {
                1: (words["word"], words["n_before"])
            }
            for order, (_, counts) in order_counts.items():
                yield (order - 1) * N_COUNT_CLASSES + np.minimum(
                    counts, N_COUNT_CLASSES
                ) - 1

    return count_buckets(shards, iter_buckets, layout.order * N_COUNT_CLASSES).reshape(
        -1, N_COUNT_CLASSES
    )
