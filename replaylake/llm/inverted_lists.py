"""An inverted index of word shingles, stored as a per-document profile of the lists that contain the document.

Two lossless reductions keep the index small. Shingles unique to one document cannot contribute to an overlap, so they
are only counted. Shingles that occur in the same set of documents, such as those of a shared passage, are merged into
one list weighted by the shingle count. The overlap of two documents is then the total weight of their common lists.

Each shingle is shuffled once per batch with a `holder` ID, which identifies the set of batch rows containing it.
This limits skew: a task receives at most one entry per shingle and batch, even if every document contains the shingle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length, zeroifnull

from replaylake.llm.arrays import (
    hash_to_bucket,
    expand_ranges,
    to_list_array,
    mix,
    find_runs,
    is_run_start,
)
from replaylake.llm.documents import sort_partitions_deterministically
from replaylake.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageRouter,
    Entries,
    concat_message_entries,
    messages_to_table,
)
from replaylake.llm.texts import Texts, slices_by_size

PROFILE_SCHEMA = "doc_id long, size long, min_shingle long, lists array<long>, weights array<int>, n_short int"

_ROW_BYTES = 64


def build_list_profiles(
    docs: DataFrame, shingle_words: int, min_percent: int, batch_bytes: int
) -> DataFrame:
    """Return the shingle set `size` and shared inverted lists for each (`doc_id`, `text`) row.

    `lists` and `weights` are sorted by ascending list length to support prefix filtering: if the overlap of two
    documents is at least `min_percent` of each one's size, their first `n_short` lists have a list in common. The
    arrays are empty if too few shingles are shared to reach that threshold. Similar documents tend to have the same
    `min_shingle`.
    """
    (n_bytes,) = docs.agg(
        F.sum(zeroifnull(octet_length("text")).cast("long") + _ROW_BYTES)
    ).first()
    n_shards = (n_bytes or 0) // batch_bytes + 1
    router = MessageRouter(n_shards)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(batch["text"], batch_bytes, _ROW_BYTES):
                for kind, entries in _postings(
                    batch[chunk], shingle_words, n_shards
                ).items():
                    yield router.send(kind, entries)

    def process_shard(messages: pa.Table) -> pa.Table:
        responses = {
            kind: concat_message_entries(messages, kind) for kind in ("rows", "holders")
        }
        if postings := concat_message_entries(messages, "postings"):
            responses["lists"] = _find_shared_lists(postings)
        return messages_to_table(
            [
                router.send(kind, _route_to_source_batch(entries))
                for kind, entries in responses.items()
                if entries
            ]
        )

    def build_profiles(messages: pa.Table) -> pa.Table:
        return _assemble_profiles(
            *(
                concat_message_entries(messages, kind)
                for kind in ("rows", "holders", "lists")
            ),
            min_percent,
        )

    sorted_docs = sort_partitions_deterministically(docs.select("doc_id", "text"))
    postings_df = sorted_docs.withColumn(
        "number", monotonically_increasing_id()
    ).mapInArrow(emit_postings, MESSAGE_SCHEMA)
    responses_df = router.by_address(postings_df).applyInArrow(
        process_shard, MESSAGE_SCHEMA
    )
    return router.by_address(responses_df).applyInArrow(build_profiles, PROFILE_SCHEMA)


def _compute_shingle_sets(
    column: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, row index) pairs as two arrays."""
    shingles, rows = [], []
    for chunk in slices_by_size(column):
        hashes, chunk_rows = (
            Texts(column[chunk], lower_ascii=True)
            .words()
            .ngrams(shingle_words, short_as_one=True)
        )
        shingles.append(hashes.view(np.int64))
        rows.append((chunk_rows + chunk.start).astype(np.int32))
    shingles = np.concatenate(shingles)
    rows = np.concatenate(rows)
    order = np.argsort(shingles, kind="stable")
    shingles, rows = shingles[order], rows[order]
    distinct_mask = is_run_start(shingles, rows)
    return shingles[distinct_mask], rows[distinct_mask]


def _postings(
    batch: pa.RecordBatch, shingle_words: int, n_shards: int
) -> dict[str, Entries]:
    """Build a batch's postings, plus the row and holder metadata needed to decode the shard responses."""
    shingles, rows = _compute_shingle_sets(batch["text"], shingle_words)
    starts, n_rows = find_runs(shingles)

    # A single-row set uses its row index as the holder ID. Distinct multi-row sets get IDs starting at len(batch).
    holder_ids = rows[starts]
    multi_row_indices = np.flatnonzero(n_rows > 1)
    digests = np.add.reduceat(mix(rows), starts)[multi_row_indices]
    _, first_indices, set_indices = np.unique(
        digests, return_index=True, return_inverse=True
    )
    holder_ids[multi_row_indices], first_indices = (
        len(batch) + set_indices,
        multi_row_indices[first_indices],
    )
    holder_members = {
        "holder": np.repeat(
            len(batch) + np.arange(len(first_indices)), n_rows[first_indices]
        ),
        "row": rows[expand_ranges(starts[first_indices], n_rows[first_indices])],
    }

    min_shingles = np.full(len(batch), np.iinfo(np.int64).max)
    np.minimum.at(min_shingles, rows, shingles)
    row_metadata = {
        "row": np.arange(len(batch)),
        "doc_id": batch["doc_id"].to_numpy(),
        "size": np.bincount(rows, minlength=len(batch)),
        "min_shingle": min_shingles,
    }

    def add_routing_columns(addresses: np.ndarray, entries: Entries) -> Entries:
        shape = next(iter(entries.values())).shape
        return {
            "address": np.broadcast_to(addresses, shape),
            "batch": np.broadcast_to(batch_id, shape),
            **entries,
        }

    batch_id = batch["number"].to_numpy()[:1]
    shingles = shingles[starts]
    shards = ((shingles >> 32) + (1 << 31)) * n_shards >> 32
    return {
        "postings": add_routing_columns(
            shards,
            {
                "shingle": shingles,
                "holder": holder_ids,
                "n_rows": n_rows.astype(np.int32),
            },
        ),
        "holders": add_routing_columns(
            hash_to_bucket(mix(batch_id), n_shards), holder_members
        ),
        "rows": add_routing_columns(
            hash_to_bucket(mix(batch_id), n_shards), row_metadata
        ),
    }


def _route_to_source_batch(entries: Entries) -> Entries:
    return {name: column for name, column in entries.items() if name != "batch"} | {
        "address": entries["batch"]
    }


def _find_shared_lists(postings: Entries) -> Entries:
    """Return the digest, `length` and shard-local `weight` of each list with two or more rows, once per holder."""
    order = np.argsort(postings["shingle"])
    starts, n_holders = find_runs(postings["shingle"][order])
    lengths = np.add.reduceat(postings["n_rows"][order], starts, dtype=np.int64)
    shared_indices = order[np.repeat(lengths > 1, n_holders)]
    n_holders, lengths = n_holders[lengths > 1], lengths[lengths > 1]

    batch_ids = postings["batch"][shared_indices]
    holder_ids = postings["holder"][shared_indices]
    digests = np.add.reduceat(
        mix(mix(batch_ids).view(np.int64) + holder_ids),
        np.cumsum(n_holders) - n_holders,
    )
    list_ids, first_indices, weights = np.unique(
        digests.view(np.int64), return_index=True, return_counts=True
    )
    entry_indices = expand_ranges(
        (np.cumsum(n_holders) - n_holders)[first_indices], n_holders[first_indices]
    )
    list_columns = {
        "list": list_ids,
        "length": lengths[first_indices],
        "weight": weights,
    }
    entry_columns = {
        name: np.repeat(column, n_holders[first_indices])
        for name, column in list_columns.items()
    }
    return {
        "batch": batch_ids[entry_indices],
        "holder": holder_ids[entry_indices],
        **entry_columns,
    }


def _assemble_profiles(
    row_metadata: Entries,
    holder_members: Entries,
    shared_lists: Entries,
    min_percent: int,
) -> pa.Table:
    row_metadata = {
        name: column[np.argsort(row_metadata["row"])]
        for name, column in row_metadata.items()
    }
    rows, list_ids, weights = (
        _sort_lists_by_row(row_metadata["row"], holder_members, shared_lists)
        if shared_lists
        else np.empty((3, 0), np.int64)
    )

    n_lists = np.bincount(rows, minlength=len(row_metadata["row"]))
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])
    suffix_sums = prefix_sums[np.cumsum(n_lists)[rows]] - prefix_sums[:-1]
    n_short = np.bincount(
        rows[100 * suffix_sums >= min_percent * row_metadata["size"][rows]],
        minlength=len(n_lists),
    )
    is_candidate = n_short > 0
    return pa.table(
        {
            **{name: row_metadata[name] for name in ("doc_id", "size", "min_shingle")},
            "lists": to_list_array(
                list_ids[is_candidate[rows]], n_lists * is_candidate
            ),
            "weights": to_list_array(
                weights[is_candidate[rows]].astype(np.int32), n_lists * is_candidate
            ),
            "n_short": n_short.astype(np.int32),
        }
    )


def _sort_lists_by_row(
    all_rows: np.ndarray, holder_members: Entries, shared_lists: Entries
) -> tuple[np.ndarray, ...]:
    """Return the row index, list ID and weight of each posting, sorted by row and then by list length."""
    order = np.lexsort([shared_lists[name] for name in ("holder", "list", "length")])
    starts, _ = find_runs(shared_lists["list"][order], shared_lists["holder"][order])
    list_ids = shared_lists["list"][order[starts]]
    holder_ids = shared_lists["holder"][order[starts]]
    weights = np.add.reduceat(shared_lists["weight"][order], starts)

    member_holder_ids, member_rows = (
        np.concatenate([all_rows, holder_members.get(name, all_rows[:0])])
        for name in ("holder", "row")
    )
    holder_order = np.argsort(member_holder_ids, kind="stable")
    member_starts, n_members = (
        column[holder_ids] for column in find_runs(member_holder_ids[holder_order])
    )
    rows = member_rows[holder_order[expand_ranges(member_starts, n_members)]]
    row_order = np.argsort(rows, kind="stable")
    return (
        rows[row_order],
        np.repeat(list_ids, n_members)[row_order],
        np.repeat(weights, n_members)[row_order],
    )
