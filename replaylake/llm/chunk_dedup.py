"""Deduplicate passages using content-defined chunking with a gear rolling hash (Xia et al., "Ddelta", 2014).

Chunk boundaries depend only on the surrounding bytes, so a passage splits into the same chunks regardless of its
position or any insertions before it. Duplicate chunks are identified by their 128-bit digests.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    rank,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from replaylake.llm.arrays import expand_ranges, mix, find_runs, is_run_start
from replaylake.llm.documents import (
    sort_partitions_deterministically,
    unique_column_name,
)
from replaylake.llm.texts import Texts, slices_by_size
from replaylake.operators.joins import skew_join

_GEAR_TABLE = mix(np.arange(256)).astype(np.uint16)
_GEAR_WINDOW = 16
_MAX_WORD_BYTES = 48
_MAX_GAP_BYTES = 2 * _MAX_WORD_BYTES
_MAX_DOC_ID = np.iinfo(np.int64).max
_CHUNK_SCHEMA = "doc long, text_hash long, start int, end int, digest_high long, digest_low long, is_repeat boolean"


def remove_repeated_passages(
    docs: DataFrame, *, radius: int = 3, min_bytes: int = 120, report: bool = True
) -> DataFrame:
    """Remove passages from each `text` that occur earlier in the corpus, ordered by `doc_id` and position.

    A chunk starts at each word whose gear hash is at least that of the `radius` words on either side, so it has about
    2 * `radius` + 1 words. Text without spaces is split between characters instead. Consecutive duplicate chunks are
    removed if they total at least `min_bytes`, which preserves common phrases. Words at a passage's edges that share
    a chunk with other text are kept. A short phrase repeated back to back gets a boundary in every repetition, so it
    is deduplicated against its own beginning, even in the first document that contains it.

    `report` adds `removed_spans`, as end-exclusive UTF-8 byte offsets into the original text, and their total length
    `n_removed_bytes`. No rows are dropped, and empty input returns no rows. Null or empty texts are unchanged, and
    long texts are never truncated. Null ids sort last, texts with the same id are ordered by hash, and rows with the
    same id and text get the same result. Other columns are preserved unless a report column has the same name.
    """
    doc_col, hash_col, spans_col = (
        unique_column_name(docs, name) for name in ("doc", "text_hash", "spans")
    )
    join_keys = {
        doc_col: coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)),
        hash_col: xxhash64("text"),
    }
    keyed = docs.withColumns(join_keys)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tables = [
                _split_into_chunks(batch[row_slice], radius)
                for row_slice in slices_by_size(batch["text"])
            ]
            yield from _flag_batch_duplicates(pa.concat_tables(tables)).to_batches()

    texts = keyed.select(doc_col, hash_col, "text").toDF("doc", "text_hash", "text")
    chunks = sort_partitions_deterministically(texts).mapInArrow(
        chunk_partition, _CHUNK_SCHEMA
    )
    spans_df = _merge_adjacent_chunks(_find_duplicate_chunks(chunks), min_bytes).toDF(
        doc_col, hash_col, spans_col
    )
    removed_spans = coalesce(spans_col, array())
    text = col("text")
    updates = {
        "text": when(
            size(removed_spans) > 0, _remove_spans(text, removed_spans)
        ).otherwise(text)
    }
    if report:
        n_bytes = aggregate(
            removed_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )
        updates |= {"removed_spans": removed_spans, "n_removed_bytes": n_bytes}
    return (
        skew_join(keyed, spans_df, [doc_col, hash_col], "left")
        .withColumns(updates)
        .drop(doc_col, hash_col, spans_col)
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit `hash = (hash << 1) + gear[byte]` at each byte, which depends only on the last 16 bytes.

    A window's hash is the shifted hash of its first half plus the hash of its second, so four doubling passes suffice.
    """
    hashes, width = _GEAR_TABLE[data], 1
    while width < _GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _find_chunk_boundaries(texts: Texts, radius: int) -> np.ndarray:
    """Return the chunk start offsets. A text's boundaries are independent of the other texts in the batch."""
    candidates, word_ends = texts.word_spans()
    hashes = compute_gear_hashes(texts.data)
    # Beyond `_MAX_WORD_BYTES` without a space, treat one in four characters as a candidate boundary.
    excess_bytes = np.maximum(word_ends - candidates - _MAX_WORD_BYTES, 0)
    inner_offsets = expand_ranges(candidates + _MAX_WORD_BYTES, excess_bytes)
    inner_offsets = inner_offsets[
        ((texts.data[inner_offsets] & 0xC0) != 0x80)
        & (hashes[inner_offsets] >> 14 == 0)
    ]
    candidates = np.sort(np.concatenate([candidates, inner_offsets]), kind="stable")

    rows = texts.rows_of(candidates)
    text_starts = texts.offsets[rows]
    carryover = np.where(rows > 0, hashes[text_starts - 1], 0) << np.minimum(
        candidates - text_starts + 1, _GEAR_WINDOW
    )
    candidate_hashes = (hashes[candidates] - carryover).astype(np.uint16)
    is_local_max = np.ones(len(candidates), bool)
    is_local_max[:radius] = is_local_max[len(is_local_max) - radius :] = False
    for step in range(1, radius + 1):
        same_text = rows[step:] == rows[:-step]
        is_local_max[step:] &= same_text & (
            candidate_hashes[step:] >= candidate_hashes[:-step]
        )
        is_local_max[:-step] &= same_text & (
            candidate_hashes[:-step] >= candidate_hashes[step:]
        )
    # A long run of a few repeating characters may contain no candidate, so force a boundary on either side of it.
    gap_ends = np.minimum(
        np.append(candidates[1:], len(texts.data)), texts.offsets[rows + 1]
    )
    is_gap_edge = gap_ends - candidates > _MAX_GAP_BYTES
    is_gap_edge[1:] |= is_gap_edge[:-1] & (rows[1:] == rows[:-1])
    return np.sort(
        np.concatenate([texts.offsets[:-1], candidates[is_local_max | is_gap_edge]]),
        kind="stable",
    )


def _split_into_chunks(batch: pa.RecordBatch, radius: int) -> pa.Table:
    texts = Texts(batch["text"])
    starts = _find_chunk_boundaries(texts, radius)
    rows = texts.rows_of(starts)
    ends = np.minimum(
        np.append(starts[1:], len(texts.data)), texts.offsets[rows + 1] - 1
    )
    high, low = (texts.hash_spans(starts, ends, seed).view(np.int64) for seed in (1, 2))
    # In a run of identical chunks, all but the first are duplicates. Extend the second to cover the rest of the run.
    run_starts, lengths = find_runs(rows, high, low)
    second_indices = run_starts[lengths > 1] + 1
    last_indices = (run_starts + lengths - 1)[lengths > 1]
    keep_mask = is_run_start(rows, high, low)
    keep_mask[second_indices], ends[second_indices] = True, ends[last_indices]
    chunks = {
        "doc": batch["doc"].to_numpy()[rows],
        "text_hash": batch["text_hash"].to_numpy()[rows],
        "start": (starts - texts.offsets[rows]).astype(np.int32),
        "end": (ends - texts.offsets[rows]).astype(np.int32),
        "digest_high": high,
        "digest_low": low,
    }
    return pa.table(chunks).filter(keep_mask & (ends > starts))


def _flag_batch_duplicates(chunks: pa.Table) -> pa.Table:
    """Flag chunks that occur earlier in the batch as `is_repeat`, keeping one row per first occurrence."""
    high, low, *location = (
        chunks[name].to_numpy()
        for name in ("digest_high", "digest_low", "doc", "text_hash", "start")
    )
    order = np.argsort(high)
    _, group_sizes = find_runs(high[order])
    candidates = order[np.repeat(group_sizes > 1, group_sizes)]
    candidates = candidates[
        np.lexsort([column[candidates] for column in reversed([high, low, *location])])
    ]
    starts, lengths = find_runs(high[candidates], low[candidates])
    first_indices = np.repeat(candidates[starts], lengths)

    is_repeat = np.zeros(len(chunks), bool)
    keep_mask = np.ones(len(chunks), bool)
    is_repeat[candidates] = np.logical_or.reduce(
        [column[candidates] != column[first_indices] for column in location]
    )
    keep_mask[candidates] = is_repeat[candidates] | (candidates == first_indices)
    return chunks.append_column("is_repeat", pa.array(is_repeat)).filter(keep_mask)


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return every occurrence of each chunk except the first.

    To avoid skew, chunks already flagged as duplicates within their batch are salted by location. Only one row per
    batch is then ranked as a possible first occurrence, however frequent the chunk is in the corpus.
    """
    salt = when(col("is_repeat"), F.hash("doc", "text_hash", "start"))
    window = Window.partitionBy("digest_high", "digest_low", "salt").orderBy(
        "doc", "text_hash", "start"
    )
    ranked = (
        chunks.withColumn("salt", salt)
        .drop("is_repeat")
        .withColumn("place", rank().over(window))
    )
    return ranked.filter(col("salt").isNotNull() | (col("place") > 1))


def _merge_adjacent_chunks(chunks: DataFrame, min_bytes: int) -> DataFrame:
    """Merge adjacent chunks into spans. A span starts where no chunk ends, and ends where no chunk starts."""
    bounds = chunks.groupBy("doc", "text_hash").agg(
        collect_set("start").alias("s"), collect_set("end").alias("e")
    )
    starts = sort_array(array_except("s", "e"))
    ends = sort_array(array_except("e", "s"))
    spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return bounds.select(
        "doc",
        "text_hash",
        F.filter(spans, lambda span: span.end - span.start >= min_bytes),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(text))

    def extract_remaining_segments(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    # Wrap the text in a single-element array so that it is cast to binary once rather than once per segment.
    return array_join(
        flatten(transform(array(text.cast("binary")), extract_remaining_segments)), ""
    )
