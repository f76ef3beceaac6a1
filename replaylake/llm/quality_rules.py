"""Quality rules based on heuristic counts and a likelihood ratio between trusted text and the full corpus.

The hashed n-gram likelihood ratio follows Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023. This module applies a threshold instead of resampling, so results are deterministic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from replaylake.llm.arrays import hash_to_bucket, mix, find_runs
from replaylake.llm.bucket_counts import count_buckets
from replaylake.llm.documents import mark_trusted, with_struct_fields
from replaylake.llm.texts import Texts, Words, slices_by_size

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def apply_quality_rules(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.35,
    max_ngram: int = 2,
    n_buckets: int = 1 << 20,
    prior_count: float = 4.0,
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each `text`. `trusted_ids` holds each reference document's `doc_id`.

    - `n_words` and `word_chars`: number of words delimited by ASCII whitespace, and their total code points.
    - `n_symbols`: number of characters in `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once in the text.
    - `log_ratio`: mean over the text's n-grams of the log ratio of relative frequencies, trusted text to all `docs`.
      Each bucket is smoothed with `prior_count` pseudocounts at a ratio of 1, so rare n-grams have little effect.
    - `base_failed`: fewer than `min_words` words, or more than `max_repeat_percent` of them repeated.
    - `kept`: not `base_failed`, and `log_ratio` is at least `min_log_ratio`.

    Texts are never truncated. All metrics are 0 for null or empty text. Rows with a null id are evaluated but never
    trusted. Duplicate rows are each counted and get the same result. Without trusted text every `log_ratio` is 0.
    Empty input returns an empty result. Other columns pass through unless their names collide with those above.
    """
    flagged_docs = mark_trusted(docs.select("doc_id", "text"), trusted_ids)
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        _fit_log_ratios(flagged_docs, max_ngram, n_buckets, prior_count)
    )

    @arrow_udf(_METRICS_SCHEMA)
    def compute_metrics(column: pa.Array) -> pa.Array:
        text_chunks = (Texts(column[chunk]) for chunk in slices_by_size(column))
        return pa.concat_arrays(
            [
                _compute_quality_metrics(texts, log_ratios.value, max_ngram)
                for texts in text_chunks
            ]
        )

    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        with_struct_fields(docs, compute_metrics("text"))
        .withColumn("base_failed", (col("n_words") < min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )


def _extract_ngram_features(
    words: Words, max_ngram: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every n-gram of up to `max_ngram` words."""
    hashes, rows = zip(
        (words.hashes, words.rows), *(words.ngrams(n) for n in range(2, max_ngram + 1))
    )
    return hash_to_bucket(np.concatenate(hashes), n_buckets), np.concatenate(rows)


def _fit_log_ratios(
    flagged_docs: DataFrame, max_ngram: int, n_buckets: int, prior_count: float
) -> np.ndarray:
    def iter_buckets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        is_trusted = batch["is_trusted"].to_numpy(zero_copy_only=False)
        for chunk in slices_by_size(batch["text"]):
            buckets, rows = _extract_ngram_features(
                Texts(batch["text"][chunk]).words(), max_ngram, n_buckets
            )
            yield 2 * buckets + is_trusted[chunk][rows]

    counts = count_buckets(
        flagged_docs.select("text", "is_trusted"), iter_buckets, 2 * n_buckets
    ).reshape(n_buckets, 2)
    corpus_counts = counts.sum(axis=1)
    trusted_counts = counts[:, 1]
    if not trusted_counts.any():
        return np.zeros(n_buckets)
    return np.log(
        (trusted_counts * (corpus_counts.sum() / trusted_counts.sum()) + prior_count)
        / (corpus_counts + prior_count)
    )


def _compute_quality_metrics(
    texts: Texts, log_ratios: np.ndarray, max_ngram: int
) -> pa.StructArray:
    words, starts = texts.words(), texts.offsets[:-1]
    buckets, rows = _extract_ngram_features(words, max_ngram, len(log_ratios))
    n_features = np.maximum(np.bincount(rows, minlength=len(texts)), 1)
    is_char_start = (texts.data & 0xC0) != 0x80
    metrics = {
        "n_words": words.counts,
        "word_chars": np.add.reduceat(
            is_char_start & ~texts.is_space, starts, dtype=np.int64
        ),
        "n_symbols": np.add.reduceat(_IS_SYMBOL[texts.data], starts, dtype=np.int64),
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        "log_ratio": np.bincount(rows, log_ratios[buckets], len(texts)) / n_features,
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_repeated_lines(texts: Texts) -> np.ndarray:
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = ~np.logical_and.reduceat(texts.is_space, starts)
    starts, ends = starts[has_word], ends[has_word]
    rows = texts.rows_of(starts)
    _, first_indices = np.unique(
        texts.hash_spans(starts, ends) + mix(rows), return_index=True
    )
    return np.bincount(np.delete(rows, first_indices), minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, rows = words.ngrams(REPEAT_WINDOW)
    keys = hashes + mix(rows)
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    repeated_indices = np.sort(order[np.repeat(run_lengths > 1, run_lengths)])
    rows = rows[repeated_indices]
    # Each window counts only the words not already covered by the previous repeated window in the same text.
    gaps = np.diff(repeated_indices + rows * REPEAT_WINDOW, prepend=-REPEAT_WINDOW)
    return np.bincount(rows, np.minimum(gaps, REPEAT_WINDOW), len(words.counts)).astype(
        np.int64
    )
