"""Quality classifier that rejects documents with high perplexity under a language model trained on trusted text."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    lit,
    percentile,
    pmod,
    struct,
    when,
    xxhash64,
)

from replaylake.llm.documents import document_key, mark_trusted, unique_column_name
from replaylake.llm.ngram_model import Layout, score_documents, train_ngram_model
from replaylake.operators.joins import skew_join
from replaylake.session import materialize_as_table

_STEPS_PER_NAT = 256


@dataclass(frozen=True)
class PerplexitySettings:
    """Settings for the language model and perplexity thresholds.

    Words retain case and punctuation, and are identified by 64-bit hashes. One in `held_out_every` trusted texts is
    held out of training. A language's threshold is `tolerance` times the `quantile` of its held-out perplexities,
    pooled over all languages if it has fewer than `min_held_out`. Each task looks up about `words_per_task` words.

    `word_bits` does not limit the vocabulary size. Up to 2 ** `word_bits` words get short codes, and smoothing assumes
    at least that many words, so unseen words still get a low probability when there is little trusted text.

    The counts for a single word grow with the distinct n-grams around it, and must fit in one task.
    """

    order: int = 2
    word_bits: int = 21
    held_out_every: int = 5
    quantile: float = 0.95
    tolerance: float = 2.5
    min_held_out: int = 5
    words_per_task: int = 6_000_000


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: PerplexitySettings = PerplexitySettings(),
) -> DataFrame:
    """Return `perplexity`, the per-language `max_perplexity` and a `kept` flag for each (`doc_id`, `lang`, `text`) row.

    The model is interpolated modified Kneser-Ney, trained on the documents whose `doc_id` is in `trusted_ids`.

    Text that is null or has no words gets a null perplexity and is rejected. Long texts are not truncated. A null
    language forms its own group. Rows that share an id are scored as one document; rows with a null id are scored
    individually. The threshold is inclusive. Without held-out trusted text there is no threshold, and every text with
    at least one word is kept. Empty input returns an empty result, and other columns are ignored.
    """
    keyed_docs = docs.select("doc_id", "lang", document_key().alias("key"))
    classified = _classify_distinct_documents(docs, trusted_ids, settings)
    return skew_join(keyed_docs, classified, ["key", "lang"], nulls_match=True).drop(
        "key"
    )


def drop_high_perplexity_documents(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: PerplexitySettings = PerplexitySettings(),
) -> DataFrame:
    """Filter `docs` to the rows that `classify_by_perplexity` keeps, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    accepted_keys = (
        _classify_distinct_documents(docs, trusted_ids, settings)
        .filter("kept")
        .select(struct("key", "lang").alias(key_col))
    )
    keyed_docs = docs.withColumn(
        key_col, struct(document_key().alias("key"), col("lang").alias("lang"))
    )
    return skew_join(keyed_docs, accepted_keys, key_col, "left_semi").drop(key_col)


def _classify_distinct_documents(
    docs: DataFrame, trusted_ids: DataFrame, settings: PerplexitySettings
) -> DataFrame:
    """Classify documents, returning one row per (`key`, `lang`)."""
    flagged_docs = mark_trusted(
        docs.select("doc_id", "lang", "text"), trusted_ids
    ).withColumn("key", document_key())
    # Split on the text rather than the id so that duplicates of held-out text cannot leak into training.
    is_held_out = pmod(xxhash64("text"), lit(settings.held_out_every)) == 0

    layout = Layout.of_corpus(
        docs, settings.order, settings.word_bits, settings.words_per_task
    )
    model = train_ngram_model(
        flagged_docs.filter(col("is_trusted") & ~is_held_out), layout
    )
    scores = score_documents(docs.select(document_key().alias("key"), "text"), model)
    distinct_docs = flagged_docs.groupBy("key", "lang").agg(
        F.max(col("is_trusted") & is_held_out).alias("sets_limit")
    )
    scored = materialize_as_table(skew_join(distinct_docs, scores, "key", "left"))

    # Rounding up to a grid limits cardinality, so the exact quantile runs in bounded memory.
    quantized_score = ceil(col("log_perplexity") * _STEPS_PER_NAT)
    threshold = percentile(
        quantized_score, settings.quantile
    ) / _STEPS_PER_NAT + math.log(settings.tolerance)
    held_out_scores = scored.filter(
        col("sets_limit") & col("log_perplexity").isNotNull()
    )
    (global_threshold,) = held_out_scores.agg(threshold).first()
    lang_thresholds = held_out_scores.groupBy("lang").agg(
        when(count("*") >= settings.min_held_out, threshold).alias("limit")
    )

    threshold = coalesce("limit", lit(global_threshold).cast("double"))
    return skew_join(scored, lang_thresholds, "lang", "left", nulls_match=True).select(
        "key",
        "lang",
        exp("log_perplexity").alias("perplexity"),
        exp(threshold).alias("max_perplexity"),
        coalesce(
            col("log_perplexity") <= threshold, col("log_perplexity").isNotNull()
        ).alias("kept"),
    )
