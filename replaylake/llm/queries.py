"""Queries that run each operator on its full input table with production parameters.

`source` is a directory containing the `documents`, `labels`, `conversations`, `embeddings` and `pages` Parquet tables.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, lit, sha2, struct

from replaylake.llm.bpe import encode_texts
from replaylake.llm.chat_format import format_conversations
from replaylake.llm.chunk_dedup import remove_repeated_passages
from replaylake.llm.jaccard_join import near_duplicate_components
from replaylake.llm.language_id import identify_languages, train_language_model
from replaylake.llm.mixing import plan_mix
from replaylake.llm.perplexity import classify_by_perplexity
from replaylake.llm.quality_rules import apply_quality_rules
from replaylake.llm.top_k_search import quantize, search_top_k
from replaylake.llm.url_filter import ALLOW, BLOCK, filter_urls

MIX = {"weights": (3, 1, 2), "total_share": 1.5, "max_epochs": 2}

# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as high quality and not flagged as toxic."""
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def default_tokenizer() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def chat_formatting(spark: SparkSession, source: str) -> DataFrame:
    """Render conversations as ChatML with training spans, excluding any that another conversation continues."""
    return format_conversations(read_table(spark, source, "conversations"))


def bpe_round_trip(
    spark: SparkSession, source: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return encode_texts(
        docs, tokenizer_file or default_tokenizer(), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it is kept."""
    trusted_ids = trusted_documents(read_table(spark, source, "labels"))
    return classify_by_perplexity(read_table(spark, source, "documents"), trusted_ids)


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training for evaluation."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = read_table(spark, source, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(fold != 1))
    )
    return predictions.select(
        "doc_id",
        fold.eqNullSafe(1).alias("held_out"),
        "lang_pred",
        "score",
        "family_pred",
    )


def jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return near_duplicate_components(read_table(spark, source, "documents"))


def source_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    return plan_mix(read_table(spark, source, "documents"), **MIX)


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each deduplicated text and the removed spans."""
    return remove_repeated_passages(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept."""
    docs = read_table(spark, source, "documents")
    scored = apply_quality_rules(
        docs, trusted_documents(read_table(spark, source, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def exact_top_k(spark: SparkSession, source: str, *, k: int = 10) -> DataFrame:
    """Find the top `k` other embeddings by inner product for each embedding whose id is divisible by 100."""
    vector = quantize(col("embedding"), 1024)
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return search_top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k)


def url_filters(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's verdict under `URL_RULES`, matched directly or through an alias."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("verdict", "host", "path")
    )
    return filter_urls(read_table(spark, source, "pages"), rules)
