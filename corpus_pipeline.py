"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Each stage consumes the previous stage's output and is materialized as Parquet, so that losing an executor
recomputes at most one stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from replaylake.llm.bpe import encode_texts
from replaylake.llm.chunk_dedup import remove_repeated_passages
from replaylake.llm.jaccard_join import drop_near_duplicates
from replaylake.llm.mixing import mix_sources
from replaylake.llm.perplexity import drop_high_perplexity_documents
from replaylake.llm.queries import MIX, default_tokenizer, read_table, trusted_documents
from replaylake.llm.texts import WORD_PATTERN
from replaylake.session import materialize_as_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and high-perplexity documents, using a model trained on the trusted documents."""
    return drop_high_perplexity_documents(
        docs, trusted_documents(read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of exact and near duplicates, and drop duplicate rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen earlier in the corpus, drop documents left with no words, and recompute `n_chars`."""
    deduplicated = remove_repeated_passages(docs, report=False).filter(
        col("text").rlike(WORD_PATTERN)
    )
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Upsampled documents appear as duplicate rows."""
    return mix_sources(docs, **MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its `token_ids` and `n_tokens`. A null or empty text has no tokens."""
    return encode_texts(docs, default_tokenizer()).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to `documents` in `sf_dir`, which must also contain `labels`. Empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
