import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, lit

from replaylake.llm.ngram_model import Layout, score_documents, train_ngram_model
from replaylake.llm.perplexity import (
    PerplexitySettings,
    classify_by_perplexity,
    drop_high_perplexity_documents,
)
from replaylake.llm.queries import quality_classifier, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    preserves_passthrough_columns,
    ids,
    generate_text,
    with_passthrough_columns,
    words_of,
)
from tests.support.compare import to_sorted_tuples

SCHEMA = "doc_id long, lang string, text string"
WORD_BITS = 21


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney that follows the definition directly."""

    def __init__(self, texts: list[str], order: int, n_words: int = 2**WORD_BITS):
        self.order, self.n_words = order, n_words
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for lower_order in range(order - 1, 0, -1):
            self.counts[lower_order] = Counter(
                ngram[1:] for ngram in self.counts[lower_order + 1]
            )
        self.followers = defaultdict(list)
        self.discounts = {}
        for ngram_order, counts in self.counts.items():
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[ngram_order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)

    def ngrams(self, text: str) -> list[tuple]:
        words = [None] * (self.order - 1) + words_of(text) + [None]
        return list(zip(*(words[n:] for n in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.n_words
        lower_order_prob = self.probability(ngram[1:])
        successor_counts = self.followers.get(ngram[:-1])
        if not successor_counts:
            return lower_order_prob
        count = self.counts[len(ngram)][ngram]
        discounts = self.discounts[len(ngram)]
        discounted_mass = sum(discounts[min(n, 3)] for n in successor_counts)
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(successor_counts)

    def log_perplexity(self, text: str) -> float:
        return -sum(
            math.log(self.probability(ngram)) for ngram in self.ngrams(text)
        ) / len(self.ngrams(text))


@pytest.mark.parametrize(("order", "words_per_task"), [(2, 10**6), (2, 700), (3, 700)])
def test_perplexity_matches_reference_regardless_of_sharding(
    spark, order, words_per_task
):
    rng, ranks = random.Random(1), range(1, 700)
    texts = [
        " ".join(
            f"w{rank}"
            for rank in rng.choices(
                ranks, [rank**-1.3 for rank in ranks], k=rng.randint(1, 90)
            )
        )
        for _ in range(220)
    ]
    docs = documents(spark, texts)
    layout = Layout.of_corpus(docs, order, WORD_BITS, words_per_task)
    scores_df = score_documents(
        docs.toDF("key", "text"), train_ngram_model(docs.filter("doc_id < 160"), layout)
    )

    reference = ReferenceKneserNeyModel(texts[:160], order)
    assert [score for _, score in to_sorted_tuples(scores_df)] == pytest.approx(
        [*map(reference.log_perplexity, texts)], abs=1e-5
    )
    assert words_per_task > 10_000 or layout.first_address[1] > 1


@pytest.mark.parametrize("order", [2, 3])
def test_word_counts_do_not_collide_when_vocabulary_exceeds_short_code_space(
    spark, order
):
    rng, ranks = random.Random(3), range(1, 700)
    weights = [rank**-1.3 for rank in ranks]
    texts = [
        " ".join(f"w{rank}" for rank in rng.choices(ranks, weights, k=45))
        for _ in range(200)
    ]
    texts.append("none of these was trained on")
    docs = documents(spark, texts)
    layout = Layout.of_corpus(docs, order, word_bits=4, words_per_task=3000)
    scores_df = score_documents(
        docs.toDF("key", "text"), train_ngram_model(docs.filter("doc_id < 160"), layout)
    )

    # The vocabulary size includes the boundary and unknown tokens.
    reference = ReferenceKneserNeyModel(
        texts[:160], order, n_words=len(set(words_of(" ".join(texts[:160])))) + 2
    )
    assert [score for _, score in to_sorted_tuples(scores_df)] == pytest.approx(
        [*map(reference.log_perplexity, texts)], abs=1e-5
    )


def generate_bilingual_corpus() -> list[tuple]:
    """Generate a small- and a large-vocabulary language. IDs below 400 are clean; the rest are deliberately corrupted."""
    rng = random.Random(2)
    syllables = {"plain": ["la", "li"], "varied": "ka ko ku ma mo mu ta to".split()}
    rows = [
        (n, lang, generate_text(rng, 120, syllables[lang]))
        for n, lang in enumerate([*syllables] * 200)
    ]
    corrupted_rows = [
        (400 + n, lang, text.upper().replace(" ", "!! ")) for n, lang, text in rows[:10]
    ]
    return [
        *rows,
        *corrupted_rows,
        (410, "plain", generate_text(rng, 120, syllables["varied"])),
    ]


def test_perplexity_threshold_is_computed_per_language(spark, as_on_a_cluster):
    results = classify_by_perplexity(
        create_df(spark, generate_bilingual_corpus(), SCHEMA), ids(spark, range(300))
    ).collect()
    assert sorted(row.doc_id for row in results if not row.kept) == list(
        range(400, 411)
    )
    thresholds = {row.lang: row.max_perplexity for row in results}
    assert (
        thresholds["plain"]
        < next(row.perplexity for row in results if row.doc_id == 410)
        < thresholds["varied"]
    )


def test_keeps_clean_and_rejects_low_quality_sample_documents(spark, sample_site):
    classified_df = quality_classifier(spark, sample_site).join(
        read_table(spark, sample_site, "labels"), "doc_id"
    )
    pass_rates = to_sorted_tuples(
        classified_df.groupBy("quality", "toxic").agg(avg(col("kept").cast("int")))
    )
    # Toxic documents are never in the trusted set, so the high-quality ones serve as held-out data.
    assert all(
        rate > 0.97 if quality else rate < 0.25 for quality, _, rate in pass_rates
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = generate_bilingual_corpus()[:200]
    edge_case_rows = [
        (1000 + n, "plain", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    extra_valid_rows = [rows[0], (None, "plain", rows[2][2]), (500, None, rows[4][2])]
    docs = create_df(
        spark,
        [
            *rows,
            *edge_case_rows,
            *extra_valid_rows,
            (None, "plain", "JUNK!! TEXT!!"),
            (None, None, None),
        ],
        SCHEMA,
    )
    passthrough_columns = (
        "key",
        "kept",
        "perplexity",
        "is_trusted",
        "limit",
        "joined_key_",
    )
    filtered_df = drop_high_perplexity_documents(
        with_passthrough_columns(docs, *passthrough_columns),
        ids(spark, [*range(150), 0, None]),
    )
    assert Counter(to_sorted_tuples(filtered_df, "doc_id", "lang", "text")) == Counter(
        [*rows, *extra_valid_rows]
    )
    assert preserves_passthrough_columns(filtered_df, *passthrough_columns)


@pytest.mark.parametrize("texts", [[], [None, " ", "any words"]])
def test_keeps_all_non_blank_documents_when_trusted_set_is_empty(spark, texts):
    docs = documents(spark, texts).withColumn("lang", lit("en"))
    classified_df = classify_by_perplexity(
        docs, ids(spark, []), PerplexitySettings(word_bits=10)
    )
    expected = [(n, None, bool(words_of(text))) for n, text in enumerate(texts)]
    assert (
        to_sorted_tuples(classified_df, "doc_id", "max_perplexity", "kept") == expected
    )
