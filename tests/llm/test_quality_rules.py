import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from replaylake.llm.quality_rules import apply_quality_rules
from replaylake.llm.queries import quality_rules, read_table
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
from tests.support.compare import collect_column, to_sorted_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def features(text: str) -> list:
    words = words_of(text)
    return [*words, *zip(words, words[1:])]


def test_metrics_match_reference(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "é",
        "<#",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\xa0",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(400)),
    ]
    half_repeated = " ".join(map(str, [*range(13), *range(100, 126), *range(13)]))
    texts += [
        half_repeated,
        half_repeated.replace(" 100", ""),
        *(" ".join(map(str, range(n))) for n in (49, 50)),
    ]
    actual = to_sorted_tuples(
        apply_quality_rules(documents(spark, texts), ids(spark, [])),
        "doc_id",
        *METRIC_COLUMNS,
        "kept"
    )
    assert [row[1:-1] for row in actual] == [
        compute_expected_metrics(text) for text in texts
    ]
    assert [row[-1] for row in actual[-4:]] == [True, False, False, True]


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_log_ratio_matches_multinomial_likelihood_ratio(
    spark, as_on_a_cluster, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr("replaylake.llm.documents.MAX_BROADCAST_IDS", max_broadcast_ids)
    rng = random.Random(2)
    # The last ten texts are deliberately corrupted.
    texts = [generate_text(rng, 60, ["la"]) for _ in range(40)] + [
        generate_text(rng, 60, ["LA!"]) for _ in range(10)
    ]
    raw_counts, target_counts = (
        Counter(feature for text in corpus for feature in features(text))
        for corpus in (texts, texts[:15])
    )
    log_ratios = {
        key: math.log(
            (target_counts[key] * raw_counts.total() / target_counts.total() + 4)
            / (n + 4)
        )
        for key, n in raw_counts.items()
    }

    result_df = apply_quality_rules(
        documents(spark, texts),
        ids(spark, [*range(15), 3, None]),
        max_repeat_percent=100,
    )
    expected = [
        sum(map(log_ratios.get, features(text))) / len(features(text)) for text in texts
    ]
    assert collect_column(result_df, "log_ratio", by="doc_id") == pytest.approx(
        expected
    )
    assert collect_column(result_df, "kept", by="doc_id") == [True] * 40 + [False] * 10


def test_log_ratio_rejects_low_quality_samples_that_pass_base_rules(spark, sample_site):
    result_df = quality_rules(spark, sample_site).join(
        read_table(spark, sample_site, "labels"), "doc_id"
    )
    by_label = result_df.filter(~col("base_failed")).groupBy("quality", "toxic")
    pass_rates = to_sorted_tuples(by_label.agg(avg(col("kept").cast("int"))))
    assert all(
        rate > 0.97 if quality else rate < 0.1 for quality, _, rate in pass_rates
    )


def test_handles_duplicates_null_ids_column_name_collisions_and_empty_input(spark):
    text = generate_text(random.Random(3), 80)
    docs = create_df(
        spark,
        [(1, text), (1, text), (None, text), (None, None)],
        "doc_id long, text string",
    )
    result_df = apply_quality_rules(
        with_passthrough_columns(docs, "fields", "is_trusted", "kept", "n_words"),
        ids(spark, [1]),
    )
    assert to_sorted_tuples(result_df, "doc_id", "kept") == [
        (None, False),
        (None, True),
        (1, True),
        (1, True),
    ]
    assert preserves_passthrough_columns(result_df, "fields", "is_trusted")
    assert apply_quality_rules(documents(spark, []), ids(spark, [1])).isEmpty()
