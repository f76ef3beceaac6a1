import random

import numpy as np
import pytest

from replaylake.llm.arrays import mix
from replaylake.llm.chunk_dedup import compute_gear_hashes, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_df,
    preserves_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tests.support.compare import to_multiset, collect_column, to_sorted_tuples

GEAR_TABLE = mix(np.arange(256)).tolist()


def compute_rolling_hashes(data: bytes) -> list[int]:
    state = 0
    return [state := ((state << 1) + GEAR_TABLE[byte]) & 0xFFFF for byte in data]


def reference_chunk_dedup(
    texts: list[str], radius: int = 3, min_bytes: int = 120
) -> list[str]:
    seen, results = set(), []
    for data in map(str.encode, texts):
        hashes = compute_rolling_hashes(data)
        word_starts = [
            pos
            for pos in range(len(data))
            if data[pos] != 32 and (pos == 0 or data[pos - 1] == 32)
        ]
        windows = (
            word_starts[n - radius : n + radius + 1]
            for n in range(radius, len(word_starts) - radius)
        )
        boundaries = [
            window[radius]
            for window in windows
            if hashes[window[radius]] == max(hashes[pos] for pos in window)
        ]
        cleaned = duplicate_run = b""
        for start, end in zip([0, *boundaries], [*boundaries, len(data)]):
            if (chunk := data[start:end]) in seen:
                duplicate_run += chunk
            else:
                cleaned = (
                    cleaned + duplicate_run * (len(duplicate_run) < min_bytes) + chunk
                )
                duplicate_run = b""
                seen.add(chunk)
        results.append(
            (cleaned + duplicate_run * (len(duplicate_run) < min_bytes)).decode()
        )
    return results


def test_gear_hashes_match_bytewise_rolling_hash():
    data = random.Random(1).randbytes(500)
    for length in (1, 5, 500):
        assert compute_gear_hashes(
            np.frombuffer(data[:length], np.uint8)
        ).tolist() == compute_rolling_hashes(data[:length])


def test_matches_sequential_reference_across_arrow_batches(
    spark, as_on_a_cluster, configure
):
    rng = random.Random(2)
    passages = [
        generate_text(rng, rng.randint(5, 120), "ba dé ki lö mu ña".split())
        for _ in range(25)
    ]
    texts = [
        apply_random_edits(rng, " ".join(rng.choices(passages, k=3)), rng.randint(0, 8))
        for _ in range(200)
    ]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    result = remove_repeated_passages(
        create_df(spark, rows, "doc_id long, text string")
    )
    cleaned = reference_chunk_dedup(texts)
    expected = [
        (n, new_text, len(texts[n].encode()) - len(new_text.encode()))
        for n, new_text in enumerate(cleaned)
    ]
    assert to_sorted_tuples(result, "doc_id", "text", "n_removed_bytes") == expected


def test_deduplicates_shifted_passages_over_fifty_words_and_preserves_unique_text(
    spark,
):
    rng = random.Random(3)
    passages = [generate_text(rng, 51) for _ in range(300)]
    texts_with_duplicates = [
        f"{generate_text(rng, rng.randint(1, 80))} {passage} {generate_text(rng, 30)}"
        for passage in passages * 2
    ]
    texts = [generate_text(rng, 300) for _ in range(300)] + texts_with_duplicates
    cleaned = collect_column(
        remove_repeated_passages(documents(spark, texts)), "text", by="doc_id"
    )
    assert cleaned[:600] == texts[:600]
    assert not any(passage in text for passage, text in zip(passages, cleaned[600:]))
    assert sum(map(len, texts)) - sum(map(len, cleaned)) > 0.7 * sum(map(len, passages))


@pytest.mark.parametrize("period", [1, 2, 3])
def test_deduplicates_periodic_word_sequences(spark, period):
    # The texts are synthetic.
    rng = random.Random(period)
    passages = [
        " ".join([generate_text(rng, period)] * (60 // period)) for _ in range(40)
    ]
    texts = [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
        for passage in passages * 2
    ]
    cleaned = collect_column(
        remove_repeated_passages(documents(spark, texts)), "text", by="doc_id"
    )
    assert not any(passage in text for passage, text in zip(passages, cleaned[40:]))
    assert cleaned == reference_chunk_dedup(texts)


def test_deduplicates_periodic_character_sequences(spark):
    # The texts are synthetic.
    passages = [unit * 1000 for unit in ("=", "x", "ha", "-=+", "哈", "日本語")]
    texts = [f"before{n} {passage} after{n}" for n, passage in enumerate(passages * 2)]
    for n, text in to_sorted_tuples(
        remove_repeated_passages(documents(spark, texts)), "doc_id", "text"
    )[len(passages) :]:
        assert text.startswith(f"before{n} ") and text.endswith(f" after{n}")
        assert len(text) < 150 and "\ufffd" not in text


def test_splits_text_without_spaces_on_character_boundaries(spark):
    rng = random.Random(4)
    passage, prefix, suffix = (
        "".join(map(chr, rng.choices(range(0x4E00, 0x5E00), k=n)))
        for n in (900, 71, 50)
    )
    docs = documents(spark, [passage, prefix + passage + suffix])
    _, cleaned = collect_column(remove_repeated_passages(docs), "text", by="doc_id")
    assert (
        cleaned.startswith(prefix)
        and cleaned.endswith(suffix)
        and len(cleaned) < 300
        and "\ufffd" not in cleaned
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = generate_text(random.Random(5), 100)
    passthrough_cols = ("doc", "spans", "text_hash", "start", "joined_doc_")
    edge_cases = [
        (10 + n, edge_case_text) for n, edge_case_text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = create_df(
        spark,
        [(None, text), (1, text), (1, text), (1, "other"), (2, text), *edge_cases],
        "doc_id long, text string",
    )
    result = remove_repeated_passages(
        with_passthrough_columns(docs, *passthrough_cols, "removed_spans")
    )

    *rows, (_, long_text) = to_sorted_tuples(result, "doc_id", "text")
    assert rows == [
        (None, ""),
        *sorted([(1, text), (1, text), (1, "other")]),
        (2, ""),
        *edge_cases[:-1],
    ]
    assert (
        set(long_text.split()) == set(EDGE_CASE_TEXTS[-1].split())
        and len(long_text.split()) < 1050
    )
    assert to_sorted_tuples(result.filter("doc_id = 2"), "removed_spans") == [
        ([(0, len(text))],)
    ]
    assert preserves_passthrough_columns(result, *passthrough_cols)


def test_handles_empty_input_and_empty_texts(spark):
    for docs in (documents(spark, []), documents(spark, [None, ""])):
        assert to_multiset(remove_repeated_passages(docs, report=False)) == to_multiset(
            docs
        )
