import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from replaylake.llm.queries import default_tokenizer, read_table
from replaylake.session import materialize_as_table
from tests.llm.corpus import (
    INVALID_UTF8,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    preserves_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSTHROUGH_COLUMNS = (
    "key",
    "kept",
    "size",
    "copies",
    "spans",
    "removed_spans",
    "component_id",
)


def write_tables(spark, data_dir, rows: list[tuple], trusted: range) -> str:
    with_passthrough_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), *PASSTHROUGH_COLUMNS
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = create_df(
        spark,
        [(doc_id, 1, 0) for doc_id in trusted],
        "doc_id long, quality int, toxic int",
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    texts, passage = [generate_text(rng, 200) for _ in range(200)], generate_text(
        rng, 80
    )
    # Add a deliberately corrupted text, an exact duplicate, a near-duplicate and two texts that share a passage.
    texts += [
        texts[0].upper().replace(" ", "!! "),
        texts[150],
        apply_random_edits(rng, texts[151], 2),
    ]
    texts += [
        f"{generate_text(rng, 100)} {passage} {generate_text(rng, 100)}"
        for _ in range(2)
    ]
    rows = [
        (n, text, "xx", f"source{n % 3}", 0)
        for n, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[7],
        (None, generate_text(rng, 200), None, None, None),
        (None, None, None, None, None),
    ]
    data_dir = write_tables(spark, tmp_path, rows, trusted=range(120))

    docs = read_table(spark, data_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.schema == read_table(spark, data_dir, "documents").schema
        docs = materialize_as_table(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, span_deduplicated, mixed, tokenized = stage_outputs

    assert Counter(row.doc_id for row in filtered) == Counter(
        [None, 7, *range(200), 201, 202, 203, 204]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [None, *range(200), 203, 204]
    )
    new_texts = {
        row.doc_id: row.text
        for row in span_deduplicated
        if row.n_chars == len(row.text)
    }
    assert [
        row.doc_id for row in deduplicated if row.text != new_texts[row.doc_id]
    ] == [204]
    assert passage not in new_texts[204]
    word_counts = [
        sum(len(row.text.split()) for row in output)
        for output in (span_deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)

    reference_tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter(
        (row.doc_id, tuple(reference_tokenizer.encode(row.text).ids)) for row in mixed
    )
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in tokenized) == expected
    assert preserves_passthrough_columns(docs, *PASSTHROUGH_COLUMNS)


def test_each_stage_handles_invalid_utf8(spark, tmp_path):
    rows = [(n, text, "xx", "web", 0) for n, text in enumerate(INVALID_UTF8)]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA.replace("text string", "text binary"))
    docs, data_dir = docs.withColumn("text", col("text").cast("string")), write_tables(
        spark, tmp_path, [], range(0)
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_as_table(stage(spark, docs, data_dir))
    assert {row.doc_id for row in docs.filter("n_tokens > 0").collect()} == set(
        range(len(rows))
    )


def test_empty_input_returns_empty_output_with_token_columns(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], trusted=range(0))
    )
    assert result_df.isEmpty() and {"doc_id", "token_ids", "n_tokens"} <= set(
        result_df.columns
    )
