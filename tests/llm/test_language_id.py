import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from replaylake.llm.language_id import (
    MAX_LANGUAGES,
    identify_languages,
    train_language_model,
)
from replaylake.llm.queries import language_id, read_table
from tests.llm.corpus import (
    INVALID_UTF8,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    preserves_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tests.support.compare import collect_column, to_sorted_tuples

# Synthetic languages labelled with real language codes. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": "en er de og til af".split(),
    "no": "en er de og til av".split(),
    "sv": "en er de och til av".split(),
    "es": "la de que ci ón el".split(),
    "pt": "la de que ci ão el".split(),
    "xx": "да на по то ка ми".split(),
}


def generate_samples(seed: int, n_per_language: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (lang, generate_text(rng, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(n_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_samples(1, 40)
    edge_cases = [
        (None, "unlabelled text"),
        ("zz", None),
        ("zz", "123"),
        *[rows[0]] * 200,
    ]
    docs = with_passthrough_columns(
        create_df(spark, rows + edge_cases, "lang string, text string"),
        "place",
        "text_hash",
    )
    return train_language_model(docs, examples_per_class=30)


def test_distinguishes_similar_languages_within_a_family(spark, model):
    assert model.families == {
        "germanic": ("da", "no", "sv"),
        "romance": ("es", "pt"),
        "other": ("xx",),
    }
    assert len(model.machines) == 3 + 3 + 1
    predicted = identify_languages(
        create_df(spark, generate_samples(2, 20), "lang string, text string"), model
    ).collect()
    assert all(
        row.lang == row.lang_pred and row.lang in model.families[row.family_pred]
        for row in predicted
    )


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 345 !? 🎬"]
    predicted = identify_languages(
        with_passthrough_columns(documents(spark, texts), "fields", "score", "lang"),
        model,
    )
    for text, (_, lang, score) in zip(
        texts, to_sorted_tuples(predicted, "doc_id", "lang_pred", "score"), strict=True
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert preserves_passthrough_columns(predicted, "fields", "lang")


def test_training_and_prediction_tolerate_invalid_utf8(spark):
    rows = [
        (lang.encode(), text.encode() + b" \xe9")
        for lang, text in generate_samples(4, 10)
    ]
    rows += [(b"x\xff", text) for text in INVALID_UTF8]
    docs = create_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, lang binary, text binary",
    )
    docs = docs.withColumns(
        {name: col(name).cast("string") for name in ("lang", "text")}
    )
    predicted = collect_column(
        identify_languages(docs, train_language_model(docs)), "lang_pred", by="doc_id"
    )
    assert predicted == [
        *(lang.decode(errors="replace") for lang, _ in rows[:-2]),
        "und",
        "und",
    ]


def test_prediction_uses_full_text_and_ignores_adjacent_rows(spark, model):
    rng = random.Random(3)
    mostly_spanish = f"{generate_text(rng, 3000, SYLLABLES['da'])} {generate_text(rng, 60_000, SYLLABLES['es'])}"
    texts = ["ón", "ends in och", "ón", mostly_spanish, "ón", "ми", "ón", "ÓN"]
    predicted = to_sorted_tuples(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predicted[3][1] == "es"
    assert len({predicted[n][1:] for n in (0, 2, 4, 6, 7)}) == 1


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("fi", "yksi kieli")], "fi")]
)
def test_handles_models_with_zero_or_one_language(spark, rows, expected):
    model = train_language_model(create_df(spark, rows, "lang string, text string"))
    assert collect_column(
        identify_languages(documents(spark, ["text"]), model), "lang_pred", by="doc_id"
    ) == [expected]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_rejects_too_many_distinct_language_labels(spark):
    docs = spark.range(MAX_LANGUAGES + 1).select(
        col("id").cast("string").alias("lang"), lit("a").alias("text")
    )
    with pytest.raises(ValueError, match="more than"):
        train_language_model(docs)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_site, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_site}/documents.parquet").to_pylist()
    }
    held_out = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    masked_label = when(col("doc_id").isin(held_out), "spoiled").otherwise(col("lang"))
    docs = read_table(spark, sample_site, "documents")
    docs.withColumn("lang", masked_label).write.parquet(f"{tmp_path}/documents.parquet")

    predicted = {
        row.doc_id: row.lang_pred
        for row in language_id(spark, str(tmp_path)).collect()
        if row.held_out
    }
    assert sorted(predicted) == sorted(held_out)
    assert sum(
        predicted[doc_id] == true_labels[doc_id] for doc_id in held_out
    ) >= 0.99 * len(held_out)
