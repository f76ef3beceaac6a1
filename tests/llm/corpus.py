"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Null, empty and blank texts, non-ASCII whitespace, non-Latin scripts, and very long words and texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no\u00a0break\u2003wide\x1cseparator\x85next\x00nul",
    "ÉCOLE École école İstanbul ΟΔΟΣ ß",
    "日本語のテキスト、空白なし。🎬🎬 e\u0301",
    "x" * 70_000,
    " ".join(f"w{n % 977}" for n in range(300_000)),
]

# Deliberately malformed UTF-8: Latin-1, a truncated sequence, a lone surrogate, and bytes that encode no character.
INVALID_UTF8 = [
    b"caf\xe9 au lait",
    b"five \xe2\x82",
    b"a\xed\xa0\x80b",
    b"\xff\xfe",
    b"\x80" * 300,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: Sequence[str] = "ba de ki lo mu na pe ri so tu".split(),
):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random words replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str, n_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, n_partitions), schema
    ).checkpoint()


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def ids(spark: SparkSession, doc_ids: Sequence[int | None]) -> DataFrame:
    return create_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long", 1)


def with_passthrough_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose values equal their names, including one with a dot in its name."""
    return df.withColumns({name: lit(name) for name in (*names, "with.dot")})


def preserves_passthrough_columns(df: DataFrame, *names: str) -> bool:
    return all(
        row[name] == name for row in df.collect() for name in (*names, "with.dot")
    )


def run_sql(data_dir: str, table: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return connection.sql(sql).to_arrow_table()
