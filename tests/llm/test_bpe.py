import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from replaylake.llm.bpe import decode_tokens, encode_texts
from replaylake.llm.queries import bpe_round_trip, default_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    preserves_passthrough_columns,
    with_passthrough_columns,
)
from tests.support.compare import collect_column, to_sorted_tuples

FRAGMENTS = [
    *(
        "the",
        "The",
        "ing",
        "aaa",
        "é",
        "e\u0301",
        "\u0301",
        "ΟΣ",
        "İ",
        "ǅ",
        "日本",
        "🎬",
        "ﬁ",
    ),
    *("²", "12", "'s", "'LL", "!!", " ", " ", " ", "  ", "\n", "\r\n", "\t"),
    *("\v", "\x1c", "\x85", "\xa0", "\u1680", "\u2028", "\u200b", "\u3000", "\0"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "</w>"),
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    mixed_fragments = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    code_points = [n for n in range(0x1FFFF) if not 0xD800 <= n <= 0xDFFF]
    random_unicode = [
        "".join(rng.choice([chr(rng.choice(code_points)), " "]) for _ in range(80))
        for _ in range(300)
    ]
    long_words = [
        "".join(rng.choices("aeinrst", k=length))
        for length in (*range(90, 104), 20_000)
    ]
    latin = [f"{c} {c}{c}. a{c}, {c}a\n{c}! B{c}b" for c in map(chr, range(0x300))]
    newline_cases = [
        "paragraph\n\n",
        "next row",
        "\n\n",
        None,
        "end\n\n<|endoftext|>start",
        "a\n\n<b>",
    ]
    return [
        *EDGE_CASE_TEXTS,
        *latin,
        *mixed_fragments,
        *random_unicode,
        *long_words,
        *newline_cases,
        "twice",
        "twice",
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_and_decoding_match_reference_tokenizer(spark, name):
    texts = generate_edge_case_texts()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    result = decode_tokens(
        encode_texts(documents(spark, texts), get_tokenizer_path(name)),
        get_tokenizer_path(name),
    )
    rows = to_sorted_tuples(result, "doc_id", "token_ids", "n_tokens", "decoded")
    for text, (_, token_ids, n_tokens, decoded) in zip(texts, rows, strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (token_ids, n_tokens) == (expected, len(expected)), ascii(text)
        assert decoded == tokenizer.decode(expected, skip_special_tokens=False)
        assert tokenizer.decoder is None or decoded == (text or "")
    assert result._jdf.queryExecution().sparkPlan().toString().count("encode(") == 1


def test_sample_document_digests_match_reference_tokenizer(spark, sample_site):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    for row in pq.read_table(f"{sample_site}/documents.parquet").to_pylist():
        token_ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            tokenizer.decode(token_ids, False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                *(hashlib.sha256(data).hexdigest() for data in payloads),
            )
        )
    assert to_sorted_tuples(bpe_round_trip(spark, sample_site)) == sorted(expected)


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    truncated_emoji_ids = tokenizer.encode("🎬").ids[:1]
    token_ids = [None, [], [64, None, -1, 10**6, 65], truncated_emoji_ids]
    df = create_df(spark, list(enumerate(token_ids)), "n int, token_ids array<int>")
    decoded = decode_tokens(df, get_tokenizer_path("byte_bpe_50k.json"))
    assert collect_column(decoded, "decoded", by="n") == [
        "",
        "",
        "ab",
        tokenizer.decode(truncated_emoji_ids),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""], ["Some text"]])
def test_preserves_passthrough_columns_including_on_empty_input(spark, texts):
    docs = with_passthrough_columns(
        documents(spark, texts), "fields", "token_ids", "N_Tokens", "decoded"
    )
    result = decode_tokens(
        encode_texts(docs, default_tokenizer(), packed=True), default_tokenizer()
    )
    assert collect_column(result, "decoded", by="doc_id") == [
        "some</w> text</w>" if text else "" for text in texts
    ]
    assert preserves_passthrough_columns(result, "fields") and len(
        result.columns
    ) == len(docs.columns)


@pytest.mark.parametrize(
    "change", [{"pre_tokenizer": None}, {"decoder": {"type": "Fuse"}}]
)
def test_rejects_unsupported_tokenizer_config(spark, tmp_path, change):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(
            json.loads(Path(default_tokenizer()).read_text(encoding="utf-8")) | change
        )
    )
    with pytest.raises(ValueError, match="not supported"):
        encode_texts(documents(spark, []), str(path))
