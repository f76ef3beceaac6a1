"""Byte-pair encoding and decoding with the vocabulary of a `tokenizers` JSON file.

`pretokenizer` splits text into words and `rank_array` applies the merges, once per distinct word in a batch.
Encoding and decoding are both row-wise and require no shuffle.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, make_valid_utf8
from pyspark.sql.types import BinaryType

from replaylake.llm.arrays import flatten_lists, to_list_array
from replaylake.llm.documents import with_struct_fields
from replaylake.llm.pretokenizer import Pretokenizer, SplitWords
from replaylake.llm.rank_array import MergeTable
from replaylake.llm.texts import MEGABYTE, slices_by_size

_BATCH_BYTES = 4 * MEGABYTE
_DECODED_ROWS = 256
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_ASCII_SPACE = b"\t\n\v\f\r "
_IS_ASCII_SPACE = np.isin(np.arange(256), list(_ASCII_SPACE))
# Leading bytes of all UTF-8 whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), list(_ASCII_SPACE + b"\xc2\xe1\xe2\xe3"))


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each `text` in full, adding `token_ids` and the token count `n_tokens`.

    The ids are an array or, if `packed`, the little-endian uint32 bytes that training data loaders read.
    `round_trip` also adds `decoded`, as `decode_tokens` would, without a second Python process per task.

    No tokens are inserted, and there is no padding or truncation; special token strings in a text are encoded as
    those tokens. Null or empty texts have no tokens, duplicate rows are encoded identically, and empty input
    returns no rows. Other columns are preserved unless an output column has the same name.
    """
    config = _broadcast_tokenizer(docs, tokenizer_path)
    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"

    @arrow_udf(f"{schema}, decoded string" if round_trip else schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(config.value)
        decoder = _Decoder(config.value) if round_trip else None
        for batch in batches:
            for row_slice in slices_by_size(batch, _BATCH_BYTES):
                ids, counts = encoder.encode(batch[row_slice])
                token_ids = (
                    _to_binary_array(ids.astype("<u4"), 4 * counts)
                    if packed
                    else to_list_array(ids, counts)
                )
                decoded = {"decoded": decoder.decode(ids, counts)} if decoder else {}
                yield pa.record_batch(
                    {"token_ids": token_ids, "n_tokens": counts, **decoded}
                ).to_struct_array()

    # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it for each Python UDF that reads the ids.
    return with_struct_fields(
        docs, encode.asNondeterministic()(make_valid_utf8("text"))
    )


def decode_tokens(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids` (array or packed) into a `decoded` column, keeping special tokens.

    A tokenizer with a byte-level decoder restores the text, replacing invalid UTF-8 with U+FFFD. One without
    a decoder joins the tokens with spaces. Null and unknown ids are skipped, and a row with no ids decodes to an
    empty string. Other columns are preserved, but an existing `decoded` column is overwritten.
    """
    config = _broadcast_tokenizer(df, tokenizer_path)
    packed = df.select("token_ids").schema[0].dataType == BinaryType()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(config.value)
        for batch in batches:
            for start in range(0, len(batch), _DECODED_ROWS):
                sub_batch = batch.slice(start, _DECODED_ROWS)
                if packed:
                    data, offsets = _get_bytes_and_offsets(sub_batch)
                    yield decoder.decode(data.view("<u4"), np.diff(offsets) // 4)
                else:
                    yield decoder.decode(*flatten_lists(sub_batch))

    return df.withColumn(
        "decoded", decode("token_ids" if packed else array_compact("token_ids"))
    )


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    """Validate and broadcast the tokenizer JSON, rejecting unsupported options that would produce incorrect ids."""
    text = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(text)
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in added_tokens)
    ]
    if model["type"] != "BPE":
        unsupported.append(f"the model {model['type']}")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    if unsupported or not Pretokenizer(config).respects_segments():
        raise ValueError(
            f"{tokenizer_path} needs {', '.join(unsupported) or 'words across spaces'}: not supported."
        )
    return df.sparkSession.sparkContext.broadcast(text)


class _Encoder:
    def __init__(self, text: str):
        config = json.loads(text)
        vocab = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._pretokenizer = Pretokenizer(config)
        self._merges = MergeTable(pairs, vocab)
        self._inner_ids = _build_character_id_table(vocab, "")
        self._final_ids = _build_character_id_table(vocab, suffix)
        special_first_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._starts_word = ~_MAY_START_SPACE & ~np.isin(
            np.arange(256), special_first_bytes
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text.

        Texts are split before the last character of each whitespace run, and each distinct segment is encoded once.
        A run that ends a text or may precede a special token is not split, since no word includes its last space.
        """
        data, offsets = _get_bytes_and_offsets(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = _IS_ASCII_SPACE[data[:-1]] & self._starts_word[data[1:]]
        is_split[offsets - 1] = False
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        segments = (
            _to_binary_array(data, np.diff(splits))
            .view(pa.string())
            .dictionary_encode()
        )
        is_plain = self._pretokenizer.are_plain(segments.dictionary)
        plain_ids = self._merge(
            self._pretokenizer.split_plain(segments.dictionary.filter(is_plain))
        )
        other_ids = self._merge(
            self._pretokenizer.split_any(segments.dictionary.filter(~is_plain))
        )

        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        ids = pa.concat_arrays([plain_ids, other_ids]).take(
            positions[segments.indices.to_numpy()]
        )
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(splits, offsets)]
        ).astype(int)

    def _merge(self, words: SplitWords) -> pa.ListArray:
        """Apply the BPE merges and return each segment's token ids. Out-of-vocabulary characters are dropped."""
        starts = np.concatenate([[0], np.cumsum(words.lengths)])
        symbols = self._inner_ids[words.characters]
        last_indices = starts[1:][words.lengths > 0] - 1
        symbols[last_indices] = self._final_ids[words.characters[last_indices]]
        symbols[starts[list(words.special_ids)]] = list(words.special_ids.values())
        starts -= np.searchsorted(np.flatnonzero(symbols < 0), starts)

        ids, boundaries = self._merges.apply(symbols[symbols >= 0], np.diff(starts))
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(boundaries, starts[np.cumsum(words.counts)]), prepend=0
            ),
        )


class _Decoder:
    def __init__(self, text: str):
        config = json.loads(text)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._is_byte_level = config["decoder"] is not None
        byte_map = _byte_level_alphabet() if self._is_byte_level else {}
        token_bytes = [None] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            token_bytes[token_id] = (
                bytes(map(byte_map.get, token))
                if byte_map.keys() >= set(token)
                else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._is_known = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        is_known = self._is_known[
            np.minimum(ids.astype(np.uint64), len(self._is_known) - 1)
        ]
        counts = counts - np.diff(
            np.searchsorted(np.flatnonzero(~is_known), np.cumsum(counts)), prepend=0
        )
        tokens = to_list_array(self._spellings.take(ids[is_known]), counts)
        if not self._is_byte_level:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(tokens, b"").to_pylist()
            ]
        )


def _build_character_id_table(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Build a lookup table from code point to the token id of that character plus `suffix`, or -1 if missing."""
    ids = np.full(0x110000, -1, np.int32)
    for token, token_id in vocab.items():
        if token and token[1:] == suffix:
            ids[ord(token[0])] = token_id
    return ids


def _byte_level_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 characters map to their own byte; other bytes use U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(remapped)
    }


def _get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's byte buffer and row offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
