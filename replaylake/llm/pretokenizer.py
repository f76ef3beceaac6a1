"""Pre-tokenize text into words for BPE merging, as configured by a `tokenizers` JSON file."""

import json
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from replaylake.llm.arrays import flatten_lists, to_list_array

# Code points through Latin Extended-B. None of them combines with an adjacent character during normalization.
_N_PLAIN_CHARACTERS = 0x250
_OTHER, _LEADING_SPACE, _LETTER, _CLOSING_MARK = range(4)


@dataclass(frozen=True)
class SplitWords:
    """Pre-tokenized segments: flattened `characters`, the length of each word and the word count per segment.

    A special token is stored as a one-character placeholder word. `special_ids` maps that word's index to the token id.
    """

    characters: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    special_ids: dict[int, int] = field(default_factory=dict)


class Pretokenizer:
    """Wraps the configured normalizer and pre-tokenizer, with a lookup table of their output per character.

    Nearly all segments are plain (a space, letters and an optional punctuation mark) and use a vectorized lookup.
    """

    def __init__(self, config: dict):
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | overrides))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens_by_length = sorted(self._special_ids, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, tokens_by_length)) or '(?!)'})"
        )

        roles, normalized_forms = zip(
            *map(self._probe, map(chr, range(_N_PLAIN_CHARACTERS)))
        )
        self._roles = np.array([*roles, _OTHER], np.int8)
        self._spellings = pa.array(
            [[*map(ord, form)] for form in normalized_forms], pa.list_(pa.uint32())
        )

    def respects_segments(self) -> bool:
        """Check that segmenting a text preserves its words, using a sample with each kind of whitespace boundary."""
        segments = ["One", " two, ", " 3.\n", "\nFour", "\tfive"]
        words_match = self._words("".join(segments)) == [
            word for text in segments for word in self._words(text)
        ]
        return words_match and not any(
            re.search(r"\s", token) for token in self._special_ids
        )

    def are_plain(self, segments: pa.Array) -> np.ndarray:
        code_points, lengths = _to_code_points(segments)
        roles = self._roles[np.minimum(code_points, _N_PLAIN_CHARACTERS)]
        ends = np.cumsum(lengths)
        n_letters = np.add.reduceat(roles == _LETTER, ends - lengths, dtype=np.int64)
        trimmed_lengths = (
            lengths
            - (roles[ends - lengths] == _LEADING_SPACE)
            - (roles[ends - 1] == _CLOSING_MARK)
        )
        is_plain = (n_letters == trimmed_lengths) & (n_letters > 0)
        for token in self._special_ids:
            is_plain &= ~pc.match_substring(segments, token).to_numpy(
                zero_copy_only=False
            )
        return is_plain

    def split_plain(self, segments: pa.Array) -> SplitWords:
        code_points, lengths = _to_code_points(segments)
        normalized, normalized_lengths = flatten_lists(
            self._spellings.take(code_points)
        )
        starts = np.cumsum(lengths) - lengths
        is_word_start = self._roles[code_points] == _CLOSING_MARK
        is_word_start[starts] = True
        word_lengths = np.add.reduceat(
            normalized_lengths, np.flatnonzero(is_word_start)
        )
        return SplitWords(
            normalized,
            word_lengths,
            np.add.reduceat(is_word_start, starts, dtype=np.int64),
        )

    def split_any(self, segments: pa.Array) -> SplitWords:
        words, word_offsets, special_ids = [], [0], {}
        for segment in segments.to_pylist():
            first, *rest = self._special_pattern.split(segment)
            words += self._words(first)
            for token, text in zip(rest[0::2], rest[1::2]):
                special_ids[len(words)] = self._special_ids[token]
                words += [" ", *self._words(text)]
            word_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        return SplitWords(
            code_points,
            np.array([*map(len, words)], np.int64),
            np.diff(word_offsets),
            special_ids,
        )

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text]
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _probe(self, character: str) -> tuple[int, str]:
        """Infer a character's role in a plain segment and its normalized form by pre-tokenizing it next to letters."""
        probes = (
            [(_LEADING_SPACE, f"{character}a", r"([^\0]*)a")]
            if character.isspace()
            else []
        )
        probes += (
            [(_LETTER, f"a{character}a", r"a([^\0]+)a")] if character.isalpha() else []
        )
        probes += (
            [(_CLOSING_MARK, f"a{character}", r"a\0([^\0]+)")]
            if character in ".,;:!?"
            else []
        )
        for role, text, pattern in probes:
            if match := re.fullmatch(pattern, "\0".join(self._words(text))):
                return role, match[1]
        return _OTHER, ""


def _to_code_points(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = pc.binary_join(to_list_array(segments, np.array([len(segments)])), "")[
        0
    ].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), pc.utf8_length(
        segments
    ).to_numpy().astype(np.int64)
