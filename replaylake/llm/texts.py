"""Word tokenization and hashing for a batch of texts, computed directly on the Arrow buffers inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from replaylake.llm.arrays import mix, positions_within_runs

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MEGABYTE = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def slices_by_size(
    column: pa.Array, max_bytes: int = MEGABYTE, row_bytes: int = 64
) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about `max_bytes` to limit a task's memory use."""
    sizes = (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


@dataclass(frozen=True)
class Words:
    """The 64-bit `hashes` of a batch's words in order, and the `counts` of words per text."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def ngrams(
        self, n: int, *, short_as_one: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and row index of every word n-gram.

        A text with fewer than `n` words yields no n-grams, or a single one if it has any words and `short_as_one` is set.
        """
        rows = self.rows
        positions = np.arange(len(rows)) + rows * (n - 1)
        padded = np.zeros(len(rows) + (len(self.counts) + 1) * (n - 1), np.uint64)
        padded[positions] = self.hashes
        hashes = np.zeros(len(padded) - (n - 1), np.uint64)
        for shift in range(n):
            hashes *= _ODD_MULTIPLIER
            hashes += padded[shift : shift + len(hashes)]
        n_windows = np.maximum(self.counts - (n - 1), int(short_as_one))
        is_ngram_start = positions_within_runs(self.counts) < n_windows[rows]
        return mix(hashes[positions[is_ngram_start]]), rows[is_ngram_start]


class Texts:
    """A batch of texts in one UTF-8 byte array. Each text is newline-terminated, and nulls are treated as empty."""

    def __init__(self, column: pa.Array, *, lower_ascii: bool = False):
        column = pc.ascii_lower(column) if lower_ascii else column
        empty = pa.scalar(b"", pa.large_binary())
        newline = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        _, offsets, data = terminated.buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(column) + 1)
        self.data = np.frombuffer(data, np.uint8, self.offsets[-1])
        self.is_space = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte `positions` that fall within each text. `positions` must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.count_per_text(positions))

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each `WORD_PATTERN` match."""
        boundaries = np.flatnonzero(np.diff(self.is_space, prepend=True))
        return boundaries[0::2], boundaries[1::2]

    def words(self) -> Words:
        starts, ends = self.word_spans()
        return Words(self.hash_spans(starts, ends), self.count_per_text(starts))

    def hash_spans(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(block_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            position_salt = mix(remaining + (seed << 32))
            return mix(
                (uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                ^ position_salt
            )

        hashes = hash_blocks(starts, ends - starts)
        if len(long_spans := np.flatnonzero(ends - starts > 8)):
            n_extra_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
            block_starts = np.repeat(starts[long_spans], n_extra_blocks) + 8 * (
                positions_within_runs(n_extra_blocks) + 1
            )
            extra_hashes = hash_blocks(
                block_starts, np.repeat(ends[long_spans], n_extra_blocks) - block_starts
            )
            hashes[long_spans] += np.add.reduceat(
                extra_hashes, np.cumsum(n_extra_blocks) - n_extra_blocks
            )
        return hashes
