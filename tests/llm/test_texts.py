import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from replaylake.llm.texts import Texts, slices_by_size
from tests.llm.corpus import words_of

text_batch_strategy = st.lists(
    st.none() | st.text("ab é\n\t\0\u00a0", max_size=60) | st.text("ab", max_size=30),
    min_size=1,
)


@settings(deadline=None, database=None, derandomize=True)
@given(text_batch_strategy, st.integers(1, 5), st.booleans())
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n, short_as_one):
    expected = [
        (row_index, tuple(words[start : start + n]))
        for row_index, words in enumerate(map(words_of, texts))
        for start in range(max(len(words) - n + 1, int(short_as_one and bool(words))))
    ]
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    hashes, row_indices = Texts(column).words().ngrams(n, short_as_one=short_as_one)
    assert row_indices.tolist() == [row_index for row_index, _ in expected]
    ngrams = [ngram for _, ngram in expected]
    assert (
        len(set(hashes.tolist()))
        == len(set(ngrams))
        == len(set(zip(hashes.tolist(), ngrams)))
    )


def test_long_word_hash_depends_on_block_order():
    hashes = (
        Texts(pa.array(["aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb"]))
        .words()
        .hashes
    )
    assert hashes[0] != hashes[1]


def test_slices_cover_each_row_once_and_split_after_reaching_max_bytes():
    column = pa.array(["x" * 10, None, "x" * 500, "", "x" * 60, "x" * 60, "x"])
    slices = list(slices_by_size(column, max_bytes=100, row_bytes=1))
    assert [np.arange(7)[row_slice].tolist() for row_slice in slices] == [
        [0, 1, 2],
        [3, 4, 5],
        [6],
    ]
    assert list(slices_by_size(column[:0])) == []
