import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from parcelwatt.llm.arrays import merge_spans, slice_by_weight, sliding_min
from parcelwatt.llm.hashing import hash_windows
from parcelwatt.llm.texts import Texts

TEXTS_STRATEGY = st.lists(
    st.text("ab \n\x00é", max_size=60).map(str.encode), max_size=5
)


@given(TEXTS_STRATEGY)
def test_word_hashes_and_ids_match_only_for_equal_words(texts):
    words = Texts.of(texts).words()
    expected = [re.findall(rb"\S+", text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    vocabulary, word_ids = words.numbered()
    assert words.counts.tolist() == list(map(len, expected))
    assert vocabulary.take(word_ids).to_pylist() == all_words
    assert (
        len(set(zip(all_words, words.hashes(), strict=True)))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


@given(st.text("ab", max_size=80).map(str.encode), st.integers(1, 30))
def test_window_hashes_match_only_for_equal_windows(data, width):
    windows = [data[start : start + width] for start in range(len(data) - width + 1)]
    hashes = hash_windows(data, width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_min_and_slice_by_weight(values, width):
    array = np.array(values, np.int64)
    assert sliding_min(array, width).tolist() == [
        min(values[i : i + width]) for i in range(len(values) - width + 1)
    ]
    chunks = [values[row_slice] for row_slice in slice_by_weight(array, width)]
    assert sum(chunks, []) == values
    assert all(chunk and sum(chunk[:-1]) <= width for chunk in chunks)


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_are_maximal_and_preserve_coverage(spans):
    row_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(row_ids, starts, starts + lengths), strict=True))
    covered = {
        (row_id, pos)
        for row_id, start, length in spans
        for pos in range(start, start + length)
    }
    assert [
        (row_id, pos) for row_id, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert all((row_id, end) not in covered for row_id, _, end in merged)
