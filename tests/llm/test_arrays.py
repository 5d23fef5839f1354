import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import arrays
from closebook.llm.frames import WORD_PATTERN

TEXTS = st.lists(
    st.none() | st.text("ab é😀\t\n\x0b\x0c\r\x1c\x85\xa0\x00", max_size=12),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = arrays.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    actual = [
        decoded_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [re.findall(WORD_PATTERN, text or "") for text in texts]


@given(st.lists(st.integers(0, 2**64 - 1), max_size=12), st.integers(1, 5))
@settings(deadline=None)
def test_rolling_hash_matches_polynomial_hash_of_each_window(values, window_size):
    base = pow(int(arrays.GOLDEN_RATIO), -1, 2**64)
    windows = [
        values[start : start + window_size]
        for start in range(len(values) - window_size + 1)
    ]
    expected = [
        sum(value * base**power for power, value in enumerate(window)) % 2**64
        for window in windows
    ]
    assert (
        arrays.compute_rolling_hashes(np.array(values, np.uint64), window_size).tolist()
        == expected
    )


def test_ngrams_respect_padded_word_boundaries_and_hash_consistently():
    code_points, offsets = arrays.to_lowercase_code_points(
        pa.array(["Abc", "", "xabc"])
    )
    ((word_indices, hashes),) = arrays.hash_character_ngrams(
        code_points, offsets, range(3, 4), 40
    )
    ngrams = [" ab", "abc", "bc ", " xa", "xab", "abc", "bc "]
    assert word_indices.tolist() == [0, 0, 0, 2, 2, 2, 2]
    assert len(set(zip(ngrams, hashes))) == len(set(hashes)) == len(set(ngrams))


def test_slices_cover_every_row_once():
    texts = pa.array(["x" * 5000, None, "", "y" * 100] * 5)
    slices = list(arrays.slice_by_bytes(texts, 2000))
    assert len(slices) > 4 and [
        row for row_slice in slices for row in range(20)[row_slice]
    ] == list(range(20))
