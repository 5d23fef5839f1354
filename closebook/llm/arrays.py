"""Texts as flat arrays, for use inside tasks.

Many texts share one array. Their *bounds* say where each begins: text `i` owns items `bounds[i]` to `bounds[i + 1]`.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_SLICE_BYTES = 2 << 20
# Charged for each row, so that a slice of tiny texts is bounded too.
_ROW_BYTES = 512


class TokenizedTexts(NamedTuple):
    """The words of several texts, each as an index into a vocabulary, so that work per word is done once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Two independent 64-bit hashes for each vocabulary entry, as two columns."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, entries)), "<u8"
        ).reshape(-1, 2)


def slice_by_bytes(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into consecutive slices of about `size` bytes. A text is never divided."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at spaces and at U+0009 to U+000D. A null text has no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = parts.flatten()
    real = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[real],
        sizes_to_offsets(real)[parts.offsets.to_numpy()],
    )


def to_lowercase_code_points(
    texts: pa.Array, ending: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the texts, lower-cased one by one and with `ending` after each text, and their bounds."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    joined = ending.join([*lowered.to_numpy(zero_copy_only=False), ""])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(lowered).to_numpy() + len(ending)
    )


def hash_character_ngrams(
    points: np.ndarray, bounds: np.ndarray, sizes: range, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the word and the `bits`-bit hash of every n-gram of words that have a space put at both ends."""
    padded = np.insert(points, bounds, ord(" "))
    spaces = bounds + np.arange(len(bounds))
    word = get_parent_indices(spaces)
    position = np.arange(len(word))
    state = np.zeros(len(word), np.uint64)
    for size in range(1, sizes.stop):
        state = (state + padded[position]) * GOLDEN_RATIO
        if size in sizes:
            yield word, (state >> 64 - bits).astype(np.intp)
        goes_on = position < spaces[word + 1]
        word = word[goes_on]
        position = position[goes_on] + 1
        state = state[goes_on]


def compute_rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """The Rabin-Karp hash, modulo 2**64, of every `size` consecutive values, in time that does not depend on `size`.

    Value `i` is weighted with the base to the power `-i`. The difference of two running sums is then a window's
    polynomial, up to a power of the base that only depends on where the window starts.
    """
    inverse = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * np.cumprod(np.full(len(values), inverse)), out=sums[1:])
    windows = sums[size:] - sums[:-size]
    return windows * np.cumprod(np.full(len(windows), GOLDEN_RATIO))


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each item, the number of the text that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all the ranges that have these starts and sizes, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs of items over which none of the keys changes."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct integers in order, and how often each occurs."""
    ordered = np.sort(values)
    runs = find_run_offsets(ordered)
    return ordered[runs[:-1]], np.diff(runs)


def build_list_array(bounds: np.ndarray, items) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: every bit of the result depends on every bit of the 64-bit value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
