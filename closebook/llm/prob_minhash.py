"""Weighted word shingling, ProbMinHash signatures and exact probability Jaccard similarity.

Based on Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling" (2018). Each shingle is
weighted by its frequency in the text. When all weights are equal, the similarity reduces to the standard Jaccard index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from closebook.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    compute_rolling_hashes,
    mix_hash64,
    split_words,
    count_values,
)

# Truncate shingle hashes so that the text index and the hash fit in a single 64-bit sort key.
_HASH_BITS = 48
_ARRIVALS_PER_BATCH = 1 << 15
_COLUMNS_PER_BATCH = 4096


class Shingles(NamedTuple):
    """Distinct shingles for a batch of texts, sorted by hash within each text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return self.hashes[text_slice], self.weights[text_slice]

    def fingerprint(self, text_idx: int) -> bytes | None:
        """Return a digest of the text's shingles and weights, or None if it has no shingles."""
        hashes, weights = self.of(text_idx)
        return (
            xxhash.xxh3_128_digest(hashes.tobytes() + weights.tobytes())
            if len(hashes)
            else None
        )


def extract_shingles(texts: pa.Array, size: int) -> Shingles:
    """Extract lowercase shingles of `size` words from up to 65,536 texts.

    A text with fewer than `size` words produces one shingle, and an empty text produces none.
    """
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(words.bounds)
    padded_hashes = np.insert(
        words.hashes()[:, 0][words.codes], np.repeat(words.bounds[1:], size - 1), 0
    )
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    starts = concat_ranges(
        words.bounds[:-1] + (size - 1) * np.arange(len(texts)), shingle_counts
    )
    hashes = compute_rolling_hashes(padded_hashes, size)[starts] >> 64 - _HASH_BITS
    keys, weights = count_values(
        get_parent_indices(sizes_to_offsets(shingle_counts)).astype(np.uint64)
        << _HASH_BITS
        | hashes
    )
    offsets = sizes_to_offsets(
        np.bincount((keys >> _HASH_BITS).astype(np.intp), minlength=len(texts))
    )
    return Shingles(keys & (1 << _HASH_BITS) - 1, weights, offsets)


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature per text. Two texts match in a register with probability equal to their similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Every arrival is assigned to a
    random register, and each register stores the shingle that arrives first. A shingle is pruned once its time exceeds
    the largest register minimum for its text, since it can no longer update any register. A text with n shingles and
    m registers therefore needs about n + m log m arrivals instead of n * m.
    """
    num_texts = len(shingles.bounds) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    text_idx = get_parent_indices(shingles.bounds)
    hashes = shingles.hashes
    rates = shingles.weights
    last_times, total_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        num_draws = min(_ARRIVALS_PER_BATCH // len(hashes) + 1, num_registers)
        random_bits = mix_hash64(
            hashes
            + GOLDEN_RATIO
            * np.arange(total_draws + 1, total_draws + num_draws + 1, dtype=np.uint64)[
                :, None
            ]
        )
        wait_times = (
            -np.log(((random_bits >> 24).view(np.int64) + 0.5) / (1 << 40)) / rates
        )
        times = last_times + (
            np.cumsum(wait_times, axis=0) if num_draws > 1 else wait_times
        )
        register_idx = text_idx * num_registers + (
            (random_bits & 0xFFFFFF) * num_registers >> 24
        ).view(np.int64)
        np.minimum.at(min_times, register_idx.ravel(), times.ravel())
        min_idx = np.flatnonzero(times == min_times[register_idx])
        signatures[register_idx.ravel()[min_idx]] = hashes.take(min_idx, mode="wrap")
        active = np.flatnonzero(
            times[-1]
            < min_times.reshape(num_texts, num_registers).max(axis=1)[text_idx]
        )
        text_idx = text_idx[active]
        hashes = hashes[active]
        rates = rates[active]
        last_times = times[-1][active]
        total_draws = total_draws + num_draws
    return signatures.reshape(num_texts, num_registers)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute a 64-bit LSH key per text and band, salted so that different bands get different keys."""
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO
    for start in range(0, signatures.shape[1], num_bands):
        keys = mix_hash64(keys + signatures[:, start : start + num_bands])
    return keys.view(np.int64)


def probability_jaccard(shingles: Shingles, left: int, right: int) -> float:
    """Compute the exact probability Jaccard similarity of the texts at indices `left` and `right`.

    This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i). After sorting by x / y,
    the maximum is the y term for shingles before i and the x term for the rest.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = shingles.of(
        left
    ), shingles.of(right)
    _, left_idx, right_idx = np.intersect1d(
        left_hashes, right_hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(left_weights[left_idx] / right_weights[right_idx])
    x = left_weights[left_idx[order]]
    y = right_weights[right_idx[order]]
    x_suffix_sum = left_weights.sum() - np.cumsum(x) + x
    y_prefix_sum = right_weights.sum() - y.sum() + np.cumsum(y) - y
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def compute_similarity_upper_bounds(
    shingles: Shingles, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise similarity upper bounds between the texts indexed by `rows` and `columns`.

    If the shared shingles account for fractions a and b of the two texts' total weights, the bound is
    1 / (1/a + 1/b - 1). It is exact when all weights are equal.
    """
    num_texts = len(shingles.bounds) - 1
    text_idx = get_parent_indices(shingles.bounds)
    norm_weights = shingles.weights / np.bincount(text_idx, shingles.weights)[text_idx]
    _, shingle_ids, doc_freq = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    text_idx = text_idx[is_shared]
    norm_weights = norm_weights[is_shared]
    feature_idx = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
    num_features = np.count_nonzero(doc_freq > 1)
    a, b = np.zeros((2, len(rows), len(columns)))
    for start in range(0, num_features, _COLUMNS_PER_BATCH):
        in_batch = (feature_idx >= start) & (feature_idx < start + _COLUMNS_PER_BATCH)
        weight_matrix = np.zeros(
            (num_texts, min(_COLUMNS_PER_BATCH, num_features - start))
        )
        weight_matrix[text_idx[in_batch], feature_idx[in_batch] - start] = norm_weights[
            in_batch
        ]
        a += weight_matrix[rows] @ np.sign(weight_matrix[columns]).T
        b += np.sign(weight_matrix[rows]) @ weight_matrix[columns].T
    return np.divide(a * b, a + b - a * b, out=np.zeros_like(a), where=a > 0)
