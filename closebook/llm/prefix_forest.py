"""Approximate search for the largest inner products with a forest of hash prefixes.

After Bawa et al., "LSH Forest" (2005). A tree is a sorted array of bit strings, one random hyperplane for each bit, so
the vectors that share a prefix are a range. A query descends to its longest match in any tree, and all trees then
ascend together to shorter ones. The ascent ends as in Aumüller et al., "PUFFINN" (2019): when a vector as near as the
k-th found would have been met with the wanted probability. Hard queries therefore look further than easy ones.

One added coordinate gives all vectors the same length, which turns inner products into angles (Neyshabur and Srebro,
2015).
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import ranges
from closebook.llm.vector_search import all_finite, best_of, search_shards

_BITS = 48
_MAX_TREES = 1 << 14
_ROWS_IN_CACHE = 512


class PrefixForest:
    """The trees over a matrix of vectors. They share one sorted array, in which each key starts with its tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.vectors = vectors
        self.scored = 0
        self.planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1] + 1, _BITS), np.float32
        )
        lengths = np.hypot.reduce(vectors, axis=1, initial=0)
        self.longest = lengths.max()
        self.coarse = (vectors / self.longest).astype(np.float32)
        keys = self._keys(
            np.column_stack([self.coarse, np.sqrt(1 - (lengths / self.longest) ** 2)])
        )
        # A key that belongs to no tree stands at each end.
        self.rows = np.pad(np.argsort(keys, axis=1).astype(np.int32).ravel(), 1)
        keys.sort(axis=1)
        self.keys = np.pad(keys.ravel(), 1, constant_values=(0, trees + 1 << _BITS))

    def search(
        self, queries: np.ndarray, k: int, recall: float
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its number, its best rows and their exact inner products."""
        lengths = np.hypot.reduce(queries, axis=1, initial=0)
        keys = self._keys(np.pad(queries / lengths[:, None], ((0, 0), (0, 1))))
        for number, query in enumerate(queries):
            yield number, *self._ascend(
                query, lengths[number], keys[:, number], k, recall
            )

    def _keys(self, directions: np.ndarray) -> np.ndarray:
        """Keys by tree and vector."""
        directions = directions.astype(np.float32)
        packed = np.zeros((len(self.planes), len(directions), 8), np.uint8)
        for tree, planes in enumerate(self.planes):
            packed[tree, :, : _BITS // 8] = np.packbits(
                directions @ planes > 0
            ).reshape(-1, _BITS // 8)
        keys = packed.view("<i8")[:, :, 0]
        keys |= np.arange(1, len(self.planes) + 1)[:, None] << _BITS
        return keys

    def _ascend(
        self, query: np.ndarray, length: float, keys: np.ndarray, k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        seen = np.zeros(len(self.vectors), bool)
        rows, scores = np.zeros(0, np.int32), np.zeros(0)
        direction = (query / length).astype(np.float32)
        low = high = np.searchsorted(self.keys, keys)
        while True:
            # The keys next to the ranges read so far tell the longest prefix that any other vector shares.
            depth = (
                _BITS
                - int(
                    np.minimum(self.keys[low - 1] ^ keys, self.keys[high] ^ keys).min()
                ).bit_length()
            )
            cosine = scores[-1] / length / self.longest if len(rows) == k else -1.0
            needed = _depth_needed(cosine, len(keys), recall)
            if depth < needed:
                return rows, scores
            # Better finds lengthen the prefix that is needed, so each step goes only half of the way there.
            dropped = _BITS - (depth + needed + 1) // 2
            prefixes = keys >> dropped
            wide_low, wide_high = np.searchsorted(
                self.keys, [prefixes << dropped, prefixes + 1 << dropped]
            )
            met = seen.copy()
            added = ranges(
                np.append(wide_low, high), np.append(low - wide_low, wide_high - high)
            )
            met.put(self.rows.take(added), True)
            new, seen = np.flatnonzero(met != seen), met
            self.scored += len(new)
            new = self._may_reach(new, direction, cosine)
            products = np.einsum("ij,j->i", self.vectors.take(new, axis=0), query)
            rows, scores = best_of(np.append(rows, new), np.append(scores, products), k)
            low, high = wide_low, wide_high

    def _may_reach(
        self, rows: np.ndarray, direction: np.ndarray, cosine: float
    ) -> np.ndarray:
        """The rows that single precision, with room for its rounding, does not show to be further off than `cosine`."""
        parts = (
            rows[start : start + _ROWS_IN_CACHE]
            for start in range(0, len(rows) + 1, _ROWS_IN_CACHE)
        )
        cosines = np.concatenate(
            [self.coarse.take(part, axis=0) @ direction for part in parts]
        )
        return rows[cosines >= cosine - (len(direction) + 4) * np.finfo(np.float32).eps]


def _depth_needed(cosine: float, trees: int, recall: float) -> int:
    """The longest prefix that a vector at this angle shares with the query in some tree, with probability `recall`."""
    same_bit = 1 - math.acos(min(max(cosine, -1 + 1e-9), 1 - 1e-9)) / math.pi
    return min(int(math.log(1 - (1 - recall) ** (1 / trees), same_bit)), _BITS)


def approximate_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float = 0.95,
    trees: int = 128,
    shard_size: int = 32_768,
    exclude_own: bool = True,
    seed: int = 0,
) -> DataFrame:
    """The `k` largest inner products found for each query, as (query_id, rank, vec_id, score).

    Both tables have `vec_id` and `embedding`. Every vector is indexed, in forests of about `shard_size` vectors, and
    each true neighbour is found with at least the probability `recall`. Scores are exact, in double precision, and
    ties go to the smaller id. With `exclude_own`, a query does not find the vector that has its id.

    Rows with a null id, and vectors that are null, zero or hold a null or non-finite component, take no part. Only
    vectors of equal dimension are compared. A repeated id counts once, with its least vector. A query that has fewer
    than `k` candidates gets them all.
    """
    if not 0 < recall < 1 or not 0 < trees <= _MAX_TREES:
        raise ValueError(
            f"recall must lie between 0 and 1, and trees from 1 to {_MAX_TREES}"
        )

    def usable(rows: DataFrame) -> DataFrame:
        typed = rows.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        ).dropna()
        return typed.filter(
            all_finite(F.col("embedding"))
            & F.exists("embedding", lambda component: component != 0)
        )

    def search(
        asked: np.ndarray, indexed: np.ndarray, count: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        return PrefixForest(indexed, trees, seed).search(asked, count, recall)

    return search_shards(
        usable(queries), usable(vectors), search, k, shard_size, exclude_own
    )
