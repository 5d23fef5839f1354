"""Exact maximum inner product search (MIPS) by dual-tree traversal of query and data cover trees.

Based on Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006), and Curtin and Ram, "Dual-tree Fast Exact
Max-kernel Search" (2014). For a query node with centre q and covering radius a, and a data node with centre p and
radius b, the score of any descendant pair is at most q.p + a|p| + b|q| + ab. The node pair is pruned if this bound is
below the lowest k-th score among the node's queries. The benefit depends on the data: pruning skips most of the work
for clustered vectors, but little for vectors spread uniformly over many dimensions.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import concat_ranges
from closebook.llm.vector_search import all_finite, select_top_k, search_shards

# The covering distance shrinks by this factor from one level to the next.
_BASE = 1.3
# Bounds are computed in floating point, so they are relaxed by this fraction of the maximum possible score.
_TOLERANCE = 1e-9


class CoverTree:
    """An array-backed cover tree. Node 0 is the root, and each node spans a range of `order` starting with its centre.

    A node's first child has the same centre. Its children cover their rows within the next power of the base below its
    radius, and their centres are separated by more than that. A leaf has radius 0 and holds identical rows, in order.
    """

    def __init__(self, rows: np.ndarray):
        self.points = rows.astype(float)
        self.order = np.arange(len(rows))
        spans = [(0, len(rows))]
        radii = []
        first_children = []
        for start, size in spans:
            first_children.append(len(spans))
            radii.append(self._split(start, size, spans) if size > 1 else 0.0)
        self.start, self.size = np.array(spans).T
        self.radius = np.array(radii)
        self.first_child = np.array(first_children)
        self.child_count = np.diff(self.first_child, append=len(spans))
        self.centre = self.points[self.order[self.start]]
        self.length = np.linalg.norm(self.centre, axis=1)

    def rows_of(self, node: int) -> np.ndarray:
        return self.order[self.start[node] : self.start[node] + self.size[node]]

    def children_of(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def _split(self, start: int, size: int, spans: list[tuple[int, int]]) -> float:
        """Append a node's children to `spans`, and return its radius."""
        uncovered = self.order[start : start + size].copy()
        distances = self._distances_from_first(uncovered)
        radius = distances.max()
        if radius == 0:
            return radius
        cover_distance = _BASE ** math.ceil(math.log(radius, _BASE) - 1 - _TOLERANCE)
        while len(uncovered):
            covered = uncovered[distances <= cover_distance]
            uncovered = uncovered[distances > cover_distance]
            self.order[start : start + len(covered)] = covered
            spans.append((start, len(covered)))
            start += len(covered)
            distances = self._distances_from_first(uncovered)
        return radius

    def _distances_from_first(self, rows: np.ndarray) -> np.ndarray:
        deltas = self.points.take(rows, axis=0) - self.points[rows[:1]]
        return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


class DualTreeSearch:
    """An iterable of (query index, top-`k` row indices, scores). `compared` counts the node pairs scored."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, k: int):
        self.queries = queries
        self.vectors = vectors
        self.k = k
        self.query_tree = CoverTree(queries)
        self.data_tree = CoverTree(vectors)
        self.longest = self.data_tree.length.max()
        self.kth_scores = np.full(len(queries), -np.inf)
        self.compared = 0

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            nodes = self._narrow(query_node, nodes)
            if self.query_tree.radius[query_node] > 0:
                stack.extend(
                    (child, nodes)
                    for child in self.query_tree.children_of(np.array([query_node]))
                )
                continue
            query_rows, data_tree = self.query_tree.rows_of(query_node), self.data_tree
            rows = data_tree.order[
                concat_ranges(
                    data_tree.start[nodes], np.minimum(data_tree.size[nodes], self.k)
                )
            ]
            top_k = select_top_k(
                rows,
                np.einsum("ij,j->i", self.vectors[rows], self.queries[query_rows[0]]),
                self.k,
            )
            yield from ((query, *top_k) for query in query_rows)

    def _narrow(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Expand data nodes until none exceeds the query node's radius, pruning those that cannot reach the top k."""
        data_tree = self.data_tree
        query_rows = self.query_tree.rows_of(query_node)
        centre = self.query_tree.centre[query_node]
        radius = self.query_tree.radius[query_node]
        max_query_norm = self.query_tree.length[query_node] + radius
        candidates, scores = nodes[:0], np.zeros(0)
        while len(nodes):
            self.compared += len(nodes)
            nodes, scores = np.append(candidates, nodes), np.append(
                scores, data_tree.centre.take(nodes, axis=0) @ centre
            )
            if len(nodes) >= self.k:
                # Disjoint nodes have distinct centre rows, so any k of them give a lower bound on the k-th score.
                top_centres = data_tree.centre[
                    nodes[np.argpartition(scores, -self.k)[-self.k :]]
                ]
                lower_bounds = (self.query_tree.points[query_rows] @ top_centres.T).min(
                    axis=1
                )
                self.kth_scores[query_rows] = np.maximum(
                    self.kth_scores[query_rows], lower_bounds
                )
            upper_bounds = (
                scores
                + radius * data_tree.length[nodes]
                + max_query_norm * data_tree.radius[nodes]
            )
            is_viable = (
                upper_bounds
                >= self.kth_scores[query_rows].min()
                - _TOLERANCE * max_query_norm * self.longest
            )
            should_expand = data_tree.radius[nodes] > radius
            candidates = nodes[is_viable & ~should_expand]
            scores = scores[is_viable & ~should_expand]
            nodes = data_tree.children_of(nodes[is_viable & should_expand])
        return candidates


def quantise_vector(vector: Column, scale: int) -> Column:
    """Quantise each component x to the integer floor(scale * x). Return null unless all components are finite."""
    return F.when(
        all_finite(vector),
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def exact_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 16_384,
    exclude_own: bool = True,
) -> DataFrame:
    """Return each query's top `k` inner products as (query_id, rank, vec_id, score), breaking ties by smallest id.

    Both inputs need `vec_id` and `embedding` columns. Scores are longs if both hold integers, and doubles otherwise.
    Each tree indexes about `shard_size` vectors. `exclude_own` excludes self-matches (the vector with the query's id).

    Rows with a null id are dropped, as are vectors that are null, contain a null or non-finite component, or whose
    squared norm would overflow. Only vectors of equal dimension are compared. Rows are deduplicated by id, keeping the
    smallest vector. If a query has fewer than `k` candidates, all of them are returned.
    """
    is_integral = all(
        df.schema["embedding"].dataType.simpleString().endswith("int>")
        for df in (queries, vectors)
    )
    dtype, max_squared_norm = ("long", 9.2e18) if is_integral else ("double", 1e300)

    def filter_valid(rows: DataFrame) -> DataFrame:
        typed_df = rows.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{dtype}>")
        ).dropna()
        # Nulls propagate through the sum and Spark orders NaN above every number, so this filter drops both.
        return typed_df.filter(
            F.aggregate(
                "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
            )
            < max_squared_norm
        )

    return search_shards(
        filter_valid(queries),
        filter_valid(vectors),
        DualTreeSearch,
        k,
        shard_size,
        exclude_own,
    )
