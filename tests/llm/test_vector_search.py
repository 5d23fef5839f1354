import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm.cover_tree import (
    CoverTree,
    DualTreeSearch,
    exact_neighbours,
    quantise_vector,
)
from closebook.llm.prefix_forest import PrefixForest, approximate_neighbours
from closebook.llm.queries import forest_neighbours, read_table
from tests.llm.corpus import with_conflicting_columns

INVALID_VECTORS = [
    (901, None),
    (902, [1.0, None]),
    (903, [math.nan, 1.0]),
    (904, [1.0, -math.inf]),
    (None, [9.0, 9.0]),
]


def brute_force_knn(queries, vectors, k):
    """Return each query's top `k` neighbours by inner product as (query_id, rank, vec_id, score) tuples.

    `queries` and `vectors` are lists of (id, vector) pairs.
    """
    neighbours = []
    for query_id, query in queries:
        candidates = [
            (-np.dot(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id and len(vector) == len(query)
        ]
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def table(spark, rows, element_type="double"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


def make_clustered_vectors(rng, count):
    centres = rng.standard_normal((40, 16))
    return centres[rng.integers(0, 40, count)] + rng.standard_normal((count, 16)) / 30


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.random.default_rng(0).integers(-9, 9, (400, 3))
    tree = CoverTree(points)
    for node in range(len(tree.radius)):
        rows, children = tree.rows_of(node), tree.children_of(np.array([node]))
        assert np.linalg.norm(
            points[rows] - tree.centre[node], axis=1
        ).max() == pytest.approx(tree.radius[node])
        if tree.radius[node]:
            assert (
                np.concatenate([tree.rows_of(child) for child in children]).tolist()
                == rows.tolist()
            )
            distances = np.linalg.norm(
                tree.centre[children][:, None] - tree.centre[children], axis=2
            )
            assert (
                distances[np.triu_indices(len(children), 1)].min()
                > tree.radius[children].max()
            )


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 3), (2, 4), (5, 50), (32, 9), (3, 10**9)]
)
def test_dual_tree_search_is_exact_with_ties(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-spread, spread, (500, dimensions))
    queries = rng.integers(-spread, spread, (80, dimensions))
    actual = {
        query: rows.tolist() for query, rows, _ in DualTreeSearch(queries, vectors, 6)
    }
    assert actual == dict(
        enumerate(np.argsort(-(queries @ vectors.T), kind="stable")[:, :6].tolist())
    )


def test_both_indexes_prune_most_candidates_on_clustered_data():
    vectors = make_clustered_vectors(np.random.default_rng(0), 4000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_search = DualTreeSearch(vectors[:200], vectors, 5)
    forest = PrefixForest(vectors, 32, 0)
    expected = {(query, row) for query, rows, _ in exact_search for row in rows}
    actual = {
        (query, row)
        for query, rows, _ in forest.search(vectors[:200], 5, 0.95)
        for row in rows
    }
    assert len(expected & actual) >= 0.95 * len(expected)
    assert max(exact_search.compared, forest.scored) < 0.1 * 200 * 4000


def test_exact_neighbours_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, [3, 3, 3, 3] if vec_id % 3 == 0 else rng.integers(-3, 4, 4).tolist())
        for vec_id in range(-20, 280)
    ]
    vectors_df = table(spark, rows + rows[:9] + [(999, [2**40] * 4)], "long")
    actual_df = exact_neighbours(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 5, shard_size=100
    )
    assert sorted(actual_df.collect()) == brute_force_knn(rows[::2], rows, 5)


def test_forest_recall_on_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(2)
    rows = list(
        enumerate(
            (rng.standard_normal((1500, 24)) * rng.uniform(0.2, 3, (1500, 1))).tolist()
        )
    )
    vectors_df = table(spark, rows)
    actual = approximate_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 10, shard_size=600
    ).collect()
    assert recall(actual, brute_force_knn(rows[::20], rows, 10)) >= 0.95
    assert [row.score for row in actual] == pytest.approx(
        [np.dot(rows[row[0]][1], rows[row[2]][1]) for row in actual], 1e-12
    )


def test_forest_recall_on_sample_data(spark, sample):
    rows = (
        read_table(spark, str(sample), "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_knn([row for row in rows if row[0] % 20 == 0], rows, 20)
    actual_df = forest_neighbours(spark, str(sample))
    assert recall(actual_df.collect(), expected) >= 0.95


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.5]),
        (2, [0.25, 1.0]),
        (3, [0.25, 1.0]),
        (4, [-1.0, -0.5]),
        (5, [1.0, 2.0, 3.0]),
    ]
    zero_norm_rows = [(6, [0.0, 0.0]), (7, []), (8, [])]
    vectors_df = table(
        spark,
        valid_rows
        + valid_rows[:2]
        + [(1, [7.0, 7.0])]
        + zero_norm_rows
        + INVALID_VECTORS,
    )
    assert sorted(
        approximate_neighbours(vectors_df, vectors_df, 20).collect()
    ) == brute_force_knn(valid_rows, valid_rows, 20)
    assert sorted(
        exact_neighbours(vectors_df, vectors_df, 20).collect()
    ) == brute_force_knn(valid_rows + zero_norm_rows, valid_rows + zero_norm_rows, 20)
    for search in (approximate_neighbours, exact_neighbours):
        assert (
            search(vectors_df, vectors_df.limit(0), 3).isEmpty()
            and search(vectors_df.limit(0), vectors_df, 3).isEmpty()
        )


def test_forest_breaks_ties_by_lowest_row_index():
    vectors = np.tile(np.random.default_rng(3).standard_normal(37), (500, 1))
    assert [
        rows.tolist()
        for _, rows, _ in PrefixForest(vectors, 8, 0).search(vectors[:1], 4, 0.9)
    ] == [[0, 1, 2, 3]]


def test_quantise_vector_rounds_down(spark):
    quantised_df = table(
        spark, [(1, [-0.001, 0.999, 1.0]), *INVALID_VECTORS[:4]], "float"
    ).select(quantise_vector(F.col("embedding"), 256))
    assert [row[0] for row in quantised_df.collect()] == [
        [-1, 255, 256],
        None,
        None,
        None,
        None,
    ]
