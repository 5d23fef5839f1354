"""Sharded vector search that scales an in-memory index to a table of any size.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard and
runs one block of queries against it, then Spark merges each query's top-k results across shards. Partitioning is by
id, so duplicate vectors do not cause skew.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.arrays import find_run_offsets

# Takes (queries, vectors, k) and yields (query row index, top-k vector row indices, scores).
SearchFn = Callable[
    [np.ndarray, np.ndarray, int], Iterable[tuple[int, np.ndarray, np.ndarray]]
]


def all_finite(vector: Column) -> Column:
    """Return false if the vector is null or contains a null, an infinity or NaN."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component.cast("double")) < math.inf),
        F.lit(False),
    )


def select_top_k(
    indices: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` row indices and their scores, by descending score with ties broken by lowest index."""
    if len(indices) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        indices = indices[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((indices, -scores))[:k]
    return indices[order], scores[order]


def search_shards(
    queries: DataFrame,
    vectors: DataFrame,
    search_fn: SearchFn,
    k: int,
    shard_size: int,
    exclude_self: bool,
) -> DataFrame:
    """Return each query's top `k` as (query_id, rank, vec_id, score). Inputs need `vec_id` and a valid `embedding`."""
    if k < 1:
        raise ValueError("k must be at least 1")
    num_shards = vectors.count() // shard_size + 1
    num_blocks = max(
        queries.count() // shard_size + 1,
        vectors.sparkSession.sparkContext.defaultParallelism // num_shards,
    )
    score_type = vectors.schema["embedding"].dataType.elementType.simpleString()

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.select(
            "vec_id",
            "embedding",
            F.size("embedding").alias("dimensions"),
            F.lit(bucket_col == "block").alias("is_query"),
            F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
            .cast("int")
            .alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        )

    def search_group(group: pa.Table) -> pa.Table:
        query_ids, query_matrix = _build_embedding_matrix(
            group.filter(group["is_query"])
        )
        vector_ids, vector_matrix = _build_embedding_matrix(
            group.filter(pc.invert(group["is_query"]))
        )
        results = [(query_ids[:0], vector_ids[:0], np.zeros(0, vector_matrix.dtype))]
        if len(query_matrix) and len(vector_matrix):
            for query_index, indices, scores in search_fn(
                query_matrix, vector_matrix, k + exclude_self
            ):
                results.append(
                    (
                        np.full(len(indices), query_ids[query_index]),
                        vector_ids[indices],
                        scores,
                    )
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    bucketed = bucket_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).unionByName(
        bucket_and_replicate(queries, "block", num_blocks, "shard", num_shards)
    )
    matches = bucketed.groupBy("dimensions", "shard", "block").applyInArrow(
        search_group, f"query_id long, vec_id long, score {score_type}"
    )
    if exclude_self:
        matches = matches.filter(F.col("query_id") != F.col("vec_id"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _build_embedding_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their embeddings, keeping the lexicographically smallest vector per id."""
    ids = table["vec_id"].to_numpy()
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    matrix = components.reshape(len(ids), len(components) // max(len(ids), 1))
    order = np.argsort(ids)
    run_offsets = find_run_offsets(ids[order])
    if len(run_offsets) <= len(ids):
        order = np.lexsort((*matrix.T[::-1], ids))[run_offsets[:-1]]
    return ids[order], matrix[order]
