"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Sketch every text in one pass and reduce exact duplicates to one representative.
2. Bucket the representatives by band. A similar pair shares many buckets, so each document can skip its largest few
   and still find every match. This empties the buckets caused only by common boilerplate.
3. Make the smallest `doc_id` in each bucket its leader, and combine buckets with the same leader into a candidate
   group. Verify each member against the leader, which resolves most groups in linear time.
4. If a group still contains several clusters, verify the members outside the largest against the whole group.

Verification runs in tiles of bounded size and returns only the edges that merge clusters, so no single task has to
hold an arbitrarily large group or all of its pairs.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import build_list_array, slice_by_bytes
from closebook.llm.frames import broadcast_if_small, sanitize_text
from closebook.llm.prob_minhash import (
    compute_band_keys,
    probability_jaccard,
    extract_shingles,
    compute_signatures,
    compute_similarity_upper_bounds,
)
from closebook.operators.components import connected_components
from closebook.operators.tuning import join_group_aggregates
from closebook.session import staged, staging

# Approximate bytes of text per tile side. A fixed per-document overhead also bounds the number of documents.
_TILE_BYTES = 2 << 20
_DOCUMENT_BYTES = 8 << 10
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    `miss` is the maximum false negative probability for a pair exactly at `threshold`. More similar pairs are missed
    far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 64
    band_size: int = 4
    miss: float = 1e-6

    def spare_buckets(self) -> int:
        """Return the largest n such that a similar pair shares more than n buckets with probability >= 1 - `miss`."""
        collision_prob = self.threshold**self.band_size
        probabilities = (
            math.comb(self.bands, n)
            * collision_prob**n
            * (1 - collision_prob) ** (self.bands - n)
            for n in range(self.bands + 1)
        )
        max_skipped = (
            sum(
                cumulative_prob <= self.miss
                for cumulative_prob in accumulate(probabilities)
            )
            - 1
        )
        if max_skipped < 0:
            raise ValueError(
                "These bands would miss too many pairs at this threshold. Use more or shorter ones."
            )
        return max_skipped


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the cluster assignment (doc_id, class_id) for each row of `docs` (doc_id, text).

    Two documents are linked if the probability Jaccard similarity of their weighted shingles reaches the threshold.
    A cluster is a connected component of that graph, identified by its smallest `doc_id`. Case and whitespace are
    ignored. A text shorter than a shingle only matches its exact duplicates.

    Null texts and texts without words form singleton clusters. A null `doc_id` gets a null `class_id`. Rows that share
    a `doc_id` are treated as versions of one document, so their matches may be linked transitively.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    with ExitStack() as stack:

        def materialise(df: DataFrame) -> DataFrame:
            return stack.enter_context(staging(df, "near-duplicates"))

        schema = "doc_id long, fingerprint binary, size int, keys array<long>"
        sketches_df = materialise(
            texts.mapInArrow(partial(_compute_sketches, similarity), schema)
        )
        fingerprints_df = sketches_df.select("doc_id", "fingerprint").dropna()
        min_ids_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first")
        )
        non_canonical_df = join_group_aggregates(
            fingerprints_df.distinct(), min_ids_df, ["fingerprint"]
        ).filter(F.col("doc_id") != F.col("first"))
        exact_duplicates_df = broadcast_if_small(materialise(non_canonical_df))

        representatives_df = sketches_df.dropna(subset=fingerprints_df.columns).join(
            exact_duplicates_df, fingerprints_df.columns, "left_anti"
        )
        members_df = materialise(
            _build_candidate_groups(
                materialise(
                    _get_bucket_members(representatives_df, similarity.spare_buckets())
                )
            )
        )
        candidate_ids_df = materialise(
            members_df.select(
                F.explode(F.array("leader", "doc_id")).alias("doc_id")
            ).distinct()
        )
        find_edges = partial(
            _find_similarity_edges,
            similarity,
            materialise(
                texts.join(broadcast_if_small(candidate_ids_df), "doc_id", "left_semi")
            ),
        )

        clusters_df = connected_components(
            find_edges(_build_leader_candidates(members_df))
        )
        extra_edges_df = materialise(
            find_edges(
                materialise(_build_cross_cluster_candidates(members_df, clusters_df))
            )
        )
        if not extra_edges_df.isEmpty():
            clusters_df = connected_components(clusters_df.union(extra_edges_df))

        nodes_df = sketches_df.join(
            exact_duplicates_df, fingerprints_df.columns, "left"
        ).select("doc_id", F.coalesce("first", "doc_id").alias("node"))
        labelled_df = join_group_aggregates(nodes_df, clusters_df, ["node"], "left")
        return staged(
            labelled_df.select(
                "doc_id", F.coalesce("component", "node").alias("class_id")
            ),
            "classes",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs` to one row per cluster, keeping the smallest `doc_id` and all columns.

    Rows with a null `doc_id` are always kept.
    """
    by_document = cluster_near_duplicates(docs, similarity).dropna().groupBy("doc_id")
    doc_status_df = by_document.agg(
        (F.min("class_id") == F.col("doc_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    duplicates_df = staged(
        doc_status_df.filter(~F.col("stays") | (F.col("rows") > 1)), "duplicates"
    )
    retained_df = docs.join(
        broadcast_if_small(duplicates_df.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids_df = duplicates_df.filter("stays").select("doc_id")
    if repeated_ids_df.isEmpty():
        return retained_df
    return retained_df.union(
        docs.join(
            broadcast_if_small(repeated_ids_df), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], 1 << 19)
    ):
        shingles = extract_shingles(rows["text"], similarity.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(shingles, similarity.bands * similarity.band_size),
            similarity.bands,
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "fingerprint": pa.array(
                    map(shingles.fingerprint, range(len(rows))), pa.binary()
                ),
                "size": pc.binary_length(rows["text"]).cast(pa.int32()),
                "keys": build_list_array(
                    np.arange(len(rows) + 1) * similarity.bands, band_keys.ravel()
                ),
            }
        )


def _get_bucket_members(sketches_df: DataFrame, num_skipped: int) -> DataFrame:
    """Return (key, doc_id, size) for each document's shared buckets, excluding its `num_skipped` largest.

    All documents rank buckets the same way, so two that share more than `num_skipped` both keep the smallest of those.
    """
    entries_df = sketches_df.select(F.explode("keys").alias("key"), "doc_id", "size")
    bucket_sizes_df = (
        entries_df.groupBy("key")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    by_document = join_group_aggregates(entries_df, bucket_sizes_df, ["key"]).groupBy(
        "doc_id"
    )
    ranked_df = by_document.agg(
        F.sort_array(F.collect_set(F.struct("crowd", "key"))).alias("all"),
        F.max("size").alias("size"),
    )
    retained_keys = F.slice(
        F.col("all.key"), 1, F.greatest(F.size("all") - num_skipped, F.lit(0))
    )
    return ranked_df.select(F.explode(retained_keys).alias("key"), "doc_id", "size")


def _build_candidate_groups(buckets_df: DataFrame) -> DataFrame:
    """Return (leader, doc_id, size), pairing each document with its distinct bucket leaders other than itself."""
    with_leader_df = join_group_aggregates(
        buckets_df,
        buckets_df.groupBy("key").agg(F.min("doc_id").alias("leader")),
        ["key"],
    )
    return (
        with_leader_df.filter(F.col("doc_id") != F.col("leader"))
        .select("leader", "doc_id", "size")
        .distinct()
    )


def _build_leader_candidates(members_df: DataFrame) -> DataFrame:
    leaders_df = members_df.select(
        "leader", F.col("leader").alias("doc_id"), F.lit(0).alias("size")
    ).distinct()
    is_leader = F.col("doc_id") == F.col("leader")
    return members_df.unionByName(leaders_df).withColumns(
        {"label": F.col("doc_id"), "probe": is_leader, "target": ~is_leader}
    )


def _build_cross_cluster_candidates(
    members_df: DataFrame, clusters_df: DataFrame
) -> DataFrame:
    joined_df = join_group_aggregates(
        members_df, clusters_df.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    labelled_df = joined_df.select(
        *members_df.columns, F.coalesce("component", "doc_id").alias("label")
    )
    by_leader = labelled_df.groupBy("leader", "label").count().groupBy("leader")
    group_stats_df = by_leader.agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"),
        F.count("*").alias("classes"),
    )
    unresolved_df = join_group_aggregates(
        labelled_df, group_stats_df.filter(F.col("classes") > 1), ["leader"]
    )
    is_probe = F.col("label") != F.col("largest")
    return unresolved_df.select(
        *labelled_df.columns, is_probe.alias("probe"), F.lit(True).alias("target")
    )


def _find_similarity_edges(
    similarity: SimilarityConfig, texts: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return edges between cluster labels where a `probe` is similar to a `target` in the same candidate group.

    Each group's probes are hash-partitioned into grid rows and its targets into grid columns. Each tile of the grid is
    processed by a single task.
    """

    def count_partitions(side: str):
        return F.ceil(
            F.sum(F.when(F.col(side), F.col("size") + _DOCUMENT_BYTES)) / _TILE_BYTES
        )

    grids_df = entries.groupBy("leader").agg(
        count_partitions("probe").alias("rows"),
        count_partitions("target").alias("columns"),
    )
    num_rows = F.col("rows")
    num_columns = F.col("columns")
    tile = F.col("tile")
    row = F.pmod(F.xxhash64("doc_id"), num_rows)
    column = F.pmod(F.xxhash64("doc_id"), num_columns)
    probe_tiles = F.when(
        F.col("probe"), F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    ).otherwise(F.array())
    target_tiles = F.when(
        F.col("target"), F.sequence(column, num_rows * num_columns - 1, num_columns)
    ).otherwise(F.array())
    exploded_df = join_group_aggregates(entries, grids_df, ["leader"]).withColumn(
        "tile", F.explode(F.array_union(probe_tiles, target_tiles))
    )
    tile_members_df = exploded_df.select(
        "leader",
        "tile",
        "doc_id",
        "label",
        (F.col("probe") & (tile - tile % num_columns == row * num_columns)).alias(
            "probe"
        ),
        (F.col("target") & (tile % num_columns == column)).alias("target"),
    )
    # Rebalance so that the text join for a document in many tiles can be spread across several tasks.
    by_tile = (
        tile_members_df.hint("rebalance")
        .join(texts, "doc_id")
        .groupBy("leader", "tile")
    )
    return by_tile.applyInArrow(
        lambda members: _verify_candidates(similarity, members), "one long, other long"
    )


def _verify_candidates(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    shingles = extract_shingles(tile["text"].combine_chunks(), similarity.shingle_words)
    probes = np.flatnonzero(tile["probe"].to_numpy())
    targets = np.flatnonzero(tile["target"].to_numpy())
    labels = tile["label"].to_numpy().copy()
    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    edges = []
    for probe, upper_bounds in zip(
        probes, compute_similarity_upper_bounds(shingles, probes, targets)
    ):
        for target in targets[
            (upper_bounds >= threshold) & (labels[targets] != labels[probe])
        ]:
            if (
                labels[target] != labels[probe]
                and probability_jaccard(shingles, probe, target) >= threshold
            ):
                min_label, max_label = sorted(labels[[probe, target]])
                labels[labels == max_label] = min_label
                edges.append((min_label, max_label))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])
