"""Queries that run the corpus operators with production settings, given a Spark session and a corpus folder.

The folder contains `documents`, `labels`, `embeddings` and `pages` as `<name>.parquet` and is never modified. Queries
return digests in place of texts or token ids, so results are small enough to store and compare across runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.cover_tree import exact_neighbours, quantise_vector
from closebook.llm.frames import WORD_PATTERN, sanitize_text
from closebook.llm.language_id import identify_languages, train_language_model
from closebook.llm.mixing import MixConfig, plan_mix
from closebook.llm.near_duplicates import cluster_near_duplicates
from closebook.llm.packing import pack_documents
from closebook.llm.prefix_forest import approximate_neighbours
from closebook.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from closebook.llm.substring_dedup import remove_repeated_passages
from closebook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from closebook.llm.warc import read_warc, resolve_revisits, write_warc
from closebook.queries import RUN_TIME
from closebook.session import new_scratch_path, staged

MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def get_default_tokenizer_path() -> str:
    """Return the URI of the word-level BPE vocabulary in the local `TOKENIZER_DIR` directory."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], 'word_bpe_49k.json').absolute()}"


def fit_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    return train_toxicity_model(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "labels").filter(~held_out()),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the toxicity score and predicted label for each document."""
    scored_df = score_toxicity(
        read_table(spark, folder, "documents"), fit_toxicity_model(spark, folder)
    )
    score = F.col("toxicity")
    prediction = (score >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        score.alias("score"),
        prediction.alias("predicted"),
    )


def forest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th embedding, using the prefix forest."""
    vectors_df = read_table(spark, folder, "embeddings")
    return approximate_neighbours(
        vectors_df.filter(F.col("vec_id") % 20 == 0), vectors_df, k=20
    )


def quantised_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top 5 neighbours by inner product for every 50th embedding, quantised to steps of 1/256."""
    vectors_df = read_table(spark, folder, "embeddings").withColumn(
        "embedding", quantise_vector(F.col("embedding"), 256)
    )
    return exact_neighbours(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages, returning each document's removed word count and the SHA-256 of its space-joined remaining words."""
    remaining_text = F.array_join(
        F.regexp_extract_all(sanitize_text(), F.lit(WORD_PATTERN), 0), " "
    )
    deduped_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=50
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's findings as `kind:start:end`, plus counts and a digest of the regex-based findings."""
    docs_df = read_table(spark, folder, "documents")
    scanned_df = find_secrets(
        docs_df, train_randomness_model(generate_training_samples(docs_df))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding["kind"], finding["start"], finding["end"]
                ),
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_findings(filter_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files in shared scratch storage, then read back each page's record metadata."""
    warc_path = new_scratch_path(spark, "warc")
    write_warc(
        read_table(spark, folder, "pages"), warc_path, RUN_TIME, min_revisit_bytes=1000
    )
    pages_df = resolve_revisits(
        staged(read_warc(spark, warc_path, payloads=False), "warc-index")
    )
    digest = F.col("payload_sha1").alias("payload_digest")
    refers_to = F.col("original").alias("refers_to")
    return pages_df.select("page_id", "payload_bytes", digest, "record_type", refers_to)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_table(spark, folder, "documents"), MIX_CONFIG).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's dominant language, the fraction of text in that language, and its language span count."""
    docs_df = read_table(spark, folder, "documents")
    labelled_df = identify_languages(
        docs_df, train_language_model(docs_df.filter(~held_out()))
    )
    metric_cols = [
        F.col("lang_score").alias("score"),
        F.size("lang_spans").alias("n_spans"),
    ]
    return labelled_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", *metric_cols
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative to keep."""
    clusters_df = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters_df.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and the CRC-32 of its token ids."""
    chunks_df = pack_documents(
        read_table(spark, folder, "documents"),
        tokenizer_file or get_default_tokenizer_path(),
        EOS_TOKEN_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
