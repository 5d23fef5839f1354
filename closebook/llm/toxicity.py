"""Toxicity scoring with a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Spark computes the document frequency of each hashed n-gram
in toxic and clean texts. N-grams whose frequencies differ significantly are selected as features, scaled by their
log-count ratios and used to fit a logistic regression. The scaling weakens regularisation for features that naive
Bayes already finds informative.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.llm.arrays import (
    sizes_to_offsets,
    hash_character_ngrams,
    build_list_array,
    to_lowercase_code_points,
    get_parent_indices,
    concat_ranges,
    slice_by_bytes,
    split_words,
    count_values,
)
from closebook.llm.frames import broadcast_if_small, in_hash_sample, sanitize_text
from closebook.session import staging

_NGRAM_SIZES = range(3, 9)
_HASH_BITS = 22
_OUTER_PUNCTUATION = ".,;:!?\"'()[]"
# Normalise n-gram counts to a rate per this many words, so long texts do not accumulate extreme scores by chance.
_RATE_WORDS = 160
# Critical value of the G statistic at p = 0.0001.
_G_TEST_THRESHOLD = 15.1
_EXAMPLES_PER_TASK = 4000
_EXAMPLE_SCHEMA = StructType().add("label", "double").add("features", VectorUDT())


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the selected n-grams, their log-count ratios and their fitted weights."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 16_384,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model to `docs` (doc_id, text) and `labels` (doc_id, toxic), where any non-zero label means toxic.

    Training uses a hash sample of about `max_examples` labelled rows, so the corpus is scanned once and not shuffled.
    Null labels and labels without a document are ignored, and examples are deduplicated by text and label. If either
    class is missing, the model always predicts the smoothed fraction of toxic examples, or 1/3 with no examples at all.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    with staging(
        valid_labels.filter(
            in_hash_sample(max_examples, valid_labels.count(), "doc_id")
        ).distinct(),
        "labels",
    ) as sample:
        texts = docs.select("doc_id", sanitize_text().alias("text")).join(
            broadcast_if_small(sample), "doc_id"
        )
        with staging(texts.select("text", "toxic").distinct(), "examples") as examples:
            return _fit(examples, max_features, penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `toxicity` column with a score from 0 to 1. Requires no shuffle.

    Each row is scored independently on its full `text`. Null or empty text is scored from the intercept alone.
    """
    return docs.withColumn("toxicity", _predict_toxicity(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.filter(_predict_toxicity(model) < threshold)


def _predict_toxicity(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_index = _build_feature_index(model.ngrams)
        scaled_weights = model.ratios * model.weights
        for batch in batches:
            margins = np.full(len(batch), model.intercept)
            for chunk in slice_by_bytes(batch):
                text_ids, feature_ids, rates = _extract_features(
                    batch[chunk], feature_index
                )
                margins[chunk] += np.bincount(
                    text_ids,
                    rates * scaled_weights[feature_ids],
                    chunk.stop - chunk.start,
                )
            yield pa.array(0.5 + 0.5 * np.tanh(margins / 2))

    return toxicity(sanitize_text())


def _fit(examples: DataFrame, max_features: int, penalty: float) -> ToxicityModel:
    num_examples, num_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    examples = examples.coalesce(num_examples // _EXAMPLES_PER_TASK + 1)
    features = (
        _select_ngram_features(examples, max_features)
        if 0 < num_toxic < num_examples
        else []
    )
    ngrams = np.array([row.ngram for row in features], np.intp)
    ratios = np.array([row.ratio for row in features])
    if not features:
        return ToxicityModel(
            ngrams,
            ratios,
            np.zeros(0),
            math.log((num_toxic + 1) / (num_examples - num_toxic + 2)),
        )
    # Standardising the features would undo their scaling.
    regression = LogisticRegression(
        regParam=penalty / num_examples, standardization=False, maxIter=60, tol=1e-5
    )
    model = regression.fit(
        examples.mapInArrow(
            partial(_build_scaled_examples, ngrams, ratios), _EXAMPLE_SCHEMA
        )
    )
    return ToxicityModel(ngrams, ratios, model.coefficients.toArray(), model.intercept)


def _select_ngram_features(examples: DataFrame, max_features: int) -> list:
    """Return (ngram, ratio) rows for the most discriminative n-grams, ranked by G statistic."""
    partial_counts = examples.mapInArrow(
        _count_ngrams, "ngram long, clean int, toxic int"
    )
    merged_counts = partial_counts.groupBy("ngram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    with staging(merged_counts, "ngrams") as counts:
        total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
        if not total_clean or not total_toxic:
            return []
        toxic_fraction = total_toxic / (total_clean + total_toxic)
        clean, toxic = F.col("clean"), F.col("toxic")

        def g_test_term(count: Column, expected_fraction: float) -> Column:
            return F.when(
                count > 0,
                2 * count * F.log(count / ((clean + toxic) * expected_fraction)),
            ).otherwise(0)

        # Smooth with one pseudocount split in proportion to class size, so an unseen n-gram has a log ratio of 0.
        log_ratio = F.log(toxic / toxic_fraction + 1) - F.log(
            clean / (1 - toxic_fraction) + 1
        )
        g_stat = g_test_term(toxic, toxic_fraction) + g_test_term(
            clean, 1 - toxic_fraction
        )
        top_ngrams = (
            counts.filter(g_stat > _G_TEST_THRESHOLD)
            .orderBy(g_stat.desc(), "ngram")
            .limit(max_features)
        )
        return top_ngrams.select("ngram", log_ratio.alias("ratio")).collect()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    identity_index = np.arange(1 << _HASH_BITS, dtype=np.int32)
    counts = np.zeros(2 << _HASH_BITS, np.int32)
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for chunk in slice_by_bytes(batch["text"], 1 << 19):
            text_ids, ngrams, _ = _extract_features(
                batch["text"][chunk], identity_index
            )
            np.add.at(counts, 2 * ngrams + is_toxic[chunk][text_ids], np.int32(1))
    seen = np.flatnonzero(counts[::2] + counts[1::2])
    yield pa.record_batch(
        {"ngram": seen, "clean": counts[2 * seen], "toxic": counts[2 * seen + 1]}
    )


def _build_scaled_examples(
    ngrams: np.ndarray, ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of labels and scaled sparse feature vectors in MLlib's struct representation."""
    feature_index = _build_feature_index(ngrams)
    for rows in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    ):
        text_ids, feature_ids, rates = _extract_features(rows["text"], feature_index)
        offsets = sizes_to_offsets(np.bincount(text_ids, minlength=len(rows)))
        fields = {
            "type": pa.array(np.zeros(len(rows), np.int8)),
            "size": pa.array(np.full(len(rows), len(ngrams), np.int32)),
            "indices": build_list_array(offsets, feature_ids.astype(np.int32)),
            "values": build_list_array(offsets, rates * ratios[feature_ids]),
        }
        vectors = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        yield pa.record_batch(
            {"label": rows["toxic"].cast(pa.float64()), "features": vectors}
        )


def _build_feature_index(ngrams: np.ndarray) -> np.ndarray:
    """Build a lookup array from each hash to its position in `ngrams`, or -1 if absent."""
    feature_index = np.full(1 << _HASH_BITS, -1, np.int32)
    feature_index[ngrams] = np.arange(len(ngrams))
    return feature_index


def _extract_features(
    texts: pa.Array, feature_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, feature id, square root of rate) arrays, sorted by text and feature."""
    words = split_words(texts)
    vocabulary = pc.utf8_trim(words.vocabulary, _OUTER_PUNCTUATION)
    word_feature_pairs = []
    for chunk in slice_by_bytes(vocabulary):
        for word_ids, ngrams in hash_character_ngrams(
            *to_lowercase_code_points(vocabulary[chunk]), _NGRAM_SIZES, _HASH_BITS
        ):
            feature_ids = feature_index[ngrams]
            matches = np.flatnonzero(feature_ids >= 0)
            word_feature_pairs.append(
                word_ids[matches].astype(np.int64) + chunk.start << _HASH_BITS
                | feature_ids[matches]
            )
    word_ids, feature_ids = _unpack_pairs(np.sort(np.concatenate(word_feature_pairs)))
    features_per_word = np.bincount(word_ids, minlength=len(vocabulary))
    feature_positions = concat_ranges(
        sizes_to_offsets(features_per_word)[words.codes], features_per_word[words.codes]
    )
    parent_indices = np.repeat(
        get_parent_indices(words.bounds).astype(np.int64),
        features_per_word[words.codes],
    )
    text_feature_pairs, counts = count_values(
        parent_indices << _HASH_BITS | feature_ids[feature_positions]
    )
    text_ids, feature_ids = _unpack_pairs(text_feature_pairs)
    return (
        text_ids,
        feature_ids,
        np.sqrt(counts / (1 + np.diff(words.bounds)[text_ids] / _RATE_WORDS)),
    )


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> _HASH_BITS, pairs & (1 << _HASH_BITS) - 1
