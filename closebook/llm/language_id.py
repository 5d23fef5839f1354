"""Span-level language identification.

A word is a run of letters in a single script. Its candidate languages are those that used the script in training, and
each scores it with a character n-gram model. Viterbi decoding then finds the best language sequence for the whole
text, applying a penalty to every switch so that a single ambiguous word does not start a new span.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import (
    sizes_to_offsets,
    hash_character_ngrams,
    build_list_array,
    to_lowercase_code_points,
    get_parent_indices,
    find_run_offsets,
    slice_by_bytes,
)
from closebook.llm.frames import (
    in_hash_sample,
    count_by_group,
    get_temp_column_name,
    sanitize_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unicode scripts with their own class. Letters from all other scripts share one fallback class.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu "
    "Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana Han"
).split()
_NO_LETTER, _MARK, _OTHER_SCRIPT = range(3)
_NUM_SCRIPT_CLASSES = _OTHER_SCRIPT + 1 + len(SCRIPTS)

_NGRAM_SIZES = range(1, 6)
_HASH_BITS = 17
# A language is a candidate for the scripts that make up at least this fraction of its letters.
_MIN_SCRIPT_SHARE = 0.01
# Interpolation weight of the distribution pooled across all languages, used to smooth unseen n-grams.
_SMOOTHING = 0.01
# Decoding batch size, measured as bytes of text times the number of languages.
_WORKING_SET_SIZE = 16 << 20

_PREDICTION_SCHEMA = "lang_pred string, lang_score double, lang_spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log-probabilities and script usage, ordered by descending training frequency."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


class _Words(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    spellings: pa.DictionaryArray


def train_language_model(docs: DataFrame, max_examples: int = 4000) -> LanguageModel:
    """Train a model on `text` and `lang`, using a hash sample of about `max_examples` distinct texts per language.

    Rows with a null in either column are ignored. Raises ValueError for more than `MAX_LANGUAGES` languages.
    """
    labelled_df = (
        docs.filter(F.col("text").isNotNull())
        .select("lang", sanitize_text().alias("text"))
        .dropna()
    )
    doc_counts = count_by_group(
        docs.filter(F.col("lang").isNotNull()), "lang", MAX_LANGUAGES
    )
    if not doc_counts:
        return _build_model([], doc_counts)
    lang_doc_count = F.create_map(
        *(F.lit(value) for pair in doc_counts.items() for value in pair)
    )[F.col("lang")]
    sample_df = labelled_df.filter(
        in_hash_sample(max_examples, lang_doc_count, "text")
    ).distinct()
    scripts = _build_script_table()

    def count_features(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ngram_counts = np.zeros(1 << _HASH_BITS)
        letter_counts = np.zeros(_NUM_SCRIPT_CLASSES)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"])
        ):
            words = _extract_words(texts, scripts)
            letter_counts += np.bincount(
                words.script, words.length, _NUM_SCRIPT_CLASSES
            )
            word_counts = np.bincount(words.spellings.indices.to_numpy()).astype(float)
            for chunk, word_indices, ngram_hashes in _iter_ngram_hashes(
                words.spellings.dictionary
            ):
                np.add.at(ngram_counts, ngram_hashes, word_counts[chunk][word_indices])
        yield pa.record_batch(
            {
                "lang": [key[0].as_py()],
                "ngrams": [ngram_counts.tobytes()],
                "letters": [letter_counts],
            }
        )

    counts_df = sample_df.groupBy("lang").applyInArrow(
        count_features, "lang string, ngrams binary, letters array<double>"
    )
    return _build_model(counts_df.collect(), doc_counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add or replace three prediction columns, computed from each row's full `text` without a shuffle.

    - `lang_spans`: (start, end, lang) for each run of words in one language, in code points, end exclusive.
    - `lang_pred`: the language whose spans contain the most letters. Ties go to the most frequent training language.
    - `lang_score`: the fraction of the text's letters that are in those spans and in a script of that language.

    `switch_penalty` is the log-likelihood cost of switching language. Null texts, texts without letters and all texts
    scored by an empty model get `und`, a score of 0 and no spans. Texts in scripts that no language uses get the most
    frequent language and a score of 0.
    """
    # Broadcast plain values, since this module's classes cannot be broadcast. Their size is bounded by MAX_LANGUAGES.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vars(model), _build_script_table())
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_languages_udf(texts: pa.Array) -> pa.Array:
        model_fields, scripts = broadcast_model.value
        predict = partial(
            _predict_languages, LanguageModel(**model_fields), scripts, switch_penalty
        )
        chunk_bytes = _WORKING_SET_SIZE // max(len(model_fields["languages"]), 4)
        return pa.concat_arrays(
            [predict(texts[chunk]) for chunk in slice_by_bytes(texts, chunk_bytes)]
        )

    prediction_col = get_temp_column_name(docs, "languages")
    labelled_df = docs.withColumn(
        prediction_col,
        predict_languages_udf(
            sanitize_text() if model.uses_script.any() else F.lit("")
        ),
    )
    columns = {
        name: F.col(prediction_col)[name]
        for name in ("lang_pred", "lang_score", "lang_spans")
    }
    return labelled_df.withColumns(columns).drop(prediction_col)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the state for each column of `scores` that maximises its text's total score, minus `penalty` per switch.

    Decoding is vectorised across texts, one word per step. Texts are sorted by descending length, so the texts still
    active at any step form a prefix.
    """
    lengths = np.diff(offsets)
    text_indices = get_parent_indices(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = np.arange(len(text_indices)) - offsets[text_indices]
    step_offsets = sizes_to_offsets(np.bincount(steps))
    positions = step_offsets[steps] + length_ranks[text_indices]
    path_scores = np.empty_like(scores)
    path_scores[:, positions] = scores

    # Path scores are relative to the best state, from which switching to any other state costs `penalty`.
    boundaries = step_offsets.tolist()
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in zip(boundaries, boundaries[1:]):
        current = path_scores[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= current.max(axis=0)
        previous = current

    states = path_scores.argmax(axis=0)
    columns = np.arange(len(text_indices))
    for prev_start, start, end in zip(
        boundaries[-3::-1], boundaries[-2::-1], boundaries[::-1]
    ):
        next_states = states[start:end]
        prev_slice = slice(prev_start, prev_start + end - start)
        np.copyto(
            states[prev_slice],
            next_states,
            where=path_scores[next_states, columns[prev_slice]] >= -penalty,
        )
    return states[positions]


def _build_model(feature_counts: list, doc_counts: dict[str, int]) -> LanguageModel:
    feature_counts = sorted(
        (row for row in feature_counts if any(row.letters)),
        key=lambda row: (-doc_counts[row.lang], row.lang),
    )
    if not feature_counts:
        return LanguageModel(
            [UNDETERMINED],
            np.zeros((1, 1 << _HASH_BITS), np.float32),
            np.zeros((1, _NUM_SCRIPT_CLASSES), bool),
        )
    ngram_counts = np.array([np.frombuffer(row.ngrams) for row in feature_counts])
    letter_counts = np.array([row.letters for row in feature_counts])
    lang_probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    pooled_probs = (lang_probs.mean(axis=0) + 1 / lang_probs.shape[1]) / 2
    log_probabilities = np.log(
        (1 - _SMOOTHING) * lang_probs + _SMOOTHING * pooled_probs
    ).astype(np.float32)
    uses_script = letter_counts >= _MIN_SCRIPT_SHARE * letter_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        [row.lang for row in feature_counts], log_probabilities, uses_script
    )


@cache
def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script class, using the Unicode script ranges."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    patterns = [
        r"\p{M}+",
        r"\p{L}+",
        *(rf"(?V1)[\p{{Script={name}}}&&\p{{L}}]+" for name in SCRIPTS),
    ]
    table = np.full(len(all_chars), _NO_LETTER, np.uint8)
    for script_id, pattern in enumerate(patterns, _MARK):
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = script_id
    return table


def _extract_words(texts: pa.Array, scripts: np.ndarray) -> _Words:
    code_points, offsets = to_lowercase_code_points(texts, " ")
    script_ids = scripts[code_points]
    if (is_mark := script_ids == _MARK).any():
        # Combining marks inherit the script class of the preceding character.
        script_ids = script_ids[
            np.maximum.accumulate(np.where(is_mark, -1, np.arange(len(script_ids))))
        ]
    run_offsets = find_run_offsets(script_ids)
    is_word = script_ids[run_offsets[:-1]] != _NO_LETTER
    starts = run_offsets[:-1][is_word]
    lengths = np.diff(run_offsets)[is_word]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * code_points.itemsize),
        pa.py_buffer(code_points[script_ids != _NO_LETTER]),
    ]
    spellings = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_indices = get_parent_indices(np.searchsorted(starts, offsets))
    return _Words(
        text_indices,
        starts - offsets[text_indices],
        lengths,
        script_ids[starts],
        spellings,
    )


def _iter_ngram_hashes(
    vocabulary: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (chunk, word indices within the chunk, hashes) for each chunk of UTF-32 words and each n-gram size."""
    for chunk in slice_by_bytes(vocabulary):
        encoded_words = vocabulary[chunk].to_numpy(zero_copy_only=False)
        code_points = np.frombuffer(b"".join(encoded_words), "<u4")
        offsets = sizes_to_offsets(list(map(len, encoded_words))) // 4
        for word_indices, ngram_hashes in hash_character_ngrams(
            code_points, offsets, _NGRAM_SIZES, _HASH_BITS
        ):
            yield chunk, word_indices, ngram_hashes


def _score_words(model: LanguageModel, words: _Words) -> np.ndarray:
    """Return log-likelihoods by language and word. A language scores -inf for scripts used only by other languages."""
    vocab_indices = words.spellings.indices.to_numpy()
    scores = np.zeros(
        (len(model.languages), len(words.spellings.dictionary)), np.float32
    )
    for chunk, word_indices, ngram_hashes in _iter_ngram_hashes(
        words.spellings.dictionary
    ):
        for lang_scores, log_probabilities in zip(
            scores[:, chunk], model.log_probabilities
        ):
            lang_scores += np.bincount(
                word_indices, log_probabilities[ngram_hashes], len(lang_scores)
            )
    script_ids = np.zeros(scores.shape[1], np.intp)
    script_ids[vocab_indices] = words.script
    is_candidate = model.uses_script[:, script_ids]
    # Normalise the scores, since every letter was counted once per n-gram size.
    scores = np.where(is_candidate, scores / len(_NGRAM_SIZES), -np.inf)
    return np.where(is_candidate.any(axis=0), scores, 0).take(vocab_indices, axis=1)


def _predict_languages(
    model: LanguageModel, scripts: np.ndarray, penalty: float, texts: pa.Array
) -> pa.StructArray:
    words = _extract_words(texts, scripts)
    num_texts = len(texts)
    labels = pa.array([*model.languages, UNDETERMINED])
    lang_ids = viterbi_decode(
        _score_words(model, words),
        sizes_to_offsets(np.bincount(words.text, minlength=num_texts)),
        penalty,
    )

    run_offsets = find_run_offsets(words.text, lang_ids)
    first_words = run_offsets[:-1]
    last_words = run_offsets[1:] - 1
    span_fields = [
        words.start[first_words],
        words.start[last_words] + words.length[last_words],
        labels.take(lang_ids[first_words]),
    ]
    spans = pa.StructArray.from_arrays(span_fields, ["start", "end", "lang"])

    in_script_lengths = words.length * model.uses_script[lang_ids, words.script]
    letter_counts = np.bincount(
        words.text * len(labels) + lang_ids, in_script_lengths, num_texts * len(labels)
    ).reshape(num_texts, len(labels))
    total_letters = np.bincount(words.text, words.length, num_texts)
    columns = [
        labels.take(
            np.where(
                total_letters > 0, letter_counts.argmax(axis=1), len(model.languages)
            )
        ),
        letter_counts.max(axis=1) / np.maximum(total_letters, 1),
        build_list_array(
            sizes_to_offsets(np.bincount(words.text[first_words], minlength=num_texts)),
            spans,
        ),
    ]
    return pa.StructArray.from_arrays(
        columns, ["lang_pred", "lang_score", "lang_spans"]
    )
