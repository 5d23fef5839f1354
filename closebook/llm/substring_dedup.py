"""Substring deduplication: remove passages that already appear in an earlier document.

Each sliding window of words gets two Rabin-Karp hashes. One selects the shuffle bucket, and the other identifies the
window within that bucket. Each bucket groups its windows by hash and emits those that occur in an earlier document.
These duplicates are then located in each document's text and merged into maximal intervals.

Each task deduplicates its windows map-side and sends only the first occurrence to the window's bucket, so even a
passage shared by a third of the corpus does not cause skew. Windows are shuffled in packed blocks, at about nine bytes
per window. The bucket count scales with the corpus, which keeps the per-window collision probability near 1e-13 at any
size.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    build_list_array,
    get_parent_indices,
    concat_ranges,
    compute_rolling_hashes,
    find_run_offsets,
    mix_hash64,
    slice_by_bytes,
    split_words,
)
from closebook.llm.frames import get_temp_column_name, sanitize_text

# Windows per batch within a task, and the text size that puts about that many windows in a bucket.
_WINDOWS_AT_ONCE = 1 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20

_BLOCK_SCHEMA = "bucket long, settled boolean, hashes binary, doc_ids binary"
_REMOVAL_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(docs_df: DataFrame, window: int = 50) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared verbatim, always against the input texts. Whitespace following a
    removed passage is also removed, and the rest of the text is unchanged. Adds or replaces the columns `n_words` (the
    original word count), `n_removed` and `removed` (the maximal intervals as word offsets, end exclusive).

    All rows are preserved. Null texts and texts shorter than the window are unchanged. Passages repeated only within
    one document, or across rows with the same `doc_id`, are kept. Rows with a null `doc_id` are excluded from matching.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    duplicates_col = get_temp_column_name(docs_df, "repeated")
    result_col = get_temp_column_name(docs_df, "cut")

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def deduplicate_texts(texts: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_duplicate_windows(texts[chunk], duplicate_hashes[chunk], window)
                for chunk in slice_by_bytes(texts)
            ]
        )

    joined_df = docs_df.join(
        _find_duplicate_windows(docs_df, window).withColumnRenamed(
            "hashes", duplicates_col
        ),
        "doc_id",
        "left",
    )
    output_cols = {
        name: F.col(result_col)[name] for name in ("n_words", "n_removed", "removed")
    }
    return (
        joined_df.withColumn(
            result_col,
            deduplicate_texts(sanitize_text(), F.coalesce(duplicates_col, F.array())),
        )
        .withColumns(
            {"text": F.coalesce(F.col(result_col)["text"], "text"), **output_cols}
        )
        .drop(duplicates_col, result_col)
    )


def _find_duplicate_windows(docs_df: DataFrame, window: int) -> DataFrame:
    """Return, for each doc_id, the `hashes` of its windows that also occur in an earlier document."""
    texts_df = docs_df.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    total_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(total_bytes // _TEXT_BYTES_PER_BUCKET, 3 * num_partitions)
    blocks_df = texts_df.mapInArrow(
        partial(_build_window_blocks, window, buckets), _BLOCK_SCHEMA
    )
    duplicates_df = blocks_df.groupBy("bucket").applyInArrow(
        _find_bucket_duplicates, "doc_id long, hash long"
    )
    return duplicates_df.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def _hash_windows(
    words: TokenizedTexts, word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset in `words` and hash of each window that lies within a single text."""
    window_counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    return (
        get_parent_indices(sizes_to_offsets(window_counts)),
        starts,
        compute_rolling_hashes(word_hashes[words.codes], window)[starts],
    )


def _coalesce_batches(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate tuples of parallel arrays into batches large enough to sort efficiently."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk[0])
        if num_rows >= _WINDOWS_AT_ONCE:
            batch, buffer, num_rows = (
                [np.concatenate(arrays) for arrays in zip(*buffer)],
                [],
                0,
            )
            yield batch
    if num_rows:
        yield [np.concatenate(arrays) for arrays in zip(*buffer)]


def _split_first_and_duplicates(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one occurrence per hash in its earliest document, and of all occurrences in later documents."""
    order = np.argsort(hashes)
    run_offsets = find_run_offsets(hashes[order])
    ordered_ids = doc_ids[order]
    is_duplicate = ordered_ids > np.repeat(
        np.minimum.reduceat(ordered_ids, run_offsets[:-1]), np.diff(run_offsets)
    )
    first_idx = order[~is_duplicate]
    return first_idx[find_run_offsets(hashes[first_idx])[:-1]], order[is_duplicate]


def _build_window_blocks(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def hash_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = split_words(batch["text"])
        (text_idx, _, window_hashes), (_, _, bucket_hashes) = (
            _hash_windows(words, word_hashes, window)
            for word_hashes in words.hashes().T
        )
        return window_hashes, bucket_hashes, batch["doc_id"].to_numpy()[text_idx]

    hashed_chunks = (
        hash_batch(batch[chunk])
        for batch in batches
        for chunk in slice_by_bytes(batch["text"])
    )
    for hashes, bucket_hashes, doc_ids in _coalesce_batches(hashed_chunks):
        first_idx, duplicate_idx = _split_first_and_duplicates(hashes, doc_ids)
        yield _packed(
            hashes,
            doc_ids,
            first_idx,
            (bucket_hashes[first_idx] >> 24) % buckets,
            settled=False,
        )
        # Known duplicates pass through their bucket unchanged, so partition them by doc_id to avoid skew.
        yield _packed(
            hashes,
            doc_ids,
            duplicate_idx,
            mix_hash64(doc_ids[duplicate_idx].view(np.uint64)) % buckets,
            settled=True,
        )


def _packed(
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    indices: np.ndarray,
    bucket: np.ndarray,
    settled: bool,
) -> pa.RecordBatch:
    """Pack the selected windows into one block per bucket, preserving order so delta-encoded doc ids compress well."""
    sort_keys = np.sort(bucket.astype(np.int64) << 32 | indices)
    run_offsets = find_run_offsets(sort_keys >> 32)
    rows_by_bucket = [
        sort_keys[start:end] & 0xFFFFFFFF
        for start, end in zip(run_offsets, run_offsets[1:])
    ]
    compress = zstandard.ZstdCompressor(1).compress
    return pa.record_batch(
        {
            "bucket": sort_keys[run_offsets[:-1]] >> 32,
            "settled": np.full(len(rows_by_bucket), settled),
            "hashes": pa.array(
                [hashes[rows].tobytes() for rows in rows_by_bucket], pa.binary()
            ),
            "doc_ids": pa.array(
                [
                    compress(np.diff(doc_ids[rows], prepend=0))
                    for rows in rows_by_bucket
                ],
                pa.binary(),
            ),
        }
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for hashes, compressed_deltas, settled in zip(
            batch["hashes"], batch["doc_ids"], batch["settled"]
        ):
            doc_ids = np.frombuffer(
                zstandard.decompress(compressed_deltas.as_py()), np.int64
            ).cumsum()
            yield np.frombuffer(hashes.as_py(), np.int64), doc_ids, np.full(
                len(doc_ids), settled.as_py()
            )


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream a bucket and yield its duplicate windows, keeping only the smallest doc_id per hash as state."""
    seen_hashes = seen_ids = np.zeros(0, np.int64)
    for new_hashes, new_ids, is_known_duplicate in _coalesce_batches(
        _unpack_blocks(batches)
    ):
        hashes = np.append(seen_hashes, new_hashes[~is_known_duplicate])
        doc_ids = np.append(seen_ids, new_ids[~is_known_duplicate])
        first_idx, duplicate_idx = _split_first_and_duplicates(hashes, doc_ids)
        seen_hashes = hashes[first_idx]
        seen_ids = doc_ids[first_idx]
        yield pa.record_batch(
            {"doc_id": doc_ids[duplicate_idx], "hash": hashes[duplicate_idx]}
        )
        yield pa.record_batch(
            {
                "doc_id": new_ids[is_known_duplicate],
                "hash": new_hashes[is_known_duplicate],
            }
        )


def _remove_duplicate_windows(
    texts: pa.Array, duplicate_hashes: pa.ListArray, window: int
) -> pa.StructArray:
    """Remove each text's duplicate windows and return the counts, removed spans and new text (null if unchanged)."""
    words = split_words(texts)
    text_idx, window_starts, hashes = _hash_windows(words, words.hashes()[:, 0], window)
    duplicate_counts = duplicate_hashes.value_lengths().to_numpy()
    salts = mix_hash64(np.arange(len(texts), dtype=np.uint64))
    salted_duplicates = duplicate_hashes.flatten().to_numpy().view(
        np.uint64
    ) + np.repeat(salts, duplicate_counts)
    candidates = np.flatnonzero(duplicate_counts[text_idx])
    matches = candidates[
        np.isin(hashes[candidates] + salts[text_idx[candidates]], salted_duplicates)
    ]
    text_idx, window_starts = (
        text_idx[matches],
        window_starts[matches] - words.bounds[text_idx[matches]],
    )

    # Merge overlapping or adjacent windows into a single interval.
    run_offsets = find_run_offsets(
        text_idx, np.cumsum(np.diff(window_starts, prepend=0) > window)
    )
    text_idx = text_idx[run_offsets[:-1]]
    starts = window_starts[run_offsets[:-1]]
    ends = window_starts[run_offsets[1:] - 1] + window
    span_offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    deduped_texts = [
        (
            _remove_spans(texts[row].as_py(), starts[low:high], ends[low:high])
            if low < high
            else None
        )
        for row, (low, high) in enumerate(zip(span_offsets, span_offsets[1:]))
    ]
    columns = [
        np.diff(words.bounds),
        np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
        build_list_array(
            span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
        pa.array(deduped_texts, pa.string()),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_removed", "removed", "text"]
    )


def _remove_spans(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    raw = text.encode()
    byte_values = np.frombuffer(b" " + raw, np.uint8)
    is_whitespace = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(raw)
    )
    return b"".join(
        raw[low:high]
        for low, high in zip([0, *offsets[ends]], [*offsets[starts], len(raw)])
    ).decode()
