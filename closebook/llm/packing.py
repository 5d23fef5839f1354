"""Pack tokenised documents into training sequences with little padding and few splits.

Each document is split only into full-length pieces and a remainder. Spark counts the pieces by length, column
generation turns that histogram into layouts, and each piece's rank within its length determines its sequence and
offset. Texts are tokenised once and their token ids are shuffled once.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.cutting_stock import SequenceLayout, plan_layouts
from closebook.llm.frames import sanitize_text
from closebook.llm.lookups import create_lookup_table
from closebook.llm.tokens import ID_BYTES, encode_token_ids
from closebook.session import staged

# Pieces of each length are ranked in salted buckets (lanes) of about this size, to avoid skew on common lengths.
_LANE_PIECES = 256
_MAX_LANES = 1 << 16


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    max_padding: float = 0.005,
) -> DataFrame:
    """Pack all tokens of `docs` (doc_id, text) into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` and `length` within the document, `doc_tokens`, `sequence_id`
    (contiguous from 0), `offset` within the sequence, and `ids` as little-endian 32-bit integers.

    Some lengths pack poorly, such as a corpus of documents just over half a sequence long. If the padding fraction
    exceeds `max_padding`, the layouts with the most padding are discarded, and their pieces are concatenated and split
    at sequence boundaries. Set `max_padding=1` to disable this fallback.

    Each document ends in `eos_id`, so a null or empty text yields just that token. Duplicate rows and rows with a null
    `doc_id` are packed like any other. Other columns are dropped. The result is deterministic for the same rows,
    regardless of partitioning or row order.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    tokens_df = docs.select(
        "doc_id",
        encode_token_ids(spark, sanitize_text(), tokenizer_file, eos_id).alias("ids"),
    )
    unsplit_df = tokens_df.withColumns(
        {"doc_tokens": _count_tokens("ids"), "start": F.lit(0).cast("long")}
    )
    split_df = _split_at_capacity(
        unsplit_df.withColumn("position", F.col("start")), capacity
    ).drop("position")
    # Include the tokens in the hash so pieces with duplicate or null ids are distributed and ordered like any others.
    pieces_df = staged(
        split_df.withColumn("draw", F.xxhash64("doc_id", "start", "ids")),
        "pieces",
        "zstd",
    )

    histogram = dict(pieces_df.groupBy("length").count().collect())
    # There are only a few layouts per length, so the size of this table is bounded by the capacity.
    runs_df = create_lookup_table(
        spark,
        _build_placement_runs(plan_layouts(histogram, capacity), capacity, max_padding),
        "length long, first_rank long, count long, first_position long, stride long",
    )
    index_in_run = F.col("rank") - F.col("first_rank")
    matched_df = (
        _rank_within_length(pieces_df, histogram)
        .join(F.broadcast(runs_df), "length")
        .filter((index_in_run >= 0) & (index_in_run < F.col("count")))
    )
    packed_df = _split_at_capacity(
        matched_df.withColumn(
            "position", F.col("first_position") + index_in_run * F.col("stride")
        ),
        capacity,
    )
    placement_cols = [
        F.expr(f"position div {capacity}").alias("sequence_id"),
        (F.col("position") % capacity).alias("offset"),
    ]
    return packed_df.select(
        "doc_id", "start", "length", "doc_tokens", *placement_cols, "ids"
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into (sequence_id, tokens, offsets, ids), ready for a data loader.

    `offsets` holds the start of each piece. `ids` is padded to `capacity`, unless `tokens` is a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    num_bytes = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(capacity)
        .cast("int")
        * ID_BYTES
    )
    padded_ids = F.rpad(ids, num_bytes, F.lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences_df.select(
        "sequence_id",
        "tokens",
        F.col("parts.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _count_tokens(ids: Column | str) -> Column:
    return (F.length(ids) / ID_BYTES).cast("long")


def _split_at_capacity(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Split pieces wherever their running `position` crosses a multiple of `capacity`."""
    sequence_offset = F.col("position") % capacity

    def slice_piece(boundary: Column) -> Column:
        slice_start = F.greatest(boundary, F.lit(0))
        ids = F.substr(
            "ids",
            (slice_start * ID_BYTES + 1).cast("int"),
            ((boundary + capacity - slice_start) * ID_BYTES).cast("int"),
        )
        return F.struct(slice_start.alias("skip"), ids.alias("ids"))

    slices = F.transform(
        F.sequence(-sequence_offset, _count_tokens("ids") - 1, F.lit(capacity)),
        slice_piece,
    )
    split_df = pieces_df.select(
        "doc_id", "doc_tokens", "start", "position", F.inline(slices)
    )
    shifted_cols = {
        column: F.col(column) + F.col("skip") for column in ("start", "position")
    }
    return split_df.withColumns({**shifted_cols, "length": _count_tokens("ids")}).drop(
        "skip"
    )


def _rank_within_length(pieces_df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign a zero-based rank to the pieces of each length, in an order determined by the `draw` hash."""
    salt_counts = [
        (length, min(-(-count // _LANE_PIECES), _MAX_LANES))
        for length, count in histogram.items()
    ]
    salt_counts_df = create_lookup_table(
        pieces_df.sparkSession, salt_counts, "length long, lanes long"
    )
    salted_df = pieces_df.join(F.broadcast(salt_counts_df), "length").withColumn(
        "lane", F.pmod("draw", "lanes")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("earlier"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(
            "draw", "doc_id", "start", "doc_tokens"
        )
    )
    return salted_df.join(offsets_df, ["length", "lane"]).withColumn(
        "rank", F.col("earlier") + local_rank - 1
    )


def _build_placement_runs(
    layouts: list[SequenceLayout], capacity: int, max_padding: float
) -> list[tuple[int, int, int, int, int]]:
    """Return (length, first_rank, count, first_position, stride) for each run of consecutive ranks of one length.

    Positions are global token offsets, computed as if every sequence were full.
    """
    retained_layouts = sorted(layouts, key=lambda layout: -sum(layout.lengths))
    fallback_counts = Counter()
    total_capacity = sum(capacity * repeats for _, repeats in retained_layouts)
    padding = total_capacity - sum(
        sum(lengths) * repeats for lengths, repeats in retained_layouts
    )
    while padding > max_padding * total_capacity:
        lengths, repeats = retained_layouts.pop()
        saved_padding = (capacity - sum(lengths)) * repeats
        padding = padding - saved_padding
        total_capacity = total_capacity - saved_padding
        for length in lengths:
            fallback_counts[length] += repeats

    runs, next_ranks, position = [], Counter(), 0

    def add_run(length: int, count: int, first_position: int, stride: int) -> None:
        runs.append((length, next_ranks[length], count, first_position, stride))
        next_ranks[length] += count

    for lengths, repeats in retained_layouts:
        offset = 0
        for length in lengths:
            add_run(length, repeats, position + offset, capacity)
            offset += length
        position += capacity * repeats
    for length, count in fallback_counts.items():
        add_run(length, count, position, length)
        position += length * count
    return runs
