"""Mix corpus sources to target weights by sampling fixed-size blocks of words.

The Sainte-Laguë method allocates the block budget to sources by weight, then each source's blocks to its shards by
size. Every shard therefore has an integer block quota and can be sampled independently. Its documents are arranged in
a ring in seeded order, and consecutive blocks are read from a seeded starting block. All blocks are equally likely to
be selected, none repeats until all have been used, and at most two documents per shard are split.

A source's shard count is proportional to its document count, so a dominant source does not cause skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from closebook.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    count_by_group,
    get_temp_column_name,
)
from closebook.llm.lookups import create_lookup_table
from closebook.session import staged, staging

MAX_SOURCES = 100_000
# Past this limit a source gets larger shards rather than more of them, which keeps the allocation problem small.
_MAX_SHARDS = 1 << 18
_MAX_BLOCK_WORDS = 2048
_BLOCKS_IN_SMALLEST_TARGET = 500


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a corpus mix.

    `weights` maps sources to weights, and unlisted sources are excluded. A sequence of weights is instead cycled over
    the sources in code point order, nulls last. The total target is `budget` times the corpus word count, with each
    source capped at `max_repeats` times its own word count. By default the block size is the largest that keeps every
    source within 0.1% of its target, up to 2,048 words.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 1
    block_words: int | None = None
    shard_docs: int = 4096
    seed: int = 0

    def weights_of(self, sources: list[str | None]) -> list[float]:
        if isinstance(self.weights, Mapping):
            return [self.weights.get(source, 0) for source in sources]
        return [
            self.weights[index % len(self.weights)] for index in range(len(sources))
        ]


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the passages to sample from each row of `docs` (doc_id, text, source). Adds or replaces these columns:

    - `size`: the document's word count, 0 for a null text.
    - `source_size` and `target`: the source's total and target word counts.
    - `passages`: the selected (start, end) word ranges, one per repeat.
    - `taken`: the total word count of those passages.

    Null is treated as a regular source. Raises ValueError for more than `MAX_SOURCES` sources. Duplicate rows and rows
    with a null `doc_id` count as separate documents. The result is deterministic for the same rows and seed, regardless
    of partitioning or row order.
    """
    doc_counts = count_by_group(docs, "source", MAX_SOURCES)
    sources = sorted(doc_counts, key=lambda source: (source is None, source))
    (
        name_col,
        num_shards_col,
        source_id_col,
        hash_col,
        shard_col,
        quota_col,
        start_col,
    ) = (
        get_temp_column_name(docs, column)
        for column in ("name", "shards", "party", "draw", "shard", "quota", "start")
    )
    source_rows = [
        (
            source,
            source_id,
            min(-(-doc_counts[source] // config.shard_docs), _MAX_SHARDS),
        )
        for source_id, source in enumerate(sources)
    ]
    sources_df = create_lookup_table(
        docs.sparkSession,
        source_rows,
        f"{name_col} string, {source_id_col} int, {num_shards_col} int",
    )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sharded_df = docs.join(
        F.broadcast(sources_df), F.col("source").eqNullSafe(F.col(name_col))
    )
    # Include the text in the hash so rows with duplicate or null ids are distributed and ordered like any others.
    sharded_df = sharded_df.withColumn(
        hash_col, F.xxhash64(F.lit(config.seed), "doc_id", "text")
    )
    sharded_df = sharded_df.withColumns(
        {shard_col: F.pmod(hash_col, num_shards_col), "size": word_count}
    ).drop(name_col, num_shards_col)

    totals_df = sharded_df.groupBy(
        F.col(source_id_col).alias("party"), F.col(shard_col).alias("shard")
    ).agg(F.sum("size").alias("words"))
    with staging(totals_df, "shards") as staged_totals_df:
        quotas_df = staged(
            _allocate_shard_quotas(
                staged_totals_df, config.weights_of(sources), config
            ),
            "quotas",
        )
    quotas_df = quotas_df.select(
        F.col("party").alias(source_id_col),
        F.col("shard").alias(shard_col),
        F.struct("*").alias(quota_col),
    )

    shard_window = (
        Window.partitionBy(source_id_col, shard_col)
        .orderBy(hash_col, "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    positioned_df = sharded_df.join(quotas_df, [source_id_col, shard_col]).withColumn(
        start_col, F.sum("size").over(shard_window) - F.col("size")
    )
    columns = {column: F.col(quota_col)[column] for column in ("source_size", "target")}
    plan_df = positioned_df.withColumns(
        {
            **columns,
            "passages": _select_passages(
                F.col(start_col), F.col("size"), F.col(quota_col)
            ),
        }
    )
    sampled_words = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, passage: acc + passage["end"] - passage["start"],
    )
    return plan_df.withColumn("taken", sampled_words).drop(
        source_id_col, hash_col, shard_col, quota_col, start_col
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with the columns of `docs` and one row per passage selected by `plan_mix`.

    Documents sampled twice appear twice, those without words are dropped, and partially sampled ones have their `text`
    trimmed to the passage.
    """
    nested_df = docs.select(
        "doc_id",
        "text",
        "source",
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )
    passages_df = plan_mix(nested_df, config).select(
        "row", "text", "size", F.inline("passages")
    )
    length = F.col("end") - F.col("start")
    words = F.regexp_extract_all(
        "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    passage_text = F.array_join(
        F.slice(words, (F.col("start") + 1).cast("int"), length.cast("int")), ""
    )
    text = F.when(length == F.col("size"), F.col("text")).otherwise(passage_text)
    return passages_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _allocate_shard_quotas(
    shards_df: DataFrame, weights: list[float], config: MixConfig
) -> DataFrame:
    """Allocate a quota to each shard (party, shard, words), where `party` is the source id.

    A quota consists of a block count (`blocks`), a word count (`wanted`) and a starting word offset (`begin`).
    """
    source_sizes = [
        word_count
        for _, word_count in sorted(shards_df.groupBy("party").sum("words").collect())
    ]
    max_repeats = config.max_repeats
    targets = allocate_capped_shares(
        weights,
        Fraction(config.budget) * sum(source_sizes),
        [Fraction(max_repeats * size) for size in source_sizes],
    )
    min_target = min(filter(None, targets), default=0)
    block_size = config.block_words or min(
        max(int(min_target / _BLOCKS_IN_SMALLEST_TARGET), 1), _MAX_BLOCK_WORDS
    )

    def get_max_blocks(word_counts: np.ndarray) -> np.ndarray:
        return -(-max_repeats * word_counts // block_size)

    def allocate_blocks(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        word_counts = table["words"].to_numpy()
        source_quota = table["blocks"][0].as_py()
        is_exhausted = source_quota == get_max_blocks(word_counts.sum())
        blocks = (
            get_max_blocks(word_counts)
            if is_exhausted
            else allocate_sainte_lague(
                word_counts, source_quota, get_max_blocks(word_counts)
            )
        )
        return table.drop_columns("blocks").append_column("blocks", pa.array(blocks))

    source_blocks = allocate_sainte_lague(
        np.array(weights, float),
        round(sum(targets) / block_size),
        get_max_blocks(np.array(source_sizes, np.int64)),
    )
    source_rows = zip(
        range(len(source_sizes)), source_sizes, targets, source_blocks.tolist()
    )
    sources_df = create_lookup_table(
        shards_df.sparkSession,
        source_rows,
        "party int, source_size long, target double, blocks long",
    )
    joined_df = shards_df.join(F.broadcast(sources_df), "party")
    word_count = F.col("words")
    first_block = F.pmod(
        F.xxhash64(F.lit(config.seed), "party", "shard"),
        F.greatest(F.ceil(word_count / block_size), F.lit(1)),
    )
    columns = {
        "wanted": F.least(F.col("blocks") * block_size, word_count * max_repeats),
        "begin": first_block * block_size,
    }
    return (
        joined_df.groupBy("party")
        .applyInArrow(allocate_blocks, joined_df.schema)
        .withColumns(columns)
    )


def _select_passages(doc_start: Column, doc_size: Column, quota: Column) -> Column:
    """Return word ranges: the whole document per full pass over the shard, plus its overlap with the partial pass."""
    shard_size = F.greatest(quota["words"], F.lit(1))
    full_passes = F.floor(quota["wanted"] / shard_size).cast("int")
    remainder = quota["wanted"] % shard_size

    def clip_range(low: Column, high: Column) -> Column:
        return F.struct(
            F.greatest(low, F.lit(0)).cast("long").alias("start"),
            F.least(high, doc_size).alias("end"),
        )

    offset = quota["begin"] - doc_start
    partial_ranges = F.array(
        clip_range(offset - shard_size, offset - shard_size + remainder),
        clip_range(offset, offset + remainder),
    )
    passages = F.concat(
        F.array_repeat(clip_range(F.lit(0), doc_size), full_passes), partial_ranges
    )
    return F.filter(passages, lambda passage: passage["end"] > passage["start"])
