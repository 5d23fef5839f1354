"""Helpers for building small test corpora. All words, toxic terms and keys are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ke li mo nu ra se ti vo zu an en".split()

# Names that collide with the operators' intermediate or output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "bucket count cut draw fingerprint hashes ids key label languages leader length length_before name node party "
    "position quota rank repeated row rows secrets shard shards size start stays taken target toxicity words a.b odd`name"
).split()


def random_words(rng: random.Random, count: int, syllables=SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
