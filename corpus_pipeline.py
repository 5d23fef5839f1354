"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus folder. All stages except the last preserve
their input columns. See each stage's operator for its handling of nulls, empty texts and duplicate rows. Every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.frames import get_temp_column_name
from closebook.llm.mixing import mix_sources
from closebook.llm.near_duplicates import drop_near_duplicates
from closebook.llm.packing import pack_documents
from closebook.llm.queries import (
    EOS_TOKEN_ID,
    MIX_CONFIG,
    get_default_tokenizer_path,
    read_table,
    fit_toxicity_model,
)
from closebook.llm.secret_scan import (
    generate_training_samples,
    mask_secrets,
    train_randomness_model,
)
from closebook.llm.toxicity import drop_toxic
from closebook.session import staged


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping any documents."""
    model = train_randomness_model(generate_training_samples(docs))
    return _apply_text_transform(docs, lambda df: mask_secrets(df, model))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Documents with no words are dropped."""
    return _apply_text_transform(docs, lambda df: mix_sources(df, MIX_CONFIG))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows, including duplicates. Return the chunks with their token ids and sequence positions."""
    return pack_documents(docs, get_default_tokenizer_path(), EOS_TOKEN_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output in the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


def _apply_text_transform(docs: DataFrame, transform) -> DataFrame:
    """Apply a transform that may modify `text`, and update `n_chars` for rows whose text length changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    original_length_col = get_temp_column_name(docs, "length_before")
    text_length = F.length("text")
    n_chars = F.when(text_length != F.col(original_length_col), text_length).otherwise(
        F.col("n_chars")
    )
    return (
        transform(docs.withColumn(original_length_col, text_length))
        .withColumn("n_chars", n_chars)
        .drop(original_length_col)
    )
