"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All stages except the last preserve the input columns,
including any extra ones. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from demandloom.llm.exact_dedup import drop_exact_duplicates
from demandloom.llm.language_id import filter_by_language, train_language_model
from demandloom.llm.near_dedup import drop_near_duplicates
from demandloom.llm.queries import load, build_training_pieces
from demandloom.llm.secret_scan import (
    mask_secrets,
    generate_synthetic_findings,
    train_secret_filter,
)
from demandloom.workspace import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on documents with a `lang` label and drop texts it cannot confidently classify.

    Drops null texts, texts with no letters and texts with mostly out-of-vocabulary words. If no document has a
    `lang`, all texts containing a letter are kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest ID. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts with a five-word shingle similarity of at least 0.8 and keep the smallest ID per cluster.

    Rows with no words or a null ID are never matched. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    masked_df = mask_secrets(
        docs,
        train_secret_filter(generate_synthetic_findings(spark)),
        path_column="source",
    )
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs and position. A null text yields only the EOS token."""
    return build_training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
