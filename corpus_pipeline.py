"""Five-stage pipeline that converts raw documents into sampled SentencePiece token IDs for training.

Each stage takes the Spark session, the previous stage's output and the source directory. Any statistics or
models it fits use only its input documents. All stages except the last return their rows unmodified,
including extra columns, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeshape.llm import language_id, mixing, quality, segmentation, simhash
from lakeshape.llm.queries import (
    MIX_BUDGET,
    PIECE_MODEL_FILE,
    SOURCE_WEIGHTS,
    read_documents,
    tokenizer_path,
)
from lakeshape.storage import SCRATCH_ENV_VAR, materialize

# This scratch directory is only used by local sessions without spark.checkpoint.dir.
os.environ.setdefault(
    SCRATCH_ENV_VAR,
    os.path.join(tempfile.gettempdir(), f"lakeshape-{uuid.uuid4().hex}"),
)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive or mostly markup."""
    return quality.filter_by_quality(docs, quality.plan_cascade(docs))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages present in the ``lang`` column.

    A document's own ``lang`` may be null. If every label is null, only texts with no letters are dropped.
    """
    return language_id.filter_by_language(docs, language_id.train_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the row with the lowest ID per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document at most twice to match the target source weights. Null counts as a source."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct segmentations per row, or one if the text has only one segmentation."""
    return segmentation.sample_segmentations(docs, tokenizer_path(PIECE_MODEL_FILE))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
