"""Queries that apply the LLM operators to a source's full ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape import storage
from lakeshape.llm import (
    exact_search,
    language_id,
    language_model,
    mixing,
    quality,
    segmentation,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from lakeshape.llm.texts import in_fold
from lakeshape.sources import open_tables

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the source's ``documents`` table."""
    return open_tables(spark, source).table("documents")


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and the lowest id in its group (Hamming distance <= 2)."""
    return simhash.near_duplicate_groups(
        read_documents(spark, source), shingle_words=3, max_distance=2
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents; the rest are ``held_out``."""
    documents = read_documents(spark, source).withColumn("held_out", in_fold(1, 3))
    scored = language_id.identify_languages(
        documents, language_id.train_identifier(documents.filter("NOT held_out"))
    )
    return scored.select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def stored_token_ids(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write token ids to a new ``folder``, then read back each document's offset, token count and checksum."""
    folder = folder or storage.new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, source), folder, tokenizer_path(BYTE_BPE_FILE, tokenizers)
    )
    stored = token_files.read_token_files(spark, folder)
    return stored.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, training on four fifths of the documents; the rest are ``held_out``.

    The classifier sees only the positive (toxic) labels and their class prior, not the negative labels.
    """
    held_out = in_fold(0, 5)
    documents = read_documents(spark, source)
    labels = open_tables(spark, source).table("labels").filter(~held_out)
    is_toxic = F.col("toxic") == 1
    (prior,) = labels.agg(F.zeroifnull(F.avg(is_toxic.cast("int")))).first()
    classifier = toxicity.train_classifier(
        documents.filter(~held_out), labels.filter(is_toxic), prior
    )
    scored = toxicity.score_toxicity(documents, classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words ``taken`` per document for a mix of 150% of the corpus, with at most two epochs per source."""
    sized = mixing.add_size_and_sampling_hash(read_documents(spark, source))
    sized = storage.materialize(sized.select("doc_id", "source", "size", "draw"))
    plan = mixing.plan_mix(
        sized, mixing.assign_cyclic_weights(sized, SOURCE_WEIGHTS), [MIX_BUDGET]
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixed = mixing.add_copy_counts(sized, plan, MIX_BUDGET)
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def text_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Score each text's log10 probability, training on four fifths of the documents; the rest are ``held_out``."""
    documents = read_documents(spark, source)
    held_out = in_fold(1, 5)
    model = language_model.train_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scored = language_model.score_texts(documents, model).withColumn(
        "held_out", held_out
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 nearest neighbours, by quantised inner product, of each vector whose id is divisible by 20."""
    vectors = exact_search.quantise(
        open_tables(spark, source).table("embeddings"), scale=64
    )
    return exact_search.search(
        exact_search.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def shuffled_shards(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Shuffle the documents into 24 shards of equal row counts in a new ``folder`` and return their locations."""
    folder = folder or storage.new_scratch_path(spark, "shards")
    sharded = sharding.write_shards(read_documents(spark, source), folder, NUM_SHARDS)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, whether it is too short or repetitive, and if it passes all rules."""
    documents = read_documents(spark, source)
    metrics = quality.add_quality_metrics(
        documents, quality.plan_cascade(documents, quality.STYLE_RULES)
    )
    # The counts are reported for every document anyway, so the two rules that use them add no extra cost.
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    passes_all_rules = ~base_failed & F.isnull("rejected_by")
    return metrics.select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        passes_all_rules.alias("kept"),
    )


def sampled_segmentations(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per text, with scores and a round-trip decoding check."""
    model_file = tokenizer_path(PIECE_MODEL_FILE, tokenizers)
    return segmentation.sample_segmentations(read_documents(spark, source), model_file)
