"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document has a deterministic sampling hash, ``draw``. A source's target size is met by a number of full passes,
plus the documents whose hash is below a threshold. The threshold comes from a histogram of sizes by hash, in which
only the boundary bucket is refined. Because the hashes are fixed, the mix for a smaller budget is a subset of the
mix for a larger one. All logic uses native Spark expressions, and no documents are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.llm.texts import split_words, flatten_row_structs
from lakeshape.operators.columns import union_all
from lakeshape.operators.joins import lookup
from lakeshape.operators.ordering import number_rows
from lakeshape.storage import materialize, materialize_and_count

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12


def add_size_and_sampling_hash(
    documents: DataFrame, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Add ``size`` (the word count by default) and ``draw``, a sampling hash of the seed, document id and text.

    A null size counts as 0. Rows with the same id and text have the same hash, so they are sampled equally often.
    """
    size = F.size(split_words("text")) if size is None else size
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - SAMPLING_HASH_BITS
    )
    return documents.withColumns(
        {"size": F.zeroifnull(size).cast("bigint"), "draw": sampling_hash}
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources, count = materialize_and_count(
        documents.select("source", F.isnull("source").alias("unnamed")).distinct()
    )
    numbered = number_rows(sources, ["unnamed", "source"], "place", start=0, rows=count)
    weight = F.lit([float(value) for value in pattern])[
        (F.col("place") % len(pattern)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _allocate_target_sizes(
    sources: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the size per unit weight until uncapped sources use the remainder."""
    max_size = max_passes * F.col("source_size")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = max_size <= scale * weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, max_size).otherwise(0)
        )
        (next_scale,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        # Rounding error can leave the scale slightly below a cap it has just reached. This doesn't affect any target.
        if next_scale is None or next_scale <= scale:
            return sources.withColumns(
                {
                    "budget": F.lit(float(budget)),
                    "target": F.least(scale * weight, max_size),
                }
            )
        scale = next_scale


def _compute_sampling_thresholds(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each budget and source, find the hash threshold below which the total size is closest to ``missing``."""
    keys, thresholds = ["budget", "source"], []
    preceding = (
        Window.partitionBy(keys)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = quotas.select(*keys, "missing", F.lit(0).alias("bucket"))
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundary_docs = lookup(
            doc_sizes, boundaries, "source", "inner", null_safe=True
        ).filter(F.shiftright("draw", shift + BUCKET_BITS) == F.col("bucket"))
        histogram = boundary_docs.groupBy(
            *keys, "missing", F.shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        residuals = histogram.withColumn(
            "missing", F.col("missing") - F.zeroifnull(F.sum("size").over(preceding))
        )
        can_split = F.col("lowest") < F.col("highest")
        buckets, unresolved_count = materialize_and_count(
            residuals.filter("missing >= 0 AND missing < size"), can_split
        )
        threshold = F.col("lowest") + (2 * F.col("missing") > F.col("size")).cast("int")
        thresholds.append(
            buckets.filter(~can_split).select(*keys, threshold.alias("threshold"))
        )
        if not unresolved_count:
            break
        boundaries = buckets.filter(can_split).select(*keys, "missing", "bucket")
    return union_all(thresholds)


def plan_mix(
    sized_docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_passes: int = 2,
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``passes`` and ``threshold``, with one row per ``budget`` and ``source``.

    ``sized_docs`` comes from ``add_size_and_sampling_hash``, and ``weights`` has one ``weight`` per ``source``. Null
    is treated as a regular source, and a source without a weight gets a target of 0. Each budget is a multiple of
    the total size and is allocated by weight. Targets are capped at ``max_passes`` times the source size; any excess
    is redistributed by weight to the sources still below their cap.
    """
    doc_sizes = materialize(sized_docs.select("source", "size", "draw"))
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    with_weights = lookup(
        totals,
        weights.select("source", F.col("weight").cast("double")),
        "source",
        null_safe=True,
    )
    sources = materialize(with_weights.fillna(0.0, "weight"))
    passes = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    quotas = union_all(
        [
            _allocate_target_sizes(sources, budget, max_passes)
            for budget in dict.fromkeys(budgets)
        ]
    ).withColumns(
        {"passes": passes, "missing": F.col("target") - passes * F.col("source_size")}
    )
    plan = lookup(
        quotas,
        _compute_sampling_thresholds(doc_sizes, quotas.filter("missing > 0")),
        ["budget", "source"],
        null_safe=True,
    )
    return materialize(plan.fillna(0, "threshold").drop("weight", "missing"))


def add_copy_counts(sized_docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Add ``copies``, the number of times each document is sampled, and its source's ``source_size`` and ``target``.

    Documents are never split, so a source misses its target by at most half of one document including its duplicates.
    """
    rows = sized_docs.select("source", "draw", F.struct("*").alias("row"))
    with_plan = lookup(
        rows, plan.filter(F.col("budget") == budget), "source", null_safe=True
    )
    copies = F.zeroifnull(
        F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")
    ).cast("int")
    return flatten_row_structs(
        with_plan.withColumn(
            "added", F.struct("source_size", "target", copies.alias("copies"))
        )
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to the target weights by word count, returning one unchanged row per sampled copy."""
    sized_docs = add_size_and_sampling_hash(
        documents.select("doc_id", "text", "source", F.struct("*").alias("whole")),
        seed=seed,
    )
    with_copy_counts = add_copy_counts(
        sized_docs, plan_mix(sized_docs, weights, [budget], max_passes), budget
    )
    return with_copy_counts.select(F.inline(F.array_repeat("whole", F.col("copies"))))
