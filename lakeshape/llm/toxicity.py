"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al. 2017).

Moderation confirms toxic documents but rarely clean ones, so the classifier is trained on confirmed documents and
an unfiltered sample of the corpus, which includes toxic documents. The known toxic fraction (the class prior)
corrects the risk estimate for clean text. The model is linear over binary word and word-prefix features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.llm.batches import (
    slice_by_weight,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_true_runs,
    scramble,
    split_batches,
    make_text_udf,
    append_terminator,
)
from lakeshape.storage import materialize

STEM_BYTES = (4, 5, 6, 7)

_ENTRIES_PER_CHUNK = 1 << 16
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row index and a 64-bit feature for each lowercased word in the texts and each of its stems."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]", " "
    )
    # Padding separates the words of adjacent texts and makes an 8-byte read safe at any word.
    content, offsets = append_terminator(*flatten_bytes(normalized), b" " * 8)
    starts, lengths = find_true_runs(_IS_WORD_BYTE.take(content))
    rows = lengths_to_segment_ids(np.diff(np.searchsorted(starts, offsets)))
    byte_windows = np.ndarray(len(content) - 7, "<u8", content, strides=1)
    word_masks = _PREFIX_MASKS[np.minimum(lengths, 8)]
    prefixes = byte_windows[starts] & word_masks
    suffixes = byte_windows[starts + np.maximum(lengths - 8, 0)] & word_masks
    feature_groups = [
        (rows, scramble(scramble(prefixes) + lengths.astype(np.uint64)) + suffixes)
    ]
    for stem_length in STEM_BYTES:
        word_indexes = np.flatnonzero(lengths >= stem_length)
        feature_groups.append(
            (rows[word_indexes], prefixes[word_indexes] & _PREFIX_MASKS[stem_length])
        )
    rows, features = map(np.concatenate, zip(*feature_groups, strict=True))
    return rows, features.view(np.int64)


def _find_feature_indexes(features: np.ndarray, texts: pa.Array) -> pa.ListArray:
    """Return the distinct indexes of the ``features`` present in each text."""
    rows, text_features = extract_text_features(texts)
    indexes = pc.index_in(text_features, value_set=pa.array(features))
    matched_rows = rows[pc.indices_nonzero(indexes.is_valid()).to_numpy()]
    pairs = np.unique(matched_rows << 32 | indexes.drop_null().to_numpy())
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pairs.astype(np.int32))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class SparseFeatureMatrix:
    """A sparse binary matrix with one row per document, stored in column-major order."""

    def __init__(self, feature_indexes: pa.ListArray) -> None:
        self.count = len(feature_indexes)
        columns = feature_indexes.flatten().to_numpy()
        column_sizes = np.bincount(columns)
        self._columns = np.flatnonzero(column_sizes)
        self._sizes = column_sizes[self._columns]
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._rows = lengths_to_segment_ids(
            pc.list_value_length(feature_indexes).to_numpy()
        )
        self._rows |= np.left_shift(columns, 32, dtype=np.int64)
        self._rows.sort()
        self._rows &= (1 << 32) - 1

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of each document's feature weights plus the intercept, which is the last weight."""
        active = np.flatnonzero(weights[self._columns])
        rows = self._rows[concat_ranges(self._starts[active], self._sizes[active])]
        return (
            np.bincount(
                rows,
                np.repeat(weights[self._columns[active]], self._sizes[active]),
                self.count,
            )
            + weights[-1]
        )

    def mean_gradient(
        self, margin_gradients: np.ndarray, num_weights: int
    ) -> np.ndarray:
        """Return the gradient of the mean loss, given the loss derivative at each document's margin."""
        sums = np.append(np.zeros(num_weights - 1), margin_gradients.sum())
        for chunk in slice_by_weight(self._sizes, _ENTRIES_PER_CHUNK):
            starts = self._starts[chunk]
            rows = self._rows[starts[0] : starts[-1] + self._sizes[chunk][-1]]
            sums[self._columns[chunk]] = np.add.reduceat(
                margin_gradients.take(rows), starts - starts[0]
            )
        return sums / self.count


def _compute_feature_penalties(
    toxic: SparseFeatureMatrix,
    unlabelled: SparseFeatureMatrix,
    prior: float,
    num_features: int,
) -> np.ndarray:
    """Compute per-feature L1 penalties, since a small set of confirmed documents shares many features by chance.

    Each penalty is the scale of the risk's sampling error times the likelihood ratio for the null hypothesis that
    the feature is no more frequent in confirmed documents. It shrinks with more documents and stronger evidence.
    """
    toxic_counts, unlabelled_counts = (
        matrix.count * matrix.mean_gradient(np.ones(matrix.count), num_features + 1)
        for matrix in (toxic, unlabelled)
    )
    toxic_fraction = toxic.count / (toxic.count + unlabelled.count)
    total_counts = np.maximum(toxic_counts + unlabelled_counts, 1)

    def log_ratio_term(counts: np.ndarray, expected_fraction: float) -> np.ndarray:
        return counts * np.log(
            np.maximum(counts, 1) / (total_counts * expected_fraction)
        )

    log_likelihood_ratio = (toxic_counts > toxic_fraction * total_counts) * (
        log_ratio_term(toxic_counts, toxic_fraction)
        + log_ratio_term(unlabelled_counts, 1 - toxic_fraction)
    )
    return prior / np.sqrt(toxic.count) * np.exp(-log_likelihood_ratio[:-1])


def minimize_risk(
    toxic: SparseFeatureMatrix,
    unlabelled: SparseFeatureMatrix,
    prior: float,
    num_features: int,
    penalty: float = 5e-5,
    steps: int = 400,
) -> np.ndarray:
    """Minimize the non-negative risk under the sigmoid loss with Adam and return the weights, intercept last.

    The risk on clean text is estimated as the risk on unlabelled text minus the prior times the risk on toxic text.
    A negative estimate indicates overfitting, so that step increases the estimate instead. Feature weights are
    clipped at zero so that harmless words can't offset toxic ones, and the L1 ``penalty`` keeps them sparse.
    Features that may be predictive only by chance get a larger penalty.
    """
    penalties = penalty + _compute_feature_penalties(
        toxic, unlabelled, prior, num_features
    )
    weights = np.append(np.zeros(num_features), -1.0)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        toxic_scores = _sigmoid(toxic.margins(weights))
        unlabelled_scores = _sigmoid(unlabelled.margins(weights))
        toxic_gradient = prior * toxic.mean_gradient(
            toxic_scores * (1 - toxic_scores), len(weights)
        )
        clean_gradient = (
            unlabelled.mean_gradient(
                unlabelled_scores * (1 - unlabelled_scores), len(weights)
            )
            - toxic_gradient
        )
        clean_risk = unlabelled_scores.mean() - prior * toxic_scores.mean()
        gradient = (
            clean_gradient - toxic_gradient if clean_risk >= 0 else -clean_gradient
        )
        gradient[:-1] += penalties
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += (gradient**2 - second_moment) / min(step, 100)
        weights -= 0.1 * first_moment / (np.sqrt(second_moment) + 1e-4)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear classifier with one weight per feature, followed by the intercept."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return a toxicity score between 0 and 1 for each text."""
        return pa.array(
            _sigmoid(
                SparseFeatureMatrix(
                    _find_feature_indexes(self.features, texts)
                ).margins(self.weights)
            )
        )


def _extract_distinct_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield pa.record_batch(
            {"feature": pc.unique(extract_text_features(batch["text"])[1])}
        )


def _collect_confirmed_features(examples: DataFrame) -> np.ndarray:
    """Collect the distinct features of the confirmed documents, or none if there are no unlabelled ones to compare."""
    (confirmed_fraction,) = examples.agg(F.avg(F.col("confirmed").cast("int"))).first()
    if confirmed_fraction in (None, 0, 1):
        return np.zeros(0, np.int64)
    features = map_batches(
        examples.filter("confirmed").select("text"),
        _extract_distinct_features,
        "feature bigint",
    )
    return np.sort(features.distinct().toArrow()["feature"].to_numpy())


def _make_constant_classifier(score: float) -> ToxicityClassifier:
    with np.errstate(divide="ignore"):
        return ToxicityClassifier(
            np.zeros(0, np.int64), np.log([score]) - np.log1p(-score)
        )


def _sample_examples(
    documents: DataFrame, confirmed: DataFrame, max_examples: int
) -> DataFrame:
    """Sample about ``max_examples`` confirmed and as many unlabelled texts in one scan. The samples may overlap."""
    confirmed_ids = (
        confirmed.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    flagged_df = documents.select("doc_id", "text").join(
        F.broadcast(confirmed_ids.withColumn("hit", F.lit(True))), "doc_id", "left"
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("text", "doc_id"), 11) / 2.0**53
    labels = F.array_compact(
        F.array(
            "hit", F.when(sample_key < max_examples / max(documents.count(), 1), False)
        )
    )
    text = F.make_valid_utf8("text").alias("text")
    return materialize(
        flagged_df.select(
            text, sample_key.alias("draw"), F.explode(labels).alias("confirmed")
        ).hint("rebalance")
    )


def train_classifier(
    documents: DataFrame, confirmed: DataFrame, prior: float, max_examples: int = 20_000
) -> ToxicityClassifier:
    """Train a classifier with the documents whose ``doc_id`` is in ``confirmed`` as positive examples.

    ``prior`` is the fraction of all documents that are toxic. Training uses at most ``max_examples`` confirmed and
    as many unlabelled documents, sampled by hash. Every feature of the sampled confirmed documents is a candidate,
    and the L1 penalty selects among them. If there are no confirmed documents, or all feature weights are zero,
    every text gets the prior as its score.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must be from 0 to 1")
    examples = _sample_examples(documents, confirmed, max_examples)
    features = _collect_confirmed_features(examples)
    if not len(features):
        return _make_constant_classifier(prior)
    featurize_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: _find_feature_indexes(features, texts),
        "array<int>",
    )
    featurized_df = materialize(
        examples.select("confirmed", "draw", featurize_udf("text").alias("present"))
    )

    def collect_matrix(is_confirmed: bool) -> SparseFeatureMatrix:
        sample_df = (
            featurized_df.filter(F.col("confirmed") == is_confirmed)
            .orderBy("draw")
            .limit(max_examples)
        )
        return SparseFeatureMatrix(sample_df.toArrow()["present"].combine_chunks())

    weights = minimize_risk(
        collect_matrix(True), collect_matrix(False), prior, len(features)
    )
    is_active = weights[:-1] > 0
    return (
        ToxicityClassifier(features[is_active], weights[np.append(is_active, True)])
        if is_active.any()
        else _make_constant_classifier(prior)
    )


def score_toxicity(documents: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Add ``score``, between 0 and 1, and ``predicted``, which is 1 if the score is at least 0.5.

    The score depends only on the document's full text. Null and empty texts get the classifier's minimum score.
    """
    score = make_text_udf(documents.sparkSession, classifier.scores, "double")(
        F.make_valid_utf8("text")
    )
    return documents.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
