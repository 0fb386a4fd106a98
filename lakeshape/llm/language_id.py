"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984).

Each language has a tree of byte contexts, counted over all of its training text. A text is assigned to the language
whose static tree would compress it into the fewest bits, using escape method C and full exclusion.

No n-grams are pruned. A bounded set of the most frequent contexts (the head) is broadcast. Any remaining contexts
(the tail) stay in a DataFrame, and their contribution to a text's code length is computed with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.llm.batches import (
    SLICE_BYTES,
    combine_counts,
    flatten_bytes,
    map_batches,
    lengths_to_segment_ids,
    segment_sums,
    split_batches,
    make_text_udf,
    text_slices,
)
from lakeshape.llm.texts import flatten_row_structs
from lakeshape.operators.joins import lookup
from lakeshape.storage import materialize

UNDETERMINED = "und"
LETTER = r"\pL"
MAX_ORDER = 6

_BYTE_VALUES = 256
_CONTEXT = ["length", "context"]
_IS_LETTER_BYTE = np.array(
    [byte >= 0x80 or chr(byte).isalpha() for byte in range(_BYTE_VALUES)]
)


def _low_bytes_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and the ``order`` preceding bytes into an integer. Return these n-grams and the text offsets.

    Each text is treated as if left-padded with newlines.
    """
    content, offsets = flatten_bytes(texts)
    ngrams = content.astype(np.int64)
    previous_bytes = content
    starts = offsets[offsets < len(content)]
    for lag in range(1, order + 1):
        previous_bytes = np.roll(previous_bytes, 1)
        previous_bytes[starts] = ord("\n")
        ngrams |= previous_bytes.astype(np.int64) << 8 * lag
    return ngrams, offsets


def _find_sorted_indexes(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted keys, or -1 if it is missing."""
    indexes = np.searchsorted(keys, values)
    return np.where(np.append(keys, -1)[indexes] == values, indexes, -1)


class _ContextLevel:
    """Statistics for contexts of one length. Count arrays end in a sentinel 0, so index -1 (missing) returns 0."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, parent: _ContextLevel | None
    ) -> None:
        self.length = parent.length + 1 if parent else 0
        sort_order = np.argsort(ngrams)
        self.grams = ngrams[sort_order]
        self.counts = np.append(counts[sort_order], 0)
        self.contexts, context_idx = np.unique(self.grams >> 8, return_inverse=True)
        sum_by_context = partial(
            np.bincount, context_idx, minlength=len(self.contexts) + 1
        )
        self.totals = sum_by_context(self.counts[:-1])
        self.escapes = sum_by_context()
        # After an escape, the bytes seen in this context are excluded. Sum their counts in the next shorter context.
        suffixes = self.grams & _low_bytes_mask(self.length)
        self.ruled_out = (
            sum_by_context(parent.counts[_find_sorted_indexes(parent.grams, suffixes)])
            if parent
            else self.escapes
        )


class ContextTree:
    """PPM statistics for one language, built from the n-grams and counts of each context length, shortest first."""

    def __init__(self, level_counts: Sequence[tuple[np.ndarray, np.ndarray]]) -> None:
        self._levels: list[_ContextLevel] = []
        for ngrams, counts in level_counts:
            self._levels.append(
                _ContextLevel(
                    ngrams, counts, self._levels[-1] if self._levels else None
                )
            )

    def depths(self, ngrams: np.ndarray) -> np.ndarray:
        """Count how many of each n-gram's contexts are in the tree. These are always its shortest contexts."""
        return sum(
            _find_sorted_indexes(
                level.contexts, ngrams >> 8 & _low_bytes_mask(level.length)
            )
            >= 0
            for level in self._levels
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte given its context, including escapes."""
        probs = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        for level in reversed(self._levels):
            suffixes = ngrams[pending] & _low_bytes_mask(level.length + 1)
            context_idx = _find_sorted_indexes(level.contexts, suffixes >> 8)
            counts = level.counts[_find_sorted_indexes(level.grams, suffixes)]
            escapes = level.escapes[context_idx]
            has_context = context_idx >= 0
            total = level.totals[context_idx] - excluded_counts + escapes
            probs[pending[has_context]] *= (
                np.where(counts > 0, counts, escapes)[has_context] / total[has_context]
            )
            pending = pending[counts == 0]
            excluded_counts = level.ruled_out[context_idx[counts == 0]]
        probs[pending] /= _BYTE_VALUES - excluded_counts
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageIdentifier:
    """One context tree per language, plus a DataFrame (``rest``) of any tail contexts that didn't fit in the trees.

    A context and its suffixes are in the trees either for all languages or for none. The methods take the per-text
    adjustments computed from ``rest`` as ``corrections``.
    """

    order: int
    trees: Mapping[str, ContextTree]
    rest: DataFrame | None = None

    def _changes(self, corrections: pa.Array | None, field: str) -> np.ndarray | int:
        """Return one field of the per-text corrections, with one row per language."""
        if corrections is None:
            if self.rest is not None:
                raise ValueError(
                    "Some contexts are in a table; use identify_languages or keep_identified"
                )
            return 0
        deltas = np.zeros((len(self.trees), len(corrections)))
        entries = corrections.flatten()
        text_idx = lengths_to_segment_ids(
            pc.list_value_length(corrections).fill_null(0).to_numpy()
        )
        deltas[entries.field("tree").to_numpy(), text_idx] = entries.field(
            field
        ).to_numpy()
        return deltas

    def code_lengths(
        self, texts: pa.Array, corrections: pa.Array | None = None
    ) -> np.ndarray:
        """Return each text's code length in bits, with one row per language."""
        ngrams, offsets = extract_byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        ngram_idx = inverse[encoded.indices.to_numpy()]
        bits = np.array(
            [
                segment_sums(tree.code_lengths(distinct)[ngram_idx], offsets)
                for tree in self.trees.values()
            ]
        )
        return bits + self._changes(corrections, "bits")

    def mostly_unfamiliar(
        self, texts: pa.Array, max_bits: float, corrections: pa.Array | None = None
    ) -> np.ndarray:
        """Flag texts where, in every language, most letters and non-ASCII bytes take over ``max_bits`` bits each."""
        ngrams, offsets = extract_byte_ngrams(texts, self.order)
        is_letter = _IS_LETTER_BYTE.take(ngrams & _low_bytes_mask(1))
        num_over_limit = [
            segment_sums(is_letter & (tree.code_lengths(ngrams) > max_bits), offsets)
            for tree in self.trees.values()
        ]
        num_over_limit = np.array(num_over_limit) + self._changes(corrections, "costly")
        return 2 * np.min(num_over_limit, axis=0) > segment_sums(is_letter, offsets)

    def predict(self, texts: pa.Array, corrections: pa.Array | None = None) -> pa.Array:
        """Return ``lang_pred``, ``score`` and ``bits_per_byte`` for each text."""
        labels = np.array([*self.trees, UNDETERMINED], object)
        bits = (
            self.code_lengths(texts, corrections)
            if self.trees
            else np.zeros((1, len(texts)))
        )
        has_letter = (
            pc.match_substring_regex(texts, LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_scorable = has_letter & bool(self.trees)
        min_bits = bits.min(axis=0)
        byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        predictions = {
            "lang_pred": pa.array(
                labels[np.where(is_scorable, bits.argmin(axis=0), -1)], pa.string()
            ),
            "score": pa.array(is_scorable / np.exp2(min_bits - bits).sum(axis=0)),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(byte_lengths, 1), mask=~is_scorable
            ),
        }
        return pa.record_batch(predictions).to_struct_array()


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[pa.Table]:
        for batch in split_batches(batches):
            for lang in batch["lang"].unique():
                ngrams, _ = extract_byte_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                distinct, counts = pa.array(ngrams).value_counts().flatten()
                yield pa.table(
                    {
                        "lang": pa.repeat(lang, len(distinct)),
                        "gram": distinct,
                        "count": counts,
                    }
                )

    return combine_counts(iter_partial_counts())


def _compute_bit_deltas(nodes: DataFrame) -> DataFrame:
    """Compute, per language and context, the change in a byte's code length relative to the next shorter context.

    ``seen_bits`` maps each byte observed after the context to its delta. All other bytes use ``escape_bits``.
    """
    keys = ["lang", *_CONTEXT]
    totals_df = nodes.groupBy(keys).agg((F.sum("count") + F.count("*")).alias("total"))
    nodes = lookup(nodes, totals_df, keys)
    parents_df = nodes.selectExpr(
        "lang",
        "length + 1 AS length",
        "gram AS suffix",
        "count AS below",
        "total AS all_below",
    )
    nodes = nodes.withColumn("suffix", F.expr("gram & (shiftleft(1L, 8 * length) - 1)"))
    # The empty context backs off to a uniform distribution over all byte values.
    nodes = lookup(nodes, parents_df, ["lang", "length", "suffix"]).fillna(
        {"below": 1, "all_below": _BYTE_VALUES}
    )
    seen_entry = F.expr(
        "struct(gram & 255, log2(below / all_below) - log2(count / total))"
    )
    escape_delta = F.expr(
        "log2(1 - sum(below) / max(all_below)) - log2(count(*) / max(total))"
    )
    return nodes.groupBy(keys).agg(
        F.map_from_entries(F.collect_list(seen_entry)).alias("seen_bits"),
        escape_delta.alias("escape_bits"),
    )


def _split_nodes(
    nodes: DataFrame, max_nodes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return up to ``max_nodes`` nodes for the most frequent contexts, and bit deltas for any remaining contexts."""
    if nodes.count() <= max_nodes:
        return nodes, None
    nodes = nodes.withColumn("context", F.shiftright("gram", 8))
    # A context is never more frequent than its suffix, and there are at most about a thousand bands to collect.
    band = F.floor(16 * F.log2(F.sum("count"))).alias("band")
    contexts_df = materialize(
        nodes.groupBy(_CONTEXT).agg(band, F.count("*").alias("nodes"))
    )
    bands, node_counts = np.array(
        sorted(contexts_df.groupBy("band").sum("nodes").collect(), reverse=True)
    ).T
    in_head = F.col("band") > int(bands[np.cumsum(node_counts) > max_nodes][0])
    tail_df = lookup(
        _compute_bit_deltas(nodes), contexts_df.filter(~in_head), _CONTEXT, "left_semi"
    )
    return lookup(nodes, contexts_df.filter(in_head), _CONTEXT, "left_semi").drop(
        "context"
    ), materialize(tail_df)


def train_identifier(
    documents: DataFrame, order: int = 3, max_nodes: int = 2_000_000
) -> LanguageIdentifier:
    """Train an identifier by counting contexts of up to ``order`` bytes in every ``text`` with a non-null ``lang``.

    The trees hold at most ``max_nodes`` nodes in total, which bounds the data collected and broadcast. The remaining
    nodes stay in a DataFrame, so this limit doesn't affect code lengths.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    examples_df = documents.select(F.col("lang").cast("string"), "text").dropna()
    counts_df = map_batches(
        examples_df,
        partial(_count_ngrams, order),
        "lang string, gram bigint, count bigint",
    )
    suffixes = F.array(
        *(
            F.col("gram").bitwiseAND(_low_bytes_mask(length + 1))
            for length in range(order + 1)
        )
    )
    nodes = counts_df.select(
        "lang", "count", F.posexplode(suffixes).alias("length", "gram")
    )
    nodes = materialize(
        nodes.groupBy("lang", "length", "gram").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang
        for row in nodes.filter("length = 0").select("lang").distinct().collect()
    )
    head, tail_df = _split_nodes(nodes, max_nodes)
    head = head.toArrow()

    def build_tree(lang: str) -> ContextTree:
        lang_nodes = head.filter(pc.field("lang") == lang)
        levels = (
            lang_nodes.filter(pc.field("length") == length)
            for length in range(order + 1)
        )
        return ContextTree(
            [(level["gram"].to_numpy(), level["count"].to_numpy()) for level in levels]
        )

    return LanguageIdentifier(
        order, {lang: build_tree(lang) for lang in languages}, tail_df
    )


def _count_tail_ngrams(
    shared: Broadcast[LanguageIdentifier], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each text's n-grams that have a context missing from the trees. ``depth`` is the shortest one's length."""
    identifier = shared.value

    def extract_tail_ngrams(batch: pa.RecordBatch) -> pa.Table:
        ngrams, offsets = extract_byte_ngrams(batch["text"], identifier.order)
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        depths = np.max(
            [tree.depths(distinct) for tree in identifier.trees.values()], axis=0
        )[inverse]
        row_ids = np.repeat(batch["number"].to_numpy(), np.diff(offsets))
        occurrences = pa.table(
            {
                "number": row_ids,
                "gram": ngrams,
                "depth": depths,
                "count": np.ones_like(ngrams),
            }
        )
        return occurrences.filter(depths <= identifier.order)

    return combine_counts(map(extract_tail_ngrams, split_batches(batches)))


def _compute_head_bits(
    shared: Broadcast[LanguageIdentifier], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree_idx, (lang, tree) in enumerate(shared.value.trees.items()):
            lang_rows = batch.filter(pc.equal(batch["lang"], lang)).select(
                ["gram", "bits"]
            )
            lang_rows = lang_rows.append_column(
                "head_bits", pa.array(tree.code_lengths(lang_rows["gram"].to_numpy()))
            )
            yield lang_rows.append_column("tree", pa.repeat(tree_idx, len(lang_rows)))


def _compute_tail_corrections(
    texts: DataFrame,
    shared: Broadcast[LanguageIdentifier],
    tail_df: DataFrame,
    max_bits: float,
) -> DataFrame:
    """Compute corrections per text ``number`` and language to the code length and letter count over ``max_bits``."""
    schema = "number bigint, gram bigint, depth bigint, count bigint"
    ngrams_df = materialize(
        map_batches(texts, partial(_count_tail_ngrams, shared), schema)
    )
    lengths = F.explode(
        F.sequence(F.col("depth").cast("int"), F.lit(shared.value.order))
    ).alias("length")
    contexts_df = ngrams_df.select("gram", "depth").distinct().select("gram", lengths)
    contexts_df = contexts_df.withColumn(
        "context", F.expr("shiftright(gram, 8) & (shiftleft(1L, 8 * length) - 1)")
    )
    bit_delta = F.expr(
        "sum(coalesce(try_element_at(seen_bits, gram & 255), escape_bits)) AS bits"
    )
    deltas_df = (
        lookup(contexts_df, tail_df, _CONTEXT, "inner")
        .groupBy("lang", "gram")
        .agg(bit_delta)
    )
    deltas_df = map_batches(
        deltas_df,
        partial(_compute_head_bits, shared),
        "gram bigint, bits double, head_bits double, tree bigint",
    )

    is_letter = (
        F.expr("gram & 255").isin(np.flatnonzero(_IS_LETTER_BYTE).tolist()).cast("int")
    )
    over_limit_delta = (F.expr("head_bits + bits") > max_bits).cast("int") - (
        F.col("head_bits") > max_bits
    ).cast("int")
    sums = F.expr("sum(count * bits) AS bits"), F.sum(
        F.col("count") * is_letter * over_limit_delta
    ).alias("costly")
    corrections_df = (
        lookup(ngrams_df, deltas_df, "gram", "inner", hot=True)
        .groupBy("number", "tree")
        .agg(*sums)
    )
    return corrections_df.groupBy("number").agg(
        F.collect_list(F.struct("tree", "bits", "costly")).alias("corrections")
    )


def _apply_identifier(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    func: Callable[[LanguageIdentifier, pa.Array, pa.Array | None], pa.Array],
    return_type: str,
    max_bits: float = np.inf,
) -> DataFrame:
    """Return each document as ``row``, and the result of ``func`` on the trees, text and corrections as ``added``."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(replace(identifier, rest=None))
    row = F.struct("*").alias("row")
    if identifier.rest is None:
        identifier_udf = make_text_udf(
            spark, lambda texts: func(shared.value, texts, None), return_type
        )
        return documents.select(row, identifier_udf("text").alias("added"))

    def apply_with_corrections(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, corrections in batches:
            for chunk in text_slices(texts, SLICE_BYTES):
                yield func(shared.value, texts[chunk], corrections[chunk])

    df = materialize(
        documents.select(row, F.monotonically_increasing_id().alias("number"))
    )
    df = lookup(
        df,
        _compute_tail_corrections(
            df.select("number", "row.text"), shared, identifier.rest, max_bits
        ),
        "number",
    )
    return df.select(
        "row",
        F.arrow_udf(apply_with_corrections, return_type)(
            "row.text", "corrections"
        ).alias("added"),
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and the text's ``bits_per_byte`` in that language, using only the text.

    The score is the language's posterior probability under a uniform prior. Ties go to the first language by name.
    Null texts and texts without letters are labelled ``und`` with a score of 0, as are all texts if the identifier
    has no trained languages.
    """
    return_type = "struct<lang_pred: string, score: double, bits_per_byte: double>"
    return flatten_row_structs(
        _apply_identifier(
            documents, identifier, LanguageIdentifier.predict, return_type
        )
    )


def filter_by_language(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return, unchanged, the documents identified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all trained languages. The score only compares trained languages with each other, so
    unknown languages are detected by code length: a text is dropped if it exceeds ``max_bits_per_byte`` (by default,
    no compression) both on average and for most of its letters. Requiring both prevents a short text from being
    dropped because of telephone numbers or keys, which also compress poorly.

    Null texts and texts without letters are dropped. If the identifier has no trained languages, the other texts
    can't be classified and are all kept.
    """
    if not identifier.trees:
        return documents.filter(F.col("text").rlike(LETTER))
    allowed_langs = pa.array(
        list(identifier.trees if languages is None else languages), pa.string()
    )

    def matches_language(
        model: LanguageIdentifier, texts: pa.Array, corrections: pa.Array | None
    ) -> pa.Array:
        predictions = model.predict(texts, corrections)
        is_match = pc.and_(
            pc.is_in(predictions.field("lang_pred"), allowed_langs),
            pc.greater_equal(predictions.field("score"), min_score),
        )
        is_outlier = (
            predictions.field("bits_per_byte").fill_null(0).to_numpy()
            > max_bits_per_byte
        )
        outlier_corrections = (
            None if corrections is None else corrections.filter(is_outlier)
        )
        is_outlier[np.flatnonzero(is_outlier)] = model.mostly_unfamiliar(
            texts.filter(is_outlier), max_bits_per_byte, outlier_corrections
        )
        return pc.and_(is_match, pa.array(~is_outlier))

    return (
        _apply_identifier(
            documents, identifier, matches_language, "boolean", max_bits_per_byte
        )
        .filter("added")
        .select("row.*")
    )
