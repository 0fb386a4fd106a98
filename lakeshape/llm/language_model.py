"""Text scoring with a hashed maximum-entropy language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words followed by an end token. Each vocabulary token has its own output
and context, and one extra output represents all unknown tokens. The most frequent tokens are grouped into classes by
frequency. All others form the last class, whose subclasses group tokens by prefix.

The vocabulary is counted exactly and stays in a DataFrame. Only its bounded-size head is broadcast, along with the
weights that predict a head token or a shard of tail tokens. The shards and their own weights stay in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.llm.batches import (
    combine_counts,
    flatten_bytes,
    map_batches,
    segment_sums,
    split_batches,
    make_text_udf,
    append_terminator,
)
from lakeshape.llm.maxent import SUFFIX_BITS, MaxEnt
from lakeshape.llm.token_index import TokenIndex
from lakeshape.llm.vocabulary_shards import (
    SHARD_REQUEST_TYPE,
    SMOOTHING,
    Shard,
    build_shards,
    cogroup_shard_requests,
    iter_shard_requests,
    pack,
    get_occurrence_rows,
    split_tokens,
    token_keys,
    train_shards,
)
from lakeshape.storage import materialize

# This byte never occurs in valid UTF-8.
END_TOKEN = b"\xff"

_SLICE_BYTES = 3 << 20
_WEIGHT_PARTS = 256
_MIN_HASH_BITS = 12
_MAX_HEAD_TOKEN_BYTES = 64

# A tail token's context id is a hash in the range [_HASHED_CONTEXTS, 2 * _HASHED_CONTEXTS).
_HASHED_CONTEXTS = 1 << 31


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens of all texts as a flat array, and the offsets of the text boundaries."""
    return split_tokens(
        *append_terminator(
            *flatten_bytes(pc.ascii_lower(texts)), b" " + END_TOKEN + b" "
        )
    )


@dataclass(frozen=True)
class Predictor:
    """State broadcast to every task: the vocabulary head (most frequent first), its counts and the context model.

    The model's outputs are the head tokens, as numbered in ``head_outputs``, then the shards, which cover the key
    ranges from ``first_keys`` to ``last_keys``, then the unknown token.
    """

    tokens: pa.Array
    counts: np.ndarray
    head_outputs: np.ndarray
    first_shard: int
    first_keys: np.ndarray
    last_keys: np.ndarray
    contexts: MaxEnt

    @property
    def unknown(self) -> int:
        """The output id shared by all unknown tokens."""
        return self.first_shard + len(self.last_keys)

    @cached_property
    def _head(self) -> TokenIndex:
        return TokenIndex(self.tokens)

    def ranks(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in the head, or -1 if it is missing."""
        return self._head.places(tokens)

    def outputs(self, tokens: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Return each token's output id. Only a shard can determine whether a token in its key range is known."""
        return self._outputs_and_contexts(tokens, ranks)[0]

    def _outputs_and_contexts(
        self, tokens: pa.Array, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        outputs = np.append(self.head_outputs, self.unknown)[ranks]
        tail_idx = np.flatnonzero(ranks < 0)
        keys = token_keys(tokens.take(tail_idx))
        shard_idx = np.searchsorted(self.last_keys, keys)
        in_range = keys >= np.append(self.first_keys, 0)[shard_idx]
        outputs[tail_idx[in_range]] = self.first_shard + shard_idx[in_range]
        contexts = 1 + outputs
        contexts[tail_idx] = _HASHED_CONTEXTS + keys % _HASHED_CONTEXTS
        return outputs, contexts

    def events(
        self, tokens: pa.Array, ranks: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each token's output id and its two preceding tokens, padded with 0 at the start of each text."""
        content, token_offsets = flatten_bytes(tokens)
        suffixes = (
            content[token_offsets[1:] - 1]
            + 256 * (np.diff(token_offsets) > 1) * content[token_offsets[1:] - 2]
        )
        events = np.empty((3, len(tokens)), np.int64)
        events[0], contexts = self._outputs_and_contexts(tokens, ranks)
        history = contexts << SUFFIX_BITS | suffixes
        for lag in (1, 2):
            events[lag] = np.roll(history, 1)
            events[lag, offsets[:-1]] = 0
            history = events[lag] >> SUFFIX_BITS
        return events

    def in_shards(self, events: np.ndarray) -> np.ndarray:
        """Return a mask of the events whose output is a shard."""
        return (events[0] >= self.first_shard) & (events[0] < self.unknown)

    def parcels(
        self, tokens: pa.Array, events: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Pack the events whose output is a shard into requests for that shard."""
        event_idx = np.flatnonzero(self.in_shards(events))
        shard_keys = self.last_keys[events[0, event_idx] - self.first_shard]
        text_idx = np.searchsorted(offsets, event_idx, "right") - 1
        return pack(shard_keys, tokens.take(event_idx), events[:, event_idx], text_idx)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count and sums over unsharded tokens. The first row holds all shard requests."""
        tokens, offsets = tokenize(texts)
        ranks = self.ranks(tokens)
        events = self.events(tokens, ranks, offsets)
        local_idx = np.flatnonzero(~self.in_shards(events))
        local_offsets = np.searchsorted(local_idx, offsets)
        requests = self.parcels(tokens, events, offsets).to_struct_array()
        partial_scores = {
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(ranks >= 0, offsets).astype(np.int64),
            "log_counts": segment_sums(
                np.log10(np.append(self.counts, 0) + SMOOTHING)[ranks[local_idx]],
                local_offsets,
            ),
            "gain": segment_sums(
                self.contexts.log_gains(events.take(local_idx, axis=1, mode="clip")),
                local_offsets,
            ),
            "parcels": pa.ListArray.from_arrays(
                [0] + [len(requests)] * len(texts), requests
            ),
        }
        return pa.record_batch(partial_scores).to_struct_array()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``token`` and ``count`` table, raw and smoothed count totals, predictor and shards."""

    vocabulary: DataFrame
    train_tokens: int
    total_mass: float
    predictor: Predictor
    shards: DataFrame


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        distinct, counts = tokenize(batch["text"])[0].value_counts().flatten()
        return pa.table({"token": distinct.cast(pa.binary()), "count": counts})

    return combine_counts(map(count_batch, split_batches(batches, limit=_SLICE_BYTES)))


def _split_vocabulary(
    vocabulary: DataFrame, total_tokens: int, head_size: int
) -> tuple[pa.Table, DataFrame]:
    """Split the vocabulary into a collected head, most frequent first, and a DataFrame of the tail tokens."""
    # The count threshold bounds the rows the top-k has to merge, and the length limit bounds the bytes it returns.
    is_eligible = (F.col("count") >= total_tokens / (32 * head_size)) & (
        F.length("token") <= _MAX_HEAD_TOKEN_BYTES
    )
    head = (
        vocabulary.filter(is_eligible)
        .orderBy(F.desc("count"), "token")
        .limit(head_size)
        .toArrow()
    )
    if not len(head):
        return head, vocabulary
    last_token = head["token"][-1].as_py()
    last_count = head["count"][-1].as_py()
    after_cutoff = (F.col("count") < last_count) | (F.col("count") == last_count) & (
        F.col("token") > F.lit(last_token)
    )
    return head, vocabulary.filter(~is_eligible | after_cutoff)


def _init_predictor(
    head: pa.Table, shards: DataFrame, width: int, hash_bits: int | None
) -> Predictor:
    tokens = head["token"].combine_chunks().cast(pa.large_binary())
    counts = head["count"].to_numpy()
    shard_ranges = (
        shards.select("first_key", "shard", "mass").toArrow().sort_by("shard")
    )
    first_keys, last_keys, shard_masses = (
        column.to_numpy() for column in shard_ranges.columns
    )
    last_class_start = (width - 1) * width
    num_frequent = min(len(tokens), last_class_start)
    rare_idx = num_frequent + np.argsort(
        token_keys(tokens[num_frequent:]), kind="stable"
    )
    outputs = np.arange(len(tokens))
    outputs[rare_idx] = last_class_start + np.arange(len(rare_idx))

    rare_masses = np.concatenate(
        [counts[rare_idx] + SMOOTHING, shard_masses, [SMOOTHING]]
    )
    masses = np.zeros((width, width))
    masses.flat[:num_frequent] = counts[:num_frequent] + SMOOTHING
    masses[-1, 0] = rare_masses.sum()
    if hash_bits is None:
        hash_bits = max(
            _MIN_HASH_BITS, ((len(tokens) + len(shard_ranges)) // width).bit_length()
        )
    model = MaxEnt.untrained(masses, hash_bits, rare_masses)
    return Predictor(
        tokens,
        counts,
        outputs,
        last_class_start + len(rare_idx),
        first_keys,
        last_keys,
        model,
    )


def _train_partition(
    shared: Broadcast[Predictor], rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    predictor = shared.value
    tokenized = (
        tokenize(batch["text"]) for batch in split_batches(batches, limit=_SLICE_BYTES)
    )
    events = (
        predictor.events(tokens, predictor.ranks(tokens), offsets)
        for tokens, offsets in tokenized
    )
    delta, num_events = predictor.contexts.learn(events, rate)
    if num_events:
        for part_idx, part in enumerate(np.array_split(delta.ravel(), _WEIGHT_PARTS)):
            yield pa.record_batch(
                {
                    "part": [part_idx],
                    "seen": [num_events],
                    "change": [part.astype(np.float16).tobytes()],
                }
            )


def _average_weight_updates(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weighted_sum, num_events = 0.0, 0
    for update in (
        row for batch in split_batches(batches, "change") for row in batch.to_pylist()
    ):
        weighted_sum += update["seen"] * np.frombuffer(
            update["change"], np.float16
        ).astype(np.float64)
        num_events += update["seen"]
    yield pa.record_batch(
        {
            "part": [key[0].as_py()],
            "change": [(weighted_sum / num_events).astype(np.float32).tobytes()],
        }
    )


def _train_cycle(texts: DataFrame, predictor: Predictor, rate: float) -> MaxEnt:
    """Train on each partition independently, then average the weight updates by ``part`` on the executors."""
    shared = texts.sparkSession.sparkContext.broadcast(predictor)
    updates_df = map_batches(
        texts,
        partial(_train_partition, shared, rate),
        "part bigint, seen bigint, change binary",
    )
    averaged = (
        updates_df.groupBy("part")
        .applyInArrow(_average_weight_updates, "part bigint, change binary")
        .toArrow()
        .sort_by("part")
    )
    shared.destroy()
    model = predictor.contexts
    delta = np.frombuffer(b"".join(averaged["change"].to_pylist()), np.float32)
    return (
        replace(model, weights=model.weights + delta.reshape(model.weights.shape))
        if len(delta)
        else model
    )


def _build_shard_requests(
    shared: Broadcast[Predictor], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    predictor = shared.value
    # Single-token shards need no training, regardless of the token's frequency.
    trainable_shards = pa.array(
        predictor.last_keys[predictor.first_keys < predictor.last_keys]
    )
    for batch in split_batches(batches, limit=_SLICE_BYTES):
        tokens, offsets = tokenize(batch["text"])
        requests = predictor.parcels(
            tokens, predictor.events(tokens, predictor.ranks(tokens), offsets), offsets
        )
        yield requests.filter(pc.is_in(requests["shard"], trainable_shards))


def train_language_model(
    documents: DataFrame,
    width: int = 64,
    hash_bits: int | None = None,
    head_size: int = 1 << 18,
    cycles: int = 3,
    rate: float = 0.7,
    tokens_per_task: int = 3_000_000,
) -> LanguageModel:
    """Count all tokens, then train for one epoch using iterative parameter mixing (McDonald et al. 2010).

    Each of the ``cycles`` trains on a subset of the documents, coalesced into tasks of about ``tokens_per_task``.
    No text is shuffled, so the learned weights depend slightly on the partitioning. There are ``width`` classes
    and 8 * ``width`` * 2 ** ``hash_bits`` weights, by default at least 8 per output. These weights,
    ``head_size`` tokens and two keys per shard are collected and broadcast. Tail token occurrences are shuffled
    to their shards, which train their own weights (at least 8 per token) and are never collected to the driver.
    """
    spark = documents.sparkSession
    counts_df = map_batches(
        documents.select("text"), _count_tokens, "token binary, count bigint"
    )
    vocabulary = materialize(
        counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total_tokens, vocab_size = vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    total_mass = total_tokens + SMOOTHING * (vocab_size + 1)

    head, tail_df = _split_vocabulary(vocabulary, total_tokens, head_size)
    shards = build_shards(tail_df, vocab_size - len(head), tokens_per_task)
    predictor = _init_predictor(head, shards, width, hash_bits)
    if vocab_size > len(head):
        shared = spark.sparkContext.broadcast(predictor)
        shards = train_shards(
            shards,
            map_batches(
                documents.select("text"),
                partial(_build_shard_requests, shared),
                SHARD_REQUEST_TYPE,
            ),
            rate,
        )
        shared.destroy()

    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_tokens / cycles / tokens_per_task),
    )
    for cycle in range(cycles):
        cycle_df = (
            documents.filter(F.pmod(F.xxhash64("doc_id", "text"), cycles) == cycle)
            .select("text")
            .coalesce(num_tasks)
        )
        predictor = replace(
            predictor, contexts=_train_cycle(cycle_df, predictor, rate / (1 + cycle))
        )
    return LanguageModel(vocabulary, total_tokens, total_mass, predictor, shards)


def _score_shard_requests(
    shared: Broadcast[Predictor], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    predictor = shared.value
    for row, request_batches in iter_shard_requests(batches):
        shard = Shard.from_row(row)
        output = predictor.first_shard + np.searchsorted(
            predictor.last_keys, row["shard"]
        )
        log_counts = np.log10(np.append(shard.counts, 0) + SMOOTHING)
        for requests in request_batches:
            events = shard.events(requests)
            is_known = events[0] >= 0
            gains = predictor.contexts.log_gains(
                np.vstack([np.where(is_known, output, predictor.unknown), events[1:]])
            )
            gains[is_known] += shard.contexts.log_gains(events[:, is_known])
            row_ids, row_idx = np.unique(
                get_occurrence_rows(requests), return_inverse=True
            )
            sums = {
                "row": row_ids,
                "n_known": np.bincount(row_idx[is_known], minlength=len(row_ids)),
                "log_counts": np.bincount(row_idx, log_counts[events[0]]),
                "gain": np.bincount(row_idx, gains),
            }
            yield pa.record_batch(sums)


def _route_requests_with_salting(
    shards: DataFrame, requests: DataFrame, tokens_per_task: int
) -> DataFrame:
    """Route requests to shards. Shards with over ``tokens_per_task`` events are replicated and their requests salted."""
    copy_counts_df = requests.groupBy("shard").agg(
        F.ceil(F.sum("events") / tokens_per_task).alias("copies")
    )
    hot_shards_df = copy_counts_df.filter("copies > 1").agg(
        F.map_from_entries(F.collect_list(F.struct("shard", "copies")))
    )
    num_copies = F.coalesce(
        F.try_element_at(materialize(hot_shards_df.toDF("copies")).scalar(), "shard"),
        F.lit(1),
    )
    replicas_df = shards.withColumn("copies", num_copies).withColumn(
        "copy", F.expr("explode(sequence(0, copies - 1))")
    )
    salted_requests_df = requests.withColumn(
        "copy", F.pmod(F.xxhash64("row"), num_copies)
    )
    return cogroup_shard_requests(
        replicas_df.drop("copies"), salted_requests_df, "shard", "copy"
    )


def score_texts(
    documents: DataFrame, model: LanguageModel, tokens_per_task: int = 3_000_000
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text: ``base_score`` uses only smoothed unigram counts, and
    ``score`` uses the full model. A null or empty text consists of just the end token. A model trained on an empty
    corpus has no known tokens and scores every text 0. Tail tokens are scored by their shards, in groups of at most
    about ``tokens_per_task``.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model.predictor)
    return_type = f"struct<n_tokens: bigint, n_known: bigint, log_counts: double, gain: double, parcels: array<{SHARD_REQUEST_TYPE}>>"
    score_udf = make_text_udf(
        spark, lambda texts: shared.value.score(texts), return_type, _SLICE_BYTES
    )
    scored_df = documents.select("doc_id", score_udf("text").alias("found"))
    # Row ids are consecutive within a task, so a request can locate its texts by offset from the row that holds it.
    scored_df = materialize(
        scored_df.select(
            "doc_id", "found.*", F.monotonically_increasing_id().alias("row")
        ),
        "zstd",
    )

    routed_df = _route_requests_with_salting(
        model.shards, scored_df.select("row", F.inline("parcels")), tokens_per_task
    )
    sum_columns = ("n_known", "log_counts", "gain")
    schema = "row bigint, n_known bigint, log_counts double, gain double"
    shard_scores_df = map_batches(
        routed_df, partial(_score_shard_requests, shared), schema
    )
    tail_scores_df = shard_scores_df.groupBy("row").agg(
        *(F.sum(name).alias(f"other_{name}") for name in sum_columns)
    )
    n_known, log_counts, gain = (
        F.col(name) + F.zeroifnull(f"other_{name}") for name in sum_columns
    )
    base_score = log_counts - F.col("n_tokens") * math.log10(model.total_mass)
    return scored_df.join(tail_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        base_score.alias("base_score"),
        F.least(base_score + gain / math.log(10), F.lit(0.0)).alias("score"),
    )
