"""Sharded table storage for the part of a language model that grows with the vocabulary.

Tokens outside the vocabulary's head are range-partitioned into shards of bounded size, on a key that keeps equal
prefixes together. Each shard is one row holding its tokens, their counts and the weights that predict them from
context. Token occurrences and their contexts are packed into requests and shuffled to their shard for training
or scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_true_runs,
    scramble,
    split_batches,
    append_terminator,
)
from lakeshape.llm.maxent import SUFFIX_BITS, MaxEnt
from lakeshape.storage import materialize

SMOOTHING = 0.5
SHARD_REQUEST_TYPE = "struct<shard: bigint, events: bigint, tokens: binary, contexts: binary, texts: binary>"

_SHARD_SCHEMA = "shard bigint, tokens binary, counts binary, weights binary"
_CONTEXT_DTYPE = np.dtype([("last", "<u4"), ("ending", "<u2"), ("before", "<u4")])
_SHARD_TOKENS = 1 << 16
_SHARD_BYTES = 4 << 20
_MIN_SHARDS = 32
_SAMPLES_PER_SHARD = 32


def split_tokens(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split flattened, whitespace-terminated texts on whitespace. Return the tokens and per-text token offsets."""
    in_word = (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r")))
    starts, lengths = find_true_runs(in_word)
    return to_binary_array(
        content[in_word], lengths_to_offsets(lengths)
    ), np.searchsorted(starts, offsets)


def token_keys(tokens: pa.Array) -> np.ndarray:
    """Return each token's partition key: its first two bytes followed by a 48-bit hash of the whole token."""
    content, offsets = flatten_bytes(tokens)
    starts, lengths = offsets[:-1], np.diff(offsets)
    indexed_bytes = (concat_ranges(np.ones_like(starts), lengths) << 8 | content).view(
        np.uint64
    )
    hashes = np.add.reduceat(scramble(indexed_bytes), starts) >> 16
    prefixes = content[starts].astype(np.uint64) << 8 | content[starts + (lengths > 1)]
    return (prefixes << 48 | hashes).view(np.int64)


def pack(
    shard_ids: np.ndarray,
    tokens: pa.Array,
    events: np.ndarray,
    text_indexes: np.ndarray,
) -> pa.RecordBatch:
    """Build one request per shard from each occurrence's shard id, token, event and text index."""
    order = np.argsort(shard_ids, kind="stable")
    distinct_shard_ids, event_counts = np.unique(shard_ids, return_counts=True)
    shard_offsets = lengths_to_offsets(event_counts)
    content, offsets = append_terminator(*flatten_bytes(tokens.take(order)), b" ")
    contexts = np.empty(len(order), _CONTEXT_DTYPE)
    contexts["last"], contexts["ending"] = np.divmod(events[1, order], 1 << SUFFIX_BITS)
    contexts["before"] = events[2, order]
    requests = {
        "shard": distinct_shard_ids,
        "events": event_counts,
        "tokens": to_binary_array(content, offsets[shard_offsets]).cast(pa.binary()),
    }
    for name, values in (
        ("contexts", contexts),
        ("texts", text_indexes[order].astype("<u4")),
    ):
        requests[name] = to_binary_array(
            values.view(np.uint8), shard_offsets * values.itemsize
        ).cast(pa.binary())
    return pa.record_batch(requests)


def get_occurrence_rows(requests: pa.RecordBatch) -> np.ndarray:
    """Return each occurrence's row number: its request's base ``row`` plus its text index."""
    content, offsets = flatten_bytes(requests["texts"])
    text_indexes = content.view("<u4")
    return (
        requests["row"].to_numpy()[
            lengths_to_segment_ids(np.diff(offsets) // text_indexes.itemsize)
        ]
        + text_indexes
    )


@dataclass(frozen=True)
class Shard:
    """A shard's sorted tokens, their counts and the model that predicts them."""

    tokens: pa.Array
    counts: np.ndarray
    contexts: MaxEnt

    @classmethod
    def from_row(cls, row: dict) -> Shard:
        """Deserialize a shard from a table row. Its model has at least 8 weights per token."""
        tokens = split_tokens(np.frombuffer(row["tokens"], np.uint8), np.zeros(0))[0]
        counts = np.frombuffer(row["counts"], np.int64)
        model = MaxEnt.untrained(
            np.ones((1, 1)), 1 + len(counts).bit_length(), counts + SMOOTHING
        )
        if row["weights"]:
            model = replace(
                model,
                weights=np.frombuffer(row["weights"], np.float16).astype(np.float32)[
                    :, None
                ],
            )
        return cls(tokens, counts, model)

    def events(self, requests: pa.RecordBatch) -> np.ndarray:
        """Decode the events in the requests. Tokens missing from this shard get the output index -1."""
        tokens = split_tokens(*flatten_bytes(requests["tokens"]))[0]
        contexts = flatten_bytes(requests["contexts"])[0].view(_CONTEXT_DTYPE)
        outputs = pc.index_in(tokens, value_set=self.tokens).fill_null(-1).to_numpy()
        previous_tokens = (
            contexts["last"].astype(np.int64) << SUFFIX_BITS | contexts["ending"]
        )
        return np.stack([outputs, previous_tokens, contexts["before"]])


def _compute_key_loads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "token"):
        yield pa.record_batch(
            {"key": token_keys(batch["token"]), "load": batch["load"]}
        )


def _cuts(tail_df: DataFrame, max_tokens: int, max_occurrences: int) -> np.ndarray:
    """Estimate upper bounds of key ranges holding at most about ``max_tokens`` tokens or ``max_occurrences``.

    The estimate uses a few samples per range.
    """
    load = F.greatest(
        F.lit(1 / max_tokens),
        F.col("count") / max_occurrences,
        F.length("token") / _SHARD_BYTES,
    )
    sample_df = tail_df.filter(
        F.xxhash64("token") / 2.0**64 + 0.5 <= _SAMPLES_PER_SHARD * load
    )
    sample_weight = F.greatest(load, F.lit(1 / _SAMPLES_PER_SHARD)).alias("load")
    key_loads = map_batches(
        sample_df.select("token", sample_weight),
        _compute_key_loads,
        "key bigint, load double",
    ).toArrow()
    keys, loads = (column.to_numpy() for column in key_loads.sort_by("key").columns)
    # Isolate any token that fills a whole shard by placing a boundary on each side of it.
    return np.union1d(
        keys[np.diff(np.floor(np.cumsum(loads)), prepend=0) > 0], keys[loads >= 1] - 1
    )


def _assign_key_ranges(
    cuts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "token"):
        yield batch.append_column(
            "range", pa.array(np.searchsorted(cuts, token_keys(batch["token"])))
        )


def _build_shard_row(members: pa.Table) -> pa.Table:
    members = members.sort_by("token")
    tokens = members["token"].combine_chunks()
    counts = members["count"].to_numpy()
    keys = token_keys(tokens)
    row = {
        "shard": [keys.max()],
        "tokens": [append_terminator(*flatten_bytes(tokens), b" ")[0].tobytes()],
        "counts": [counts.tobytes()],
        "weights": [b""],
        "first_key": [keys.min()],
        "mass": [np.sum(counts + SMOOTHING)],
    }
    return pa.table(row)


def build_shards(
    tail_df: DataFrame, num_tokens: int, max_occurrences: int
) -> DataFrame:
    """Build untrained shards from a table of ``num_tokens`` distinct tokens and their counts.

    Each shard covers the keys from ``first_key`` to ``shard`` and at most about ``max_occurrences`` occurrences.
    Its ``mass`` is the sum of its tokens' smoothed counts.
    """
    cuts = _cuts(
        tail_df,
        min(_SHARD_TOKENS, math.ceil(num_tokens / _MIN_SHARDS) or 1),
        max_occurrences,
    )
    bucketed_df = map_batches(
        tail_df,
        partial(_assign_key_ranges, cuts),
        "token binary, count bigint, range bigint",
    )
    return materialize(
        bucketed_df.groupBy("range").applyInArrow(
            _build_shard_row, f"{_SHARD_SCHEMA}, first_key bigint, mass double"
        )
    )


def cogroup_shard_requests(
    shards: DataFrame, requests: DataFrame, *keys: str
) -> DataFrame:
    """Cogroup shards and requests by ``keys``, with each shard followed by its requests in deterministic order."""
    combined_df = shards.unionByName(requests, allowMissingColumns=True).repartition(
        *keys
    )
    return combined_df.sortWithinPartitions(
        *keys,
        F.isnull("counts"),
        F.xxhash64(F.substring("contexts", 1, 64)),
        "contexts",
    )


def iter_shard_requests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Yield each shard row in a partition of ``cogroup_shard_requests`` with an iterator over its requests."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        group_id = 0
        for batch in batches:
            shard_starts = np.flatnonzero(
                batch["counts"].is_valid().to_numpy(zero_copy_only=False)
            )
            for start, stop in pairwise(
                sorted({0, *shard_starts, *(shard_starts + 1), len(batch)})
            ):
                group_id += start in shard_starts
                yield group_id, batch[start:stop]

    for _, group in groupby(iter_slices(), itemgetter(0)):
        shard_batches = map(itemgetter(1), group)
        yield next(shard_batches).to_pylist()[0], split_batches(shard_batches, "tokens")


def _train_partition(
    rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, requests in iter_shard_requests(batches):
        shard = Shard.from_row(row)
        weights, _ = shard.contexts.learn(map(shard.events, requests), rate)
        unchanged_columns = {
            name: [row[name]] for name in ("shard", "tokens", "counts")
        }
        yield pa.record_batch(
            unchanged_columns | {"weights": [weights.astype(np.float16).tobytes()]}
        )


def train_shards(shards: DataFrame, requests: DataFrame, rate: float) -> DataFrame:
    """Train each untrained shard on its requests, which must contain only tokens in that shard."""
    cogrouped_df = cogroup_shard_requests(
        shards.drop("first_key", "mass"),
        requests.select("shard", "tokens", "contexts"),
        "shard",
    )
    return materialize(
        map_batches(cogrouped_df, partial(_train_partition, rate), _SHARD_SCHEMA),
        "zstd",
    )
