"""Sample distinct SentencePiece segmentations with Gumbel top-k, and decode them.

Adding Gumbel noise to the log probability of every segmentation and taking the k highest samples k of them without
replacement (Kool et al. 2019). An A* search finds them without enumerating the rest (Maddison et al. 2014). Its
agenda (priority queue) holds path prefixes, each keyed by the highest perturbed value among its completions. Because
the lattice's probabilities are exact, the best prefix extends to that completion without backtracking, and each
alternative edge along the path is added to the agenda with noise truncated at the prefix's key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.llm.batches import (
    SLICE_BYTES,
    slice_by_weight,
    map_batches,
    lengths_to_segment_ids,
    configure_arrow_tasks,
    concat_ranges,
    scramble,
    split_batches,
)
from lakeshape.llm.lattice import SegmentationLattice, PieceTrie

# Once a path's log probability has dropped by this much, later branches are negligible at double precision.
_NEGLIGIBLE_LOG_GAP = 40.0

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# A prefix follows sample ``parent`` up to ``position`` and takes ``edge`` there. Its completion starts at ``resume``.
_PREFIX_DTYPE = np.dtype(
    [
        ("key", "f8"),
        *((name, "i8") for name in ("text", "parent", "position", "edge", "resume")),
    ]
)

_SAMPLE_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"


@lru_cache(maxsize=1)
def _load_pieces(model: bytes, alpha: float) -> PieceTrie:
    return PieceTrie(model, alpha)


def _uniform(streams: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Return a counter-based uniform sample from each random stream, in the open interval (0, 1)."""
    return (
        (scramble(streams + counters.view(np.uint64) * _GOLDEN_GAMMA) >> 12).view(
            np.int64
        )
        + 0.5
    ) / 2**52


def _gumbel(streams: np.ndarray, counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_uniform(streams, counters)))


@dataclass(frozen=True)
class SampleBatch:
    """One sampled segmentation per row index in ``texts``. Rows with no segmentations left are omitted."""

    texts: np.ndarray
    ids: pa.ListArray
    log_probs: np.ndarray


class GumbelSearch:
    """Gumbel top-k search, vectorized over a batch of texts. All noise for a text is derived from its seed."""

    def __init__(self, lattice: SegmentationLattice, seeds: np.ndarray) -> None:
        self._lattice = lattice
        self._seeds = seeds.view(np.uint64)
        self._paths = []
        self._agenda = np.full(len(seeds), -1, _PREFIX_DTYPE)
        self._agenda["text"], self._agenda["resume"] = (
            np.arange(len(seeds)),
            lattice.offsets[:-1],
        )
        self._agenda["key"] = _gumbel(self._streams(0), np.zeros_like(seeds))

    def _streams(self, stream_id: int) -> np.ndarray:
        return scramble(self._seeds + np.uint64(stream_id))

    def _best_keys(self) -> np.ndarray:
        max_keys = np.full(len(self._seeds), -np.inf)
        np.maximum.at(max_keys, self._agenda["text"], self._agenda["key"])
        return max_keys

    def _pop(self) -> np.ndarray:
        best_idx = np.flatnonzero(
            self._agenda["key"] == self._best_keys()[self._agenda["text"]]
        )
        best_idx = best_idx[
            np.unique(self._agenda["text"][best_idx], return_index=True)[1]
        ]
        popped, self._agenda = self._agenda[best_idx], np.delete(self._agenda, best_idx)
        return popped

    def _complete(self, prefixes: np.ndarray) -> np.ndarray:
        """Return the best completion of each prefix as the edge that starts at each position, or -1 if none does."""
        offsets = self._lattice.offsets
        streams = self._streams(2 * len(self._paths) + 1)
        path = np.full(offsets[-1], -1, np.int32)
        resume = offsets[1:].copy()
        last_edge = np.full(len(streams), -1)
        for parent, parent_path in enumerate(self._paths):
            children = prefixes[prefixes["parent"] == parent]
            shared = concat_ranges(
                offsets[children["text"]],
                children["position"] - offsets[children["text"]],
            )
            path[shared], path[children["position"]] = (
                parent_path[shared],
                children["edge"],
            )
        resume[prefixes["text"]], last_edge[prefixes["text"]] = (
            prefixes["resume"],
            prefixes["edge"],
        )
        self._lattice.complete(
            path,
            resume,
            last_edge,
            lambda rows, pos: _uniform(streams[rows], pos - offsets[rows]),
        )
        return path

    def next_samples(self) -> SampleBatch:
        """Return the segmentation with the next highest perturbed value for each text that has one left."""
        lattice, popped = self._lattice, self._pop()
        path = self._complete(popped)
        rows = popped["text"]
        positions = np.flatnonzero(path >= 0)
        path_edges = path[positions]
        bounds = np.searchsorted(positions, lattice.offsets)
        cost = np.append(0, -np.cumsum(lattice.log_chance[path_edges]))

        start = np.searchsorted(positions, popped["resume"])
        num_steps = (
            np.minimum(
                bounds[rows + 1],
                np.searchsorted(cost, cost[start] + _NEGLIGIBLE_LOG_GAP),
            )
            - start
        )
        step = concat_ranges(start, num_steps)
        prefix = lengths_to_segment_ids(num_steps)
        nodes = lattice.node[path_edges[step]]
        edge = concat_ranges(lattice.first_edge[nodes], lattice.degree[nodes])
        node_idx = lengths_to_segment_ids(lattice.degree[nodes])
        is_alternative = edge != path_edges[step[node_idx]]
        edge = edge[is_alternative]
        step = step[node_idx[is_alternative]]
        prefix = prefix[node_idx[is_alternative]]

        row, position = rows[prefix], positions[step]
        counters = (position - lattice.offsets[row]) << 24 | lattice.piece[edge]
        noise = _gumbel(self._streams(2 * len(self._paths) + 2)[row], counters)
        perturbed = cost[bounds[row]] - cost[step] + lattice.log_chance[edge] + noise
        key = -np.logaddexp(-popped["key"][prefix], -perturbed)
        branches = [
            key,
            row,
            np.full_like(row, len(self._paths)),
            position,
            edge,
            position + lattice.length[edge],
        ]
        self._agenda = np.concatenate(
            [self._agenda, np.rec.fromarrays(branches, _PREFIX_DTYPE)]
        )
        self._paths.append(path)

        ids = pa.ListArray.from_arrays(
            np.append(bounds[rows], len(path_edges)).astype(np.int32),
            lattice.piece[path_edges],
        )
        return SampleBatch(rows, ids, cost[bounds[rows]] - cost[bounds[rows + 1]])

    def log_inclusions(self, samples: SampleBatch) -> np.ndarray:
        """Return the log probability that each segmentation's perturbed value exceeds the highest unsampled one."""
        margin = samples.log_probs - self._best_keys()[samples.texts]
        exact = np.log(
            -np.expm1(
                -np.exp(np.clip(margin, -_NEGLIGIBLE_LOG_GAP, _NEGLIGIBLE_LOG_GAP))
            )
        )
        return np.where(margin < -_NEGLIGIBLE_LOG_GAP, margin, exact)


def _sample_partition(
    model: bytes, count: int, alpha: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = _load_pieces(model, alpha)
    # The search uses about 100 bytes of memory per byte of text.
    for batch in split_batches(batches, limit=SLICE_BYTES // 2):
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
        search = GumbelSearch(
            SegmentationLattice(trie, texts), batch["seed"].to_numpy()
        )
        for sample_number, samples in enumerate(
            [search.next_samples() for _ in range(count)], start=1
        ):
            columns = {
                "doc_id": batch["doc_id"].take(samples.texts),
                "sample": np.full(len(samples.texts), sample_number, np.int32),
                "ids": samples.ids,
                "log_prob": samples.log_probs,
                "log_inclusion": search.log_inclusions(samples),
                "round_trip": pc.equal(
                    trie.decode(samples.ids), texts.take(samples.texts)
                ),
            }
            yield pa.record_batch(columns)


def sample_segmentations(
    documents: DataFrame,
    model_file: str,
    num_samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``num_samples`` distinct segmentations of each full text (all if it has fewer), one row per sample.

    Columns: ``doc_id``; ``sample`` (1-based); the piece ``ids``; the segmentation's ``log_prob``; ``log_inclusion``;
    and ``round_trip``, whether the ids decode to the text. Weighting a document's samples by
    exp(log_prob - log_inclusion) gives unbiased estimates over all of its segmentations. A lower ``alpha`` gives more
    diverse samples.

    The samples depend only on the seed, the id and the text, so duplicate rows get identical samples. Texts aren't
    normalized, which keeps decoding lossless. A null or empty text has a single, empty segmentation. Only the
    driver reads ``model_file``.
    """
    model = Path(model_file).read_bytes()
    seeds = F.xxhash64(F.lit(seed), "doc_id").alias("seed")
    seeded = documents.select(F.col("doc_id").cast("bigint"), "text", seeds)
    return map_batches(
        seeded,
        partial(_sample_partition, model, num_samples, alpha),
        f"doc_id bigint, {_SAMPLE_SCHEMA}",
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column. Null and control ids produce no text; invalid UTF-8 becomes U+FFFD."""
    model = Path(model_file).read_bytes()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = _load_pieces(model, 1.0)
        for ids in batches:
            for rows in slice_by_weight(
                pc.list_value_length(ids).fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield trie.decode(ids[rows]).cast(pa.binary())

    configure_arrow_tasks(df.sparkSession)
    return df.withColumn(
        "text", F.make_valid_utf8(F.arrow_udf(decode, "binary")("ids").cast("string"))
    )
