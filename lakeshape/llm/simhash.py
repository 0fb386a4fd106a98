"""Near-duplicate detection with SimHash (Charikar 2002), using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance k agree in at least 8 - k of their 8 bytes. The index keeps a posting list per
(position, byte). Pairs that share at least that many posting lists are candidates, and their distance is verified.

A single index over the whole corpus would have only 2,048 posting lists, so it is sharded without losing matches: if
the byte positions are split into k + 1 bands, a matching pair agrees on at least one whole band and shares the shard
keyed by those bytes. Oversized shards are split again on their remaining positions. Identical fingerprints are
indexed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeshape.llm.batches import slice_by_weight, concat_ranges, make_text_udf
from lakeshape.operators.columns import other_columns, union_all
from lakeshape.operators.graphs import connected_components
from lakeshape.operators.joins import anti_join, semi_join, lookup
from lakeshape.operators.ranking import top_per_key
from lakeshape.storage import materialize, materialize_and_count
from lakeshape.workers import ship_package

HASH_SEED = 42
FINGERPRINT_BYTES = 8

_SHINGLES_PER_CHUNK = 60_000
_PAIRS_PER_CHUNK = 1_000_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned fingerprint: the bits set in more than half of the XXH64 hashes of the text's shingles.

    Only ASCII letters are lowercased. A text with too few words is a single shingle, and one with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = [
        simhash(text or b"", shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.array(np.array(fingerprints, np.uint64).view(np.int64))


def _byte_mask(position: int) -> int:
    """Return the bitmask that selects one byte of a signed 64-bit integer."""
    return int.from_bytes(
        (0xFF << 8 * position).to_bytes(FINGERPRINT_BYTES, "big"), "big", signed=True
    )


def _free_byte_masks(fixed_mask: int) -> list[int]:
    return [
        mask
        for mask in map(_byte_mask, range(FINGERPRINT_BYTES))
        if not fixed_mask & mask
    ]


def _refine_masks(fixed_mask: int, max_distance: int) -> list[int]:
    """Return the masks to split a shard by, or an empty list if a matching pair could differ in every free byte."""
    free = _free_byte_masks(fixed_mask)
    num_bands = max_distance + 1
    return (
        [fixed_mask | sum(free[i::num_bands]) for i in range(num_bands)]
        if len(free) >= num_bands
        else []
    )


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Assign each fingerprint to its shards. A shard is keyed by a byte mask, ``fixed``, and masked value, ``shared``.

    A shard holds at most ``shard_size`` fingerprints, or 256 ** ``max_distance`` if it can't be split further.
    """
    shard_keys, finished, masks = ["fixed", "shared"], [], {0}
    pending = fingerprints.select("fingerprint", F.lit(0).alias("fixed"))
    while True:
        refined = {mask: _refine_masks(mask, max_distance) for mask in sorted(masks)}
        map_args = ", ".join(
            f"{mask}L, array({', '.join(f'{child}L' for child in refined[mask])})"
            for mask in refined
        )
        entries = pending.select(
            "fingerprint", F.explode(F.expr(f"map({map_args})[fixed]")).alias("fixed")
        )
        # Deduplicate, because splitting two different shards can produce the same child shard.
        entries = entries.distinct() if len(masks) > 1 else entries
        entries = entries.withColumn("shared", F.expr("fingerprint & fixed"))
        masks = {
            mask
            for children in refined.values()
            for mask in children
            if _refine_masks(mask, max_distance)
        }
        sizes = entries.filter(F.col("fixed").isin(masks)).groupBy(shard_keys).count()
        oversized, num_oversized = materialize_and_count(
            sizes.filter(F.col("count") > shard_size)
        )
        if not num_oversized:
            return union_all([*finished, entries])
        finished.append(anti_join(entries, oversized, shard_keys))
        pending = materialize(semi_join(entries, oversized, shard_keys))


def _generate_candidate_pairs(
    fingerprints: np.ndarray, fixed_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in bounded chunks, the indexes of pairs that share a shard and agree in enough byte positions."""
    byte_masks = _free_byte_masks(fixed_mask)
    if len(byte_masks) <= max_distance:
        # The fixed bytes alone meet the threshold, so treat the whole shard as an extra posting list.
        byte_masks.append(0)
    postings = []
    for mask in byte_masks:
        keys = fingerprints & (fixed_mask | mask)
        order = np.argsort(keys, kind="stable")
        starts = np.argsort(order) + 1
        postings.append(
            (order, starts, np.searchsorted(keys[order], keys, side="right") - starts)
        )
    for rows in slice_by_weight(
        sum(match_counts for _, _, match_counts in postings), _PAIRS_PER_CHUNK
    ):
        row_offsets = np.arange(rows.start, rows.stop) * len(fingerprints)
        encoded_pairs = [
            np.repeat(row_offsets, match_counts[rows])
            + order[concat_ranges(starts[rows], match_counts[rows])]
            for order, starts, match_counts in postings
        ]
        pairs, overlap_counts = np.unique(
            np.concatenate(encoded_pairs), return_counts=True
        )
        yield np.divmod(
            pairs[overlap_counts >= len(byte_masks) - max_distance], len(fingerprints)
        )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _link_shards(entries: pa.Table, max_distance: int) -> pa.Table:
    """Run union-find on shards with the same mask and return an edge from each non-root fingerprint to its root."""
    fingerprints = np.unique(entries["fingerprint"].to_numpy())
    roots = np.arange(len(fingerprints))
    for left, right in _generate_candidate_pairs(
        fingerprints, entries["fixed"][0].as_py(), max_distance
    ):
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        _union_components(roots, left[is_match], right[is_match])
    is_child = roots != np.arange(len(fingerprints))
    return pa.table(
        {"fingerprint": fingerprints[is_child], "root": fingerprints[roots[is_child]]}
    )


def connect_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, shard_size: int = 1_024
) -> DataFrame:
    """Add ``component``, the lowest fingerprint in each row's connected component.

    ``fingerprint`` values must be distinct. The input is read several times, so it should be materialized.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BYTES - 1} bits")
    ship_package(fingerprints.sparkSession)
    # Most shards hold only one or two fingerprints, so hash them into buckets to process many per UDF call.
    bucket = F.pmod(
        F.xxhash64("shared"), max(1, math.ceil(fingerprints.count() / shard_size))
    )
    shards = (
        _assign_shards(fingerprints, max_distance, shard_size)
        .withColumn("lane", bucket)
        .drop("shared")
    )
    edges = shards.groupBy("fixed", "lane").applyInArrow(
        lambda entries: _link_shards(entries, max_distance),
        "fingerprint bigint, root bigint",
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = fingerprints.drop("component").join(components, "fingerprint", "left")
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    simhash_udf = make_text_udf(
        documents.sparkSession, partial(_compute_fingerprints, shingle_words), "bigint"
    )
    return materialize(
        documents.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            simhash_udf("text").alias("fingerprint"),
        )
    )


def _find_representatives(
    hashed_docs: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each fingerprint's component and each component's representative document (lowest id, nulls last)."""
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    ).alias("leader")
    members = connect_fingerprints(
        materialize(hashed_docs.groupBy("fingerprint").agg(first_doc)), max_distance
    )
    representatives = members.groupBy("component").agg(F.min("leader").alias("leader"))
    return members.drop("leader"), representatives.select(
        "component", "leader.doc_id", "leader.text_hash"
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the lowest document id
    in the connected component. It is null only if every id in the component is null. Null texts and texts with no
    words have fingerprint 0, which is matched like any other.
    """
    hashed_docs = _fingerprint_documents(documents, shingle_words)
    members, representatives = _find_representatives(hashed_docs, max_distance)
    groups = lookup(
        members,
        representatives.selectExpr("component", "doc_id AS component_id"),
        "component",
        hot=True,
    )
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return lookup(hashed_docs, groups, "fingerprint", hot=True).select(
        "doc_id", hex_digits.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping only the row with the lowest id in each near-duplicate group, unchanged.

    Null ids sort last. Ties are broken by a hash of the text, then by the remaining columns.
    """
    _, representatives = _find_representatives(
        _fingerprint_documents(documents, shingle_words), max_distance
    )
    rows = documents.select(
        F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("key"),
        F.to_json(F.struct(other_columns(documents, ["text"]))).alias("others"),
        F.struct("*").alias("row"),
    )
    keys_to_keep = representatives.select(
        F.concat_ws(":", "doc_id", "text_hash").alias("key")
    )
    return (
        top_per_key(rows, "key", ["others"], 1, "rank")
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )
