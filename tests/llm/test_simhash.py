"""Test fingerprints against a bitwise reference, and connected components against all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from lakeshape.llm import simhash
from lakeshape.llm.queries import simhash_components
from tests.llm.corpus import as_tuples, ascii_lower, split_words
from tests.support import assert_rows


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    groups = []
    for fp in set(fingerprints):
        adjacent = [
            group
            for group in groups
            if any(((fp ^ x) % 2**64).bit_count() <= max_distance for x in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {fp}.union(*adjacent)
        ]
    return groups


@pytest.fixture(scope="module")
def odd_groups(odd_rows):
    hashed = [(reference_fingerprint(row["text"]), row) for row in odd_rows]
    groups = [
        [pair for pair in hashed if pair[0] in group]
        for group in reference_components(dict(hashed), 2)
    ]
    return [
        sorted(group, key=lambda pair: (pair[1]["doc_id"] is None, pair[1]["doc_id"]))
        for group in groups
    ]


def test_edge_case_fingerprints_and_components_match_reference(
    spark, odd_corpus, odd_groups
):
    expected = [
        (row["doc_id"], f"{bits:016x}", group[0][1]["doc_id"])
        for group in odd_groups
        for bits, row in group
    ]
    assert sorted(len(group) for group in odd_groups if len(group) > 1) == [2, 3, 3, 4]
    assert_rows(simhash_components(spark, odd_corpus), expected)


def test_deduplication_keeps_one_row_per_component(odd, odd_groups):
    assert_rows(
        simhash.drop_near_duplicates(odd),
        as_tuples([group[0][1] for group in odd_groups]),
    )


@pytest.mark.parametrize(("max_distance", "shard_size"), [(2, 8), (3, 1_000)])
def test_splitting_oversized_shards_preserves_components(
    spark, max_distance, shard_size
):
    rng = random.Random(max_distance)

    def flip_bits(bits, count, positions=range(64)):
        return bits ^ sum(1 << bit for bit in rng.sample(positions, count))

    centre, chain = rng.getrandbits(64), [2**63]
    for _ in range(40):
        chain.append(
            flip_bits(chain[-1], rng.choice([max_distance] * 5 + [max_distance + 1]))
        )
    cluster = [
        flip_bits(centre, rng.randint(1, 5), span)
        for span in (range(64), range(48, 64))
        for _ in range(200)
    ]
    unrelated = [rng.getrandbits(64) for _ in range(200)]
    fingerprints = np.unique(np.array([*chain, *cluster, *unrelated], np.uint64)).view(
        np.int64
    )
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    actual = simhash.connect_fingerprints(df, max_distance, shard_size)
    assert_rows(
        actual,
        [
            (fp, min(group))
            for group in reference_components(fingerprints.tolist(), max_distance)
            for fp in group
        ],
    )
