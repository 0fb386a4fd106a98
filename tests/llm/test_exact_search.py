"""Test bit-sliced search against brute-force inner product search."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from lakeshape.llm import exact_search
from lakeshape.llm.bit_slices import BitSlicedVectors, to_bitmaps, select_top_k_rows
from lakeshape.llm.queries import nearest_embeddings
from tests.llm.corpus import as_frame, assert_query_matches_sql, write_source
from tests.support import assert_rows


@pytest.mark.parametrize("largest", [0, 1, 40, 10**9])
@pytest.mark.parametrize("rows", [1, 64, 333])
def test_bit_sliced_top_k_matches_stable_sort(rows, largest):
    rng = np.random.default_rng(rows)
    vectors, queries = (
        rng.integers(-largest, largest + 1, (count, 7)) for count in (rows, 9)
    )
    eligible = rng.random((9, rows)) < 0.9
    sliced = BitSlicedVectors.of(vectors)
    sums = sliced.weighted_sums(queries)
    query_idx, row_idx = select_top_k_rows(sums, to_bitmaps(eligible), 10)
    score_matrix = queries @ vectors.T
    assert (
        sliced.inner_products(queries, sums, query_idx, row_idx)
        == score_matrix[query_idx, row_idx]
    ).all()
    for n, scores in enumerate(score_matrix):
        assert list(row_idx[query_idx == n]) == sorted(
            [r for r in np.argsort(-scores, kind="stable") if eligible[n, r]][:10]
        )


def test_nearest_embeddings_matches_sql(spark, sample_source):
    assert_query_matches_sql(spark, nearest_embeddings, sample_source, "embeddings")


def test_search_handles_ties_duplicates_and_ragged_vectors_across_blocks(spark):
    rng = np.random.default_rng(0)
    # A third of the vectors are identical, to force ties.
    valid = [
        (n, [9, 9, 9] if n % 3 == 0 else rng.integers(-9, 9, n % 5).tolist())
        for n in range(-20, 200)
    ]
    valid += valid[20:22]
    rows = [
        {"vec_id": n, "embedding": [(x + 0.5) / 64 for x in vector]}
        for n, vector in valid
    ]
    rows += [
        {"vec_id": 400, "embedding": invalid}
        for invalid in (None, [None], [math.nan, 1], [-math.inf])
    ]
    vectors = exact_search.quantise(
        as_frame(spark, [*rows, {"embedding": [1.0]}], "embeddings")
    )
    index = exact_search.build_index(vectors, block_rows=70)
    expected = []
    for query_id, query in {n: vector for n, vector in valid if n % 4 == 0}.items():
        scored = [
            (-sum(a * b for a, b in zip(query, other, strict=False)), n)
            for n, other in valid
            if n != query_id
        ]
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scored)[:12], 1)
        ]
    assert_rows(
        exact_search.search(
            index, vectors.filter("vec_id % 4 = 0"), 12, block_queries=20
        ),
        expected,
    )


def test_returns_all_candidates_when_fewer_than_k(spark, tmp_path):
    rows = [
        {"vec_id": 0, "embedding": [0.5, -0.01]},
        {"vec_id": 1, "embedding": [-1, 1], "score": "mine"},
    ]
    assert_rows(
        nearest_embeddings(spark, write_source(tmp_path, embeddings=rows)),
        [(0, 1, 1, 32 * -64 - 64)],
    )


def test_build_index_raises_when_scores_could_overflow(spark):
    embeddings = as_frame(spark, [{"vec_id": 1, "embedding": [1e9]}], "embeddings")
    with pytest.raises(PythonException, match="lower scale"):
        exact_search.build_index(exact_search.quantise(embeddings))
