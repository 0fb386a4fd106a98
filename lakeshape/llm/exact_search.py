"""Exact top-k search by the inner product of quantised vectors, on a bit-sliced index.

The index and the queries are both tables of bounded-size blocks. Each pair of an index block and a query block (a
tile) yields a local top-k per query, and a ranking with a per-task limit merges these into the global top-k. Neither
side is broadcast or collected, so both can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.llm.batches import map_batches
from lakeshape.llm.bit_slices import BitSlicedVectors, to_bitmaps, select_top_k_rows
from lakeshape.operators.ranking import top_per_key
from lakeshape.storage import materialize, materialize_and_count

_WORDS_PER_CHUNK = 2_048


def quantise(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, where each ``embedding`` component is multiplied by ``scale`` and floored.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    valid_df = embeddings.filter(F.isnotnull("vec_id") & is_finite)
    return valid_df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    if np.square(matrix, dtype=np.float64).sum(axis=1).max() >= 2.0**63:
        raise OverflowError(
            "Inner products of these vectors may not fit in 64 bits; quantise with a lower scale"
        )
    return matrix


def _build_index_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if non_empty_batches := [batch for batch in batches if len(batch)]:
        rows = pa.Table.from_batches(non_empty_batches).sort_by("vec_id")
        sliced = BitSlicedVectors.of(_to_padded_matrix(rows["vector"].combine_chunks()))
        block = {
            "ids": [rows["vec_id"].to_numpy()],
            "lows": [sliced.lows],
            "slices": [sliced.slices.tobytes()],
        }
        yield pa.record_batch(block)


def build_index(vectors: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Index all quantised vectors. The result is a materialized table with one row per ``block`` and can be saved."""
    partitioned_df = vectors.select("vec_id", "vector").repartition(
        max(1, math.ceil(vectors.count() / block_rows))
    )
    blocks_df = map_batches(
        partitioned_df,
        _build_index_block,
        "ids array<bigint>, lows array<bigint>, slices binary",
    )
    return materialize(blocks_df.withColumn("block", F.spark_partition_id()))


def _search_block(tile: pa.StructScalar, k: int, skip_own: bool) -> pa.RecordBatch:
    ids = tile["ids"].values.to_numpy()
    lows = tile["lows"].values.to_numpy()
    queries = tile["queries"].values
    num_words = math.ceil(len(ids) / 64)
    block = BitSlicedVectors(
        lows,
        np.frombuffer(tile["slices"].as_py(), np.uint64).reshape(
            -1, len(lows), num_words
        ),
    )
    weights = _to_padded_matrix(queries.field("vector"), len(lows))[:, : len(lows)]
    query_ids = queries.field("vec_id").to_numpy()
    results = []
    chunk_size = max(1, _WORDS_PER_CHUNK // num_words)
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        sums = block.weighted_sums(weights[chunk])
        query_idx, row_idx = select_top_k_rows(
            sums, to_bitmaps((ids != query_ids[chunk, None]) | (not skip_own)), k
        )
        results.append(
            (
                start + query_idx,
                ids[row_idx],
                block.inner_products(weights[chunk], sums, query_idx, row_idx),
            )
        )
    query_idx, vec_ids, scores = map(np.concatenate, zip(*results, strict=True))
    query_columns = {
        "query_id": query_ids[query_idx],
        "query_key": queries.field("key").take(query_idx),
    }
    return pa.record_batch(query_columns | {"vec_id": vec_ids, "score": scores})


def _search_tiles(
    k: int, skip_own: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _search_block(tile, k, skip_own)
        for batch in batches
        for tile in batch.to_struct_array()
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    block_queries: int = 512,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` must be quantised like the index. Ranks start at 1, and ties go to the smaller id. With ``skip_own``,
    candidates with the query's id are excluded. Queries are deduplicated, while duplicate candidates each get their
    own rank. Shorter or empty vectors are padded with zeros.
    """
    (num_blocks,) = index.agg(F.zeroifnull(F.max("block")) + 1).first()
    distinct_df = queries.select("vec_id", "vector").distinct()
    distinct_df, num_queries = materialize_and_count(
        distinct_df.withColumn("key", F.xxhash64("vec_id", "vector"))
    )
    num_groups = max(1, math.ceil(num_queries / block_queries))
    grouped = distinct_df.groupBy(F.pmod("key", num_groups).cast("int").alias("group"))
    query_blocks_df = grouped.agg(
        F.collect_list(F.struct("key", "vec_id", "vector")).alias("queries")
    )

    def replicate_rows(df: DataFrame, column: str, num_copies: int) -> DataFrame:
        return df.withColumn(
            column, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
        )

    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might broadcast one side.
    query_blocks_df = replicate_rows(query_blocks_df, "block", num_blocks).hint("merge")
    tiles_df = replicate_rows(index, "group", num_groups).join(
        query_blocks_df, ["block", "group"]
    )
    schema = "query_id bigint, query_key bigint, vec_id bigint, score bigint"
    candidates_df = map_batches(tiles_df, partial(_search_tiles, k, skip_own), schema)
    ranked_df = top_per_key(
        candidates_df, ["query_id", "query_key"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
