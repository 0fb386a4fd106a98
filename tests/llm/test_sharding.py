"""Test the shuffle against sequential Fisher-Yates, and check the written shard files."""

import random
import zlib
from collections import Counter
from pathlib import Path
from statistics import correlation

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeshape.llm.queries import shuffled_shards
from lakeshape.llm.sharding import fisher_yates_places, shuffle_into_shards
from tests.llm.corpus import as_table
from tests.support import assert_rows, collect_records


def assert_shards_balanced_and_contiguous(rows, n_shards):
    sizes = Counter(row["shard"] for row in rows)
    assert {sizes[shard] for shard in range(n_shards)} <= {
        len(rows) // n_shards,
        len(rows) // n_shards + 1,
    }
    positions = [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == positions


def test_fisher_yates_positions_match_in_place_shuffle(spark):
    rng, expected = random.Random(5), []
    cases = [
        [rng.randint(0, step) for step in range(count)]
        for count in [*range(1, 40), 3000]
    ]
    for draws in [*cases, [0] * 70, list(range(70)), [0, *range(129)]]:
        items = list(range(len(draws)))
        for step, swap_index in enumerate(draws):
            items[step], items[swap_index] = items[swap_index], items[step]
        expected.append((draws, sorted(range(len(items)), key=items.__getitem__)))
    df = spark.createDataFrame(pa.table({"draws": [draws for draws, _ in expected]}))
    assert_rows(
        df.select(
            "*", fisher_yates_places(F.size("draws"), lambda step: F.col("draws")[step])
        ),
        expected,
    )


def test_edge_case_documents_are_written_once_in_slot_order(
    spark, odd_corpus, odd_rows, tmp_path
):
    rows = collect_records(shuffled_shards(spark, odd_corpus, str(tmp_path / "shards")))
    assert_shards_balanced_and_contiguous(rows, 24)
    contents = [(row["doc_id"], (row["text"] or "").encode()) for row in odd_rows]
    digests = Counter(
        (doc_id, len(content) + 8, zlib.crc32(content)) for doc_id, content in contents
    )
    assert (
        Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == digests
    )
    for shard_dir in Path(tmp_path, "shards").glob("shard=*"):
        shard = pa.concat_tables(
            pq.ParquetFile(file).read() for file in sorted(shard_dir.glob("part-*"))
        )
        assert shard["slot"].to_pylist() == list(range(len(shard)))
        assert set(shard.column_names) == set(as_table([]).column_names) - {"shard"}


def test_shuffle_depends_only_on_seed_and_distributes_duplicates_evenly(spark):
    # A third of the rows are all null.
    input_df = spark.range(6000).selectExpr("IF(id % 3 = 0, NULL, id) AS id")

    def get_shuffled_ids(df, seed):
        rows = collect_records(shuffle_into_shards(df, 4, seed, bucket_bytes=10_000))
        assert_shards_balanced_and_contiguous(rows, 4)
        return [
            row["id"]
            for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
        ]

    baseline = get_shuffled_ids(input_df, 1)
    assert (
        get_shuffled_ids(input_df.repartition(3), 1)
        == baseline
        != get_shuffled_ids(input_df, 2)
    )
    assert all(
        150 < baseline[start : start + 600].count(None) < 250
        for start in range(0, 6000, 600)
    )
    ids = [row_id for row_id in baseline if row_id is not None]
    assert abs(correlation(ids, range(len(ids)))) < 0.06


def test_partitions_stay_consistent_after_executor_loss(spark):
    shuffled = shuffle_into_shards(spark.range(3000).repartition(5), 6).rdd
    rows_before_loss = spark.sparkContext.runJob(shuffled, list, [0, 2, 4])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows = rows_before_loss + spark.sparkContext.runJob(shuffled, list, [1, 3, 5])
    assert_shards_balanced_and_contiguous(rows, 6)
    assert sorted(row["id"] for row in rows) == list(range(3000))


def test_fewer_rows_than_shards(spark):
    assert_shards_balanced_and_contiguous(
        collect_records(shuffle_into_shards(spark.range(2), 5)), 5
    )
