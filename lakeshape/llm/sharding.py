"""Shuffle a corpus into shards of equal row counts with a two-pass external shuffle.

The first pass uses a seeded hash to partition rows into buckets that fit in memory. The second runs a Fisher-Yates
shuffle on each bucket, one task per bucket. Concatenating the buckets gives a uniformly random permutation, which is
split into shards. Rows cross the network once, and everything is implemented with native Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.functions.parsing import MICROSECOND_TIMESTAMP_OPTIONS
from lakeshape.llm.texts import let, flatten_row_structs
from lakeshape.operators.joins import anti_join, semi_join
from lakeshape.operators.ordering import add_exclusive_running_total
from lakeshape.storage import materialize, materialize_and_count

_COPIES_PER_RUN = 1_000


def fisher_yates_places(
    count: Column, swap_index: Callable[[Column], Column]
) -> Column:
    """Return the final positions of ``count`` items when step i (0-based) swaps positions i and ``swap_index(i)`` <= i.

    SQL can't swap in place, so the swaps are traced instead. Item i moves to the position that step i selects. The
    next step to select that position moves the item to that step's own index, where a later step may select it again.
    These chains are resolved by pointer doubling, which makes the whole shuffle O(n log n).
    """

    def build_accesses(step: Column) -> Column:
        def build_access(position: Column, is_own: bool) -> Column:
            return F.struct(
                position.cast("int").alias("place"),
                step.alias("step"),
                F.lit(is_own).alias("own"),
            )

        return F.array(build_access(swap_index(step), False), build_access(step, True))

    def with_next_step(sorted_accesses: Column) -> Column:
        def link_to_next(access: Column, i: Column) -> Column:
            next_access = F.get(sorted_accesses, i + 1)
            return access.withField(
                "next",
                F.when(next_access["place"] == access["place"], next_access["step"]),
            )

        return F.transform(sorted_accesses, link_to_next)

    def resolve_positions(linked: Column) -> Column:
        pointers = F.transform(
            F.filter(linked, lambda x: x["own"]),
            lambda x: F.coalesce(x["next"], x["place"]),
        )
        doubling_rounds = F.sequence(F.lit(0), F.ceil(F.log2(count)))
        chain_ends = F.aggregate(
            doubling_rounds,
            pointers,
            lambda acc, _: F.transform(acc, lambda pos: acc[pos]),
        )

        def get_final_positions(ends: Column) -> Column:
            return F.transform(
                F.filter(linked, lambda x: ~x["own"]),
                lambda x: F.struct(
                    x["step"], F.coalesce(ends[x["next"]], x["place"]).alias("end")
                ),
            )

        return F.sort_array(let(chain_ends, get_final_positions))["end"]

    accesses = F.sort_array(
        F.flatten(
            F.transform(F.sequence(F.lit(0), count.cast("int") - 1), build_accesses)
        )
    )
    return let(let(accesses, with_next_step), resolve_positions)


def _explode_copies(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repeat each row ``copies`` times and add a ``copy`` index. Large counts are spread over multiple tasks."""
    last_copy = F.col("copies") - 1
    runs = df.withColumn(
        "run", F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_RUN)))
    )
    copy_ids = F.sequence("run", F.least(F.col("run") + _COPIES_PER_RUN - 1, last_copy))
    return (
        runs.repartition(num_partitions, "digest", "run")
        .withColumn("copy", F.explode(copy_ids))
        .drop("run", "copies")
    )


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 64 << 20
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` in it, both 0-based. Shard sizes differ by at most 1 row.

    The order depends on the seed, ``bucket_bytes`` and the row values, but not on the input partitioning, so
    task retries are deterministic. Any schema is supported, including null values. Exact duplicate rows are
    numbered first, so that they are distributed like distinct rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    serialized = df.select(F.struct("*").alias("row")).withColumn(
        "json", F.to_json("row", MICROSECOND_TIMESTAMP_OPTIONS)
    )
    rows = serialized.select(
        "row",
        F.unhex(F.md5("json")).alias("digest"),
        F.octet_length("json").alias("bytes"),
    )
    digest_stats = materialize(
        rows.groupBy("digest").agg(
            F.count("*").alias("copies"), F.sum("bytes").alias("bytes")
        )
    )
    total_rows, total_bytes = (
        digest_stats.agg(F.sum("copies"), F.sum("bytes")).fillna(1).first()
    )
    num_buckets = max(num_shards, math.ceil(total_bytes / bucket_bytes))
    duplicate_counts = materialize(
        digest_stats.filter("copies > 1").select("digest", "copies")
    )

    def assign_buckets(unique: DataFrame, duplicates: DataFrame) -> DataFrame:
        numbered = unique.withColumn("copy", F.lit(0).cast("bigint")).unionByName(
            _explode_copies(duplicates, num_buckets)
        )
        return numbered.withColumn(
            "bucket",
            F.pmod(F.xxhash64(F.lit(seed), "digest", "copy"), num_buckets).cast("int"),
        )

    bucket_sizes, num_nonempty = materialize_and_count(
        assign_buckets(
            digest_stats.filter("copies = 1").select("digest"), duplicate_counts
        )
        .groupBy("bucket")
        .count()
    )
    positions = fisher_yates_places(
        F.col("count"), lambda i: F.pmod(F.xxhash64(F.lit(seed), "bucket", i), i + 1)
    )
    layout = add_exclusive_running_total(
        bucket_sizes, F.col("count"), "bucket", "before", rows=num_nonempty
    )
    layout = layout.repartitionById(num_buckets, "bucket").select(
        "bucket", "before", positions.alias("places")
    )

    rows = rows.drop("bytes")
    duplicate_groups = semi_join(rows, duplicate_counts, "digest", hot=True).groupBy(
        "digest"
    )
    bucketed = assign_buckets(
        anti_join(rows, duplicate_counts, "digest"),
        duplicate_groups.agg(F.first("row").alias("row"), F.count("*").alias("copies")),
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("digest", "copy")) - 1
    )
    indexed = bucketed.repartitionById(num_buckets, "bucket").withColumn(
        "arrival", index_in_bucket
    )
    sharded = (
        indexed.join(layout.hint("merge"), "bucket")
        .select(
            "row", (F.col("before") + F.col("places")[F.col("arrival")]).alias("place")
        )
        .withColumn("shard", F.expr(f"int(place * {num_shards:d} DIV {total_rows})"))
        .withColumn(
            "slot",
            F.expr(
                f"place - (shard * {total_rows}L + {num_shards - 1}) DIV {num_shards}"
            ),
        )
    )
    return flatten_row_structs(sharded.withColumn("added", F.struct("shard", "slot")))


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 64 << 20,
) -> DataFrame:
    """Shuffle rows into new Parquet partitions ``path/shard=N`` and return the written data.

    Reading a shard's files in part-number order gives its rows in slot order. Empty shards have no directory.
    """
    shuffled = shuffle_into_shards(df, num_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.parquet(
        path, "errorifexists", "shard", compression="zstd"
    )
    return df.sparkSession.read.schema(shuffled.schema).parquet(path)
