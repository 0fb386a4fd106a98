"""Streaming counts of open, won and lost opportunities per program."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.plans.crm import LOST, OPEN, WON
from lakeshape.sources.lake import Lake
from lakeshape.sources.schemas import OPPORTUNITY
from lakeshape.sources.stored_table import BucketedTable, KeyedTable
from lakeshape.streaming.inbox import read_inbox_stream, run_available_now


def count_opportunity_states(
    latest_versions: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Return total, open, won and lost opportunity counts and the latest modification time per program."""
    return latest_versions.groupBy("program_id", *extra_keys).agg(
        F.count("*").alias("opportunities"),
        F.count_if(F.expr(OPEN)).alias("open_count"),
        F.count_if(F.expr(WON)).alias("won_count"),
        F.count_if(F.expr(LOST)).alias("lost_count"),
        F.max("modifiedon").alias("last_modified"),
    )


def update_opportunity_states(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new opportunity versions from the ``source`` inbox and return the current counts.

    A new version can change an opportunity's state or program, and a streaming aggregation can't retract
    the old one. Each micro-batch is therefore merged into a narrow table of latest versions. Counts are stored per
    bucket of that table and recomputed only for the affected buckets. Both steps are idempotent, so a batch
    can safely be replayed.
    """
    stream_dir = Lake.open(spark, lake).path("streams", "opportunity_states")
    versions = read_inbox_stream(spark, source, OPPORTUNITY, files_per_batch).select(
        "opportunity_id", "modifiedon", "program_id", "statecode"
    )
    latest_table = KeyedTable(
        spark, f"{stream_dir}/latest", versions.schema, OPPORTUNITY.keys, "modifiedon"
    )
    counts_table = BucketedTable(
        spark, f"{stream_dir}/counts", count_opportunity_states(versions).schema
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        affected_buckets = latest_table.merge(batch_df)
        counts_table.replace(
            count_opportunity_states(
                latest_table.read(affected_buckets), latest_table.bucket
            )
        )

    run_available_now(
        spark, versions.writeStream.foreachBatch(upsert_batch), stream_dir
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("opportunities", "open_count", "won_count", "lost_count")
    )
    return (
        counts_table.read()
        .groupBy("program_id")
        .agg(*sums, F.max("last_modified").alias("last_modified"))
    )
