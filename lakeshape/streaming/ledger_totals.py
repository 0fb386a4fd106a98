"""Streaming aggregation of daily ledger totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.plans.ledger.reports import turnover_aggregates, with_company
from lakeshape.sources.lake import Lake
from lakeshape.sources.schemas import LEDGER_POSTING
from lakeshape.sources.stored_table import VersionedTable
from lakeshape.streaming.inbox import read_inbox_stream, run_available_now

LATE_AFTER_DAYS = 7


def compute_daily_totals(postings: DataFrame) -> DataFrame:
    """Aggregate posting counts, debits, credits and late posting counts by company and booking date."""
    is_late = (
        F.datediff(F.col("createddatetime").cast("date"), "transdate") > LATE_AFTER_DAYS
    )
    grouped = with_company(postings).groupBy("company", "transdate")
    return grouped.agg(
        *turnover_aggregates(), F.count_if(is_late).alias("late_postings")
    )


def update_daily_totals(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add new postings from the ``source`` inbox to the lake's daily totals and return the updated totals.

    Postings can arrive months late, so no watermark is used. The state holds one row per company and day.
    """
    stream_dir = Lake.open(spark, lake).path("streams", "ledger_daily")
    totals = compute_daily_totals(
        read_inbox_stream(spark, source, LEDGER_POSTING, files_per_batch)
    )
    totals_table = VersionedTable(spark, f"{stream_dir}/totals", totals.schema)
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: totals_table.replace(batch_df)
    )
    run_available_now(spark, writer, stream_dir)
    return totals_table.read()
