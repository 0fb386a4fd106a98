"""Row numbering and range partitioning of postings by their composite key (company code, record id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshape.operators.ordering import compute_equi_depth_bounds, number_rows
from lakeshape.sources import open_tables
from lakeshape.sources.schemas import LEDGER_POSTING


def global_row_number(spark: SparkSession, source: str) -> DataFrame:
    """Assign consecutive row numbers to all postings in key order, starting at 1."""
    keys_df = open_tables(spark, source).entity("posting").select(*LEDGER_POSTING.keys)
    return number_rows(keys_df, LEDGER_POSTING.keys, "row_num")


def balanced_key_ranges(
    spark: SparkSession, source: str, ranges: int = 16
) -> DataFrame:
    """Compute key ranges with equal row counts for a parallel extract, despite company skew and gaps in the ids."""
    return compute_equi_depth_bounds(
        open_tables(spark, source).entity("posting"), LEDGER_POSTING.keys, ranges
    ).selectExpr(
        "int(part) AS range_no",
        "first.dataareaid AS first_dataareaid",
        "first.recid AS first_recid",
        "last.dataareaid AS last_dataareaid",
        "last.recid AS last_recid",
        "rows AS range_rows",
    )
