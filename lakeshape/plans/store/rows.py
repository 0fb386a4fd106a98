"""Shared input and output helpers for the store jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeshape.sources.csv_files import DOUBLE_QUOTED
from lakeshape.sources.lake import Lake, Zone
from lakeshape.sources.tables import EntitySource


def read_store_table(
    tables: EntitySource, table: str, id_column: str, *columns: str
) -> DataFrame:
    """Read a table's id, aliased to ``id_column``, and ``columns``, deduplicated by id.

    Rows with the same id are exact duplicates. Deduplicating by id leaves the data partitioned for a join on it.
    """
    return (
        tables.entity(table)
        .selectExpr(f"row_id AS {id_column}", *columns)
        .dropDuplicates([id_column])
    )


def reporting_zone(lake: Lake) -> Zone:
    """Return the lake zone for datasets derived from the store."""
    return lake.process("store", DOUBLE_QUOTED)
