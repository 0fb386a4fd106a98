"""Readers and writers for stored tables, databases, CSV datasets, landed files and the data lake."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lakeshape.sources.database import Database
from lakeshape.sources.tables import ParquetFolder, TableSource

DATABASE_SCHEME = "database:"


def open_tables(spark: SparkSession, location: str) -> TableSource:
    """Open the tables at ``location``: a folder of ``NAME.parquet``, or ``database:NAME`` for a configured database."""
    if location.startswith(DATABASE_SCHEME):
        return Database.configured(spark, location.removeprefix(DATABASE_SCHEME))
    return ParquetFolder(spark, location)
