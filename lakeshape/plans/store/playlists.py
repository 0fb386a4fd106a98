"""Readers for playlists dumped as numbered CSV blocks, one folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.parsing import parse_float, parse_id
from lakeshape.operators.profiling import inferred_type
from lakeshape.sources import open_tables
from lakeshape.sources.landed_files import get_block_records, unpack_blocks


def csv_blocks_scan(spark: SparkSession, source: str) -> DataFrame:
    """Reassemble each folder's CSV blocks into typed playlist entries, numbered in their original order."""
    files = open_tables(spark, source).entity("file")
    return get_block_records(
        files, ["playlist_id", "track_id", "rating", "note"]
    ).select(
        "folder",
        "record_no",
        parse_id("playlist_id").alias("playlist_id"),
        parse_id("track_id").alias("track_id"),
        parse_float("rating").alias("rating"),
        "note",
    )


def csv_inferred_scan(spark: SparkSession, source: str) -> DataFrame:
    """Infer the schema of every dumped table from all of its values rather than a sample, one row per column."""
    cells = (
        unpack_blocks(open_tables(spark, source).entity("file"))
        .select("folder", "header", F.explode_outer("records").alias("record"))
        .select(
            "folder", "record", F.posexplode("header").alias("place", "column_name")
        )
        .withColumn("value", F.expr("nullif(record[place], '')"))
    )
    return cells.groupBy(
        "folder", F.expr("place + 1").alias("ordinal"), "column_name"
    ).agg(
        inferred_type("value").alias("inferred_type"),
        F.count("record").alias("row_count"),
        F.count("value").alias("non_null"),
    )
