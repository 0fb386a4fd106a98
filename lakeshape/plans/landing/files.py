"""Ingest raw export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.sources.landed_files import FORMATS


def collect_files(
    spark: SparkSession,
    source: str,
    dataset: str = "marketing",
    dialect: str = "mail",
    charset: str = "utf-8",
) -> DataFrame:
    """Read the files under the folder or glob ``source`` as raw bytes, one ``landing_file`` row per file."""
    if dialect not in FORMATS:
        raise ValueError(f"The dialects are {', '.join(FORMATS)}")
    return spark.read.load(
        source, format="binaryFile", recursiveFileLookup=True
    ).select(
        F.regexp_replace("path", r"\A[^/]*(?://[^/]*)?/", "").alias("file_path"),
        F.lit(dataset).alias("dataset"),
        F.lit(dialect).alias("dialect"),
        F.lit(charset).alias("charset"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )
