"""Parse CSV files that Spark's reader can't handle: zipped, mixed-encoding, headerless or with reversed line endings.

The input is a DataFrame with one row per file and the schema of the ``landing_file`` table. Executors unpack
the files into chunks of records. Record validation and column mapping use plain DataFrame operations,
so they work in both batch and streaming queries.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeshape.operators.joins import lookup
from lakeshape.operators.ordering import add_exclusive_running_total
from lakeshape.sources import unpacking
from lakeshape.sources.csv_files import DOUBLE_QUOTED, PIPE_QUOTED, Dialect
from lakeshape.sources.lake import Lake
from lakeshape.storage import materialize
from lakeshape.workers import ship_package

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileFormat:
    """A CSV dialect and its compression format: 'gzip', 'zip' or None."""

    dialect: Dialect
    container: str | None = None


# Keyed by the value of a file's ``dialect`` column.
FORMATS = {
    "mail": FileFormat(DOUBLE_QUOTED),
    "mail_zip": FileFormat(DOUBLE_QUOTED, "zip"),
    "legacy": FileFormat(PIPE_QUOTED, "gzip"),
    "blocks": FileFormat(DOUBLE_QUOTED, "gzip"),
}

# A table dumped in blocks consists of 00000.csv.gz (with the header), then 00000_1.csv.gz, 00000_2.csv.gz and so on.
_FIRST_BLOCK_PATTERN = r"(?:\A|/)00000\.csv\.gz\z"
_LATER_BLOCK_PATTERN = r"(?:\A|/)00000_([1-9][0-9]*)\.csv\.gz\z"

# Reject reasons for files and records.
UNREADABLE_FILE = "unreadable file"
INVALID_QUOTING = "broken quoting"
WRONG_FIELD_COUNT = "wrong number of fields"
MISSING_HEADER = "no header"
REPEATED_HEADER = "repeated header"


def unpack_files(files: DataFrame, *dialects: str) -> DataFrame:
    """Unpack files into chunks, optionally filtering by ``dialects``.

    Each chunk has either a ``header`` and up to 1,000 ``records``, or an ``error``.
    """

    def lookup_by_dialect(values: list[str | None]) -> Column:
        return F.map_from_arrays(
            F.lit(list(FORMATS)), F.lit(values).cast("array<string>")
        )[F.col("dialect")]

    ship_package(files.sparkSession)
    files_with_format = (
        files.where(F.col("dialect").isin(*dialects)) if dialects else files
    ).select(
        "file_path",
        "dataset",
        "dialect",
        "charset",
        "content",
        lookup_by_dialect([fmt.container for fmt in FORMATS.values()]).alias(
            "container"
        ),
        lookup_by_dialect([fmt.dialect.separator for fmt in FORMATS.values()]).alias(
            "separator"
        ),
        lookup_by_dialect([fmt.dialect.quote for fmt in FORMATS.values()]).alias(
            "quote"
        ),
        (
            (F.col("dialect") != "blocks")
            | F.col("file_path").rlike(_FIRST_BLOCK_PATTERN)
        ).alias("has_header"),
    )
    return files_with_format.mapInArrow(
        unpacking.unpack, from_arrow_schema(unpacking.CHUNK_SCHEMA)
    )


def _reject_reason(record: Column) -> Column:
    """Return the record's reject reason, or null if it is valid."""
    # Legacy loads wrote the header again each time they appended to a file.
    is_repeated_header = (F.col("dialect") == "legacy") & (record == F.col("header"))
    return (
        F.when(F.isnotnull("error"), F.concat(F.lit(f"{UNREADABLE_FILE}: "), "error"))
        .when(F.isnull("header"), MISSING_HEADER)
        .when(record.isNull(), INVALID_QUOTING)
        .when(F.array_size(record) != F.array_size("header"), WRONG_FIELD_COUNT)
        .when(is_repeated_header, REPEATED_HEADER)
    )


def validate_records(chunks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per record and per unreadable file, with the ``reason`` for rejecting it, if any.

    ``columns`` are found by header name, and are null where a field is empty or the file lacks it.
    ``record_no`` counts on from the chunk's ``records_before``, and ``fields`` is the raw record.
    """
    indices = F.transform(
        F.lit(list(columns)),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    records = F.when(F.isnull("error"), F.col("records")).otherwise(
        F.array(F.lit(None))
    )
    exploded = chunks.withColumn("_places", indices).select(
        "*", F.posexplode(records).alias("_place", "fields")
    )
    value_columns = {
        name: F.expr(f"nullif(get(fields, _places[{i}]), '')")
        for i, name in enumerate(columns)
    }
    validation_columns = {
        "record_no": F.expr("records_before + _place + 1"),
        "reason": _reject_reason(F.col("fields")),
    }
    return exploded.withColumns(value_columns | validation_columns).drop(
        "_places", "_place", "header", "records", "records_before", "error"
    )


def get_valid_records(chunks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the valid records, with ``columns`` as raw strings."""
    return (
        validate_records(chunks, columns)
        .where("reason IS NULL")
        .drop("fields", "reason")
    )


def write_rejects(rejects: DataFrame, lake: Lake, table: str) -> None:
    """Overwrite a rejects table in the lake. A row with a null ``record_no`` represents an entire file."""
    observation = Observation()
    metrics = ("count_if(record_no IS NULL) AS files", "count(record_no) AS records")
    observed_df = rejects.observe(observation, *map(F.expr, metrics))
    lake.tables("rejects").replace_table(
        table,
        observed_df.select("dataset", "file_path", "record_no", "reason", "fields"),
    )
    log.info(
        "Rejected %d files and %d records; see the table %s",
        observation.get["files"],
        observation.get["records"],
        table,
    )


def report_rejects(chunks: DataFrame, lake: Lake, table: str) -> None:
    """Replace one of the lake's rejects tables with the unreadable files and faulty records, and the reasons."""
    write_rejects(validate_records(chunks, ()).where("reason IS NOT NULL"), lake, table)


def summarize_file_outcomes(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count total, unreadable and headerless files, and records by validation result, grouped by ``keys``."""

    def count_records(reason: str | None) -> Column:
        return F.sum(
            F.array_size(
                F.filter(
                    "records", lambda record: _reject_reason(record).eqNullSafe(reason)
                )
            )
        )

    is_first_chunk = F.zeroifnull("records_before") == 0
    return (
        unpack_files(files.where("dialect <> 'blocks'"))
        .unionByName(_with_folder_headers(files), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count_if(is_first_chunk).alias("files"),
            F.count("error").alias("unreadable_files"),
            F.count_if(is_first_chunk & F.isnull("error") & F.isnull("header")).alias(
                "headless_files"
            ),
            count_records(None).alias("sound_records"),
            count_records(WRONG_FIELD_COUNT).alias("misshapen_records"),
            count_records(REPEATED_HEADER).alias("repeated_headers"),
            count_records(INVALID_QUOTING).alias("misquoted_records"),
            count_records(MISSING_HEADER).alias("headless_records"),
        )
    )


def require_header_columns(chunks: DataFrame, columns: Sequence[str]) -> None:
    """Raise if readable files exist but one of ``columns`` is missing from all of them, which suggests a typo."""
    presence_flags = chunks.agg(
        *(F.bool_or(F.array_contains("header", name)) for name in columns)
    ).first()
    missing = [
        name
        for name, present in zip(columns, presence_flags, strict=True)
        if present is False
    ]
    if missing:
        raise ValueError(f"No file has the columns: {', '.join(missing)}")


def _with_folder_headers(files: DataFrame) -> DataFrame:
    path = F.col("file_path")
    block_number = F.when(path.rlike(_FIRST_BLOCK_PATTERN), 0).otherwise(
        F.regexp_extract(path, _LATER_BLOCK_PATTERN, 1).try_cast("bigint")
    )
    path_columns = {
        "folder": F.regexp_extract(path, r"(?s)\A(.*)/", 1),
        "block": block_number,
    }
    chunks = materialize(unpack_files(files, "blocks").withColumns(path_columns))
    headers = chunks.where("header IS NOT NULL AND records_before = 0").select(
        "folder", "header"
    )
    return lookup(chunks.drop("header"), headers, "folder")


def unpack_blocks(files: DataFrame) -> DataFrame:
    """Unpack tables that were dumped in blocks, giving each chunk the header of its ``folder``.

    Only valid records are kept. ``block`` is the number in the file name, or null if there is none.
    Folders without a readable first block are skipped; ``summarize_file_outcomes`` reports them.
    """
    chunks_with_header = _with_folder_headers(files).where(
        "error IS NULL AND header IS NOT NULL"
    )
    return chunks_with_header.withColumn(
        "records", F.filter("records", lambda record: _reject_reason(record).isNull())
    )


def get_block_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the records from numbered blocks, with a sequential ``record_no`` within each ``folder``."""
    chunks = unpack_blocks(files).where("block IS NOT NULL")
    with_offsets = add_exclusive_running_total(
        chunks,
        F.array_size("records"),
        ["block", "records_before"],
        "_before",
        within="folder",
    )
    return get_valid_records(
        with_offsets.drop("records_before").withColumnRenamed(
            "_before", "records_before"
        ),
        columns,
    )
