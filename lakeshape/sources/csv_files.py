"""Lossless reading and writing of gzip CSV datasets.

Spark's defaults trim values, escape with backslashes and split records at quoted line breaks. The
options here follow RFC 4180 instead, so any CSV reader using the same dialect gets the same values.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from lakeshape.functions.csv_text import LATIN_1, is_utf8, transcode_latin1
from lakeshape.functions.parsing import MICROSECOND_TIMESTAMP_OPTIONS
from lakeshape.operators.columns import map_columns, quoted


@dataclass(frozen=True)
class Dialect:
    """CSV delimiter and quoting settings. Quotes inside a value are escaped by doubling."""

    quote: str
    separator: str = ";"
    line_end: str = "\n"

    def options(self) -> dict[str, object]:
        """Return the options shared by Spark's CSV reader and writer."""
        return {
            "header": True,
            "sep": self.separator,
            "quote": self.quote,
            "escape": self.quote,
            "lineSep": self.line_end,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


# CRM and ledger values often contain double quotes, so those systems use a pipe as the quote character.
PIPE_QUOTED = Dialect(quote="|")
DOUBLE_QUOTED = Dialect(quote='"')

# Gzip files are not splittable, so cap the rows per file to bound the work of each read task.
ROWS_PER_FILE = 300_000

_NESTED_TYPES = (ArrayType, MapType, StructType)


def to_storage_schema(schema: StructType) -> StructType:
    """Return the schema with array, map and struct fields as strings, since they are stored as JSON."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if isinstance(field.dataType, _NESTED_TYPES)
                else field
            )
            for field in schema
        ]
    )


def _get_nested_fields(schema: StructType | None) -> list[StructField]:
    return [
        field for field in schema or () if isinstance(field.dataType, _NESTED_TYPES)
    ]


def _writer(
    frame: DataFrame, dialect: Dialect, max_rows_per_file: int
) -> DataFrameWriter:
    for field in _get_nested_fields(frame.schema):
        frame = frame.withColumn(
            field.name, F.to_json(quoted(field.name), MICROSECOND_TIMESTAMP_OPTIONS)
        )
    return frame.write.options(
        **dialect.options(),
        **MICROSECOND_TIMESTAMP_OPTIONS,
        compression="gzip",
        emptyValue=dialect.quote * 2,
        maxRecordsPerFile=max_rows_per_file,
    )


def write_csv(
    frame: DataFrame,
    path: str,
    dialect: Dialect,
    append: bool = False,
    max_rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Write gzip UTF-8 CSV files, each with a header, and return the row count.

    ``path`` must not exist unless ``append`` is set. Nulls are written as empty fields, empty strings
    as a pair of quotes, and nested values as JSON.
    """
    observation = Observation()
    observed_df = frame.observe(observation, F.count("*").alias("rows"))
    _writer(observed_df, dialect, max_rows_per_file).csv(
        path, mode="append" if append else "errorifexists"
    )
    return observation.get["rows"]


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    dialect: Dialect,
    schema: StructType | None = None,
    keep_empty: bool = False,
    infer_types: bool = False,
    charset: str = "utf-8",
) -> DataFrame:
    """Recursively read CSV files that share a header, failing on a header mismatch or malformed record.

    ``schema`` must list all columns in file order. Without it, columns are named from the header and read
    as strings, unless ``infer_types`` enables schema inference at the cost of an extra pass. Empty strings
    are read as null, as in most CSV readers, unless ``keep_empty`` is set. ``charset`` must be UTF-8 or a
    single-byte encoding such as cp1252. Files are streamed, so they can be any size.
    """
    reader = spark.read.options(
        **dialect.options(),
        encoding="UTF-8" if is_utf8(charset) else LATIN_1,
        multiLine=True,
        recursiveFileLookup=True,
        enforceSchema=False,
        inferSchema=infer_types,
        mode="FAILFAST",
        # The default for this option drops NUL characters from quoted values.
        charToEscapeQuoteEscaping=dialect.quote,
        # Spark reads matching values as null, so preserving empty strings needs a sentinel that never occurs.
        nullValue=uuid.uuid4().hex if keep_empty else "",
    )
    frame = reader.csv(path, schema=to_storage_schema(schema) if schema else None)
    if not is_utf8(charset):
        frame = map_columns(frame, lambda column: transcode_latin1(column, charset))
        frame = frame.toDF(
            *(name.encode(LATIN_1).decode(charset) for name in frame.columns)
        )
    for field in _get_nested_fields(schema):
        frame = frame.withColumn(
            field.name,
            F.from_json(
                quoted(field.name), field.dataType, MICROSECOND_TIMESTAMP_OPTIONS
            ),
        )
    return frame
