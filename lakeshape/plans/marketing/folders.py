"""Load exports directly from their folders with schema inference. No Python runs on the executors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.csv_text import decode_bytes, split_fields, split_records
from lakeshape.operators.columns import literal_table, quoted, union_all
from lakeshape.operators.profiling import inferred_type
from lakeshape.plans.marketing.loads import replace_exports
from lakeshape.sources.lake import Lake
from lakeshape.sources.landed_files import (
    INVALID_QUOTING,
    WRONG_FIELD_COUNT,
    UNREADABLE_FILE,
    write_rejects,
)
from lakeshape.storage import materialize

_SQL_TYPES = {"integer": "bigint", "float": "double", "text": "string"}
_CELLS_TYPE = "array<struct<name: string, integer_value: bigint, float_value: double, text_value: string>>"


@dataclass(frozen=True)
class Export:
    """A file, folder or glob whose files share a dataset and charset.

    As usual in Spark, names starting with '_' or '.' are treated as hidden and skipped.
    """

    path: str
    dataset: str
    charset: str = "utf-8"


@dataclass(frozen=True)
class _TableColumn:
    header: str
    kind: str
    name: str

    def value(self) -> Column:
        raw_value = F.get(
            "fields", F.array_position("header", self.header).cast("int") - 1
        )
        return (
            F.nullif(raw_value, F.lit("")).cast(_SQL_TYPES[self.kind]).alias(self.name)
        )

    def cell(self) -> Column:
        column = F.col(quoted(self.name))
        values = (
            (column if kind == self.kind else F.lit(None)).cast(_SQL_TYPES[kind])
            for kind in _SQL_TYPES
        )
        return F.when(column.isNotNull(), F.struct(F.lit(self.header), *values))


def read_exports(spark: SparkSession, exports: Sequence[Export]) -> DataFrame:
    """Return one row per record, with its file's ``header``, its ``fields`` and the reject ``reason``, if any.

    The header row has ``record_no`` 0. An undecodable file yields a single row with a null ``record_no``.
    """

    def read_files(export: Export) -> DataFrame:
        files = spark.read.load(
            export.path, format="binaryFile", recursiveFileLookup=True
        )
        records = split_records(decode_bytes("content", export.charset))
        return files.select(F.lit(export.dataset), "path", records).toDF(
            "dataset", "file_path", "records"
        )

    files_with_header = union_all(list(map(read_files, exports))).withColumns(
        {
            "undecodable": F.isnull("records"),
            "header": split_fields(F.get("records", 0)),
        }
    )
    reason = (
        F.when(F.col("undecodable"), f"{UNREADABLE_FILE}: not in its charset")
        .when(F.isnull("record_no"), None)
        .when(F.isnull("fields") | F.isnull("header"), INVALID_QUOTING)
        .when(F.size("fields") != F.size("header"), WRONG_FIELD_COUNT)
    )
    return (
        files_with_header.select(
            "*", F.posexplode_outer("records").alias("record_no", "record")
        )
        .withColumn("fields", split_fields("record"))
        .select(
            "dataset",
            "file_path",
            "header",
            F.col("record_no").cast("bigint"),
            "fields",
            reason.alias("reason"),
        )
    )


def _infer_columns(records: DataFrame) -> dict[str, list[_TableColumn]]:
    """Infer each dataset's columns, sorted by code point, using the narrowest type that fits all of their values."""
    value = F.when(
        F.col("record_no") > 0, F.nullif(F.get("fields", F.col("place")), F.lit(""))
    )
    column_types = (
        records.select("*", F.posexplode("header").alias("place", "name"))
        .filter("array_position(header, name) = place + 1")
        .groupBy("dataset", "name")
        .agg(inferred_type(value))
    )
    schemas: dict[str, list[_TableColumn]] = {}
    for dataset, header, kind in sorted(column_types.collect()):
        columns = schemas.setdefault(dataset, [])
        # Headers are matched exactly, but table column names are case-insensitive and must be non-empty.
        reserved_names = {"", "file_path", *(column.name.lower() for column in columns)}
        candidates = (f"{header}_{suffix}" if suffix else header for suffix in count())
        name = next(name for name in candidates if name.lower() not in reserved_names)
        columns.append(
            _TableColumn(header, "integer" if kind == "empty" else kind, name)
        )
    return schemas


def load_exports(
    exports: Sequence[Export], lake: Lake, database: str | None = None
) -> DataFrame:
    """Overwrite each dataset's table with its files' records, and return each as an array of non-empty ``cells``."""
    empty_df = literal_table(
        lake.spark, [], f"dataset string, file_path string, cells {_CELLS_TYPE}"
    )
    if not exports:
        return empty_df
    records = materialize(read_exports(lake.spark, exports))
    write_rejects(records.filter("reason IS NOT NULL"), lake, "export_folders")
    valid_df = records.filter("reason IS NULL")
    schemas = dict.fromkeys(
        (export.dataset for export in exports), ()
    ) | _infer_columns(valid_df)

    def apply_schema(dataset: str) -> DataFrame:
        df = valid_df.filter((F.col("dataset") == dataset) & (F.col("record_no") > 0))
        return df.select("file_path", *(column.value() for column in schemas[dataset]))

    def to_cells(dataset: str, table: DataFrame) -> DataFrame:
        cells = F.array_compact(
            F.array(*(column.cell() for column in schemas[dataset])).cast(_CELLS_TYPE)
        )
        return table.select(
            F.lit(dataset).alias("dataset"), "file_path", cells.alias("cells")
        )

    loaded_tables = replace_exports(
        {dataset: apply_schema(dataset) for dataset in schemas}, lake, database
    )
    return union_all(
        [to_cells(dataset, table) for dataset, table in loaded_tables.items()]
    )


def load_export_folder(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    database: str | None = None,
    exports: Sequence[Mapping[str, str]] = ({"path": "", "dataset": "marketing"},),
) -> DataFrame:
    """Load and return the CSV exports under the folder ``source``, inferring their schemas.

    Each entry in ``exports`` has a relative ``path``, a ``dataset`` and an optional ``charset``. Each dataset's table
    ``marketing_export_DATASET``, in the lake or the configured ``database``, is overwritten. Its columns are the union
    of all file headers. Unreadable files and malformed records go to the lake's ``export_folders`` rejects table.
    """
    resolved_exports = [
        Export(**{**export, "path": f"{source.rstrip('/')}/{export['path']}"})
        for export in exports
    ]
    return load_exports(resolved_exports, Lake.open(spark, lake), database)
