"""Load marketing exports into tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.parsing import parse_day_first_time, parse_euros, parse_integer
from lakeshape.operators.columns import union_all
from lakeshape.operators.profiling import profile_columns
from lakeshape.parallel import MAX_CONCURRENCY, parallel_map, run_in_parallel
from lakeshape.sources import open_tables
from lakeshape.sources.database import Database
from lakeshape.sources.lake import Lake
from lakeshape.sources.landed_files import (
    get_valid_records,
    report_rejects,
    require_header_columns,
    unpack_files,
)
from lakeshape.sources.tables import ParquetFolder, list_stacked_tables
from lakeshape.storage import folder_name, materialize

ACTIVITY_COLUMNS = (
    "message_id",
    "campaign",
    "email",
    "action",
    "action_time",
    "link",
    "amount",
)

# Parser for each column of the typed scan.
DECLARED_TYPES = {
    "message_id": parse_integer,
    "action": F.col,
    "action_time": parse_day_first_time,
    "amount": parse_euros,
}

# Dataset names come from the data, so the prefix prevents overwriting an unrelated table.
EXPORT_PREFIX = "marketing_export_"
ARCHIVE_TABLE = "marketing_archives"
EXPORT_ROWS_PER_INSERT = 100_000
ARCHIVE_ROWS_PER_INSERT = 10_000


def _read_export_chunks(spark: SparkSession, source: str, dialect: str) -> DataFrame:
    return materialize(unpack_files(open_tables(spark, source).entity("file"), dialect))


def _resolve_destination(
    lake: Lake, database: str | None, rows_per_insert: int
) -> Database | ParquetFolder:
    return (
        Database.configured(lake.spark, database, rows_per_insert)
        if database
        else lake.tables("marketing")
    )


def replace_exports(
    exports: Mapping[str, DataFrame],
    lake: Lake,
    database: str | None,
    empty_others: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite each dataset's table, in the lake or the configured ``database``, and return the tables.

    If ``empty_others`` is set, existing export tables whose dataset is not in ``exports`` are truncated.
    """
    destination = _resolve_destination(lake, database, EXPORT_ROWS_PER_INSERT)
    table_names = {
        dataset: folder_name(EXPORT_PREFIX + folder_name(dataset))
        for dataset in exports
    }
    existing_names = [
        name
        for name in destination.table_names()
        if empty_others and name.startswith(EXPORT_PREFIX)
    ]
    table_dfs = {
        name: destination.table(name).limit(0)
        for name in existing_names
        if name not in table_names.values()
    }
    table_dfs |= {table_names[dataset]: df for dataset, df in exports.items()}
    # Dropping and creating tables concurrently can deadlock on the database catalog.
    parallel_map(
        lake.spark,
        lambda item: destination.replace_table(*item),
        table_dfs.items(),
        1 if database else MAX_CONCURRENCY,
    )
    return {dataset: destination.table(name) for dataset, name in table_names.items()}


def load_marketing_exports(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite each dataset's ``marketing_export_DATASET`` table with its files' records, and return their union.

    Each file is decoded with its own charset. Tables are written to the lake or the configured
    ``database``; a dataset with no files has its table truncated. Unreadable files and malformed records go to
    the lake's ``marketing_exports`` rejects table.
    """
    chunks = _read_export_chunks(spark, source, "mail")
    target = Lake.open(spark, lake)
    report_rejects(chunks, target, "marketing_exports")
    records = get_valid_records(chunks, ACTIVITY_COLUMNS).select(
        "dataset", "file_path", *ACTIVITY_COLUMNS
    )
    datasets = list_stacked_tables(chunks, "dataset")
    exports = {
        name: records.filter(F.col("dataset") == name).drop("dataset")
        for name in datasets
    }
    tables = replace_exports(exports, target, database, empty_others=True)
    loaded_dfs = [
        table.select(F.lit(name).alias("dataset"), "*")
        for name, table in tables.items()
    ]
    return union_all(loaded_dfs) if loaded_dfs else records


def load_marketing_archives(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the ``marketing_archives`` table with the records from the zipped exports, and return it.

    Also writes a rejects table and a column profile of the loaded data to the lake, both under the same name.
    """
    chunks = _read_export_chunks(spark, source, "mail_zip")
    target = Lake.open(spark, lake)
    destination = _resolve_destination(target, database, ARCHIVE_ROWS_PER_INSERT)

    def load_and_profile() -> None:
        records = get_valid_records(chunks, ACTIVITY_COLUMNS).select(
            "file_path", *ACTIVITY_COLUMNS
        )
        destination.replace_table(ARCHIVE_TABLE, records)
        target.tables("profiles").replace_table(
            ARCHIVE_TABLE, profile_columns(destination.table(ARCHIVE_TABLE))
        )

    run_in_parallel(
        spark, load_and_profile, partial(report_rejects, chunks, target, ARCHIVE_TABLE)
    )
    return destination.table(ARCHIVE_TABLE)


def csv_typed_scan(
    spark: SparkSession,
    source: str,
    types: Mapping[str, Callable[[str], Column]] = DECLARED_TYPES,
) -> DataFrame:
    """Read the exports, applying the parsers in ``types`` by column name; ``bad_values`` counts parse failures.

    Raises an error if a declared column is missing from every file.
    """
    chunks = _read_export_chunks(spark, source, "mail")
    columns = list(types)
    require_header_columns(chunks, columns)
    parsed_columns = {name: parser(name) for name, parser in types.items()}
    bad_values = sum(
        (F.isnotnull(name) & value.isNull()).cast("int")
        for name, value in parsed_columns.items()
    )
    records = get_valid_records(chunks, columns).withColumns(
        parsed_columns | {"bad_values": bad_values}
    )
    return records.select("file_path", *columns, "bad_values")
