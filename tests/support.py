"""Helpers for building small test tables and comparing results against DuckDB and files on disk."""

from __future__ import annotations

import csv
import gzip
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lakeshape.sources.schemas import TABLES

csv.field_size_limit(2**31 - 1)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using a source table's schema; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table].struct)), path
    )


def write_tables(output_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write all source tables; those without rows are empty."""
    assert set(rows_by_table) <= set(TABLES)
    for table in TABLES:
        write_table(
            output_dir / f"{table}.parquet", table, rows_by_table.get(table, [])
        )
    return str(output_dir)


def read_table(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value + 0.0:.12g}"
    if isinstance(value, dict):
        return tuple((name, _normalize_value(field)) for name, field in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = Counter(
        _normalize_value(tuple(row.values())) for row in collect_records(df)
    )
    expected = Counter(map(_normalize_value, expected_rows))
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}\nmissing: {list(expected - actual)[:3]}"


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    expected = run_sql(source, sql)
    assert df.columns == expected.column_names
    assert_rows(df, (tuple(row.values()) for row in expected.to_pylist()))


def read_csv_files(dataset_dir: str | Path, quote_char: str) -> list[list[list[str]]]:
    """Parse a dataset's part files with Python's CSV reader and return the records per file, header first."""
    files = []
    for path in sorted(Path(dataset_dir).rglob("part-*.csv.gz")):
        with gzip.open(path, "rt", encoding="utf-8", newline="") as csv_file:
            files.append(
                list(csv.reader(csv_file, delimiter=";", quotechar=quote_char))
            )
    return files


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
