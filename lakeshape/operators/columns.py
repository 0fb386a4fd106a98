"""Helpers for renaming, reordering, casting and cleaning columns in bulk."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

ColumnNames = str | Sequence[str]


def to_column_names(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can safely contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def other_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the quoted names of all columns except ``names``."""
    excluded = {name.lower() for name in names}
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the named columns."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns in bulk. Raise on a missing source column, which Spark would silently ignore."""
    require_columns(df, new_names)
    return df.withColumnsRenamed(dict(new_names))


def move_keys_first(df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Move the key columns to the front."""
    keys = to_column_names(keys)
    return df.select(*map(quoted, keys), *other_columns(df, keys))


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the named columns to the given types, preserving column order."""
    require_columns(df, types)
    current_types = {field.name.lower(): field.dataType for field in df.schema}
    casts = {
        name: F.col(quoted(name)).cast(dtype)
        for name, dtype in types.items()
        if current_types[name.lower()] != dtype
    }
    return df.withColumns(casts) if casts else df


def conform_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match a DDL schema, filling columns missing from ``df`` with null."""
    present = {name.lower() for name in df.columns}
    return df.select(
        [
            (
                F.col(quoted(field.name))
                if field.name.lower() in present
                else F.lit(None)
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )


def map_columns(
    df: DataFrame,
    transform: Callable[[Column], Column],
    columns: ColumnNames | None = None,
) -> DataFrame:
    """Apply ``transform`` to each of ``columns``, or to every string column by default.

    ``transform`` can be any column function: a built-in, a composition of functions or a pandas UDF.
    """
    target_cols = (
        [name for name, dtype in df.dtypes if dtype == "string"]
        if columns is None
        else to_column_names(columns)
    )
    return df.withColumns(
        {name: transform(F.col(quoted(name))) for name in target_cols}
    )


def empty_as_null(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Replace empty strings with null, so that a table and its CSV copy give the same results."""
    empty = F.lit("")
    return map_columns(df, lambda text: F.nullif(text, empty), columns)


def nullify_where(
    df: DataFrame, column: str, is_invalid: Callable[[Column], Column]
) -> DataFrame:
    """Set ``column`` to null where its value satisfies the predicate ``is_invalid``."""
    return map_columns(
        df, lambda value: F.when(is_invalid(value), None).otherwise(value), column
    )


def override_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Overwrite columns in the rows that match ``condition``, even if the new value is null."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(quoted(name)))
            for name, value in values.items()
        }
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan, so reading it starts no Python worker."""
    records = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))


def union_all(dfs: Sequence[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``fill_missing``, missing columns are null."""
    if len(dfs) == 1:
        return dfs[0]
    # A balanced tree of unions keeps plan analysis time nearly linear in the number of DataFrames.
    middle = len(dfs) // 2
    halves = union_all(dfs[:middle], fill_missing), union_all(
        dfs[middle:], fill_missing
    )
    return halves[0].unionByName(halves[1], allowMissingColumns=fill_missing)
