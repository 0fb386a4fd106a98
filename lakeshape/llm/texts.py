"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName
from lakeshape.operators.columns import quoted

WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once (a let binding).

    Spark would otherwise re-evaluate it at every reference, and for every element when used inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    return flatten_row_structs(
        df.select(F.struct("*").alias("row"), struct_col.alias("added"))
    )


def flatten_row_structs(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs into top-level columns; ``added`` takes precedence on name conflicts.

    Operators nest their input in ``row`` so that its columns can't collide with their intermediate columns.
    """
    added_names = {name.lower() for name in df.schema["added"].dataType.names}
    retained_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(*(f"row.{quoted(name)}" for name in retained_names), "added.*")
