"""Operators that select the first, last or top N rows per key.

Rows are reduced map-side first, so a hot key shuffles only a few rows per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName
from lakeshape.operators.columns import ColumnNames, to_column_names, other_columns


def _one_per_key(
    df: DataFrame,
    keys: ColumnNames,
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    keys = to_column_names(keys)
    selected_row = agg_func(F.struct(other_columns(df, keys)), F.struct(*order_by))
    return df.groupBy(keys).agg(selected_row.alias("_row")).select(*keys, "_row.*")


def first_per_key(
    df: DataFrame, keys: ColumnNames, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key. Nulls sort lowest."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: ColumnNames, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key. Nulls sort lowest."""
    return _one_per_key(df, keys, order_by, F.max_by)


def top_per_key(
    df: DataFrame,
    keys: ColumnNames,
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, with their 1-based rank in ``rank_col``.

    Spark plans the rank filter as a window group limit on both sides of the shuffle.
    """
    window = Window.partitionBy(to_column_names(keys)).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def pivot_slots(
    ranked: DataFrame,
    keys: ColumnNames,
    rank_col: str,
    n: int,
    name_templates: Mapping[str, str],
) -> DataFrame:
    """Pivot each key's ``n`` ranked rows into one wide row.

    ``name_templates`` maps each column to its output name, with ``{}`` as a placeholder for the rank.
    """
    slots = range(1, n + 1)
    fields = F.struct(*name_templates)
    pivoted = ranked.groupBy(to_column_names(keys)).agg(
        *(
            F.max(F.when(F.col(rank_col) == slot, fields)).alias(f"_slot{slot}")
            for slot in slots
        )
    )
    return pivoted.selectExpr(
        *to_column_names(keys),
        *(
            f"_slot{slot}.{name} AS {template.format(slot)}"
            for slot in slots
            for name, template in name_templates.items()
        ),
    )
