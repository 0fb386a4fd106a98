"""Aggregations that collect the values in each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName
from lakeshape.operators.columns import ColumnNames, to_column_names
from lakeshape.operators.ordering import KeyRanges
from lakeshape.storage import materialize_and_count

MONEY_TOTAL = "decimal(28,2)"


def money_total(amount: ColumnOrName) -> Column:
    """Return the exact sum of a money column, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def collect_sorted_records(fields: Sequence[str], order_by: Sequence[str]) -> Column:
    """Collect records in ascending ``order_by`` order, keeping duplicates. Use only for groups of bounded size."""
    entry = F.struct(
        F.struct(*order_by).alias("place"), F.struct(*fields).alias("record")
    )
    return F.sort_array(F.collect_list(entry))["record"]


def _collect_pages(
    df: DataFrame,
    keys: ColumnNames,
    order_by: Sequence[str],
    page_agg: Column,
    output_col: str,
) -> DataFrame:
    """Return an ordered list of pages per key, each computed by applying ``page_agg`` to a bounded range of rows.

    This spreads the sorting and aggregation of a hot key over many tasks. Only finished pages go to a single task.
    """
    keys, (materialized_df, row_count) = to_column_names(keys), materialize_and_count(
        df
    )
    paged_df = KeyRanges.sample(materialized_df, [*keys, *order_by], row_count).assign(
        materialized_df, "_page"
    )
    pages = paged_df.groupBy(*keys, "_page").agg(page_agg.alias(output_col))
    return pages.groupBy(keys).agg(
        collect_sorted_records([output_col], ["_page"])[output_col].alias(output_col)
    )


def concat_values_per_key(
    df: DataFrame,
    keys: ColumnNames,
    value_col: str,
    output_col: str,
    separator: str = ", ",
) -> DataFrame:
    """Concatenate each key's sorted non-null values into one string, keeping duplicates.

    Duplicate values are pre-aggregated, so they are shuffled as one row with a count.
    """
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*to_column_names(keys), value_col)
        .agg(F.count("*").alias("_times"))
    )

    def repeat_value(entry: Column) -> Column:
        return F.concat(
            F.repeat(
                F.concat(entry[value_col], F.lit(separator)),
                (entry["_times"] - 1).cast("int"),
            ),
            entry[value_col],
        )

    page_agg = F.array_join(
        F.transform(
            collect_sorted_records([value_col, "_times"], [value_col]), repeat_value
        ),
        separator,
    )
    return _collect_pages(
        value_counts, keys, [value_col], page_agg, output_col
    ).withColumn(output_col, F.array_join(output_col, separator))


def collect_records(
    df: DataFrame,
    keys: ColumnNames,
    fields: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Collect each key's records into a list in ascending ``order_by`` order, keeping duplicates.

    Each list is a single value, which Spark limits to 2 GB. If it could be larger, publish numbered pages instead.
    """
    projected_df = df.select(
        *dict.fromkeys([*to_column_names(keys), *order_by, *fields])
    )
    pages = _collect_pages(
        projected_df,
        keys,
        order_by,
        collect_sorted_records(fields, order_by),
        output_col,
    )
    return pages.withColumn(output_col, F.flatten(output_col))
