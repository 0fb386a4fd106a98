"""Change detection for keyed tables: snapshot diffs and validity periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.operators.columns import ColumnNames, to_column_names
from lakeshape.operators.ordering import number_rows
from lakeshape.storage import materialize, materialize_and_count


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: ColumnNames, columns: Sequence[str]
) -> DataFrame:
    """Compare two snapshots with unique keys and return one row for each key found in either.

    ``change_type`` is 'inserted', 'deleted', 'updated' or 'unchanged', based on a null-safe comparison
    of ``columns``. ``changed_columns`` lists the columns that differ in an updated row. The structs
    ``old`` and ``new`` hold the compared values.
    """
    keys = to_column_names(keys)
    values = F.struct(*columns)
    joined_df = old_df.select(*keys, values.alias("old")).join(
        new_df.select(*keys, values.alias("new")), keys, "full"
    )
    before, after = F.col("old"), F.col("new")
    changed_names = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in columns
    ]
    change_type = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .when(before != after, "updated")
        .otherwise("unchanged")
    )
    changed_columns = F.when(before != after, F.concat_ws(",", *changed_names))
    return joined_df.withColumns(
        {"change_type": change_type, "changed_columns": changed_columns}
    )


def _materialize_with_row_numbers(
    df: DataFrame, key: str, order_by: str, output_col: str
) -> DataFrame:
    materialized_df, row_count = materialize_and_count(df)
    return materialize(
        number_rows(materialized_df, order_by, output_col, within=key, rows=row_count)
    )


def build_validity_periods(
    versions: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 periods by merging each key's consecutive versions that have equal ``tracked_cols``.

    Returns the key, a 1-based ``period_no``, ``valid_from``, an exclusive ``valid_to`` (null for the last period),
    the tracked values and the number of ``versions``. Duplicates count once, and comparisons are null-safe. Adjacent
    versions are matched by a self-join on row number instead of a window, so a key may have any number of versions.
    """
    distinct_versions = versions.select(
        key, F.col(time_col).alias("valid_from"), F.struct(*tracked_cols).alias("state")
    ).distinct()
    numbered_df = _materialize_with_row_numbers(
        distinct_versions, key, "valid_from", "place"
    )
    previous_df = numbered_df.selectExpr(key, "place + 1 AS place", "state AS previous")
    # The outer join adds a row after the last version, which closes the last period.
    changes = (
        numbered_df.join(previous_df, [key, "place"], "full")
        .filter("NOT state <=> previous")
        .drop("previous")
    )
    boundaries = _materialize_with_row_numbers(changes, key, "place", "period_no")
    period_ends = boundaries.selectExpr(
        key, "period_no - 1 AS period_no", "valid_from AS valid_to", "place AS end"
    )
    return boundaries.join(period_ends, [key, "period_no"]).selectExpr(
        key, "period_no", "valid_from", "valid_to", "state.*", "end - place AS versions"
    )
