"""Detect and normalize missing-value markers in exported data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName, as_column

# Placeholder for missing values in reports.
NOT_AVAILABLE = "N/A"

# Missing-value markers written by spreadsheets, databases and pandas.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_na_value(value: ColumnOrName, spellings: Sequence[str] = NA_VALUES) -> Column:
    """Return whether the value exactly matches one of ``spellings``: true for floating-point NaN, false for null."""
    return F.coalesce(as_column(value).cast("string").isin(*spellings), F.lit(False))


def null_if_missing(
    value: ColumnOrName, spellings: Sequence[str] = NA_VALUES
) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~is_na_value(value, spellings), as_column(value))


def coalesce_not_available(*values: ColumnOrName) -> Column:
    """Return the first non-null value, or 'N/A' if all are null."""
    return F.coalesce(*values, F.lit(NOT_AVAILABLE))
