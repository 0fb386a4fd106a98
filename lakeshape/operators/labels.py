"""Operators that replace codes with their labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName, as_column


def decode_enum(code: ColumnOrName, labels: Mapping[int | str, int | str]) -> Column:
    """Look up a code's label in a fixed enumeration without a join. Unknown codes map to null."""
    if not labels:
        return F.lit(None)
    return F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))[
        as_column(code)
    ]


def decode_options(
    df: DataFrame, labels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the codes in ``columns`` with their labels. Unknown codes map to null.

    ``labels`` has ``attribute`` (the coded column's name), ``code`` and ``label``. If a code has several labels,
    the minimum is used. Option lists are system configuration and don't grow with the data, so they are sent to
    the tasks as one scalar subquery holding a map per column, which avoids a join.
    """
    relevant_labels = (
        labels.filter(F.col("attribute").isin(*columns))
        .select("attribute", "code", "label")
        .dropna()
    )
    options = relevant_labels.groupBy("attribute", "code").agg(
        F.min("label").alias("label")
    )
    entry_lists = (
        F.collect_list(F.when(F.col("attribute") == name, F.struct("code", "label")))
        for name in columns
    )
    label_maps = options.agg(F.array(*map(F.map_from_entries, entry_lists))).scalar()
    decoded = {name: F.col("_labels")[i][F.col(name)] for i, name in enumerate(columns)}
    return df.withColumn("_labels", label_maps).withColumns(decoded).drop("_labels")
