"""Equi-joins that stay parallel when the join key is skewed.

These joins use no broadcast hints. Spark broadcasts a side whose measured size is under its
threshold; otherwise it shuffles both, and adaptive query execution (AQE) splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName
from lakeshape.operators.columns import (
    ColumnNames,
    to_column_names,
    other_columns,
    override_where,
    quoted,
)
from lakeshape.operators.ranking import first_per_key


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    how: str = "left",
    null_safe: bool = False,
    hot: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per key, preserving column order.

    The join keys must have the same names on both sides, and ``how`` is left, inner, left_semi or left_anti. With
    ``null_safe``, null keys match each other.

    By default this is a plain join that reuses any existing partitioning by the key. However, AQE splits a skewed
    partition only if the join reads directly from two shuffles. Set ``hot`` when a key may be skewed and one side
    was just aggregated or joined on it, to force new shuffles for this join.
    """
    keys = to_column_names(on)
    right_keys = {key: f"_other{i}" for i, key in enumerate(keys)}
    key_pairs, key_copies = {
        quoted(key): right_key for key, right_key in right_keys.items()
    }, {}
    if hot:
        # greatest ignores nulls, so this copies the key into a column that no existing partitioning covers.
        key_copies = {
            f"_copy{i}": F.greatest(quoted(key), F.lit(None))
            for i, key in enumerate(keys)
        }
        key_pairs |= {
            copy: f"greatest({right_key}, NULL)"
            for copy, right_key in zip(key_copies, right_keys.values(), strict=True)
        }
        df = df.withColumns(key_copies)
    condition = F.expr(
        " AND ".join(map((" <=> " if null_safe else " = ").join, key_pairs.items()))
    )
    return df.join(lookup_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values(), *key_copies
    )


def semi_join(
    df: DataFrame, other: DataFrame, on: ColumnNames, hot: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return lookup(df, other.select(*to_column_names(on)), on, "left_semi", hot=hot)


def anti_join(
    df: DataFrame, other: DataFrame, on: ColumnNames, hot: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key is null or does not exist in ``other``."""
    return lookup(df, other.select(*to_column_names(on)), on, "left_anti", hot=hot)


def flag_matching(
    df: DataFrame, other: DataFrame, on: ColumnNames, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key occurs at least once in ``other``."""
    distinct_keys = (
        other.select(*to_column_names(on)).distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup(df, distinct_keys, on, hot=True).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def first_match_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the columns of the first matching row of ``lookup_df``. Never adds or drops a row."""
    return lookup(df, first_per_key(lookup_df, on, order_by), on, hot=True)


def pad_missing_details(
    details: DataFrame, masters: DataFrame, on: str, same_keys: DataFrame | None = None
) -> DataFrame:
    """Return ``details`` plus a key-only placeholder row for each master that has no details.

    An inner join of the result with the masters equals ``masters LEFT JOIN details``. Unlike that
    outer join, AQE can split it when the details are skewed toward one master. If ``details`` is expensive
    to compute, pass a cheaper DataFrame with the same keys as ``same_keys``.
    """
    detail_keys = (details if same_keys is None else same_keys).select(on).distinct()
    unmatched_keys = masters.select(on).join(detail_keys, on, "left_anti")
    return details.filter(F.isnotnull(on)).unionByName(
        unmatched_keys, allowMissingColumns=True
    )


def resolve_bridge_table(bridge: DataFrame, dimension: DataFrame, on: str) -> DataFrame:
    """Replace ``on`` in a many-to-many bridge table with the dimension's columns, then deduplicate."""
    return lookup(bridge, dimension, on, "inner").drop(on).distinct()


def inherit_from_parents(
    df: DataFrame, links: DataFrame, key: str, parent_key: str, parents: DataFrame
) -> DataFrame:
    """Override each row's values with those of its direct ``parents``, as mapped by ``links``.

    ``parents`` has the ``key`` and the columns to inherit. Only it is joined to the links; ``df`` is joined once.
    Each row is emitted once per distinct set of inherited values, and is unchanged if none of its parents exist.
    """
    values = F.struct(other_columns(parents, [key])).alias("_inherited")
    parent_values = parents.select(F.col(key).alias(parent_key), values)
    inherited = resolve_bridge_table(
        links.select(key, parent_key), parent_values, parent_key
    )
    overrides = {
        name: F.col("_inherited")[name]
        for name in inherited.schema["_inherited"].dataType.names
    }
    return override_where(
        lookup(df, inherited, key), F.isnotnull("_inherited"), overrides
    ).drop("_inherited")


@dataclass(frozen=True)
class LinkRule:
    """A record linkage rule that matches a row's ``key`` to the first column of ``targets``.

    ``targets`` has one row per key. Its second column is the matched record's id; any others are added to the rows.
    """

    name: str
    key: Column
    targets: DataFrame


def link_records(
    df: DataFrame, rules: Sequence[LinkRule], link_col: str, rule_col: str
) -> DataFrame:
    """Add the id from the first matching rule as ``link_col``, and that rule's name as ``rule_col``.

    Each rule is a separate equi-join; joining on an OR of the rules would compare every pair of rows.
    """
    matches = {}
    for i, rule in enumerate(rules):
        match_col = f"_found{i}"
        targets = rule.targets.toDF("_key", match_col, *rule.targets.columns[2:])
        df = lookup(df.withColumn("_key", rule.key), targets, "_key", hot=True)
        matches[match_col] = F.when(F.isnotnull(match_col), rule.name)
    first_match = {
        link_col: F.coalesce(*matches),
        rule_col: F.coalesce(*matches.values()),
    }
    return df.withColumns(first_match).drop("_key", *matches)
