"""Data profiling for a table's columns and keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from lakeshape.functions import ColumnOrName
from lakeshape.functions.parsing import NUMBER, full_match_or_null, parse_integer
from lakeshape.operators.columns import ColumnNames, to_column_names, quoted
from lakeshape.operators.joins import lookup
from lakeshape.storage import materialize

_DATA_KINDS = (
    (IntegralType, "integer"),
    (DecimalType, "decimal"),
    (FractionalType, "float"),
    (StringType, "text"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)

# Types that can be inferred for a string column, from narrowest to widest.
_INFERRED_TYPES = ("empty", "integer", "float", "text")

# 2^16 registers give a standard error of 0.4% in at most 64 KiB per column.
_DISTINCT_SKETCH_BITS = 16

# A sketch of this size has a rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192


def _data_kind(data_type: DataType) -> str:
    return next(
        (kind for types, kind in _DATA_KINDS if isinstance(data_type, types)),
        data_type.typeName(),
    )


def _aggregate_per_column(
    df: DataFrame, build_metrics: Callable[[int, StructField], list[Column]]
) -> DataFrame:
    column_stats = [
        F.struct(F.lit(field.name).alias("column_name"), *build_metrics(ordinal, field))
        for ordinal, field in enumerate(df.schema, 1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, ordinal, data kind, row count, non-null count and max string length."""

    def build_metrics(ordinal: int, field: StructField) -> list[Column]:
        kind = _data_kind(field.dataType)
        column = quoted(field.name)
        max_length = f"max(length({column}))" if kind == "text" else "NULL"
        return [
            F.expr(f"{ordinal} AS ordinal"),
            F.expr(f"'{kind}' AS data_kind"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count({column}) AS non_null"),
            F.expr(f"bigint({max_length}) AS max_length"),
        ]

    return _aggregate_per_column(df, build_metrics)


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact ``non_null`` count and HyperLogLog ``approx_distinct`` count."""

    def build_metrics(_: int, field: StructField) -> list[Column]:
        column = quoted(field.name)
        # Hashing lets the sketch accept any type and count empty strings, which it would otherwise skip.
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_DISTINCT_SKETCH_BITS})"
        return [
            F.expr(f"count({column}) AS non_null"),
            F.expr(
                f"least(hll_sketch_estimate({sketch}), count({column})) AS approx_distinct"
            ),
        ]

    return _aggregate_per_column(df, build_metrics)


def estimate_money_quantiles(amount: Column, quantiles: list[float]) -> Column:
    """Return an aggregate expression that estimates the ``quantiles`` of ``amount`` with a KLL sketch.

    The sketch stores integer cents, so every estimate is an actual input value, even for large amounts.
    """
    sketch = F.kll_sketch_agg_bigint(
        (amount * 100).cast("bigint"), _QUANTILE_SKETCH_SIZE
    )
    quantile_cents = F.kll_sketch_get_quantile_bigint(sketch, F.lit(quantiles))
    return F.transform(
        quantile_cents,
        lambda cents: (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)"),
    )


def inferred_type(text: ColumnOrName) -> Column:
    """Aggregate to the narrowest type that fits all non-null values: 'empty', 'integer', 'float' or 'text'."""
    type_index = (
        F.when(F.isnull(text), 0)
        .when(parse_integer(text).isNotNull(), 1)
        .when(full_match_or_null(text, NUMBER).isNotNull(), 2)
        .otherwise(3)
    )
    return F.get(F.lit(list(_INFERRED_TYPES)), F.max(type_index))


def audit_keys(df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return one row of uniqueness metrics for ``keys``, distinguishing exact duplicates from conflicting rows.

    The keys are counted first, so that full rows are shuffled only for duplicate keys.
    """
    keys = to_column_names(keys)
    observation = Observation()
    key_counts = df.groupBy(keys).agg(F.count("*").alias("_rows"))
    metrics = (
        "coalesce(sum(_rows), 0) AS row_count",
        "count(*) AS distinct_keys",
        "count_if(_rows > 1) AS repeated_keys",
        "coalesce(max(_rows), 0) AS max_rows_per_key",
    )
    duplicate_keys = materialize(
        key_counts.observe(observation, *map(F.expr, metrics))
        .filter("_rows > 1")
        .select(keys)
    )
    variants = (
        lookup(df, duplicate_keys, keys, "left_semi", null_safe=True, hot=True)
        .distinct()
        .groupBy(keys)
        .count()
    )
    return (
        variants.selectExpr(
            "count_if(count > 1) AS conflicting_keys",
            "coalesce(sum(count - 1), 0) AS conflicts",
        )
        .withColumns(
            {
                name: F.lit(value).cast("bigint")
                for name, value in observation.get.items()
            }
        )
        .selectExpr(
            "row_count",
            "distinct_keys",
            "repeated_keys",
            "conflicting_keys",
            "row_count - distinct_keys - conflicts AS surplus_copies",
            "max_rows_per_key",
        )
    )
