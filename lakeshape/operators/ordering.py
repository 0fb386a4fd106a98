"""Row numbering and pagination in key order, without moving a whole table or group to a single partition.

Rows are range-partitioned on sampled key boundaries. Each range is numbered by its own task, offset by the
count of the preceding rows. The boundaries are literals in the plan, so numbering is deterministic across
task retries. The input is read more than once: materialize it first if it is expensive to compute or
can change between reads.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lakeshape.functions.parsing import MICROSECOND_TIMESTAMP_OPTIONS
from lakeshape.operators.columns import ColumnNames, to_column_names, quoted

ROWS_PER_RANGE = 2_000_000
SAMPLES_PER_RANGE = 32

# With this sample size, each range's share of the rows has a standard error of at most 0.1%.
QUANTILE_SAMPLES = 250_000

_RANGE = "_range"


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous key ranges. Range ``n`` runs from ``cuts[n - 1]`` (inclusive) to ``cuts[n]`` (exclusive).

    Each boundary in ``cuts`` is a key serialized as a JSON object.
    """

    key: StructType
    cuts: Sequence[str]

    @classmethod
    def sample(
        cls, df: DataFrame, keys: ColumnNames, rows: int, num_ranges: int | None = None
    ) -> KeyRanges:
        """Split a DataFrame of ``rows`` rows into about ``num_ranges`` ranges of similar size.

        By default each range is sized for one task, with no cap on their number. The sample is sorted on the
        executors, and only the boundaries are collected. Sampling affects the balance, never the result.
        """
        num_ranges = num_ranges or max(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(rows / ROWS_PER_RANGE),
        )
        keys_df = df.select(*map(quoted, to_column_names(keys)))
        sample_size = min(rows, num_ranges * SAMPLES_PER_RANGE)
        # The extra shuffle keeps the sort from rescanning the input to compute its own partition bounds.
        sampled = keys_df.sample(fraction=sample_size / max(rows, 1), seed=0).hint(
            "rebalance"
        )
        sorted_sample = sampled.orderBy(*map(quoted, keys_df.columns))
        index_in_partition = F.monotonically_increasing_id() % (1 << 33)
        candidates = sorted_sample.filter(
            index_in_partition % max(1, math.ceil(sample_size / num_ranges)) == 0
        )
        starts = [
            start
            for (start,) in candidates.select(
                F.to_json(F.struct("*"), MICROSECOND_TIMESTAMP_OPTIONS)
            ).collect()
        ]
        # Each partition of the sorted sample starts a range, which can produce more ranges than requested.
        num_ranges = min(num_ranges, len(starts))
        return cls(
            keys_df.schema,
            [starts[i * len(starts) // num_ranges] for i in range(1, num_ranges)],
        )

    @classmethod
    def quantiles(
        cls, df: DataFrame, keys: ColumnNames, rows: int, num_ranges: int
    ) -> KeyRanges:
        """Split ``rows`` distinct keys into exactly ``num_ranges`` nearly equal ranges, or one per key if fewer."""
        keys_df = df.select(*map(quoted, to_column_names(keys)))
        num_ranges = max(1, min(num_ranges, rows))
        sampled = keys_df.sample(
            fraction=min(1.0, QUANTILE_SAMPLES / max(rows, 1)), seed=0
        )
        sorted_sample = sampled.selectExpr(
            "sort_array(collect_list(struct(*))) AS drawn"
        )
        bounds = f"transform(sequence(1L, {num_ranges}), n -> get(drawn, int((n * size(drawn) - 1) DIV {num_ranges}) + 1))"
        bounds_json = F.transform(
            F.array_compact(F.expr(bounds)),
            lambda bound: F.to_json(bound, MICROSECOND_TIMESTAMP_OPTIONS),
        )
        return cls(keys_df.schema, sorted_sample.select(bounds_json).first()[0])

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def as_column(self, selection: slice = slice(None)) -> Column:
        """Return the boundaries, or a slice of them, as a constant array of structs."""
        return F.from_json(
            F.lit(f"[{','.join(self.cuts[selection])}]"),
            ArrayType(self.key),
            MICROSECOND_TIMESTAMP_OPTIONS,
        )

    def assign(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's range index, using a binary search that resolves one bit per step.

        Use ``contains`` to filter by range: Spark would expand a filter on this column through every step.
        """
        key = F.struct(*map(quoted, self.key.names))
        known_bits = F.col(name)
        df = df.withColumn(name, F.lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self.as_column(slice((1 << bit) - 1, None, 2 << bit))
            in_upper_half = (F.get(midpoints, known_bits) <= key).eqNullSafe(True)
            df = df.withColumn(name, 2 * known_bits + in_upper_half.cast("int"))
        return df

    def contains(self, number: int) -> Column:
        """Return a predicate for one range that can be pushed down to Parquet and JDBC sources.

        It excludes everything below any earlier boundary, so every row falls in exactly one range even
        if the database's collation differs from the one Spark used to choose the boundaries.
        """
        in_range = self._below(number) if number < len(self.cuts) else F.lit(True)
        for i in range(number):
            in_range &= ~self._below(i)
        return in_range

    def _below(self, number: int) -> Column:
        boundary_key = self.as_column()[number]
        is_below = F.lit(False)
        for name in reversed(self.key.names):
            value = F.col(quoted(name))
            bound = boundary_key[name]
            is_less = bound.isNotNull() & (value.isNull() | (value < bound))
            is_below = is_less | (value.eqNullSafe(bound) & is_below)
        return is_below


def add_exclusive_running_total(
    df: DataFrame,
    weight: Column,
    order_by: ColumnNames,
    name: str,
    within: ColumnNames = (),
    rows: int | None = None,
) -> DataFrame:
    """Add the sum of an integer ``weight`` over the preceding rows of the same ``within`` group.

    Rows are sorted ascending, nulls first, by ``order_by``, which must be unique within a group.
    The output partitions follow the same order. Pass the row count as ``rows``, if known, to skip a count.
    """
    within, order_by = to_column_names(within), to_column_names(order_by)
    rows = df.count() if rows is None else rows
    ranges = KeyRanges.sample(df, [*within, *order_by], rows)
    with_range = ranges.assign(df, _RANGE)
    bounds = ranges.as_column()
    range_id = F.col(_RANGE)

    def in_boundary_group(bound_index: Column) -> Column:
        same_group = F.lit(True)
        for column in within:
            same_group &= F.col(quoted(column)).eqNullSafe(
                F.get(bounds, bound_index)[column]
            )
        return same_group

    # Only the group containing a boundary continues into the next range, so one offset per boundary is enough.
    tail_totals = dict(
        with_range.groupBy(_RANGE)
        .agg(F.sum(F.when(in_boundary_group(range_id), weight)))
        .collect()
    )
    offsets, previous_group = [0], None
    for i, bound in enumerate(ranges.cuts):
        group = [
            json.loads(bound, parse_float=Decimal).get(column) for column in within
        ]
        offsets.append(
            (tail_totals.get(i) or 0) + (offsets[-1] if group == previous_group else 0)
        )
        previous_group = group

    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[range_id]
    window = (
        Window.partitionBy(*within, _RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.when(in_boundary_group(range_id - 1), offset).otherwise(0) + F.zeroifnull(
        F.sum(weight).over(window)
    )
    return (
        with_range.repartitionById(len(ranges), _RANGE)
        .withColumn(name, total)
        .drop(_RANGE)
    )


def number_rows(
    df: DataFrame,
    order_by: ColumnNames,
    name: str,
    within: ColumnNames = (),
    start: int = 1,
    rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, either globally or per ``within`` group."""
    return add_exclusive_running_total(
        df, F.lit(1), order_by, name, within, rows
    ).withColumn(name, F.col(name) + start)


def _aggregate_bounds(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    key = F.struct(*keys)
    return df.groupBy("part").agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count("*").alias("rows")
    )


def compute_page_bounds(df: DataFrame, keys: ColumnNames, page_size: int) -> DataFrame:
    """Paginate by key; return each page's 0-based ``part``, ``rows_before``, ``first``/``last`` key and ``rows``."""
    keys = to_column_names(keys)
    numbered = number_rows(df.select(keys), keys, "_place", start=0)
    pages = _aggregate_bounds(
        numbered.withColumn("part", F.expr(f"_place DIV {page_size:d}")), keys
    )
    return pages.selectExpr(
        "part", f"part * {page_size:d} AS rows_before", "first", "last", "rows"
    )


def compute_equi_depth_bounds(
    df: DataFrame, keys: ColumnNames, num_ranges: int
) -> DataFrame:
    """Return ``part``, the ``first``/``last`` key and exact ``rows`` for ``num_ranges`` nearly equal key ranges.

    The boundaries come from a sample, so only each task's partial aggregates are shuffled.
    """
    keys = to_column_names(keys)
    return _aggregate_bounds(
        KeyRanges.quantiles(df, keys, df.count(), num_ranges).assign(
            df.select(keys), "part"
        ),
        keys,
    )


def fetch_page(
    df: DataFrame, order_by: ColumnNames, limit: int, offset: int, name: str
) -> DataFrame:
    """Return ``limit`` rows after skipping ``offset``, each with its 1-based global row number.

    This is a top-k of ``offset + limit`` rows. To page through a whole table, use keyset pagination with
    ``compute_page_bounds``.
    """
    order_by = to_column_names(order_by)
    entry = F.struct(F.struct(*order_by).alias("key"), F.struct("*").alias("row"))
    page = (
        df.orderBy(order_by)
        .offset(offset)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(entry)).alias("page"))
    )
    indexed = page.select(F.posexplode("page.row").alias("before", "row"))
    return indexed.select(
        "row.*", (F.col("before").cast("bigint") + offset + 1).alias(name)
    )
