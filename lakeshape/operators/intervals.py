"""Date interval operators. Intervals are half-open: the start is inclusive and the end is exclusive.

Rows are pre-aggregated by key and date or date bin before they are compared, so a task's work for one key
is bounded by the date range rather than by the key's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.operators.columns import other_columns, quoted
from lakeshape.operators.joins import anti_join, semi_join, lookup

# Sentinel epoch day, greater than that of any date.
_UNBOUNDED_DAYS = 1 << 31

# Three binning scales, as (days per unit, units per bin). A bin is one unit of the
# next scale, and the bins of the last scale are unbounded.
_SCALES = ((1, 32), (32, 32), (1024, _UNBOUNDED_DAYS))

# Maximum number of periods a date is compared with directly. A key with more is a hot key.
_HOT_KEY_PERIOD_THRESHOLD = 16

# Number of salts used to spread a hot key's periods in a join on the key. Must be a power of two.
_NUM_SALTS = 16


def merge_intervals(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Merge overlapping or adjacent periods for each key.

    Returns the key, ``segment_start``, ``segment_end``, ``days`` and the number of ``periods`` merged.
    Periods that have a null bound or end before they start are dropped.
    """
    per_start = (
        periods.filter(F.col(end) >= F.col(start))
        .groupBy(key, start)
        .agg(F.max(end).alias(end), F.count("*").alias("periods"))
    )
    window = Window.partitionBy(key).orderBy(start)
    max_prev_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked = per_start.withColumn(
        "_opens",
        F.when(max_prev_end.isNull() | (max_prev_end < F.col(start)), F.col(start)),
    )
    return (
        marked.withColumn("segment_start", F.max("_opens").over(window))
        .groupBy(key, "segment_start")
        .agg(
            F.max(end).alias("segment_end"),
            F.datediff(F.max(end), "segment_start").cast("bigint").alias("days"),
            F.sum("periods").alias("periods"),
        )
    )


def count_covered_days(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Count the distinct ``days`` covered by each key's periods."""
    return (
        merge_intervals(periods, key, start, end)
        .groupBy(key)
        .agg(F.sum("days").alias("days"))
    )


def _explode_scales(df: DataFrame) -> DataFrame:
    scales = ", ".join(
        f"struct({days} AS _unit_days, {units}L AS _cell_units)"
        for days, units in _SCALES
    )
    return df.selectExpr("*", f"inline(array({scales}))")


def _split_into_bins(periods: DataFrame, start: str, end: str) -> DataFrame:
    """Cover each period with ranges of whole units, ``[_low, _high)``, each within one bin (``_cell``).

    Only the first and last bins are needed at each scale, since the next scale covers those in between.
    """
    unit_ranges = _explode_scales(periods).selectExpr(
        "*",
        f"ceil(unix_date({quoted(start)}) / _unit_days) AS _low",
        f"floor(coalesce(unix_date({quoted(end)}), {_UNBOUNDED_DAYS}) / _unit_days) AS _high",
    )
    boundary_bins = F.expr(
        "array_distinct(array(floor(_low / _cell_units), floor((_high - 1) / _cell_units)))"
    )
    clipped = {
        "_low": F.expr("greatest(_low, _cell * _cell_units)"),
        "_high": F.expr("least(_high, (_cell + 1) * _cell_units)"),
    }
    return (
        unit_ranges.filter("_low < _high")
        .withColumn("_cell", F.explode(boundary_bins))
        .withColumns(clipped)
    )


def _repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the session's full shuffle partition count ahead of a fan-out.

    Adaptive query execution (AQE) would coalesce the partitions by input size, regardless of output size.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return df.repartition(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _split_by_hot_keys(
    periods: DataFrame, hot_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``periods`` into (regular-key rows, hot-key rows) using salted joins with ``hot_keys``."""
    salted = periods.withColumn("_salt", F.hash("*").bitwiseAND(_NUM_SALTS - 1))
    salted_keys = hot_keys.withColumn(
        "_salt", F.explode(F.lit(list(range(_NUM_SALTS))))
    )
    return anti_join(salted, salted_keys, [key, "_salt"]), semi_join(
        salted, salted_keys, [key, "_salt"]
    )


def _best_match_by_key_join(
    days: DataFrame,
    periods: DataFrame,
    key: str,
    start: str,
    end: str,
    candidate: Column,
) -> DataFrame:
    """Return the maximum ``candidate`` per key and ``_day`` over the periods containing it, checking every period."""
    in_period = (
        f"{quoted(start)} <= _day AND ({quoted(end)} IS NULL OR _day < {quoted(end)})"
    )
    return (
        lookup(days, periods, key, "inner")
        .filter(in_period)
        .groupBy(key, "_day")
        .agg(F.max(candidate).alias("_best"))
    )


def _best_match_by_binned_join(
    days: DataFrame,
    periods: DataFrame,
    key: str,
    start: str,
    end: str,
    candidate: Column,
) -> DataFrame:
    """Like ``_best_match_by_key_join``, but check only the best candidate per range in each date's three bins."""
    bin_keys = [key, "_unit_days", "_cell"]
    best_match = F.max("_best").alias("_best")
    candidates = _repartition_for_fanout(periods).withColumn("_best", candidate)
    ranges = (
        _split_into_bins(candidates, start, end)
        .groupBy(*bin_keys, "_low", "_high")
        .agg(best_match)
    )
    binned_days = (
        _explode_scales(days)
        .withColumn("_unit", F.expr("floor(unix_date(_day) / _unit_days)"))
        .withColumn("_cell", F.expr("floor(_unit / _cell_units)"))
    )
    joined = lookup(
        _repartition_for_fanout(binned_days, *bin_keys),
        _repartition_for_fanout(ranges, *bin_keys),
        bin_keys,
        "inner",
    )
    return (
        joined.filter("_low <= _unit AND _unit < _high")
        .groupBy(key, "_day")
        .agg(best_match)
    )


def lookup_valid_on(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    day: str,
    start: str,
    end: str,
    prefer: Sequence[str],
) -> DataFrame:
    """Add the columns of the key's period valid on ``day``, breaking ties by the greatest ``prefer`` values.

    This is a point-in-time join in which a null end is open-ended. Joining on the key alone pairs all of a key's
    distinct dates with all of its periods, so it is used only for keys with few periods. For hot keys, each period
    is split into at most six binned ranges, identical ranges are reduced to their best candidate, and each distinct
    date is joined to the three bins that contain it.
    """
    values = F.struct(other_columns(periods, (key, start, end)))
    candidate = F.struct(F.struct(*prefer).alias("rank"), values.alias("values"))
    # Nulls never match. Dropping them first lets the hot-key and regular branches reuse the same shuffles.
    valid_periods = periods.filter(F.isnotnull(key) & F.isnotnull(quoted(start)))
    valid_rows = df.filter(F.isnotnull(key) & F.isnotnull(day))
    days = _repartition_for_fanout(
        valid_rows.select(key, F.col(day).alias("_day")).distinct(), key
    )
    period_counts = valid_periods.groupBy(key).agg(F.count("*").alias("_periods"))
    hot_keys = period_counts.filter(
        F.col("_periods") > _HOT_KEY_PERIOD_THRESHOLD
    ).select(key)
    regular_periods, hot_periods = _split_by_hot_keys(valid_periods, hot_keys, key)
    matches = _best_match_by_key_join(
        days, regular_periods, key, start, end, candidate
    ).unionByName(
        _best_match_by_binned_join(
            lookup(days, hot_keys, key, "inner"),
            hot_periods,
            key,
            start,
            end,
            candidate,
        )
    )
    return lookup(
        df,
        matches.select(key, F.col("_day").alias(day), "_best.values.*"),
        [key, day],
        hot=True,
    )


def flag_followed_within(
    df: DataFrame, events: DataFrame, key: str, day: str, days: int, flag: str
) -> DataFrame:
    """Add ``flag``, true if the key has an event on ``day`` or within the following ``days`` days.

    Both DataFrames must have the ``key`` and ``day`` columns. Dates are binned by the length of the lookahead
    window, so a window spans the end of one bin and the start of the next. Only the last event of the current bin
    and the first event of the next are needed, so each row joins to a single aggregated row.
    """
    bin_id = F.floor(F.unix_date(day) / (days + 1))
    bin_assignments = F.array(
        F.struct(bin_id.alias("_block"), F.lit(False).alias("_is_next")),
        F.struct((bin_id - 1).alias("_block"), F.lit(True).alias("_is_next")),
    )
    boundary_events = (
        events.select(key, day, F.inline(bin_assignments))
        .groupBy(key, "_block")
        .agg(
            F.max(F.when(~F.col("_is_next"), F.col(day))).alias("_last"),
            F.min(F.when(F.col("_is_next"), F.col(day))).alias("_next"),
        )
    )
    has_event = (F.col("_last") >= F.col(day)) | (F.datediff("_next", day) <= days)
    joined = lookup(
        df.withColumn("_block", bin_id), boundary_events, [key, "_block"], hot=True
    )
    return joined.withColumn(flag, has_event.eqNullSafe(True)).drop(
        "_block", "_last", "_next"
    )
