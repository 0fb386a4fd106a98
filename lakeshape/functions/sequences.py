"""Generate per-row integer arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName


def int_range(start: Column | int, stop: Column | int, step: int = 1) -> Column:
    """Build an array like Python's ``range``: ``stop`` is exclusive, and an empty range is never reversed."""
    if step == 0:
        raise ValueError("step must not be 0")
    start = F.lit(start).cast("bigint")
    stop = F.lit(stop).cast("bigint")
    has_values, inclusive_stop = (
        (start < stop, stop - 1) if step > 0 else (start > stop, stop + 1)
    )
    values = F.sequence(start, inclusive_stop, F.lit(step).cast("bigint"))
    return F.when(has_values, values).when(~has_values, F.array().cast("array<bigint>"))


def seeded_random_ints(
    key: ColumnOrName, low: int, high: int, count: int, seed: int
) -> Column:
    """Generate ``count`` uniform pseudorandom integers from ``low`` to ``high`` inclusive.

    Each value is derived from a hash of the seed, key and array index. Unlike ``rand``, the result is
    deterministic across task retries and repartitioning.
    """
    return F.transform(
        int_range(0, count),
        lambda index: (
            F.pmod(F.xxhash64(F.lit(seed), key, index), high - low + 1) + low
        ).cast("int"),
    )
