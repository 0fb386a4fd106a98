"""Build and edit map columns without triggering Spark's duplicate map key error."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName
from lakeshape.functions.lists import coalesce_empty_array


def map_from_list(
    items: ColumnOrName,
    key: Callable[[Column], Column],
    value: Callable[[Column], Column],
) -> Column:
    """Build a map from an array, keeping the last value for duplicate keys.

    Elements with a null key are skipped, and a null array returns an empty map.
    """
    items = coalesce_empty_array(items)
    entries = F.sort_array(
        F.transform(
            items,
            lambda item, index: F.struct(
                key(item).alias("key"), index.alias("place"), value(item).alias("value")
            ),
        )
    )
    # Duplicate keys are adjacent after sorting, so keep an entry unless the next one has the same key.
    deduplicated_entries = F.zip_with(
        entries,
        F.slice(entries, 2, F.array_size(items)),
        lambda entry, next_entry: F.when(
            entry["key"].isNotNull() & ~entry["key"].eqNullSafe(next_entry["key"]),
            F.struct(entry["key"], entry["value"]),
        ),
    )
    return F.map_from_entries(F.array_compact(deduplicated_entries))


def map_delete(map_col: ColumnOrName, key: object) -> Column:
    """Remove ``key`` from the map if present."""
    return F.map_filter(map_col, lambda entry_key, _: entry_key != key)


def map_delete_where(
    map_col: ColumnOrName, condition: Callable[[Column, Column], Column]
) -> Column:
    """Remove entries where ``condition(key, value)`` is true. Entries where it is null are kept."""
    return F.map_filter(
        map_col, lambda key, value: ~condition(key, value).eqNullSafe(True)
    )


def map_put(map_col: ColumnOrName, key: object, value: object) -> Column:
    """Set ``key`` to ``value``, overwriting any existing value."""
    return F.map_concat(
        map_delete(map_col, key), F.create_map(F.lit(key), F.lit(value))
    )
