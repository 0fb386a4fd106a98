"""Edit and combine array columns. Indexes are zero-based."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName, as_column


def coalesce_empty_array(items: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def set_at(items: ColumnOrName, index: int, value: object) -> Column:
    """Replace the element at ``index``. An out-of-range index leaves the array unchanged."""
    return F.transform(items, lambda item, i: F.when(i == index, value).otherwise(item))


def remove_at(items: ColumnOrName, index: int) -> Column:
    """Remove the element at ``index``. An out-of-range index leaves the array unchanged."""
    return F.filter(items, lambda _, i: i != index)


def remove_first(items: ColumnOrName, value: object) -> Column:
    """Remove the first occurrence of ``value``, unlike ``array_remove``, which removes every occurrence."""
    position = F.array_position(items, value).cast("int")
    remaining = F.concat(
        F.slice(items, 1, position - 1),
        F.slice(items, position + 1, F.array_size(items)),
    )
    return F.when(position > 0, remaining).otherwise(as_column(items))


def zip_shortest(**arrays: ColumnOrName) -> Column:
    """Zip arrays into structs, using the keywords as field names and truncating to the shortest array."""
    zipped = F.arrays_zip(
        *(as_column(items).alias(name) for name, items in arrays.items())
    )
    return F.slice(zipped, 1, F.least(*map(F.array_size, arrays.values())))


def set_union(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the sorted set union of two arrays."""
    return F.sort_array(F.array_union(left, right))


def set_intersection(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the sorted set intersection of two arrays."""
    return F.sort_array(F.array_intersect(left, right))


def set_add(items: ColumnOrName, value: object) -> Column:
    """Add ``value`` and return the sorted distinct elements."""
    return set_union(items, F.array(F.lit(value)))


def set_discard(items: ColumnOrName, value: object) -> Column:
    """Remove ``value`` and return the sorted distinct elements."""
    return F.sort_array(F.array_except(items, F.array(F.lit(value))))
