"""Small helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    map_from_entries,
    sort_array,
    struct,
    transform,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it.

    Spark does not eliminate common subexpressions across conditional branches or inside lambdas.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def map_entry(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Build a key/value struct in the format used by ``map_entries`` and ``map_from_entries``."""
    return struct(as_column(key).alias("key"), as_column(value).alias("value"))


def deduplicate_map_entries(entries: Column) -> Column:
    """Sort map entries by key, keeping the last occurrence of each key."""

    def keep_last_per_key(items: Column) -> Column:
        key_indices = sort_array(
            transform(items, lambda item, index: map_entry(item.key, index))
        )
        last_indices = let(
            key_indices,
            lambda pairs: F.filter(
                pairs, lambda item, i: ~item.key.eqNullSafe(get(pairs, i + 1).key)
            ),
        )
        return transform(last_indices, lambda item: items[item.value])

    return let(entries, keep_last_per_key)


def build_sorted_map(entries: Column) -> Column:
    """Build a map sorted by key. Duplicate keys keep their last value instead of raising an error."""
    return map_from_entries(deduplicate_map_entries(entries))
