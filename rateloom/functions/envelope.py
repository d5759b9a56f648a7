"""The message format: ``{"source": text, "timestamp": epoch seconds, "rates_by_base": {base: {target: rate}}}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    flatten,
    get,
    greatest,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from rateloom.functions.columns import ColumnOrName, as_column, map_entry, let
from rateloom.functions.json_text import (
    MASKED_TEXT,
    mask_quoted_non_finite,
    parse_object,
)
from rateloom.schema import ENVELOPE

_QUOTED_RATE_PATTERN = r'(?<!^\{"source"):"(NaN|-?Infinity)"'


def decode_message(value: ColumnOrName) -> Column:
    """Decode message bytes to a string. Invalid UTF-8 does not raise here; the parser rejects it."""
    return as_column(value).cast("string")


def extract_message_source(value: ColumnOrName) -> Column:
    """Return a message's top-level ``source``, or null if the message is not a JSON object."""
    return parse_object(decode_message(value), "STRUCT<source: STRING>").source


def parse_envelope(value: ColumnOrName) -> Column:
    """Parse a message without raising on malformed input.

    Returns null unless the message is a JSON object. ``timestamp`` is null if it is not a 64-bit integer,
    and the entire ``rates_by_base`` map is null if any rate is neither a number nor null.
    """

    def restore_masked_source(envelope: Column) -> Column:
        unmasked = envelope.withField("source", extract_message_source(value))
        return when(envelope.source == MASKED_TEXT, unmasked).otherwise(envelope)

    return let(
        parse_object(mask_quoted_non_finite(decode_message(value)), ENVELOPE),
        restore_masked_source,
    )


def encode_envelope() -> Column:
    """Serialize the three envelope columns as UTF-8 JSON, leaving NaN and infinite rates unquoted."""
    text = to_json(
        struct("source", "timestamp", "rates_by_base"), {"ignoreNullFields": "false"}
    )
    return regexp_replace(text, _QUOTED_RATE_PATTERN, ":$1").cast("binary")


def build_rate_map(rates: Column) -> Column:
    """Build a nested map from structs that start with ``base_currency`` and ``target_currency`` and have a ``rate``.

    Duplicate pairs keep the struct that sorts last, so the fields after the pair determine precedence.
    """

    def is_group_end(items: Column, index: Column, field: str) -> Column:
        return ~items[index][field].eqNullSafe(get(items, index + 1)[field])

    def deduplicate_pairs(items: Column) -> Column:
        return F.filter(
            items,
            lambda _, i: is_group_end(items, i, "target_currency")
            | is_group_end(items, i, "base_currency"),
        )

    def group_by_base(items: Column) -> Column:
        def build_entry(start: Column, end: Column) -> Column:
            group = F.slice(items, start + 1, end - start)
            return map_entry(
                items[start].base_currency,
                map_from_arrays(group.target_currency, group.rate),
            )

        group_ends = array_compact(
            transform(
                items, lambda _, i: when(is_group_end(items, i, "base_currency"), i + 1)
            )
        )
        return let(
            group_ends,
            lambda ends: transform(
                ends, lambda end, i: build_entry(_previous_boundary(ends, i), end)
            ),
        )

    return map_from_entries(
        let(let(sort_array(rates), deduplicate_pairs), group_by_base)
    )


def count_bases(rates_by_base: ColumnOrName) -> Column:
    """Count the base currencies in a rate map. Returns 0 for a null map."""
    return greatest(size(rates_by_base), lit(0)).cast("bigint")


def count_rates(rates_by_base: ColumnOrName) -> Column:
    """Count the target entries in a rate map, each of which produces one raw row. Returns 0 for a null map."""
    return size(flatten_rates(rates_by_base)).cast("bigint")


def flatten_rates(rates_by_base: ColumnOrName) -> Column:
    """Flatten a rate map into an array of rates, including nulls. Returns an empty array for a null map."""
    rate_arrays = transform(array_compact(map_values(rates_by_base)), map_values)
    return coalesce(flatten(rate_arrays), array())


def _previous_boundary(boundaries: Column, index: Column) -> Column:
    return coalesce(get(boundaries, index - 1), lit(0))
