"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` accepts single quotes, invalid UTF-8, text after the closing brace, ``+INF``, and
quoted ``"NaN"`` as a number. These functions reject all of those. Unquoted ``NaN``, ``Infinity`` and ``-Infinity``
are accepted as numbers, because the collectors serialize non-finite values that way.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_replace,
    substr,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType

from rateloom.functions.columns import map_entry, deduplicate_map_entries, let

MASKED_TEXT = "?"

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damaged"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_INTEGER = r"^-?\d+$"
_UNSUPPORTED_INFINITY_TOKENS = ("INF", "+Infinity")


def _escape_aware_pattern(word: str) -> str:
    """Build a regex matching ``word`` inside a JSON string, where any character may be Unicode-escaped."""
    return "".join(
        rf"(?:{re.escape(character)}|\\u(?i:{ord(character):04x}))"
        for character in word
    )


_NON_FINITE_WORDS = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")
_QUOTED_NON_FINITE = (
    rf':\s*"(?:{"|".join(map(_escape_aware_pattern, _NON_FINITE_WORDS))})"'
)


def parse_object(text: Column, data_type: str) -> Column:
    """Parse text as a struct or map, returning null unless it is exactly one complete JSON object.

    In a struct, a field with a type mismatch becomes null without affecting the others, and duplicate fields
    use the last occurrence. A map becomes null if any value has a type mismatch, and it retains duplicate
    keys. Text that matches the schema is parsed only once.
    """
    schema = DataType.fromDDL(data_type)

    def validate(parsed: Column, matches_schema: Column) -> Column:
        partial_result = (
            _nullify_superseded_fields(parsed, text, schema)
            if isinstance(schema, StructType)
            else parsed
        )
        return when(matches_schema, parsed).when(is_object(text), partial_result)

    return _parse_with_sentinel(text, data_type, validate)


def is_object(text: Column) -> Column:
    """Check whether text is exactly one complete JSON object. Never returns null."""
    return _parse_with_sentinel(
        text,
        "STRUCT<>",
        lambda parsed, matches_schema: matches_schema & parsed.isNotNull(),
    )


def mask_quoted_non_finite(text: Column) -> Column:
    """Replace values such as ``"NaN"`` with ``MASKED_TEXT`` so they fail numeric parsing like any other string."""
    masked = regexp_replace(
        try_validate_utf8(text), _QUOTED_NON_FINITE, f':"{MASKED_TEXT}"'
    )
    return when(text.rlike(_QUOTED_NON_FINITE), masked).otherwise(text)


def field_types(text: Column) -> Column:
    """Return a (name, JSON type) entry per distinct top-level field, or null if text is not a JSON object."""
    fields = deduplicate_map_entries(
        map_entries(parse_object(_tag_strings(text), "MAP<STRING, STRING>"))
    )
    return transform(
        fields,
        lambda field: map_entry(
            substr(field.key, lit(2)), _infer_tagged_type(field.value)
        ),
    )


def first_string(text: Column, paths: Sequence[str]) -> Column:
    """Return the first JSON string found at the given dotted paths, decoded, or null if there is none."""
    return substr(
        get(
            F.filter(
                _extract_tagged_values(text, paths), lambda value: value.startswith("s")
            ),
            0,
        ),
        lit(2),
    )


def first_integer(text: Column, paths: Sequence[str]) -> Column:
    """Return the first 64-bit integer found at the given dotted paths, or null if there is none."""
    integers = F.filter(
        _extract_tagged_values(text, paths), lambda value: value.rlike(_INTEGER)
    )
    return get(array_compact(integers.try_cast("array<bigint>")), 0)


def _tag_strings(text: Column) -> Column:
    """Prefix strings with ``s``, which starts no other JSON value, so ``"1"`` and ``1`` differ when read as text."""
    return regexp_replace(try_validate_utf8(text), _STRING_LITERAL, '"s$1"')


def _extract_tagged_values(text: Column, paths: Sequence[str]) -> Column:
    """Extract the value at each path as tagged text, regardless of type. Duplicate fields use the last occurrence."""

    def extract_path(value: Column, path: str) -> Column:
        for name in path.split("."):
            value = from_json(value, f"`s{name}` STRING")[f"s{name}"]
        return value

    return let(
        _tag_strings(text),
        lambda tagged: array(*(extract_path(tagged, path) for path in paths)),
    )


def _nullify_superseded_fields(
    record: Column, text: Column, schema: StructType
) -> Column:
    """Null out duplicate fields whose last occurrence has the wrong type, as ``from_json`` keeps an earlier value."""
    non_string_fields = [field for field in schema if field.dataType != StringType()]

    def nullify_fields(last_values: Column) -> Column:
        result = record
        for index, field in enumerate(non_string_fields):
            field_json = concat(lit('{"copy":'), last_values[index], lit("}"))
            parsed = from_json(field_json, f"copy {field.dataType.simpleString()}")
            result = result.withField(
                field.name, when(parsed["copy"].isNotNull(), record[field.name])
            )
        return result

    return (
        let(
            _extract_tagged_values(text, [field.name for field in non_string_fields]),
            nullify_fields,
        )
        if non_string_fields
        else record
    )


def _parse_with_sentinel(
    text: Column, data_type: str, callback: Callable[[Column, Column], Column]
) -> Column:
    """Call ``callback`` with the parsed value and a flag indicating whether it fully matched the schema.

    The value is null if the text is truncated or has trailing content. To detect this, the text is wrapped in an
    outer object and followed by a sentinel entry. Both entries are keyed by a hash of the text, which the text
    cannot contain, so it can neither close the wrapper early nor open another in its place.
    """

    def parse(valid_text: Column) -> Column:
        sentinel = xxhash64(valid_text).cast("string")
        wrapped = concat(
            lit('{"items":{"'),
            sentinel,
            lit('":'),
            valid_text,
            lit(',"'),
            sentinel,
            lit('":null}}'),
        )
        schema = f"items MAP<STRING, {data_type}>, damaged STRING"
        parsed = from_json(
            when(~_has_unsupported_infinity(valid_text), wrapped), schema, _JSON_OPTIONS
        )
        return let(
            parsed,
            lambda wrapper: callback(
                _unwrap_sentinel_entry(wrapper["items"], sentinel),
                wrapper.damaged.isNull(),
            ),
        )

    return let(try_validate_utf8(text), parse)


def _has_unsupported_infinity(text: Column) -> Column:
    """Check for infinity tokens that the collectors never emit, ignoring string literals."""
    without_strings = regexp_replace(text, _STRING_LITERAL, '""')
    has_inf, has_plus_infinity = (
        text.contains(token) & without_strings.contains(token)
        for token in _UNSUPPORTED_INFINITY_TOKENS
    )
    return has_inf | has_plus_infinity


def _unwrap_sentinel_entry(entries: Column, sentinel: Column) -> Column:
    return when(
        map_keys(entries) == array_repeat(sentinel, 2), get(map_values(entries), 0)
    )


def _infer_tagged_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(_INTEGER), "integer")
        .otherwise("float")
    )
