"""Validation, rounding and formatting of rates."""

import json
import math
import sys
from fractions import Fraction
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    floor,
    format_string,
    from_json,
    get,
    length,
    lit,
    log,
    overlay,
    regexp_replace,
    rint,
    sequence,
    signum,
    struct,
    substring_index,
    transform,
    when,
)

from rateloom.functions.columns import ColumnOrName, as_column, let

_MILLION = 1e6
# Multiplying by this constant splits a double into two halves of 26 bits (Veltkamp's method).
_SPLITTER = 2.0**27 + 1
# At or above this magnitude, adjacent doubles are more than 1e-6 apart.
_MICRO_PRECISION_LIMIT = 2.0**33
# The decimal exponent range of a double, and the significant digits needed to round-trip any double.
_EXPONENTS = range(-324, 309)
_MAX_SIGNIFICANT_DIGITS = 17


def is_usable_rate(rate: ColumnOrName) -> Column:
    """Check whether a rate is positive and finite. Spark orders NaN above infinity, so it fails the upper bound."""
    rate = as_column(rate)
    return (rate > 0) & (rate < math.inf)


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two values with the same sign, avoiding overflow."""
    return low + (high - low) / 2


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the natural log of the ratio of two usable rates; finite even if the ratio overflows or underflows."""
    ratio = numerator / denominator
    return when(is_usable_rate(ratio), log(ratio)).otherwise(
        log(numerator) - log(denominator)
    )


def round_to_millionths(value: ColumnOrName) -> Column:
    """Round to six decimals exactly as Python's ``round(value, 6)`` does.

    Spark's ``round`` and ``bround`` use a double's decimal string, so they treat 0.8612345 as a tie although the
    stored value is slightly larger. This function recovers the exact rounding error from scaling and uses its
    sign to break such apparent ties.
    """
    value = as_column(value)
    scaled = value * _MILLION
    high, low = _split_double(value)
    error = (high * _MILLION - scaled) + low * _MILLION
    tie_adjustment = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) / 2
    ).otherwise(-0.0)
    return when(
        F.abs(value) < _MICRO_PRECISION_LIMIT, rint(scaled + tie_adjustment) / _MILLION
    ).otherwise(value)


def rate_text(rate: ColumnOrName) -> Column:
    """Format a double the way PostgreSQL does, so that hash keys match across both systems.

    Uses the shortest representation that round-trips, in fixed notation for exponents -4 to 14 (``65000``,
    ``0.00063``) and scientific notation otherwise (``1.2e-05``). Spark's cast gives ``65000.0`` and ``6.3E-4``.
    """
    rate = as_column(rate)
    size = F.abs(rate)
    text = rate.cast("string")
    return (
        when(size >= math.inf, text)
        .when(size == 0, substring_index(text, ".", 1))
        .when((size < 1e-4) | (size >= 1e15), _format_scientific(rate))
        .when(rate == rint(rate), rate.try_cast("bigint").cast("string"))
        .when((size >= 1e-3) & (size < 1e7), text)
        .otherwise(
            regexp_replace(text.try_cast("decimal(38, 22)").cast("string"), "0+$", "")
        )
    )


def _split_double(value: Column) -> tuple[Column, Column]:
    high = value * _SPLITTER - (value * _SPLITTER - value)
    return high, value - high


def _format_scientific(value: Column) -> Column:
    """Format a double in scientific notation.

    Before Java 19, built-in formatting is only accurate up to 15 digits and is unreliable for subnormal numbers.
    """
    formatted = format_string("%.14e", value)
    size = F.abs(value)
    exact = concat(
        when(value < 0, "-").otherwise(""), let(size, _format_shortest_round_trip)
    )
    padded = when(
        (formatted.try_cast("double") == value) & (size >= sys.float_info.min),
        formatted,
    ).otherwise(exact)
    return regexp_replace(padded, r"\.?0*e", "e")


def _format_shortest_round_trip(size: Column) -> Column:
    """Return the first decimal that round-trips, trying the nearest and next higher value at increasing precision."""

    def find_shortest(decimal: Column) -> Column:
        def build_candidates(unit: Column) -> Column:
            remainder = decimal.digits % (2 * unit)
            nearest = (
                decimal.digits
                - remainder
                + rint((remainder + decimal.fraction) / unit).cast("bigint") * unit
            )
            return array(nearest, nearest + unit).cast("array<string>")

        def format_digits(digits: Column) -> Column:
            exponent = decimal.exponent + length(digits) - _MAX_SIGNIFICANT_DIGITS
            return concat(
                overlay(digits, lit("."), 2, 0), format_string("e%+03d", exponent)
            )

        max_dropped_digits = when(
            size < sys.float_info.min, _MAX_SIGNIFICANT_DIGITS - 1
        ).otherwise(1)
        units = transform(
            sequence(max_dropped_digits, lit(0)), lambda n: F.pow(10, n).cast("bigint")
        )
        candidates = transform(
            flatten(transform(units, build_candidates)), format_digits
        )
        return get(
            F.filter(
                candidates, lambda candidate: candidate.try_cast("double") == size
            ),
            0,
        )

    decimal_exponent = substring_index(format_string("%.16e", size), "e", -1).cast(
        "int"
    )
    return let(
        let(decimal_exponent, lambda exponent: _decompose_decimal(size, exponent)),
        find_shortest,
    )


def _decompose_decimal(size: Column, exponent: Column) -> Column:
    """Return a struct of the ``exponent``, the first 17 significant ``digits`` and the remaining ``fraction``.

    Scales by a power of ten in double-double precision by recovering the product's rounding error.
    """

    def multiply(power: Column) -> Column:
        shifted = size * power[0] * power[0]
        high = power[1]
        low = power[2]
        (a, b), (c, d), product = (
            _split_double(shifted),
            _split_double(high),
            shifted * high,
        )
        return let(
            (a * c - product) + a * d + b * c + b * d + shifted * low,
            lambda error: struct(
                exponent.alias("exponent"),
                (product.cast("bigint") + floor(error)).alias("digits"),
                (error - floor(error)).alias("fraction"),
            ),
        )

    return let(
        from_json(lit(_build_powers_of_ten_json()), "array<array<double>>")[
            exponent - _EXPONENTS.start
        ],
        multiply,
    )


@cache
def _build_powers_of_ten_json() -> str:
    """Build a JSON lookup table of factors that scale a value to 17 integer digits, one per decimal exponent.

    Each factor is stored as ``[shift, high, low]`` and equals ``shift * shift * (high + low)``.
    """
    powers = []
    for exponent in _EXPONENTS:
        shift = Fraction(2) ** round(-exponent * math.log2(10) / 2)
        factor = Fraction(10) ** (_MAX_SIGNIFICANT_DIGITS - 1 - exponent) / shift**2
        powers.append(
            [float(shift), float(factor), float(factor - Fraction(float(factor)))]
        )
    return json.dumps(powers)
