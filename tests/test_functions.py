"""Test column expressions against their pure Python equivalents."""

import hashlib
import math
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rateloom.functions.columns import build_sorted_map
from rateloom.functions.epoch import (
    MIN_EPOCH_SECOND,
    HOUR,
    MAX_EPOCH_SECOND,
    floor_to_period,
    utc_day,
)
from rateloom.functions.numbers import is_usable_rate, rate_text, round_to_millionths
from rateloom.operators.envelopes import message_rates, nest_rates, to_messages
from tests.support import assert_same_rows, at, make_df, collect_rows


def apply_column_function(spark, function, values, data_type="DOUBLE"):
    return [
        result
        for (result,) in collect_rows(
            make_df(spark, zip(values), f"x {data_type}").select(function("x"))
        )
    ]


def format_shortest_float(value):
    digits = Decimal(repr(value)).normalize()
    exponent = digits.adjusted()
    return (
        f"{digits:f}"
        if -4 <= exponent <= 14
        else f"{digits.scaleb(-exponent):f}e{exponent:+03d}"
    )


def test_rate_text_uses_shortest_representation(spark):
    rng = random.Random(1)
    values = [rng.choice([-1, 1]) * 10 ** rng.uniform(-12, 25) for _ in range(20_000)]
    values += [10 ** rng.uniform(-323, 308) for _ in range(10_000)] + [
        2.0**power for power in range(-1074, 1024)
    ]
    values += [
        math.nextafter(float(f"1e{power}"), direction)
        for power in range(-322, 309)
        for direction in (0, math.inf)
    ]
    values += [
        float(f"{10 ** rng.uniform(-300, 300):.{rng.randint(1, 15)}g}")
        for _ in range(20_000)
    ]
    assert apply_column_function(spark, rate_text, values) == [
        format_shortest_float(value) for value in values
    ]


def test_rounding_matches_python_including_near_ties(spark):
    rng = random.Random(2)
    values = [
        float(f"{rng.randint(-99, 99)}.{rng.randrange(10**6):06d}5")
        for _ in range(20_000)
    ]
    values += [10 ** rng.uniform(-9, 18) for _ in range(20_000)] + [
        0.0078125,
        1e308,
        math.inf,
        math.nan,
    ]
    assert_same_rows(
        enumerate(apply_column_function(spark, round_to_millionths, values)),
        enumerate(round(v, 6) for v in values),
    )


def test_usable_rates_are_positive_and_finite(spark):
    values = [5e-324, 1e308, 0.0, -1.0, math.inf, math.nan, None]
    assert apply_column_function(spark, is_usable_rate, values) == [
        True,
        True,
        False,
        False,
        False,
        False,
        None,
    ]


def test_date_arithmetic_uses_utc_and_floors_negative_epochs(spark):
    seconds = [MIN_EPOCH_SECOND, -1, 0, 86_399, MAX_EPOCH_SECOND]
    assert apply_column_function(spark, utc_day, seconds, "BIGINT") == [
        at(second).date() for second in seconds
    ]
    assert (
        apply_column_function(
            spark,
            utc_day,
            [MIN_EPOCH_SECOND - 1, MAX_EPOCH_SECOND + 1, 2**63 - 1, None],
            "BIGINT",
        )
        == [None] * 4
    )
    assert apply_column_function(
        spark, lambda x: floor_to_period(x, HOUR), seconds, "BIGINT"
    ) == [s // HOUR * HOUR for s in seconds]


@pytest.mark.parametrize("keys", ["", "a", "bab", "ccabca"])
def test_duplicate_map_key_keeps_last_value(spark, keys):
    entries = [(key, index) for index, key in enumerate(keys)]
    entries_df = spark.createDataFrame(
        [(entries,)], "entries ARRAY<STRUCT<key: STRING, value: INT>>"
    )
    assert collect_rows(entries_df.select(build_sorted_map(col("entries")))) == [
        (sorted(dict(entries).items()),)
    ]


labels = st.text(max_size=4) | st.sampled_from(["NaN", '":"NaN"', "?", "source", "\\"])
rate_keys = st.tuples(
    st.none() | labels, st.none() | st.integers(-(2**63), 2**63 - 1), labels, labels
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.dictionaries(rate_keys, st.none() | st.floats(), min_size=10, max_size=40))
def test_rates_round_trip_through_messages(spark, rates):
    rows = [(*key, rate) for key, rate in rates.items()]
    assert_same_rows(message_rates(to_messages(nest_rates(make_df(spark, rows)))), rows)
