"""Tests for market and quality reports on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from rateloom.plans import market, quality
from tests.support import assert_same_rows, at, write_tables

HOUR, DAY = 3_600, 86_400
SERIES_KEY = ("desk", "USD", "EUR")
DAY_1, DAY_2, DAY_3, DAY_4 = (date(1970, 1, day) for day in range(1, 5))


def make_quote(timestamp, rate, loaded=None, base="USD", target="EUR"):
    return (
        "desk",
        timestamp,
        base,
        target,
        rate,
        at(timestamp if loaded is None else loaded),
    )


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a plan on the given raw rates and any additional tables."""
    return lambda plan, *rates, **tables: plan(
        spark, write_tables(tmp_path, exchange_rates=rates, **tables)
    )


def test_latest_rates_include_previous_rate_and_staleness(report):
    latest_df = report(
        market.latest_rates,
        make_quote(1, 0.7),
        make_quote(5, 0.8),
        make_quote(5, 0.9),
        make_quote(65, 2.0, base="GBP"),
    )
    assert_same_rows(
        latest_df,
        [
            (*SERIES_KEY, at(5), 0.9, at(1), 0.7, 60),
            ("desk", "GBP", "EUR", at(65), 2.0, None, None, 0),
        ],
    )


def test_time_weighted_mean_weights_rates_by_duration(report):
    means_df = report(
        market.time_weighted_daily_rates, make_quote(0, 5.0), make_quote(1_200, 1.0)
    )
    assert_same_rows(means_df, [(*SERIES_KEY, DAY_1, 4_800, 2.0)])


def test_exponential_smoothing_weights_each_new_close_by_one_tenth(report):
    smoothed_df = report(
        market.smoothed_hourly_rates,
        make_quote(0, 0.5),
        make_quote(HOUR, 10.5),
        make_quote(5 * HOUR, 0.5),
    )
    assert_same_rows(
        smoothed_df.select("smoothed_rate"), [(0.5,), (1.5,), (1.4,)], tolerance=1e-12
    )


@pytest.mark.parametrize("rate", [1e-300, 1e306])
def test_averages_preserve_extreme_constant_rates(report, rate):
    rates = [make_quote(hour * HOUR, rate) for hour in range(3)]
    smoothed_rates = [
        row.smoothed_rate
        for row in report(market.smoothed_hourly_rates, *rates).collect()
    ]
    weighted_means = [
        row.mean_rate
        for row in report(market.time_weighted_daily_rates, *rates).collect()
    ]
    assert [value / rate for value in smoothed_rates + weighted_means] == pytest.approx(
        [1] * 4, rel=1e-12
    )


def test_cross_rates_are_derived_via_usd_and_include_direct_quote(report):
    rates = (
        make_quote(0, 0.5),
        make_quote(0, 8.0, base="GBP", target="USD"),
        make_quote(0, 3.9, base="GBP"),
    )
    expected = [(DAY_1, "GBP", "EUR", 4.0, 3.9), (DAY_1, "EUR", "GBP", 0.25, None)]
    assert_same_rows(report(market.cross_rates_via_usd, *rates), expected)


def test_daily_close_is_restated_by_corrections_and_late_rows_but_not_duplicates(
    report,
):
    original = make_quote(50, 1.0)
    correction = make_quote(50, 0.5, loaded=DAY)
    duplicate = make_quote(50, 1.0, loaded=2 * DAY)
    versions_df = report(
        market.restated_daily_closes,
        original,
        correction,
        duplicate,
        make_quote(60, 1.0, loaded=3 * DAY),
    )
    expected = [(1, 1.0, DAY_1, DAY_2), (2, 0.5, DAY_2, DAY_4), (3, 1.0, DAY_4, None)]
    assert_same_rows(
        versions_df.select("version", "close_rate", "known_from", "known_to"), expected
    )


def test_position_revaluation_shows_gain_when_currency_appreciates(report):
    rates = (
        make_quote(timestamp, rate, base="EUR", target="USD")
        for timestamp, rate in ((0, 2.0), (2 * DAY - 10, 3.0))
    )
    requests = [
        (1, at(5), "EUR", "USD", 10.0),
        (2, at(2 * DAY), "EUR", "USD", 1.0),
        (3, at(DAY), "EUR", "EUR", 7.0),
    ]
    expected = [
        ("EUR", DAY_1, 10.0, 2.0, 20.0, None),
        ("EUR", DAY_3, 11.0, 3.0, 33.0, 10.0),
        ("USD", DAY_1, -20.0, 1.0, -20.0, None),
        ("USD", DAY_3, -23.0, 1.0, -23.0, 0.0),
    ]
    assert_same_rows(
        report(market.revalue_currency_positions, *rates, conversion_requests=requests),
        expected,
    )


def test_asof_conversion_tries_direct_then_inverse_then_usd_cross_rate(report):
    pairs = [("USD", "EUR"), ("EUR", "USD"), ("GBP", "EUR"), ("CHF", "EUR")]
    requests = [
        (request_id, at(5), *pair, 10.0) for request_id, pair in enumerate(pairs)
    ]
    rates = (
        make_quote(0, 0.5),
        make_quote(6, 9.0),
        make_quote(0, 4.0, base="GBP", target="USD"),
    )
    converted_df = report(
        market.convert_amounts_asof, *rates, conversion_requests=requests
    )
    expected = [("direct", 5.0), ("inverse", 20.0), ("via_usd", 20.0), ("none", None)]
    assert_same_rows(converted_df.select("method", "converted_amount"), expected)


def test_triangular_arbitrage_reports_only_the_profitable_direction(report):
    legs = [
        ("USD", "EUR", 0.5),
        ("EUR", "GBP", 2.0),
        ("GBP", "USD", 1.5),
        ("EUR", "USD", 1.0),
    ]
    arbitrage_df = report(
        market.triangular_arbitrage,
        *(make_quote(7, rate, None, *pair) for *pair, rate in legs),
    )
    assert_same_rows(arbitrage_df, [("desk", at(7), "EUR", "GBP", "USD", 1.5)])


def test_invalid_base_currency_is_reported_once_with_row_count(report):
    rates = (
        make_quote(0, 1.0),
        make_quote(0, 1.0, base="usd"),
        make_quote(1, 1.0, base="usd"),
        make_quote(0, 1.0, base=None),
    )
    assert_same_rows(report(quality.check_accepted_bases, *rates), [("usd", 2)])
