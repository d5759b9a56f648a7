"""Test the staging view, hash-keyed table, data quality checks and maintenance jobs."""

import math

import pytest

from rateloom.analytics.averages import build_hourly_candles
from rateloom.jobs import rollups
from rateloom.jobs.profiling import profile_columns
from rateloom.operators.checks import (
    AcceptedValues,
    NotNull,
    Relationships,
    Unique,
    run_suite,
)
from rateloom.operators.revisions import reconcile
from rateloom.operators.staging import to_keyed_rates
from rateloom.plans.workspace import new_raw_table
from rateloom.sources.landed import SCHEMAS
from tests.support import assert_same_rows, at, make_df

SECONDS_PER_DAY = 86_400
TIMESTAMP_BY_SOURCE = {
    "a": SECONDS_PER_DAY - 100,
    "b": SECONDS_PER_DAY + 20,
    "c": 3 * SECONDS_PER_DAY,
    "d": SECONDS_PER_DAY + 20,
    "e": SECONDS_PER_DAY - 40,
    "f": SECONDS_PER_DAY - 41,
    "m": 10**15,
    "n": None,
}


def make_rates_for_sources(spark, sources):
    """Build one raw rate row per single-letter source, with its timestamp from TIMESTAMP_BY_SOURCE."""
    return make_df(
        spark,
        [
            (source, TIMESTAMP_BY_SOURCE[source], "USD", "EUR", 0.9)
            for source in sources
        ],
    )


def make_rates_with_load_times(spark, *rows):
    """Build raw rate rows from (event time, rate, load time) tuples, with times in epoch seconds."""
    rates = [
        ("desk", event_time, "USD", "EUR", rate, at(load_time))
        for event_time, rate, load_time in rows
    ]
    return make_df(spark, rates, SCHEMAS["exchange_rates"])


@pytest.fixture
def raw_table(spark):
    table = new_raw_table(spark)
    table.create()
    return table


def get_profile_counts(df):
    df.createOrReplaceTempView("profiled")
    return profile_columns(df.sparkSession, "profiled").select(
        "position", "n_rows", "n_nulls", "n_distinct"
    )


def test_profile_counts_handle_nulls_duplicates_and_special_floats(spark):
    codes = ["USD", "USD", "usd", "", None, None]
    rates = [math.nan, math.nan, 0.0, -0.0, math.inf, None]
    df = make_df(
        spark,
        zip(codes, rates, [None] * 6, strict=True),
        "code STRING, rate DOUBLE, note STRING",
    )
    assert_same_rows(get_profile_counts(df), [(1, 6, 2, 3), (2, 6, 1, 3), (3, 6, 6, 0)])
    assert_same_rows(get_profile_counts(df.select("code")), [(1, 6, 2, 3)])
    assert_same_rows(
        get_profile_counts(df.limit(0)), [(position, 0, 0, 0) for position in (1, 2, 3)]
    )


def test_profile_covers_all_columns_of_wide_table(spark):
    df = spark.range(100).selectExpr(*(f"id % {n} AS modulo_{n}" for n in range(1, 67)))
    assert_same_rows(get_profile_counts(df), [(n, 100, 0, n) for n in range(1, 67)])


def test_check_failure_counts_match_failure_rows(spark):
    codes = ["USD", "COIN", "COIN", "COIN", "usd", None, None]
    rates = [0.86, 0.9, 0.9, None, math.nan, -0.0, 0.86]
    model_df = make_df(
        spark, zip(codes, rates, strict=True), "code STRING, rate DOUBLE"
    )
    parent_df = make_df(spark, zip([0.86, None, math.nan, 0.0]), "price DOUBLE")
    expected = [
        (NotNull("code"), 2),
        (Unique("code"), 1),
        (AcceptedValues("code", ["USD"]), 2),
        (Relationships("rate", parent_df, "price"), 2),
    ]
    report_df = run_suite({"m": model_df}, {"m": [check for check, _ in expected]})
    assert_same_rows(
        report_df,
        [("m", check.column, check.name, count, "fail") for check, count in expected],
    )
    assert [check.failures(model_df).count() for check, _ in expected] == [
        count for _, count in expected
    ]


def test_candle_refresh_includes_late_rows_when_period_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(rollups, "MAX_LISTED_PERIODS", 3)
    initial_rows = [(10, 1.0, 10), (SECONDS_PER_DAY, 3.0, SECONDS_PER_DAY)]
    all_rates_df = make_rates_with_load_times(
        spark,
        *initial_rows,
        *(
            (day * SECONDS_PER_DAY + 5, 2.0, 2 * SECONDS_PER_DAY)
            for day in range(0, 60, 7)
        ),
    )
    table = rollups.get_candle_table(spark, str(tmp_path / "candles"))
    rollups.refresh_candles(make_rates_with_load_times(spark, *initial_rows), table)
    rollups.refresh_candles(all_rates_df, table, loaded_since=at(2 * SECONDS_PER_DAY))
    assert_same_rows(table.read(), build_hourly_candles(all_rates_df))


def test_late_rows_and_duplicates_rewrite_only_affected_partitions(spark, tmp_path):
    initial_rows = [
        (10, 1.0, 10),
        (7200, 2.0, 7200),
        (SECONDS_PER_DAY, 3.0, SECONDS_PER_DAY),
    ]
    all_rates_df = make_rates_with_load_times(
        spark,
        *initial_rows,
        (10, 1.0, 2 * SECONDS_PER_DAY),
        (5, 0.5, 2 * SECONDS_PER_DAY),
        (2 * SECONDS_PER_DAY, 4.0, 2 * SECONDS_PER_DAY),
    )
    table = rollups.get_candle_table(spark, str(tmp_path / "candles"))
    rollups.refresh_candles(make_rates_with_load_times(spark, *initial_rows), table)
    unaffected_files = set((tmp_path / "candles" / "day=1970-01-02").iterdir())
    rollups.refresh_candles(all_rates_df, table, loaded_since=at(2 * SECONDS_PER_DAY))
    assert_same_rows(table.read(), build_hourly_candles(all_rates_df))
    assert set((tmp_path / "candles" / "day=1970-01-02").iterdir()) == unaffected_files


def test_reconcile_counts_missing_and_extra_rows_including_duplicates(spark):
    expected_df, stored_df = (
        to_keyed_rates(make_rates_for_sources(spark, sources))
        for sources in ("aaabn", "abbc")
    )
    differences = [
        ("a", 3, 1, 2, 0),
        ("b", 1, 2, 0, 1),
        ("c", 0, 1, 0, 1),
        ("n", 1, 0, 1, 0),
    ]
    assert_same_rows(reconcile(expected_df, stored_df).drop("day"), differences)


def test_covering_ranges_merge_across_smallest_gaps_first():
    starts = [100, 0, 10, 30]
    assert rollups.compute_covering_ranges(starts, 10, 3) == [
        (0, 20),
        (30, 40),
        (100, 110),
    ]
    assert rollups.compute_covering_ranges(starts, 10, 2) == [(0, 40), (100, 110)]
    assert rollups.compute_covering_ranges([], 10, 2) == []
