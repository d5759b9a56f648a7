"""Sketch-based estimates stay within their error bounds."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rateloom.analytics.plausibility import estimate_rate_percentiles
from rateloom.jobs.rollups import refresh_sketches, get_sketch_table
from rateloom.plans import quality
from rateloom.plans.shared_sql import (
    IN_TIMESTAMP_RANGE,
    LOAD_DAY,
    PAIR,
    timestamp_to_epoch,
)
from tests.support import at, collect_rows, run_sql


def query_groups(data_dir, sql):
    groups = defaultdict(list)
    for *key, value in collect_rows(run_sql(data_dir, sql)):
        groups[tuple(key)].append(value)
    return groups


def assert_rank_error_within_tolerance(values, estimates, probabilities):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert np.less(values, estimate).mean() <= probability + 0.005
        assert np.less_equal(values, estimate).mean() >= probability - 0.005


def assert_growth_is_close(result_df, data_dir):
    rows_by_day = query_groups(
        data_dir,
        f"SELECT {LOAD_DAY}, to_json((source, timestamp, {PAIR}, rate)) FROM exchange_rates",
    )
    rows = sorted(collect_rows(result_df))
    seen = set()
    assert [row[:1] for row in rows] == sorted(rows_by_day)
    for day, n_rows, daily_distinct, cumulative_distinct in rows:
        seen.update(rows_by_day[(day,)])
        assert n_rows == len(rows_by_day[(day,)])
        assert (daily_distinct, cumulative_distinct) == pytest.approx(
            (len(set(rows_by_day[(day,)])), len(seen)), rel=0.05, abs=2
        )


def test_rate_quantiles(spark, data_dir):
    usable_filter = "base_currency IS NOT NULL AND target_currency IS NOT NULL AND rate > 0 AND isfinite(rate)"
    rates_by_pair = query_groups(
        data_dir, f"SELECT {PAIR}, rate FROM exchange_rates WHERE {usable_filter}"
    )
    for base, target, n_rows, *estimates in collect_rows(
        quality.approx_rate_quantiles(spark, data_dir)
    ):
        rates = rates_by_pair.pop((base, target))
        assert n_rows == len(rates)
        assert_rank_error_within_tolerance(rates, estimates, (0.01, 0.5, 0.99))
    assert not rates_by_pair


def test_rate_quantiles_when_pair_exceeds_sketch_capacity(spark):
    pair_columns = {
        "base_currency": lit("USD"),
        "target_currency": lit("EUR"),
        "rate": col("id").cast("double"),
    }
    [(*_, p01, p50, p99)] = collect_rows(
        estimate_rate_percentiles(
            spark.range(1, 1_000_001, numPartitions=7).withColumns(pair_columns)
        )
    )
    assert_rank_error_within_tolerance(
        np.arange(1, 1_000_001), (p01, p50, p99), (0.01, 0.5, 0.99)
    )


def test_lag_quantiles(spark, data_dir):
    lag_expr = f"{timestamp_to_epoch('loaded_at')} - timestamp"
    groups = query_groups(
        data_dir,
        f"SELECT {LOAD_DAY}, source, {lag_expr} FROM exchange_rates WHERE {IN_TIMESTAMP_RANGE}",
    )
    for day, source, n_rows, *estimates, max_lag in collect_rows(
        quality.approx_arrival_lag(spark, data_dir)
    ):
        lags = groups.pop((day, source))
        assert (n_rows, max_lag) == (len(lags), max(lags))
        assert_rank_error_within_tolerance(lags, estimates, (0.5, 0.95, 0.99))
    assert not groups


def test_approx_distinct_counts(spark, data_dir):
    assert_growth_is_close(
        quality.approx_distinct_observations(spark, data_dir), data_dir
    )
