"""Test fitted models for holdout accuracy, look-ahead leakage and handling of degenerate input."""

import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, unix_seconds, when

from rateloom.learning.anomalies import score_observations
from rateloom.learning.call_failures import predict_failures
from rateloom.learning.factors import compute_return_factors
from rateloom.learning.forecast import forecast_moves
from rateloom.learning.structure import behavior_clusters, compute_pair_betas
from rateloom.plans import fitted
from rateloom.plans.shared_sql import (
    HOURLY_RETURNS,
    OBSERVATIONS,
    PAIR,
    epoch_to_timestamp,
)
from rateloom.sources.landed import read_raw_rates, read_table
from rateloom.sources.storage import shared_folder
from tests.support import (
    MARCH_1,
    MARCH_8,
    assert_same_rows,
    at,
    make_df,
    collect_rows,
    run_sql,
)


def make_constant_growth_rates(spark, growth_factor=1.0):
    return make_df(
        spark,
        [
            ("desk", MARCH_8 + hour * 3600, "USD", "EUR", growth_factor**hour)
            for hour in range(-5, 5)
        ],
    )


@pytest.mark.parametrize(
    ("plan", "n_tables"),
    [
        (fitted.forecast_hourly_moves, 1),
        (fitted.predict_call_failures, 1),
        (fitted.cluster_pairs_by_behavior, 1),
        (fitted.currency_return_factors, 0),
    ],
)
def test_model_cleans_up_intermediate_checkpoints(spark, sample_dir, plan, n_tables):
    shared_dir = Path(shared_folder(spark))
    existing_checkpoints = set(shared_dir.rglob("checkpoint_*"))
    assert plan(spark, sample_dir).collect()
    assert len(set(shared_dir.rglob("checkpoint_*")) - existing_checkpoints) == n_tables


def test_forecast_beats_median_baseline_on_holdout(spark, sample_dir):
    forecast = forecast_moves(read_raw_rates(spark, sample_dir), at(MARCH_8))
    rows = collect_rows(forecast.predictions)
    moves_sql = f"WITH {HOURLY_RETURNS} SELECT {PAIR}, {epoch_to_timestamp('hour')}, abs(log_return) FROM hourly_returns"
    assert_same_rows(
        [row[:4] for row in rows],
        run_sql(sample_dir, f"{moves_sql} WHERE hour >= {MARCH_8}"),
        1e-9,
    )
    train_median = np.median(
        [
            row[3]
            for row in collect_rows(
                run_sql(sample_dir, f"{moves_sql} WHERE hour < {MARCH_8}")
            )
        ]
    )
    actual, predicted = np.array([row[3:] for row in rows]).T
    assert forecast.model_error == pytest.approx(np.abs(actual - predicted).mean())
    assert forecast.baseline_error == pytest.approx(
        np.abs(actual - train_median).mean(), rel=1e-3
    )
    assert forecast.model_error < 0.9 * forecast.baseline_error and predicted.min() >= 0


def test_forecast_has_no_lookahead_leakage(spark, sample_dir):
    raw_df = read_raw_rates(spark, sample_dir)
    original_df = forecast_moves(raw_df, at(MARCH_8)).predictions.drop("actual_move")
    hours = sorted(
        hour for (hour,) in collect_rows(original_df.select(unix_seconds("hour_start")))
    )
    cutoff = hours[len(hours) // 2]
    perturbed_df = raw_df.withColumn(
        "rate", col("rate") * when(col("timestamp") >= cutoff, 3).otherwise(1)
    )
    recomputed_df = forecast_moves(perturbed_df, at(MARCH_8)).predictions.drop(
        "actual_move"
    )
    up_to_cutoff = col("hour_start") <= at(cutoff)
    assert_same_rows(
        recomputed_df.where(up_to_cutoff),
        original_df.where(up_to_cutoff),
        tolerance=1e-9,
    )


def test_forecast_without_training_data_or_variance(spark):
    untrained_df = forecast_moves(
        make_constant_growth_rates(spark, 2.0), at(MARCH_1)
    ).predictions
    assert [row.predicted_move for row in untrained_df.collect()] == [0.0] * 9
    constant_df = forecast_moves(
        make_constant_growth_rates(spark, 2.0), at(MARCH_8)
    ).predictions
    assert [row.predicted_move for row in constant_df.collect()] == pytest.approx(
        [math.log(2)] * 5
    )


def test_failure_model_beats_failure_rate_baseline(spark, sample_dir):
    result = predict_failures(
        read_table(spark, sample_dir, "pair_rate_calls"), at(MARCH_8)
    )
    rows = collect_rows(result.predictions)
    calls_sql = "SELECT DISTINCT poll_id, seq, error IS NOT NULL OR rate IS NULL FROM pair_rate_calls"
    assert_same_rows(
        [row[:3] for row in rows],
        run_sql(sample_dir, f"{calls_sql} WHERE epoch(fetched_at) >= {MARCH_8}"),
    )
    train_failure_rate = np.mean(
        [
            row[2]
            for row in collect_rows(
                run_sql(sample_dir, f"{calls_sql} WHERE epoch(fetched_at) < {MARCH_8}")
            )
        ]
    )
    failed, probability = np.array([row[2:] for row in rows]).T
    assert result.model_error == pytest.approx(np.mean((probability - failed) ** 2))
    assert result.baseline_error == pytest.approx(
        np.mean((train_failure_rate - failed) ** 2)
    )
    assert result.model_error < 0.8 * result.baseline_error


def test_failure_model_has_no_label_leakage(spark, sample_dir):
    calls_df = read_table(spark, sample_dir, "pair_rate_calls")
    successes_df = calls_df.where(
        (col("fetched_at") > at(MARCH_8 + 86400)) & isnull("error") & isnotnull("rate")
    )
    [(cutoff,)] = collect_rows(successes_df.agg(F.min("fetched_at")))
    perturbed_df = calls_df.withColumn(
        "error", when(col("fetched_at") >= cutoff, "down").otherwise(col("error"))
    )
    up_to_cutoff_df = calls_df.where(col("fetched_at") <= cutoff)
    original_df, recomputed_df = (
        predict_failures(input_df, at(MARCH_8))
        .predictions.join(up_to_cutoff_df, ["poll_id", "seq"], "semi")
        .drop("failed")
        for input_df in (calls_df, perturbed_df)
    )
    assert_same_rows(recomputed_df, original_df, tolerance=1e-9)


def test_failure_model_without_training_data_or_failures(spark, awkward_dir):
    calls_df = read_table(spark, awkward_dir, "pair_rate_calls")
    assert {
        row.probability
        for row in predict_failures(calls_df, at(0)).predictions.collect()
    } == {0.5}
    successes_df = calls_df.where(isnull("error") & isnotnull("rate"))
    assert {
        row.probability
        for row in predict_failures(successes_df, at(MARCH_8)).predictions.collect()
    } == {0.0}


def test_clusters_are_compact_and_converged(spark, data_dir):
    rows = collect_rows(fitted.cluster_pairs_by_behavior(spark, data_dir))
    profiles_sql = f"""
        WITH {HOURLY_RETURNS}
        SELECT {PAIR}, count(*) AS n, median(abs(log_return)), avg((abs(log_return) < 1e-9)::INT)
        FROM hourly_returns GROUP BY ALL HAVING n >= 3"""
    assert_same_rows(
        [row[:5] for row in rows], run_sql(data_dir, profiles_sql), tolerance=1e-9
    )
    features = np.array(
        [
            (math.log(median_move + 1e-6), flat_fraction)
            for *_, median_move, flat_fraction, _ in rows
        ]
    )
    features = (features - features.mean(0)) / features.std(0)
    labels = np.array([row[-1] for row in rows])
    distances = np.array(
        [
            ((features - features[labels == label].mean(0)) ** 2).sum(1)
            for label in range(4)
        ]
    )
    assert (distances.argmin(0) == labels).mean() >= 0.98
    assert np.choose(labels, distances).sum() <= (features**2).sum() / 2


def expected_principal_components(returns):
    eigenvalues, eigenvectors = np.linalg.eigh(returns.fillna(0).cov())
    expected = []
    for component, eigenvalue, eigenvector in zip(
        (1, 2, 3), eigenvalues[::-1], eigenvectors.T[::-1], strict=False
    ):
        loadings, variance_ratio = eigenvector * np.sign(
            eigenvector[np.abs(eigenvector).argmax()]
        ), float(eigenvalue / eigenvalues.sum())
        if variance_ratio >= 1e-9:
            expected += [
                (component, *entry, variance_ratio)
                for entry in zip(returns.columns, loadings.tolist(), strict=True)
            ]
    return expected


def test_factors_match_leading_eigenvectors(spark, data_dir):
    sql = f"WITH {HOURLY_RETURNS} FROM hourly_returns WHERE base_currency = 'USD' AND abs(log_return) <= 0.05"
    returns = (
        run_sql(data_dir, sql)
        .to_pandas()
        .pivot(index="hour", columns="target_currency", values="log_return")
    )
    assert_same_rows(
        fitted.currency_return_factors(spark, data_dir),
        expected_principal_components(returns),
        tolerance=1e-7,
    )


@pytest.mark.parametrize(
    ("hours", "targets"), [(40, 300), (2, 300), (3, 30), (10, 2), (10, 1)]
)
def test_factors_of_wide_narrow_and_low_rank_matrices(spark, hours, targets):
    returns = pd.DataFrame(
        np.random.default_rng(8).normal(0, 0.005, (hours, targets))
    ).rename(columns=str)
    levels = np.exp(returns.reindex(range(-1, hours), fill_value=0.0).cumsum()).stack()
    rates_df = make_df(
        spark,
        [
            ("desk", hour * 3600, "USD", target, rate)
            for (hour, target), rate in levels.items()
        ],
    )
    assert_same_rows(
        compute_return_factors(rates_df),
        expected_principal_components(returns),
        tolerance=1e-6,
    )


def test_models_handle_zero_variance_returns(spark):
    assert collect_rows(compute_pair_betas(make_constant_growth_rates(spark))) == [
        ("USD", "EUR", 9, None, None)
    ]
    assert collect_rows(behavior_clusters(make_constant_growth_rates(spark))) == [
        ("USD", "EUR", 9, 0.0, 1.0, 0)
    ]
    assert collect_rows(compute_return_factors(make_constant_growth_rates(spark))) == []
    assert (
        collect_rows(
            compute_return_factors(make_constant_growth_rates(spark, 2.0), max_return=1)
        )
        == []
    )


def test_anomaly_scores_detect_small_injected_errors(spark):
    rng = random.Random(3)
    log_values = {
        symbol: rng.uniform(-5, 5)
        for symbol in ("USD", "EUR", "GBP", "JPY", "CHF", "CAD")
    }
    rows, injected = [], set()
    for timestamp in range(MARCH_1, MARCH_1 + 2 * 86400, 3600):
        log_values = {
            symbol: value + rng.gauss(0, 0.002) for symbol, value in log_values.items()
        }
        for source, bias in (("north", 0.0), ("south", 0.0005), ("west", -0.0005)):
            for base, target in (
                (b, t) for b in log_values for t in log_values if b != t
            ):
                error = rng.gauss(bias, 0.0001)
                if rng.random() < 0.01:
                    error += rng.choice([-0.03, 0.03])
                    injected.add((source, at(timestamp), base, target))
                rows.append(
                    (
                        source,
                        timestamp,
                        base,
                        target,
                        math.exp(log_values[base] - log_values[target] + error),
                    )
                )
    flagged = {
        row[:4]
        for row in collect_rows(
            score_observations(make_df(spark, rows)).where("suspect")
        )
    }
    assert len(flagged & injected) >= 0.9 * len(injected | flagged)


def test_every_observation_gets_one_finite_score(spark, awkward_dir):
    rows = collect_rows(fitted.learned_quote_anomalies(spark, awkward_dir))
    observations_sql = f"WITH {OBSERVATIONS} SELECT source, {epoch_to_timestamp('timestamp')}, {PAIR}, rate FROM observations"
    assert_same_rows([row[:5] for row in rows], run_sql(awkward_dir, observations_sql))
    assert all(
        expected_rate > 0 and 0 <= score < math.inf
        for *_, expected_rate, score, _ in rows
    )


def test_forecast_and_failure_models_write_error_metrics(spark, awkward_dir, tmp_path):
    for plan in (fitted.forecast_hourly_moves, fitted.predict_call_failures):
        plan(spark, awkward_dir, train_until=at(0), errors_path=str(tmp_path))
    forecast_metrics, failure_metrics = sorted(
        collect_rows(spark.read.parquet(str(tmp_path)).drop("evaluated_at"))
    )
    assert (
        forecast_metrics[0] == "Mean absolute error of hourly moves"
        and forecast_metrics[1] > 0
        and forecast_metrics[2] > 0
    )
    assert failure_metrics == (
        "Mean squared error of failure probabilities",
        0.25,
        0.25,
    )
