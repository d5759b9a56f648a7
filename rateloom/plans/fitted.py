"""Plans that fit statistical models to rates and provider calls."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rateloom.learning import anomalies, call_failures, factors, forecast, structure
from rateloom.learning.evaluation import Evaluation
from rateloom.plans.workspace import EARLIER_RUNS
from rateloom.sources.landed import read_raw_rates, read_table
from rateloom.sources.storage import shared_folder


def fit_pair_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's beta (hedge ratio) against USD/EUR."""
    return structure.compute_pair_betas(read_raw_rates(spark, data_dir))


def cluster_pairs_by_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pairs into four clusters by return behavior, separating pegged, low-volatility and high-volatility pairs."""
    return structure.behavior_clusters(read_raw_rates(spark, data_dir))


def currency_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract three common factors from hourly currency returns against USD."""
    return factors.compute_return_factors(read_raw_rates(spark, data_dir))


def forecast_hourly_moves(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = EARLIER_RUNS[-1],
    errors_path: str | None = None,
) -> DataFrame:
    """Return the predicted and actual magnitude of each pair's hourly moves after the training period.

    Model and baseline error metrics are written to ``errors_path`` (default: ``model_errors`` on shared storage).
    """
    return _report_evaluation(
        forecast.forecast_moves(read_raw_rates(spark, data_dir), train_until),
        errors_path,
    )


def predict_call_failures(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = EARLIER_RUNS[-1],
    errors_path: str | None = None,
) -> DataFrame:
    """Predict the failure probability of each single-pair call after the training period.

    Model and baseline error metrics are written to ``errors_path`` (default: ``model_errors`` on shared storage).
    """
    calls = read_table(spark, data_dir, "pair_rate_calls")
    return _report_evaluation(
        call_failures.predict_failures(calls, train_until), errors_path
    )


def learned_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with its anomaly score and the rate expected from other providers and related pairs."""
    return anomalies.score_observations(read_raw_rates(spark, data_dir))


def _report_evaluation(evaluation: Evaluation, errors_path: str | None) -> DataFrame:
    evaluation.report(
        errors_path
        or f"{shared_folder(evaluation.predictions.sparkSession)}/model_errors"
    )
    return evaluation.predictions
