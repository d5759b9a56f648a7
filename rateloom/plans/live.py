"""Streaming aggregations over the currency topic. Each plan runs until all available messages are consumed."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.plans.workspace import new_subscription
from rateloom.sources.storage import scratch_folder
from rateloom.streaming.alerts import JumpAlerts
from rateloom.streaming.live_table import LiveTable
from rateloom.streaming.market import LatestRates, ProviderDivergence, SlidingStats
from rateloom.streaming.monitoring import CheckCounts, FeedSessions


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table with the latest rate per source and pair."""
    return _run_to_completion(
        spark, data_dir, LatestRates(spark, scratch_folder(spark, "latest"))
    )


def stream_sliding_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per pair over one-hour windows sliding every 15 minutes, excluding late messages."""
    return _run_to_completion(
        spark, data_dir, SlidingStats(spark, scratch_folder(spark, "sliding"))
    )


def stream_provider_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two currency providers' rates per minute and flag divergences."""
    return _run_to_completion(
        spark, data_dir, ProviderDivergence(spark, scratch_folder(spark, "divergence"))
    )


def stream_rate_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a series' rate changes by more than 5% from its previous value."""
    return _run_to_completion(
        spark, data_dir, JumpAlerts(spark, scratch_folder(spark, "jumps"))
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each series into periods of continuous delivery to reveal gaps in collection."""
    return _run_to_completion(
        spark, data_dir, FeedSessions(spark, scratch_folder(spark, "sessions"))
    )


def stream_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts of received messages, received rates and rates that fail row-level quality checks."""
    return _run_to_completion(
        spark, data_dir, CheckCounts(spark, scratch_folder(spark, "counts"))
    )


def _run_to_completion(
    spark: SparkSession, data_dir: str, job: LiveTable | JumpAlerts
) -> DataFrame:
    job.start(new_subscription(spark, data_dir)).awaitTermination()
    return job.read()
