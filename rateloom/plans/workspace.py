"""Shared helpers for reading plan inputs and creating scratch output locations."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from rateloom.operators.providers import LandedCalls
from rateloom.sources.landed import read_table, table_path
from rateloom.sources.raw_table import RawTable
from rateloom.sources.sql_names import create_namespace
from rateloom.sources.storage import scratch_folder, unique_name
from rateloom.sources.topics import FolderTopics
from rateloom.streaming.subscription import Subscription

# Default times of the earlier runs for plans that replay incremental loads. The last one is also the default
# cutoff for model training data.
EARLIER_RUNS = (datetime(2024, 3, 1, tzinfo=UTC), datetime(2024, 3, 8, tzinfo=UTC))


def landed_calls(spark: SparkSession, data_dir: str) -> LandedCalls:
    """Read the landed provider responses with their polls and watchlists."""
    table_names = ("provider_responses", "pair_rate_calls", "polls", "watchlists")
    return LandedCalls(*(read_table(spark, data_dir, name) for name in table_names))


def archived_topics(spark: SparkSession, data_dir: str) -> FolderTopics:
    """Return topics backed by the broker messages archived in ``data_dir``."""
    return FolderTopics(spark, table_path(data_dir, "rate_messages"))


def new_subscription(spark: SparkSession, data_dir: str) -> Subscription:
    """Create a subscription that consumes the archived currency topic from the beginning."""
    return Subscription(
        archived_topics(spark, data_dir), scratch_folder(spark, "subscription")
    )


def new_topics(spark: SparkSession) -> FolderTopics:
    """Create empty topics in a scratch directory."""
    return FolderTopics(spark, scratch_folder(spark, "topics"))


def new_namespace(spark: SparkSession) -> str:
    """Create an empty namespace and return its name."""
    name = unique_name("rate")
    create_namespace(spark, name, scratch_folder(spark, "warehouse"))
    return name


def new_raw_table(spark: SparkSession) -> RawTable:
    """Return a ``RawTable`` in a unique namespace, without creating the table."""
    return RawTable(
        spark,
        namespace=unique_name("rate"),
        location=scratch_folder(spark, "warehouse"),
    )
