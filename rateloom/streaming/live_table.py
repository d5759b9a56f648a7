"""Base class for streaming jobs that incrementally aggregate a topic."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rateloom.operators.envelopes import parse_messages
from rateloom.sources.parquet_table import ParquetTable
from rateloom.sources.storage import materialized
from rateloom.streaming.subscription import Subscription


class LiveTable(ABC):
    """An aggregate table whose contents are independent of message order and batch boundaries.

    Subclasses define how to compute and combine partial aggregates. Rewritten rows are tagged with their load ID,
    so a batch replayed after a crash is detected and not double-counted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day: Column | None
    ) -> None:
        self._table = ParquetTable(spark, path, f"{schema}, load_id STRING", day)

    @abstractmethod
    def partials(self, parsed_df: DataFrame) -> DataFrame:
        """Convert parsed messages to partial aggregates that match the table schema."""

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates. Must be associative and commutative, and must not merge across day partitions."""

    def read(self) -> DataFrame:
        """Return the aggregates for all messages processed so far."""
        return self._table.read().drop("load_id")

    def start(self, subscription: Subscription) -> StreamingQuery:
        """Start the query that updates the table, resuming from the subscription's checkpoint."""
        return subscription.start(
            lambda messages, load_id: self.update(parse_messages(messages), load_id)
        )

    def update(self, parsed_df: DataFrame, load_id: str) -> None:
        """Merge a batch of parsed messages into the table, unless it is a replay of the last merged batch."""

        def merge_batch(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            if not existing_df.filter(col("load_id") == load_id).isEmpty():
                return existing_df
            return self.combine(
                existing_df.drop("load_id").unionByName(new_df)
            ).withColumn("load_id", lit(load_id))

        partials = self.partials(parsed_df)
        if self._table.partition is None or not self._table.exists():
            self._table.merge(partials, merge_batch)
            return
        # Finding the affected partitions takes an extra pass, so materialize to avoid parsing the messages twice.
        with materialized(self.combine(partials)) as combined_df:
            self._table.merge(combined_df, merge_batch)
