"""Message topics backed by Kafka or by one Parquet directory per topic.

Both backends return ``message_id``, ``topic``, ``appended_at`` and ``value`` columns, so every job runs on either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
)

from rateloom.sources.landed import BATCH_BYTES, stream_parquet
from rateloom.sources.storage import SharedPath, StagingFolder

StartingPosition = Literal["earliest", "latest"]

# Roughly the number of messages in a full micro-batch of a Parquet-backed topic.
BATCH_MESSAGES = 50_000_000

# Spark puts partition columns last. Matching that order lets a stream start before any topic directory exists.
_FOLDER_SCHEMA = "message_id BIGINT, appended_at TIMESTAMP, value BINARY, topic STRING"

# Number of low bits of a Kafka message ID that hold the offset. The higher bits hold the partition.
_OFFSET_BITS = 48


class Topics(Protocol):
    """A set of named, append-only message logs."""

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Publish each row's ``value``, without a key, to the topic in its ``topic`` column.

        If the backend supports idempotent loads, retrying a ``load_id`` sends only the messages not yet published.
        """

    def read(self, *topics: str) -> DataFrame:
        """Read all messages currently in the given topics."""

    def subscribe(
        self,
        topic: str,
        starting: StartingPosition,
        checkpoint: str,
        bounded: bool = True,
    ) -> DataFrame:
        """Stream one or more comma-separated topics. With ``bounded=False``, micro-batch size is unlimited.

        ``starting`` applies only if ``checkpoint`` has no saved progress.
        """


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored under ``root`` as ``topic=<name>`` partitions. Also reads archives with a ``topic`` column."""

    spark: SparkSession
    root: str
    batch_bytes: int = BATCH_BYTES

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Append messages, generating the ``message_id`` and ``appended_at`` columns if they are missing.

        With a ``load_id``, the data is staged, recorded in a marker file and then moved, so retries are idempotent.
        """
        defaults = {
            "message_id": monotonically_increasing_id(),
            "appended_at": current_timestamp(),
        }
        metadata = [
            col(name) if name in messages.columns else expr.alias(name)
            for name, expr in defaults.items()
        ]
        writer = messages.select(*metadata, "value", "topic").write.partitionBy("topic")
        if load_id is None:
            writer.parquet(self.root, mode="append")
            return
        loads_folder = f"{self.root}/.loads"
        marker = SharedPath(self.spark, f"{loads_folder}/{load_id}")
        stage = StagingFolder(self.spark, loads_folder)
        if not marker.read_text():
            writer.parquet(stage.path)
            marker.write_text(stage.name)
        SharedPath(self.spark, f"{loads_folder}/{marker.read_text()}").move_files_into(
            self.root
        )
        stage.discard()

    def read(self, *topics: str) -> DataFrame:
        """Read all messages currently in the given topics."""
        return (
            self.spark.read.schema(_FOLDER_SCHEMA)
            .parquet(self.root)
            .filter(col("topic").isin(*topics))
        )

    def subscribe(
        self,
        topic: str,
        starting: StartingPosition,
        checkpoint: str,
        bounded: bool = True,
    ) -> DataFrame:
        """Stream topics. On the first run, ``latest`` marks existing files as processed without reading them."""
        SharedPath(self.spark, self.root).create_folder_if_missing()
        stream_df = stream_parquet(
            self.spark, self.root, _FOLDER_SCHEMA, self.batch_bytes if bounded else None
        )
        subscription_marker = SharedPath(self.spark, f"{checkpoint}/subscribed")
        if not subscription_marker.exists():
            if starting == "latest":
                self._skip_backlog(checkpoint)
            subscription_marker.write_text(starting)
        return stream_df.filter(col("topic").isin(topic.split(",")))

    def _skip_backlog(self, checkpoint: str) -> None:
        backlog = stream_parquet(
            self.spark, self.root, _FOLDER_SCHEMA, batch_bytes=None
        )
        noop_writer = backlog.writeStream.foreachBatch(lambda batch_df, batch_id: None)
        noop_writer.option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires the ``spark-sql-kafka`` package.

    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger``, ``minPartitions`` or the
    ``kafka.*`` security settings.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Send each row's ``value`` to its ``topic`` at least once. The connector cannot deduplicate retried loads."""
        messages.select("topic", "value").write.format("kafka").options(
            **self.connector_options()
        ).save()

    def read(self, *topics: str) -> DataFrame:
        """Read all messages that the brokers still retain for the given topics."""
        options = self.connector_options(subscribe=",".join(topics))
        return kafka_records_as_messages(
            self.spark.read.format("kafka").options(**options).load()
        )

    def subscribe(
        self,
        topic: str,
        starting: StartingPosition,
        checkpoint: str,
        bounded: bool = True,
    ) -> DataFrame:
        """Stream topics. The connector gives checkpointed offsets precedence over ``starting``."""
        rate_limit = {"maxOffsetsPerTrigger": str(BATCH_MESSAGES)} if bounded else {}
        options = rate_limit | self.connector_options(
            subscribe=topic, startingOffsets=starting
        )
        return kafka_records_as_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def connector_options(self, **overrides: str) -> dict[str, str]:
        """Build the Kafka connector options for a read or write."""
        return {**self.options, "kafka.bootstrap.servers": self.servers, **overrides}


def kafka_records_as_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema. IDs include the partition because offsets are only unique within it."""
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        "topic",
        col("timestamp").alias("appended_at"),
        "value",
    )
