"""Alerts on sudden rate changes in a series."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from rateloom.analytics.observations import closing_point, is_valid_observation
from rateloom.functions.epoch import to_utc_date
from rateloom.operators.envelopes import message_rates
from rateloom.operators.timeline import with_preceding_max, with_following_min
from rateloom.schema import MESSAGE_KEY, RAW_SCHEMA, SERIES, SERIES_SCHEMA
from rateloom.sources.parquet_table import ParquetTable
from rateloom.sources.storage import materialized
from rateloom.streaming.subscription import Subscription

ALERT_SCHEMA = (
    f"{SERIES_SCHEMA}, ts TIMESTAMP, message_id BIGINT, rate DOUBLE, "
    "previous_ts TIMESTAMP, previous_rate DOUBLE, ratio DOUBLE"
)


class JumpAlerts:
    """Appends an alert when the relative change between consecutive rates in a series exceeds ``max_change``.

    Messages are processed in arrival order. A rate is accepted only if its event time is later than that of all
    earlier arrivals, which drops late and redelivered rates. The only state is the last accepted rate per series.
    Batches use windows partitioned by day instead of a per-series loop, so a hot series is spread across tasks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_change: float = 0.05
    ) -> None:
        self._alerts = ParquetTable(
            spark, f"{folder}/alerts", ALERT_SCHEMA, to_utc_date("ts")
        )
        self._last_accepted = ParquetTable(spark, f"{folder}/last_accepted", RAW_SCHEMA)
        self._max_change = max_change

    def start(self, subscription: Subscription) -> StreamingQuery:
        """Start the alerting query, resuming from the subscription's checkpoint.

        Each micro-batch reads all available messages, because a size limit could reorder messages across batches.
        """
        return replace(subscription, bounded=False).start(
            lambda messages, _: self.update(messages)
        )

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read()

    def update(self, messages: DataFrame) -> None:
        """Write the alerts for a batch, then update the state.

        Replays are idempotent: before the state update, existing alerts are skipped; after it, no new rates are
        accepted.
        """
        self._last_accepted.recover()
        with (
            materialized(
                _get_first_arrivals(messages, self._last_accepted.read())
            ) as arrivals,
            materialized(_drop_out_of_order(arrivals)) as accepted,
        ):
            self._alerts.insert_missing(self._jumps(accepted), [*SERIES, "ts"])
            self._last_accepted.merge(accepted, _get_latest_rates)

    def _jumps(self, accepted: DataFrame) -> DataFrame:
        with_previous = with_preceding_max(
            accepted, SERIES, struct("timestamp", "rate"), "previous"
        )
        ratio = col("rate") / col("previous.rate")
        return with_previous.filter(
            ~ratio.between(1 - self._max_change, 1 + self._max_change)
        ).select(
            *SERIES,
            timestamp_seconds("timestamp").alias("ts"),
            "message_id",
            "rate",
            timestamp_seconds("previous.timestamp").alias("previous_ts"),
            col("previous.rate").alias("previous_rate"),
            ratio.alias("ratio"),
        )


def _get_first_arrivals(messages: DataFrame, last_accepted: DataFrame) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the highest rate from the first message to arrive.

    Stored rates are included with a null arrival key, which sorts before every message.
    """
    rates = message_rates(messages, keep=MESSAGE_KEY).filter(is_valid_observation())
    return (
        rates.unionByName(last_accepted, allowMissingColumns=True)
        .groupBy(*SERIES, "timestamp")
        .agg(
            F.min(struct(*MESSAGE_KEY, (-col("rate")).alias("negated_rate"))).alias(
                "first"
            )
        )
        .select(*SERIES, "timestamp", "first.*")
        .withColumn("rate", -col("negated_rate"))
        .drop("negated_rate")
    )


def _drop_out_of_order(first_arrivals: DataFrame) -> DataFrame:
    """Drop rates that arrived after a rate with a later timestamp in the same series."""
    arrival_key = struct(*MESSAGE_KEY)
    with_min_arrival = with_following_min(
        first_arrivals, SERIES, arrival_key, "overtaken_at"
    )
    in_order = with_min_arrival.filter(
        isnull("overtaken_at") | (arrival_key <= col("overtaken_at"))
    )
    return in_order.select(*SERIES, "timestamp", "rate", "message_id")


def _get_latest_rates(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    rates = stored.unionByName(accepted.select(*stored.columns))
    return (
        rates.groupBy(*SERIES)
        .agg(closing_point().alias("newest"))
        .select(*SERIES, "newest.*")
    )
