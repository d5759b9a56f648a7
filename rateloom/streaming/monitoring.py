"""Streaming feed health metrics: throughput, data quality failures and sessions of continuous delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    map_filter,
    size,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rateloom.analytics.observations import bucket_by_period
from rateloom.functions.envelope import count_rates, flatten_rates
from rateloom.functions.epoch import DAY, HOUR, MINUTE, floor_to_period, utc_day
from rateloom.operators.checks import ACCEPTED_BASES
from rateloom.operators.envelopes import flatten_envelopes
from rateloom.schema import SERIES, SERIES_SCHEMA
from rateloom.streaming.live_table import LiveTable


class CheckCounts(LiveTable):
    """Counts of messages, rates and row-level data quality failures per arrival hour."""

    _COUNTS = (
        "n_messages",
        "n_barren",
        "n_rows",
        "n_null_source",
        "n_null_timestamp",
        "n_null_rate",
        "n_unaccepted_base",
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        accepted_bases: Sequence[str] = ACCEPTED_BASES,
    ) -> None:
        count_schema = ", ".join(f"{name} BIGINT" for name in self._COUNTS)
        super().__init__(spark, path, f"hour_start TIMESTAMP, {count_schema}", day=None)
        self._accepted_bases = accepted_bases

    def partials(self, parsed_df: DataFrame) -> DataFrame:
        """Compute per-message counts from the nested rate map without exploding it."""
        n_rows = col("n_rows")
        invalid_base_rates = map_filter(
            "rates_by_base", lambda base, _: ~base.isin(*self._accepted_bases)
        )
        with_row_count = parsed_df.withColumn("n_rows", count_rates("rates_by_base"))
        return with_row_count.select(
            timestamp_seconds(floor_to_period(unix_seconds("appended_at"), HOUR)).alias(
                "hour_start"
            ),
            lit(1).alias("n_messages"),
            (n_rows == 0).cast("int").alias("n_barren"),
            n_rows,
            when(isnull("source"), n_rows).otherwise(0).alias("n_null_source"),
            when(isnull("timestamp"), n_rows).otherwise(0).alias("n_null_timestamp"),
            size(F.filter(flatten_rates("rates_by_base"), isnull)).alias("n_null_rate"),
            count_rates(invalid_base_rates).alias("n_unaccepted_base"),
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        """Sum the counts for each hour."""
        return partials.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )


class FeedSessions(LiveTable):
    """Sessionizes each series, starting a new session when consecutive rates are more than ``gap_seconds`` apart.

    Stored sessions are split at midnight UTC, so a late rate that bridges two sessions rewrites only its own daily
    partition, and no task sorts an entire series. Sessions that span midnight are merged on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = 5 * MINUTE
    ) -> None:
        schema = (
            f"{SERIES_SCHEMA}, first_second BIGINT, last_second BIGINT, n_rows BIGINT"
        )
        super().__init__(spark, path, schema, utc_day("first_second"))
        self._gap = gap_seconds

    def partials(self, parsed_df: DataFrame) -> DataFrame:
        """Aggregate each ``gap_seconds`` bucket into one interval, since its rates always share a session."""
        rates = bucket_by_period(flatten_envelopes(parsed_df), self._gap)
        buckets = rates.groupBy(*SERIES, "period", utc_day("timestamp").alias("day"))
        return buckets.agg(
            F.min("timestamp").alias("first_second"),
            F.max("timestamp").alias("last_second"),
            count("*").alias("n_rows"),
        ).drop("period", "day")

    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge intervals of the same series and day that overlap or are at most ``gap_seconds`` apart."""
        return self._join_close(
            partials.withColumn("day", utc_day("first_second")), [*SERIES, "day"]
        ).drop("day")

    def read(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        segments = super().read()
        padded_start = col("first_second") - self._gap
        padded_end = col("last_second") + self._gap
        near_midnight = floor_to_period(padded_start, DAY) < floor_to_period(
            padded_end, DAY
        )
        sessions = segments.filter(~near_midnight).unionByName(
            self._join_close(segments.filter(near_midnight), SERIES)
        )
        return sessions.select(
            *SERIES,
            timestamp_seconds("first_second").alias("first_ts"),
            timestamp_seconds("last_second").alias("last_ts"),
            "n_rows",
        )

    def _join_close(self, intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("first_second")
        max_previous_end = F.max("last_second").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_gap", col("first_second") - max_previous_end > self._gap
            )
            .withColumn("session", count_if("after_gap").over(window))
            .groupBy(*keys, "session")
            .agg(
                F.min("first_second").alias("first_second"),
                F.max("last_second").alias("last_second"),
                F.sum("n_rows").alias("n_rows"),
            )
            .drop("session")
        )
