"""Streaming market views: latest rates, sliding window statistics and divergence between the currency providers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rateloom.analytics.observations import (
    closing_point,
    bucket_by_period,
    filter_valid_rates,
)
from rateloom.functions.epoch import HOUR, MINUTE, QUARTER_HOUR, utc_day, to_utc_date
from rateloom.operators.envelopes import flatten_envelopes
from rateloom.schema import (
    MESSAGE_KEY,
    MESSAGE_SCHEMA,
    PAIR,
    PAIR_PROVIDER,
    PAIR_SCHEMA,
    QUOTE_PROVIDER,
    RAW_SCHEMA,
    SERIES,
)
from rateloom.sources.parquet_table import ParquetTable
from rateloom.sources.storage import cached
from rateloom.streaming.live_table import LiveTable


class LatestRates(LiveTable):
    """Serving table of the latest rate per series. Late or redelivered messages never overwrite a newer rate."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, RAW_SCHEMA, day=None)

    def partials(self, parsed_df: DataFrame) -> DataFrame:
        """Extract all valid rates from the parsed messages."""
        return filter_valid_rates(flatten_envelopes(parsed_df))

    def combine(self, partials: DataFrame) -> DataFrame:
        """Keep the latest rate per series, breaking timestamp ties by highest rate."""
        return (
            partials.groupBy(*SERIES)
            .agg(closing_point().alias("newest"))
            .select(*SERIES, "newest.*")
        )

    def read(self) -> DataFrame:
        """Return the latest rate for each series."""
        return (
            super()
            .read()
            .select(*SERIES, timestamp_seconds("timestamp").alias("ts"), "rate")
        )


class SlidingStats(LiveTable):
    """Count, mean, low and high per pair over sliding event-time windows, stored in ``<folder>/windows``.

    Messages whose event time differs from their arrival time by more than ``max_skew_seconds`` are quarantined in
    ``untimely``. Unlike a watermark, this rule does not depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = HOUR,
        slide_seconds: int = QUARTER_HOUR,
        max_skew_seconds: int = 2 * HOUR,
    ) -> None:
        if window_seconds % slide_seconds:
            raise ValueError("window_seconds must be a multiple of slide_seconds")
        schema = f"{PAIR_SCHEMA}, period BIGINT, n_rows BIGINT, total DOUBLE, low_rate DOUBLE, high_rate DOUBLE"
        super().__init__(spark, f"{folder}/windows", schema, utc_day("period"))
        self.untimely = ParquetTable(
            spark, f"{folder}/untimely", MESSAGE_SCHEMA, to_utc_date("appended_at")
        )
        self._window = window_seconds
        self._slide = slide_seconds
        self._max_skew = max_skew_seconds

    def update(self, parsed_df: DataFrame, load_id: str) -> None:
        """Quarantine messages that exceed the allowed time skew and merge the rest."""
        with cached(parsed_df):
            self.untimely.insert_missing(
                parsed_df.filter(~self._is_timely()), MESSAGE_KEY
            )
            super().update(parsed_df, load_id)

    def partials(self, parsed_df: DataFrame) -> DataFrame:
        """Pre-aggregate rates per slide interval, so only the aggregates are exploded into overlapping windows."""
        rates = bucket_by_period(
            flatten_envelopes(parsed_df.filter(self._is_timely())), self._slide
        )
        initial_stats = {
            "n_rows": lit(1),
            **dict.fromkeys(("total", "low_rate", "high_rate"), col("rate")),
        }
        slide_stats = self.combine(rates.withColumns(initial_stats))
        window_starts = sequence(
            col("period") - (self._window - self._slide), "period", lit(self._slide)
        )
        return slide_stats.withColumn("period", explode(window_starts))

    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge the counts, sums, minimums and maximums for each pair and period."""
        return partials.groupBy(*PAIR, "period").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("total").alias("total"),
            F.min("low_rate").alias("low_rate"),
            F.max("high_rate").alias("high_rate"),
        )

    def read(self) -> DataFrame:
        """Return one row per pair and window, including incomplete windows."""
        window_start = timestamp_seconds("period").alias("window_start")
        mean_rate = (col("total") / col("n_rows")).alias("mean_rate")
        return (
            super()
            .read()
            .select(*PAIR, window_start, "n_rows", mean_rate, "low_rate", "high_rate")
        )

    def _is_timely(self) -> Column:
        arrival_seconds = unix_seconds("appended_at")
        return col("timestamp").between(
            arrival_seconds - self._max_skew, arrival_seconds + self._max_skew
        )


class ProviderDivergence(LiveTable):
    """Compares the closing rates of the pair-quote and single-pair providers for each pair and minute.

    Both closing rates are columns of one aggregate, so the feeds need no join and neither has to wait for the other.
    """

    _SIDES = {"quote_close": QUOTE_PROVIDER, "pair_close": PAIR_PROVIDER}

    def __init__(
        self, spark: SparkSession, path: str, max_ratio: float = 1.001
    ) -> None:
        close_schema = ", ".join(
            f"{name} STRUCT<timestamp: BIGINT, rate: DOUBLE>" for name in self._SIDES
        )
        super().__init__(
            spark,
            path,
            f"{PAIR_SCHEMA}, period BIGINT, {close_schema}",
            utc_day("period"),
        )
        self._max_ratio = max_ratio

    def partials(self, parsed_df: DataFrame) -> DataFrame:
        """Bucket rates by minute and put each one in its provider's closing rate column."""
        source = col("source")
        observation = struct("timestamp", "rate")
        rates = bucket_by_period(
            flatten_envelopes(parsed_df).filter(source.isin(*self._SIDES.values())),
            MINUTE,
        )
        close_cols = (
            when(source == provider, observation).alias(name)
            for name, provider in self._SIDES.items()
        )
        return rates.select(*PAIR, "period", *close_cols)

    def combine(self, partials: DataFrame) -> DataFrame:
        """Keep each provider's latest rate per pair and minute, breaking timestamp ties by highest rate."""
        return partials.groupBy("period", *PAIR).agg(
            *(F.max(name).alias(name) for name in self._SIDES)
        )

    def read(self) -> DataFrame:
        """Return one row per pair and minute, with a status of ``one_sided``, ``diverged`` or ``agreed``."""
        quote = col("quote_close.rate")
        pair = col("pair_close.rate")
        status = (
            when(quote.isNull() | pair.isNull(), "one_sided")
            .when(
                greatest(quote, pair) / least(quote, pair) > self._max_ratio, "diverged"
            )
            .otherwise("agreed")
        )
        start = timestamp_seconds("period").alias("minute_start")
        closes = super().read()
        return closes.select(
            *PAIR,
            start,
            quote.alias("quote_rate"),
            pair.alias("pair_rate"),
            status.alias("status"),
        )
