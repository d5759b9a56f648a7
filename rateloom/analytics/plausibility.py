"""Anomaly detection for well-formed rates: conflicts, frozen feeds, spikes and percentile ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, timestamp_seconds

from rateloom.analytics.observations import (
    compute_closes,
    bucket_by_period,
    filter_valid_rates,
)
from rateloom.functions.epoch import DAY, HOUR
from rateloom.functions.numbers import is_usable_rate
from rateloom.operators.quantiles import (
    MedianStrategy,
    approximate_quantiles,
    with_exact_medians,
)
from rateloom.operators.timeline import with_previous_period
from rateloom.schema import PAIR, SERIES, SNAPSHOT


def find_conflicting_rates(raw: DataFrame) -> DataFrame:
    """Find timestamps at which a source reported different rates for the same pair. Exact duplicates are ignored."""
    rate_stats = (
        filter_valid_rates(raw)
        .distinct()
        .groupBy(*SNAPSHOT, *PAIR)
        .agg(
            count("*").alias("n_rates"),
            F.min("rate").alias("low_rate"),
            F.max("rate").alias("high_rate"),
        )
    )
    return rate_stats.filter(col("n_rates") > 1).withColumn(
        "ratio", col("high_rate") / col("low_rate")
    )


def detect_frozen_hours(raw: DataFrame, frozen_percent: int = 90) -> DataFrame:
    """Count the pairs whose close is unchanged from the previous hour, for each source and hour.

    An hour is flagged as ``frozen`` when at least ``frozen_percent`` percent of its pairs are unchanged.
    """
    with_previous = with_previous_period(
        compute_closes(raw, SERIES, HOUR), SERIES, "period", HOUR, "rate"
    )
    hourly_counts = with_previous.groupBy(
        "source", timestamp_seconds("period").alias("hour_start")
    ).agg(
        count("*").alias("n_pairs"),
        count_if(col("rate") == col("previous")).alias("n_unchanged"),
    )
    return hourly_counts.withColumn(
        "frozen", col("n_unchanged") * 100 >= col("n_pairs") * frozen_percent
    )


def detect_spikes(
    raw: DataFrame,
    mad_threshold: float = 10,
    min_relative_deviation: float = 0.02,
    min_observations: int = 5,
) -> DataFrame:
    """Find observations that are outliers relative to their pair's daily median across all sources.

    An outlier deviates by more than ``mad_threshold`` median absolute deviations (``mad``) and by more than
    ``min_relative_deviation`` times the median. The second condition prevents false positives from last-digit
    changes in pegged pairs, whose MAD is zero.
    """
    group_keys = (*PAIR, "period")

    def find_outliers(rates: DataFrame, strategy: MedianStrategy) -> DataFrame:
        with_median = strategy.attach(
            rates, group_keys, "rate", "median_rate", distinct_rows=True
        )
        deviation = col("distance")
        with_deviation = with_median.withColumn(
            "distance", F.abs(col("rate") - col("median_rate"))
        )
        is_outlier = (deviation > mad_threshold * col("mad")) & (
            deviation > min_relative_deviation * col("median_rate")
        )
        outliers = strategy.attach(
            with_deviation, group_keys, "distance", "mad"
        ).filter(is_outlier & (col("n_values") >= min_observations))
        return outliers.select(
            "source",
            timestamp_seconds("timestamp").alias("ts"),
            *PAIR,
            "rate",
            "median_rate",
            "mad"
        )

    return with_exact_medians(bucket_by_period(raw, DAY), group_keys, find_outliers)


def estimate_rate_percentiles(raw: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each pair's finite positive rates, including duplicates."""
    rates = raw.filter(
        isnotnull("base_currency")
        & isnotnull("target_currency")
        & is_usable_rate("rate")
    )
    return rates.groupBy(*PAIR).agg(
        count("*").alias("n_rows"),
        *approximate_quantiles("rate", p01=0.01, p50=0.5, p99=0.99)
    )
