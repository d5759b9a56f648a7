"""Base views of the raw table, shared by all analytics.

* An *observation* is a distinct raw row with no nulls, a timestamp in years 1 to 9999 and a finite positive rate.
* A *series* is keyed by source, base and target currency. A *point* is its highest rate at a given second.
* A *close* is the latest rate in a period, with ties broken by highest rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lead, struct

from rateloom.functions.epoch import HOUR, floor_to_period, is_valid_epoch
from rateloom.functions.numbers import is_usable_rate, log_ratio
from rateloom.operators.quantiles import MedianStrategy, with_exact_medians
from rateloom.operators.skew import (
    apply_by_group_size,
    compute_partition_count,
    unchanged,
)
from rateloom.operators.timeline import with_previous_period
from rateloom.schema import PAIR, RAW_COLUMNS, SERIES


def is_valid_observation() -> Column:
    """Return a predicate that matches valid raw rows. All of its conditions are pushed down to the Parquet reader."""
    has_series_keys = (
        isnotnull("source") & isnotnull("base_currency") & isnotnull("target_currency")
    )
    return has_series_keys & is_valid_epoch("timestamp") & is_usable_rate("rate")


def has_distinct_currencies() -> Column:
    """Return a predicate that matches rows whose base and target currencies differ."""
    return col("base_currency") != col("target_currency")


def filter_valid_rates(raw: DataFrame) -> DataFrame:
    """Filter to valid rows. Duplicates are retained to avoid a shuffle, since they do not affect most aggregates."""
    return raw.filter(is_valid_observation()).select(*RAW_COLUMNS)


def bucket_by_period(raw: DataFrame, period_seconds: int) -> DataFrame:
    """Apply ``filter_valid_rates`` and add ``period``, the start of each row's time bucket in epoch seconds."""
    return filter_valid_rates(raw).withColumn(
        "period", floor_to_period("timestamp", period_seconds)
    )


def deduplicate_points(raw: DataFrame) -> DataFrame:
    """Keep the highest valid rate for each series and second.

    Intended for small or evenly distributed inputs; otherwise use ``deduplicate_points_by_block``.
    """
    return (
        filter_valid_rates(raw)
        .groupBy(*SERIES, "timestamp")
        .agg(F.max("rate").alias("rate"))
    )


def deduplicate_points_by_block(rates: DataFrame, block_column: str) -> DataFrame:
    """Deduplicate valid rates to the highest per series and second within each time block, with bounded task sizes.

    A later window partitioned by ``block_column`` and series and ordered by ``timestamp`` needs no shuffle or sort.
    """
    keys = (block_column, *SERIES)
    next_timestamp = lead("timestamp").over(
        Window.partitionBy(*keys).orderBy("timestamp", "rate")
    )
    flagged = repartition_rates(rates, keys).withColumn(
        "highest", ~next_timestamp.eqNullSafe(col("timestamp"))
    )
    return flagged.filter("highest").drop("highest")


def highest_rates(rates: DataFrame) -> DataFrame:
    """Deduplicate valid rates on all columns except ``rate``, keeping the highest rate."""
    return rates.groupBy(*rates.drop("rate").columns).agg(F.max("rate").alias("rate"))


def repartition_rates(rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition valid rates by ``keys`` into partitions of bounded size. One key must be a short time period.

    Most rows are already unique points, so map-side aggregation would hold an entire input split in memory without
    reducing the shuffle. Only oversized groups, such as heavily duplicated ones, are pre-aggregated by ``highest_rates``.
    """
    return apply_by_group_size(
        rates, keys, small=unchanged, large=highest_rates
    ).repartition(compute_partition_count(rates), *keys)


def closing_point() -> Column:
    """Return an aggregate expression for the latest ``timestamp`` and its highest ``rate``.

    Spark uses sort-based aggregation for structs, which is fastest when the first grouping key is a time column.
    """
    return F.max(struct("timestamp", "rate"))


def opening_rate() -> Column:
    """Return an aggregate expression for the highest rate at the earliest timestamp."""
    return F.max(struct(-col("timestamp"), "rate")).rate


def compute_closes(
    raw: DataFrame, keys: Sequence[str], period_seconds: int
) -> DataFrame:
    """Compute the closing ``timestamp`` and ``rate`` for each key and ``period``."""
    grouped = bucket_by_period(raw, period_seconds).groupBy("period", *keys)
    return grouped.agg(closing_point().alias("close")).select(
        *keys, "period", "close.*"
    )


def compute_median_rates(raw: DataFrame, period_seconds: int) -> DataFrame:
    """Compute the exact median ``rate`` of the observations from all sources for each pair and ``period``."""
    group_keys = ("period", *PAIR)

    def aggregate_median(rates: DataFrame, strategy: MedianStrategy) -> DataFrame:
        return strategy.summarize(rates, group_keys, "rate", distinct_rows=True).select(
            *group_keys, col("median").alias("rate")
        )

    return with_exact_medians(
        bucket_by_period(raw, period_seconds), group_keys, aggregate_median
    )


def hourly_returns(raw: DataFrame) -> DataFrame:
    """Compute the hour-over-hour ``log_return`` of each pair's median rate, where both hours have data."""
    with_previous = with_previous_period(
        compute_median_rates(raw, HOUR), PAIR, "period", HOUR, "rate"
    )
    log_return = log_ratio(col("rate"), col("previous"))
    return with_previous.select(
        *PAIR, col("period").alias("hour"), log_return.alias("log_return")
    )
