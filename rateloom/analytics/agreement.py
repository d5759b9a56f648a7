"""Rate consistency metrics across providers and within each provider."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    timestamp_seconds,
    when,
)

from rateloom.analytics.observations import (
    highest_rates,
    bucket_by_period,
    has_distinct_currencies,
    compute_median_rates,
    repartition_rates,
    filter_valid_rates,
)
from rateloom.functions.epoch import DAY, HOUR, MINUTE, utc_day
from rateloom.operators.quantiles import MedianStrategy, with_exact_medians
from rateloom.operators.timeline import carry_forward
from rateloom.schema import COIN_PROVIDER, PAIR, PAIR_PROVIDER, QUOTE_PROVIDER, USD
from rateloom.sources.storage import checkpoint


def compute_hourly_consensus(raw: DataFrame) -> DataFrame:
    """Compute the median and range of the per-source medians for each pair and hour, weighting sources equally."""
    group_keys = ("period", *PAIR)

    def aggregate_source_medians(
        rates: DataFrame, strategy: MedianStrategy
    ) -> DataFrame:
        source_medians = strategy.summarize(
            rates, (*group_keys, "source"), "rate", distinct_rows=True
        ).select(*group_keys, "median")
        return strategy.summarize(source_medians, group_keys, "median")

    return with_exact_medians(
        bucket_by_period(raw, HOUR), group_keys, aggregate_source_medians
    ).select(
        *PAIR,
        timestamp_seconds("period").alias("hour_start"),
        col("n_values").alias("n_sources"),
        col("median").alias("rate"),
        col("low").alias("low_rate"),
        col("high").alias("high_rate"),
    )


def compute_daily_spread(
    raw: DataFrame,
    source: str = QUOTE_PROVIDER,
    reference_source: str = PAIR_PROVIDER,
    max_age_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Summarize the ratio of ``source`` rates to ``reference_source`` rates for each pair and day.

    Each point is matched as of its timestamp to the latest reference point within ``max_age_seconds``.
    """
    rates_by_second = (
        filter_valid_rates(raw.filter(col("source").isin(source, reference_source)))
        .groupBy(*PAIR, "timestamp")
        .agg(
            _max_rate_if(col("source") == source, "own"),
            _max_rate_if(col("source") == reference_source, "other"),
        )
    )
    aligned = carry_forward(rates_by_second, PAIR, ["other"], max_age_seconds).filter(
        isnotnull("own")
    )
    ratio = col("own") / col("other")
    return aligned.groupBy(*PAIR, utc_day("timestamp").alias("day")).agg(
        count("*").alias("n_points"),
        count("other").alias("n_matched"),
        avg(ratio).alias("mean_ratio"),
        F.min(ratio).alias("min_ratio"),
        F.max(ratio).alias("max_ratio"),
    )


def check_reciprocal_rates(raw: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Check that simultaneous forward and reverse quotes multiply to 1, summarized by source, day and symbol pair."""
    is_forward = col("base_currency") < col("target_currency")
    quotes = bucket_by_period(raw.filter(has_distinct_currencies()), DAY).withColumns(
        {"symbol_a": least(*PAIR), "symbol_b": greatest(*PAIR), "outward": is_forward}
    )
    group_keys = ("source", "period", "symbol_a", "symbol_b")
    round_trips = (
        repartition_rates(quotes.drop(*PAIR), group_keys)
        .groupBy(*group_keys, "timestamp")
        .agg(
            _max_rate_if(col("outward"), "there"), _max_rate_if(~col("outward"), "back")
        )
        .withColumn("product", col("there") * col("back"))
        .filter(isnotnull("product"))
    )
    daily_stats = round_trips.groupBy(*group_keys).agg(
        count("*").alias("n_snapshots"),
        count_if(F.abs(col("product") - 1) > tolerance).alias("n_inconsistent"),
        F.min("product").alias("min_round_trip"),
        F.max("product").alias("max_round_trip"),
    )
    return daily_stats.withColumn("period", utc_day("period")).withColumnRenamed(
        "period", "day"
    )


def compute_crypto_implied_rates(raw: DataFrame, anchor: str = USD) -> DataFrame:
    """Compare the median crypto-implied rate with the market rate for each currency and hour.

    Implied rates are derived from coins quoted in both that currency and ``anchor`` at the same timestamp.
    """
    crypto_rates = raw.filter(col("source") == COIN_PROVIDER)
    is_anchor_quote = col("target_currency") == anchor
    partition_keys = ("period", "base_currency")
    anchor_price = F.max(when(is_anchor_quote, col("rate"))).over(
        Window.partitionBy("timestamp", *partition_keys)
    )
    group_keys = ("period", "target_currency")
    implied_rates = (
        highest_rates(
            repartition_rates(bucket_by_period(crypto_rates, HOUR), partition_keys)
        )
        .withColumn("price", anchor_price)
        .filter(~is_anchor_quote & isnotnull("price"))
        .select(*group_keys, (col("rate") / col("price")).alias("implied"))
    )
    hourly_medians = with_exact_medians(
        checkpoint(implied_rates),
        group_keys,
        lambda quotes, strategy: strategy.summarize(quotes, group_keys, "implied"),
    )
    market_rates = compute_median_rates(
        raw.filter((col("source") != COIN_PROVIDER) & (col("base_currency") == anchor)),
        HOUR,
    )
    return hourly_medians.join(market_rates, list(group_keys), "left").select(
        col("target_currency").alias("currency"),
        timestamp_seconds("period").alias("hour_start"),
        col("n_values").alias("n_quotes"),
        col("median").alias("implied_rate"),
        col("rate").alias("market_rate"),
        (col("median") / col("rate")).alias("premium_ratio"),
    )


def _max_rate_if(condition: Column, name: str) -> Column:
    return F.max(when(condition, col("rate"))).alias(name)
