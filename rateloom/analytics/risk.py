"""Market risk metrics: top movers, volatility, drawdowns and correlations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    greatest,
    isnotnull,
    lag,
    least,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    timestamp_seconds,
    when,
)

from rateloom.analytics.observations import (
    deduplicate_points_by_block,
    compute_closes,
    closing_point,
    hourly_returns,
    bucket_by_period,
    opening_rate,
)
from rateloom.functions.epoch import DAY, MINUTE, utc_day
from rateloom.functions.numbers import log_ratio
from rateloom.operators.matrix import build_matrix_cells
from rateloom.schema import PAIR, SERIES, USD
from rateloom.sources.storage import checkpoint

# Returns with a standard deviation below this threshold are treated as constant.
MIN_DEVIATION = 1e-12


def find_top_movers(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` pairs per day with the largest open-to-close move by ratio, in either direction."""
    daily_rates = (
        bucket_by_period(raw, DAY)
        .groupBy("period", *PAIR)
        .agg(
            opening_rate().alias("open_rate"),
            closing_point().rate.alias("close_rate"),
            (F.min("timestamp") < F.max("timestamp")).alias("seen_twice"),
        )
    )
    move_factor = greatest("open_rate", "close_rate") / least("open_rate", "close_rate")
    rank = row_number().over(
        Window.partitionBy("period").orderBy(desc("move_factor"), *PAIR)
    )
    ranked = (
        daily_rates.filter("seen_twice")
        .withColumn("move_factor", move_factor)
        .withColumn("place", rank)
    )
    return ranked.filter(col("place") <= top_n).select(
        utc_day("period").alias("day"),
        "place",
        *PAIR,
        "open_rate",
        "close_rate",
        "move_factor",
    )


def compute_realized_volatility(
    raw: DataFrame, interval_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute the realized volatility of each series and day, not annualized.

    This is the square root of the sum of squared log returns between closes sampled every ``interval_seconds``.
    """
    closes = compute_closes(raw, SERIES, interval_seconds).withColumn(
        "day", utc_day("period")
    )
    previous_rate = lag("rate").over(
        Window.partitionBy(*SERIES, "day").orderBy("period")
    )
    with_previous = closes.withColumn("previous", previous_rate).filter(
        isnotnull("previous")
    )
    log_return = log_ratio(col("rate"), col("previous"))
    return with_previous.groupBy(*SERIES, "day").agg(
        count("*").alias("n_returns"), sqrt(F.sum(log_return**2)).alias("volatility")
    )


def compute_max_drawdowns(raw: DataFrame) -> DataFrame:
    """Compute the maximum drawdown of each series, returning its peak, trough and trough-to-peak ratio.

    The maximum drawdown is either intraday or runs from an earlier day's high to a later day's low. Each day is
    therefore aggregated to its high, low and maximum intraday drawdown, and only these are compared across days.
    """
    point = struct("rate", "timestamp")
    peak_sort_key = struct("rate", (-col("timestamp")).alias("negated_second"))

    def build_drawdown(peak: str, trough: str) -> Column:
        return struct(
            (col(f"{trough}.rate") / col(f"{peak}.rate")).alias("trough_ratio"),
            timestamp_seconds(f"{trough}.timestamp").alias("trough_ts"),
            timestamp_seconds(-col(f"{peak}.negated_second")).alias("peak_ts"),
            col(f"{peak}.rate").alias("peak_rate"),
            col(f"{trough}.rate").alias("trough_rate"),
        )

    intraday_window = (
        Window.partitionBy("period", *SERIES)
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_stats = (
        deduplicate_points_by_block(bucket_by_period(raw, DAY), "period")
        .withColumns(
            {"point": point, "peak": F.max(peak_sort_key).over(intraday_window)}
        )
        .groupBy("period", *SERIES)
        .agg(
            F.max("peak").alias("high"),
            F.min("point").alias("low"),
            F.min(build_drawdown("peak", "point")).alias("own_fall"),
        )
    )
    prior_days_window = (
        Window.partitionBy(*SERIES)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    multiday_drawdown = when(
        isnotnull("earlier_high"), build_drawdown("earlier_high", "low")
    )
    max_drawdowns = (
        daily_stats.withColumn("earlier_high", F.max("high").over(prior_days_window))
        .groupBy(*SERIES)
        .agg(F.min(least("own_fall", multiday_drawdown)).alias("fall"))
    )
    fields = ("peak_ts", "peak_rate", "trough_ts", "trough_rate", "trough_ratio")
    return max_drawdowns.select(*SERIES, *(f"fall.{name}" for name in fields))


def compute_correlation_matrix(
    raw: DataFrame, target_currency: str = USD, min_hours: int = 3
) -> DataFrame:
    """Compute pairwise Pearson correlations of hourly returns, using only hours in which both symbols have a return.

    Each hour's matrix cells are partially aggregated into moments in the task that produces them, so the cells
    themselves are never shuffled.
    """
    returns = checkpoint(
        hourly_returns(raw.filter(col("target_currency") == target_currency))
    )
    returns_a, returns_b = (
        returns.select(
            "hour",
            col("base_currency").alias(f"symbol_{side}"),
            col("log_return").alias(side),
        )
        for side in "ab"
    )
    moments = (
        build_matrix_cells(returns_a, "symbol_a", returns_b, "symbol_b", matrix="hour")
        .filter(col("symbol_a") < col("symbol_b"))
        .groupBy("symbol_a", "symbol_b")
        .agg(
            count("*").alias("n_hours"),
            covar_pop("a", "b").alias("covariance"),
            stddev_pop("a").alias("deviation_a"),
            stddev_pop("b").alias("deviation_b"),
        )
    )
    both_have_variance = least("deviation_a", "deviation_b") >= MIN_DEVIATION
    correlation = when(
        both_have_variance,
        col("covariance") / (col("deviation_a") * col("deviation_b")),
    )
    return moments.filter(col("n_hours") >= min_hours).select(
        "symbol_a", "symbol_b", "n_hours", correlation.alias("correlation")
    )
