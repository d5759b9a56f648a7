"""Market reports built from the raw rates table."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.analytics import agreement, averages, conversion, history, positions, risk
from rateloom.graphs import arbitrage, reach, valuation
from rateloom.sources.landed import read_raw_rates, read_table


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest rate, its age and the previous rate."""
    return history.build_rate_snapshot(read_raw_rates(spark, data_dir))


def rate_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity intervals for each series, one per rate change (SCD Type 2), for point-in-time lookups."""
    return history.build_validity_intervals(read_raw_rates(spark, data_dir))


def restated_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every nightly version of each pair's daily close, so past reports stay reproducible after late data."""
    return history.build_close_versions(read_raw_rates(spark, data_dir))


def hourly_filled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to an hourly grid, forward-filling rates that are less than six hours old."""
    return history.forward_fill_rates(read_raw_rates(spark, data_dir))


def time_weighted_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted daily mean rates, which avoid bias from bursts of polls."""
    return averages.time_weighted_means(read_raw_rates(spark, data_dir))


def period_average_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly average and closing rates per pair for accounting."""
    return averages.compute_period_averages(read_raw_rates(spark, data_dir))


def moving_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-hour mean, low and high at every point of each series."""
    return averages.moving_bands(read_raw_rates(spark, data_dir))


def smoothed_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' hourly closes with their exponential moving average."""
    return averages.compute_close_ema(read_raw_rates(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten pairs with the largest moves in either direction."""
    return risk.find_top_movers(read_raw_rates(spark, data_dir))


def daily_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' daily realized volatility from five-minute returns."""
    return risk.compute_realized_volatility(read_raw_rates(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' largest peak-to-trough decline."""
    return risk.compute_max_drawdowns(read_raw_rates(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of hourly returns for all symbols priced in USD."""
    return risk.compute_correlation_matrix(read_raw_rates(spark, data_dir))


def consensus_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's hourly consensus rate as the median of the per-provider medians, along with their range."""
    return agreement.compute_hourly_consensus(read_raw_rates(spark, data_dir))


def provider_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between the two currency providers' near-simultaneous quotes, per pair and day."""
    return agreement.compute_daily_spread(read_raw_rates(spark, data_dir))


def inverse_rate_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a provider's quotes for a pair and its inverse multiply to one."""
    return agreement.check_reciprocal_rates(read_raw_rates(spark, data_dir))


def coin_implied_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the USD exchange rates implied by coin prices with the currency providers' rates."""
    return agreement.compute_crypto_implied_rates(read_raw_rates(spark, data_dir))


def cross_rates_via_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily matrix of cross rates via USD, including pairs that no provider quotes."""
    return conversion.compute_daily_cross_rates(read_raw_rates(spark, data_dir))


def convert_amounts_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each amount at the rate as of its request time, falling back to the inverse pair, then a USD cross rate."""
    requests = read_table(spark, data_dir, "conversion_requests")
    return conversion.convert_amounts(requests, read_raw_rates(spark, data_dir))


def revalue_currency_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's running balance from conversions, with its daily USD value and revaluation gain."""
    requests = read_table(spark, data_dir, "conversion_requests")
    return positions.revalue_positions(requests, read_raw_rates(spark, data_dir))


def conversion_hops_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conversion hops from each symbol to USD per day, and identify unreachable symbols."""
    return reach.compute_daily_hops(read_raw_rates(spark, data_dir))


def best_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's highest-value route to USD per day, using at most four conversions with a fee on each."""
    return reach.find_best_routes(read_raw_rates(spark, data_dir))


def consistent_symbol_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily USD value of each symbol that best fits all quotes."""
    return valuation.compute_daily_values(
        read_raw_rates(spark, data_dir)
    ).withColumnRenamed("value", "usd_value")


def triangular_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profitable three-currency cycles within a single snapshot."""
    return arbitrage.find_triangular_arbitrage(read_raw_rates(spark, data_dir))


def arbitrage_cycles_any_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a provider's closing rates contain an arbitrage cycle of any length, with one example each."""
    return arbitrage.find_arbitrage_cycles(read_raw_rates(spark, data_dir))
