"""Anomaly scores based on each observation's deviation from the rate implied by other providers and related pairs.

The expected log rate is modelled as a sum of effects:

1. each symbol's daily value, solved jointly over all pairs so that sparse pairs borrow strength from frequent ones;
2. hourly effects for the base and then the target currency, across all of their pairs and providers;
3. a constant bias per provider and pair.

Each effect after the first is the median of the remaining residuals (Tukey's median polish), which makes it robust
to the bad ticks being detected. The model is fitted on one median per series and hour, so high-volume series get no
extra weight and the cost of fitting does not grow with traffic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    timestamp_seconds,
    when,
    zeroifnull,
)

from rateloom.analytics.observations import bucket_by_period, has_distinct_currencies
from rateloom.functions.epoch import DAY, HOUR, floor_to_period
from rateloom.graphs.valuation import solve_log_values
from rateloom.operators.quantiles import approximate_quantiles
from rateloom.operators.skew import salted_join
from rateloom.schema import PAIR, SERIES, USD
from rateloom.sources.storage import checkpoint, checkpoint_result

_CELL_KEYS = (*SERIES, "hour")
_EFFECT_KEYS = (("base_currency", "hour"), ("target_currency", "hour"), SERIES)

# With fewer samples, a bad tick would shift the median and go undetected.
_MIN_EFFECT_SAMPLES = 3

# Each series' error scale is shrunk towards the global scale, which is weighted as this many observations.
_PRIOR_OBSERVATIONS = 5
_MIN_USUAL_ERROR = 1e-6


def score_observations(raw: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Return each observation with its ``expected_rate``, anomaly ``score`` and ``suspect`` flag.

    The score is the absolute log deviation from the expected rate divided by the series' error scale, which is
    the smoothed 75th percentile of those deviations.
    """
    errors = checkpoint_result(raw.sparkSession, lambda: _with_errors(raw))
    score = col("error") / col("usual_error")
    return salted_join(errors, _estimate_error_scales(errors), SERIES).select(
        "source",
        timestamp_seconds("timestamp").alias("ts"),
        *PAIR,
        "rate",
        exp("expected").alias("expected_rate"),
        score.alias("score"),
        (score > threshold).alias("suspect"),
    )


def _with_errors(raw: DataFrame) -> DataFrame:
    rates = bucket_by_period(raw, HOUR).withColumnRenamed("period", "hour")
    joined = salted_join(rates, _estimate_log_rates(rates), _CELL_KEYS).distinct()
    return joined.withColumn("error", F.abs(log("rate") - col("expected")))


def _estimate_log_rates(rates: DataFrame) -> DataFrame:
    log_rates = rates.withColumn("log_rate", log("rate"))
    cells = checkpoint(
        log_rates.groupBy(*_CELL_KEYS).agg(
            *approximate_quantiles("log_rate", log_rate=0.5)
        )
    )
    cells = cells.withColumn("period", floor_to_period("hour", DAY))
    cells = cells.join(_compute_daily_baselines(cells), ["period", *PAIR])
    for keys in _EFFECT_KEYS:
        cells = _add_median_effect(checkpoint(cells), keys)
    return checkpoint(cells.select(*_CELL_KEYS, "expected"))


def _compute_daily_baselines(cells: DataFrame) -> DataFrame:
    """Return each pair's daily log rate implied by symbol values, or its own median if disconnected from USD."""
    quotes = checkpoint(
        cells.groupBy("period", *PAIR).agg(
            *approximate_quantiles("log_rate", log_rate=0.5)
        )
    )
    log_values = checkpoint(
        solve_log_values(quotes.filter(has_distinct_currencies()), USD)
    )
    for side in PAIR:
        side_values = log_values.select(
            "period", col("symbol").alias(side), col("log_value").alias(f"{side}_value")
        )
        quotes = salted_join(quotes, side_values, ["period", side], "left")
    implied = coalesce(
        col("base_currency_value") - col("target_currency_value"), "log_rate"
    )
    return quotes.select(
        "period",
        *PAIR,
        when(has_distinct_currencies(), implied).otherwise(0.0).alias("expected"),
    )


def _add_median_effect(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    effects = (
        cells.withColumn("unexplained", col("log_rate") - col("expected"))
        .groupBy(*keys)
        .agg(
            count("*").alias("votes"), *approximate_quantiles("unexplained", effect=0.5)
        )
        .filter(col("votes") >= _MIN_EFFECT_SAMPLES)
    )
    adjusted = col("expected") + zeroifnull("effect")
    return (
        salted_join(cells, effects, keys, "left")
        .withColumn("expected", adjusted)
        .select(*cells.columns)
    )


def _estimate_error_scales(errors: DataFrame) -> DataFrame:
    series_stats = checkpoint(
        errors.groupBy(*SERIES).agg(
            count("*").alias("n"), *approximate_quantiles("error", own=0.75)
        )
    )
    global_scale = (
        series_stats.agg(*approximate_quantiles("own", overall=0.75)).first()[0] or 0.0
    )
    smoothed_scale = (col("own") * col("n") + global_scale * _PRIOR_OBSERVATIONS) / (
        col("n") + _PRIOR_OBSERVATIONS
    )
    return series_stats.select(
        *SERIES, greatest(smoothed_scale, lit(_MIN_USUAL_ERROR)).alias("usual_error")
    )
