"""Volatility forecasting: predict each pair's absolute log return for the next hour."""

import math
import sys
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    exp,
    greatest,
    least,
    lit,
    log,
    median,
    percentile_approx,
    pmod,
    sin,
    timestamp_seconds,
    weekday,
    zeroifnull,
)

from rateloom.analytics.observations import hourly_returns
from rateloom.functions.epoch import DAY, HOUR, WEEK, utc_day
from rateloom.learning.evaluation import Evaluation, evaluate
from rateloom.operators.skew import salted_join
from rateloom.operators.timeline import with_trailing_aggregates
from rateloom.schema import PAIR
from rateloom.sources.storage import checkpoint, scratch_tables

# Added to each move to avoid log(0), because pegged pairs have zero returns.
_MOVE_FLOOR = 1e-6


def forecast_moves(raw: DataFrame, train_until: datetime) -> Evaluation:
    """Train on hours before ``train_until`` and predict each pair's absolute log return for every later hour.

    Moves span orders of magnitude and cluster in time, so a linear model predicts their logarithm from trailing
    averages for the pair and its base currency, the time of day and a weekend flag. Predictions use only earlier
    hours. The baseline is the median training move, and the metric is mean absolute error.
    """
    is_train = col("hour_start") < train_until
    with scratch_tables(raw.sparkSession) as store:
        moves = store(
            hourly_returns(raw)
            .withColumns(
                {
                    "hour_start": timestamp_seconds("hour"),
                    "actual_move": F.abs("log_return"),
                }
            )
            .withColumn("size", log(col("actual_move") + _MOVE_FLOOR))
        )
        statistics = avg("size"), percentile_approx("actual_move", 0.5)
        mean_log_move, median_move = moves.filter(is_train).agg(*statistics).first()
        if mean_log_move is None:
            predictions, median_move = moves.withColumn("predicted_move", lit(0.0)), 0.0
        else:
            predictions = _with_predicted_move(
                store(_with_features(moves, mean_log_move)), is_train
            )
        holdout = checkpoint(
            predictions.filter(~is_train).select(
                *PAIR, "hour_start", "actual_move", "predicted_move"
            )
        )
    return evaluate(
        "Mean absolute error of hourly moves",
        holdout,
        model_loss=F.abs(col("actual_move") - col("predicted_move")),
        baseline_loss=F.abs(col("actual_move") - median_move),
    )


def _with_features(moves: DataFrame, mean_log_move: float) -> DataFrame:
    """Add ``features``. Trailing means are smoothed hierarchically, so a new pair falls back to its base's mean."""

    def smoothed_mean(prefix: str, prior: Column) -> Column:
        return (zeroifnull(f"{prefix}_total") + prior) / (
            zeroifnull(f"{prefix}_count") + 1
        )

    hourly_base_means = moves.groupBy("base_currency", "hour").agg(
        avg("size").alias("size")
    )
    total, count = F.sum("size"), F.count("size")
    base_history = with_trailing_aggregates(
        hourly_base_means,
        ["base_currency"],
        "hour",
        base_total=(total, WEEK),
        base_count=(count, WEEK),
    )
    pair_history = with_trailing_aggregates(
        salted_join(moves, base_history.drop("size"), ["base_currency", "hour"]),
        PAIR,
        "hour",
        pair_total=(total, WEEK),
        pair_count=(count, WEEK),
        recent_total=(total, 6 * HOUR),
        recent_count=(count, 6 * HOUR),
    )
    base_level = smoothed_mean("base", lit(mean_log_move))
    pair_level = smoothed_mean("pair", base_level)
    angle = pmod("hour", lit(DAY)) * (2 * math.pi / DAY)
    is_weekend = (weekday(utc_day("hour")) >= 5).cast("double")
    features = {
        "base_level": base_level,
        "pair_level": pair_level,
        "recent_level": smoothed_mean("recent", pair_level),
        "day_sine": sin(angle),
        "day_cosine": cos(angle),
        "weekend": is_weekend,
        "weekend_level": is_weekend * pair_level,
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(pair_history.withColumns(features)).select(
        *moves.columns, "features"
    )


def _with_predicted_move(examples: DataFrame, is_train: Column) -> DataFrame:
    model = LinearRegression(labelCol="size", solver="normal", regParam=1e-3).fit(
        examples.filter(is_train)
    )
    predictions = model.transform(examples)
    move = (
        exp(col("prediction") + _median_residual(predictions.filter(is_train)))
        - _MOVE_FLOOR
    )
    return predictions.withColumn(
        "predicted_move", least(greatest(move, lit(0.0)), lit(sys.float_info.max))
    )


def _median_residual(predictions: DataFrame) -> float:
    """Return the median residual as a bias correction: least squares fits the mean, but the median minimizes MAE.

    Residuals are rounded to bound the number of distinct values to rank.
    """
    return predictions.agg(median(F.round(col("size") - col("prediction"), 2))).first()[
        0
    ]
