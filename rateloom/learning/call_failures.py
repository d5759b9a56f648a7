"""Failure prediction for single-pair calls, so that collectors can skip or reroute them."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
    zeroifnull,
)

from rateloom.functions.epoch import DAY, HOUR, floor_to_period
from rateloom.learning.evaluation import Evaluation, evaluate
from rateloom.operators.skew import salted_join
from rateloom.operators.timeline import with_trailing_aggregates
from rateloom.schema import PAIR
from rateloom.sources.storage import checkpoint, scratch_tables

# Recent provider calls are bucketed into 100 ms ticks, because a whole poll takes only about a second.
_TICK_MICROS = 100_000
_TICKS_PER_MINUTE = 600

_FEATURES = (*PAIR, "hour_of_day", "instant_failures", "recent_failures")
_NUM_HASHED_FEATURES = 2**14


def predict_failures(pair_calls: DataFrame, train_until: datetime) -> Evaluation:
    """Train on calls before ``train_until`` and predict the failure ``probability`` of each later call.

    Fits a logistic regression on the two currencies (some are never supported), the hour of day, and the failure
    rate over the preceding seconds and minutes (failures cluster during outages). Currencies are hashed, so unseen
    ones need no vocabulary. The baseline is the training failure rate, and the metric is mean squared error.
    """
    failed = (isnotnull("error") | isnull("rate")).alias("failed")
    is_train = col("fetched_at") < train_until
    label = col("failed").cast("double")
    with scratch_tables(pair_calls.sparkSession) as store:
        calls = store(
            pair_calls.select("poll_id", "seq", "fetched_at", *PAIR, failed).distinct()
        )
        failure_rate = calls.filter(is_train).agg(avg(label)).first()[0]
        baseline = 0.5 if failure_rate is None else failure_rate
        if failure_rate in (None, 0, 1):
            predictions = calls.withColumn("probability", lit(baseline))
        else:
            hasher = FeatureHasher(
                inputCols=list(_FEATURES),
                outputCol="features",
                numFeatures=_NUM_HASHED_FEATURES,
            )
            examples = hasher.transform(
                store(_with_features(calls, failure_rate))
            ).withColumn("label", label)
            model = LogisticRegression(regParam=0.005, tol=1e-4).fit(
                examples.filter(is_train)
            )
            predictions = model.transform(examples).withColumn(
                "probability", vector_to_array("probability")[1]
            )
        holdout = checkpoint(
            predictions.filter(~is_train).select(
                "poll_id", "seq", "failed", "probability"
            )
        )
    return evaluate(
        "Mean squared error of failure probabilities",
        holdout,
        model_loss=(col("probability") - label) ** 2,
        baseline_loss=(label - baseline) ** 2,
    )


def _with_features(calls: DataFrame, prior_failure_rate: float) -> DataFrame:
    """Add feature columns. To avoid leakage, failure rates use only ticks and minutes before the call's own."""

    def compute_failure_rate(
        buckets: DataFrame, time_col: str, window_size: int, output_col: str
    ) -> DataFrame:
        totals = with_trailing_aggregates(
            buckets,
            [],
            time_col,
            failures=(F.sum("n_failed"), window_size),
            attempts=(F.sum("n_calls"), window_size),
        )
        failure_rate = (zeroifnull("failures") + prior_failure_rate) / (
            zeroifnull("attempts") + 1
        )
        return totals.select(time_col, failure_rate.alias(output_col))

    calls = calls.withColumn("tick", floor(unix_micros("fetched_at") / _TICK_MICROS))
    minute = floor(col("tick") / _TICKS_PER_MINUTE).alias("minute")
    tick_counts = calls.groupBy("tick").agg(
        count("*").alias("n_calls"), count_if("failed").alias("n_failed")
    )
    minute_counts = tick_counts.groupBy(minute).agg(
        F.sum("n_calls").alias("n_calls"), F.sum("n_failed").alias("n_failed")
    )
    failure_rates = (
        compute_failure_rate(tick_counts, "tick", 100, "instant_failures")
        .withColumn("minute", minute)
        .join(
            compute_failure_rate(minute_counts, "minute", 15, "recent_failures"),
            "minute",
        )
    )
    hour_of_day = floor_to_period(
        pmod(unix_seconds("fetched_at"), lit(DAY)), HOUR
    ).cast("string")
    return salted_join(calls, failure_rates, ["tick"]).withColumn(
        "hour_of_day", hour_of_day
    )
