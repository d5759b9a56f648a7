"""Holdout predictions and their error metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, current_timestamp, lit

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Mean errors of a model and its constant baseline. Both are ``None`` if the holdout set is empty."""

    measure: str
    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None

    def report(self, path: str) -> None:
        """Append one row with the metric name and both errors to a Parquet table."""
        errors = (
            lit(getattr(self, name)).cast("double").alias(name)
            for name in ("model_error", "baseline_error")
        )
        columns = (
            current_timestamp().alias("evaluated_at"),
            lit(self.measure).alias("measure"),
            *errors,
        )
        self.predictions.sparkSession.range(1, numPartitions=1).select(
            *columns
        ).write.parquet(path, mode="append")
        log.info("Stored the errors in %s", path)


def evaluate(
    metric_name: str, predictions: DataFrame, model_loss: Column, baseline_loss: Column
) -> Evaluation:
    """Average the model and baseline losses over the predictions and log them."""
    model_error, baseline_error = predictions.agg(
        avg(model_loss), avg(baseline_loss)
    ).first()
    log.info("%s: model %s, baseline %s", metric_name, model_error, baseline_error)
    return Evaluation(metric_name, predictions, model_error, baseline_error)
