"""Common factors in hourly currency returns, extracted by principal component analysis (PCA)."""

import numpy as np
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from rateloom.analytics.observations import hourly_returns
from rateloom.schema import USD
from rateloom.sources.storage import empty_dataframe, scratch_tables

FACTOR_SCHEMA = (
    "component INT, target_currency STRING, loading DOUBLE, variance_share DOUBLE"
)

_MIN_VARIANCE_SHARE = 1e-9

# Up to this many targets, a full SVD is cheaper than solving iteratively for the leading components.
_SMALL_TARGET_COUNT = 200

# The SVD keeps a few vectors on the driver, each with one value per target.
MAX_TARGETS = 1_000_000


def compute_return_factors(
    raw: DataFrame, base: str = USD, n_components: int = 3, max_return: float = 0.05
) -> DataFrame:
    """Compute the leading principal components of the hourly returns from ``base`` to all its targets.

    Returns above ``max_return`` in magnitude are dropped as bad ticks, and missing returns are filled with 0. Loading
    vectors have unit norm, and their largest-magnitude entry is positive. The return matrix stays distributed; the
    driver holds only a bounded number of values per target, as does the result.
    """
    spark = raw.sparkSession
    returns = hourly_returns(raw.filter(col("base_currency") == base))
    with scratch_tables(spark) as store:
        returns = store(returns.filter(F.abs("log_return") <= max_return))
        targets = sorted(
            target
            for (target,) in returns.select("target_currency")
            .distinct()
            .take(MAX_TARGETS + 1)
        )
        if len(targets) > MAX_TARGETS:
            raise ValueError(
                f"{base} is quoted against over {MAX_TARGETS} symbols, too many for one decomposition."
            )
        if not targets:
            return empty_dataframe(spark, FACTOR_SCHEMA)
        hourly_vectors = store(_build_hourly_vectors(returns, targets))
        scaler = StandardScaler(
            inputCol="returns", outputCol="centred", withMean=True, withStd=False
        ).fit(hourly_vectors)
        total_sum_of_squares = float(np.sum(scaler.std.toArray() ** 2)) * (
            hourly_vectors.count() - 1
        )
        if total_sum_of_squares == 0:
            return empty_dataframe(spark, FACTOR_SCHEMA)
        matrix = RowMatrix(
            MLUtils.convertVectorColumnsFromML(
                scaler.transform(hourly_vectors).select("centred")
            )
        )
        svd = matrix.computeSVD(
            len(targets) if len(targets) <= _SMALL_TARGET_COUNT else n_components
        )
    variance_ratios = svd.s.toArray()[:n_components] ** 2 / total_sum_of_squares
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in svd.V.toArray().T[:n_components]
    ]
    loadings = [
        (component, target, loading, variance_ratio)
        for component, (axis, variance_ratio) in enumerate(
            zip(axes, variance_ratios.tolist(), strict=True), start=1
        )
        if variance_ratio >= _MIN_VARIANCE_SHARE
        for target, loading in zip(targets, axis.tolist(), strict=True)
    ]
    return spark.createDataFrame(loadings, FACTOR_SCHEMA)


def _build_hourly_vectors(returns: DataFrame, targets: list[str]) -> DataFrame:
    """Build one dense ``returns`` vector per hour, indexed by target and zero-filled where returns are missing."""
    target_indices = returns.sparkSession.createDataFrame(
        list(enumerate(targets)), "place INT, target_currency STRING"
    )
    entries = sort_array(collect_list(struct("place", "log_return")))
    hourly_entries = (
        returns.join(target_indices, "target_currency")
        .groupBy("hour")
        .agg(entries.alias("known"))
    )

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0.0), count)

    def pad_to_next_entry(entry: Column, position: Column) -> Column:
        next_index = coalesce(get("known", position + 1).place, lit(len(targets)))
        return concat(array(entry.log_return), zeros(next_index - entry.place - 1))

    dense_returns = concat(
        zeros(col("known")[0].place), flatten(transform("known", pad_to_next_entry))
    )
    return hourly_entries.select(array_to_vector(dense_returns).alias("returns"))
