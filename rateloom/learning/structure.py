"""Beta estimation and clustering of currency pairs from their hourly returns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    regr_intercept,
    regr_slope,
    stddev_pop,
    struct,
    when,
)

from rateloom.analytics.observations import hourly_returns
from rateloom.analytics.risk import MIN_DEVIATION
from rateloom.operators.quantiles import MedianStrategy, with_exact_medians
from rateloom.schema import PAIR, USD
from rateloom.sources.storage import checkpoint, checkpoint_result

# An hour counts as flat if its absolute return is below this threshold.
_FLAT_RETURN_THRESHOLD = 1e-9


def compute_pair_betas(
    raw: DataFrame, benchmark: tuple[str, str] = (USD, "EUR"), min_hours: int = 3
) -> DataFrame:
    """Regress each pair's hourly returns on the benchmark's. Coefficients are null if the benchmark has no variance."""
    returns = checkpoint(hourly_returns(raw))
    base, target = benchmark
    market_returns = returns.filter(
        (col("base_currency") == base) & (col("target_currency") == target)
    )
    has_variance = stddev_pop("market") >= MIN_DEVIATION
    return (
        returns.join(
            market_returns.select("hour", col("log_return").alias("market")), "hour"
        )
        .groupBy(*PAIR)
        .agg(
            count("*").alias("n_hours"),
            when(has_variance, regr_intercept("log_return", "market")).alias("alpha"),
            when(has_variance, regr_slope("log_return", "market")).alias("beta"),
        )
        .filter(col("n_hours") >= min_hours)
    )


def behavior_clusters(
    raw: DataFrame, n_clusters: int = 4, min_returns: int = 3, seed: int = 7
) -> DataFrame:
    """Cluster pairs with k-means on log ``typical_move`` and ``flat_share``, the fraction of flat hours."""

    def aggregate_moves(moves: DataFrame, median_strategy: MedianStrategy) -> DataFrame:
        return (
            median_strategy.attach(moves, PAIR, "move", "typical_move")
            .groupBy(*PAIR)
            .agg(
                count("*").alias("n_returns"),
                F.max("typical_move").alias("typical_move"),
                (count_if(col("move") < _FLAT_RETURN_THRESHOLD) / count("*")).alias(
                    "flat_share"
                ),
            )
        )

    def build_profiles() -> DataFrame:
        moves = checkpoint(
            hourly_returns(raw).select(*PAIR, F.abs("log_return").alias("move"))
        )
        return with_exact_medians(moves, PAIR, aggregate_moves).filter(
            col("n_returns") >= min_returns
        )

    profiles = checkpoint_result(raw.sparkSession, build_profiles)
    features = {
        "move_score": log(col("typical_move") + 1e-6),
        "flat_score": col("flat_share"),
    }
    moments = profiles.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features.values())
    ).first()
    z_scores = {
        name: (feature - mean) / stddev
        for (name, feature), (mean, stddev) in zip(
            features.items(), moments, strict=True
        )
        if stddev
    }
    if not z_scores:
        return profiles.withColumn("cluster", lit(0))
    examples = VectorAssembler(
        inputCols=list(z_scores), outputCol="features"
    ).transform(profiles.withColumns(z_scores))
    model = KMeans(k=n_clusters, seed=seed, maxIter=200, predictionCol="cluster").fit(
        examples
    )
    return model.transform(examples).select(*profiles.columns, "cluster")
