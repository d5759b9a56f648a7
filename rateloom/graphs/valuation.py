"""Least-squares valuation of each symbol from all quotes. Rates derived from these values are arbitrage-free."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, isnotnull, lit, log, when

from rateloom.analytics.observations import (
    has_distinct_currencies,
    compute_median_rates,
)
from rateloom.functions.epoch import DAY, utc_day
from rateloom.graphs.kernels import RESIDUAL_TOLERANCE, solve_least_squares
from rateloom.graphs.reach import symmetrize_edges, compute_hops_distributed
from rateloom.operators.skew import apply_by_group_size, salted_join
from rateloom.schema import PAIR, USD
from rateloom.sources.storage import checkpoint, checkpoint_result, scratch_tables

_VALUES_SCHEMA = "period BIGINT, symbol STRING, log_value DOUBLE, degree BIGINT"
_NODE_KEYS = ["period", "symbol"]


def compute_daily_values(raw: DataFrame, numeraire: str = USD) -> DataFrame:
    """Return the daily ``value``, in ``numeraire``, and quote count of each symbol connected to that currency.

    Each pair's daily median counts as one quote. The values minimize the sum of squares of
    ``ln(quote * target's value / base's value)``, which is a sparse linear system in their logarithms.
    """
    medians = compute_median_rates(raw.filter(has_distinct_currencies()), DAY)
    log_values = solve_log_values(
        checkpoint(medians.select("period", *PAIR, log("rate").alias("log_rate"))),
        numeraire,
    )
    return log_values.select(
        utc_day("period").alias("day"),
        "symbol",
        exp("log_value").alias("value"),
        col("degree").alias("n_quotes"),
    )


def solve_log_values(quotes: DataFrame, numeraire: str) -> DataFrame:
    """Solve for each symbol's ``log_value``.

    ``quotes`` must be checkpointed and have one ``log_rate`` per period and pair of distinct currencies.
    """

    def solve_small_graphs(graphs: DataFrame) -> DataFrame:
        return graphs.groupBy("period").applyInArrow(
            lambda graph: solve_least_squares(graph, numeraire), _VALUES_SCHEMA
        )

    def solve_large_graphs(graphs: DataFrame) -> DataFrame:
        return checkpoint_result(
            graphs.sparkSession, lambda: _solve_distributed(graphs, numeraire)
        )

    return apply_by_group_size(
        quotes, ["period"], small=solve_small_graphs, large=solve_large_graphs
    )


def _solve_distributed(quotes: DataFrame, numeraire: str) -> DataFrame:
    """Run conjugate gradient with a Jacobi (degree) preconditioner, keeping one state row per day and symbol.

    Uses the Chronopoulos-Gear variant, so each iteration needs only one pass over the quotes and one
    aggregation per day.
    """
    adjacency = checkpoint(symmetrize_edges(quotes))
    connected = compute_hops_distributed(quotes, numeraire).filter(isnotnull("hops"))
    state = (
        adjacency.groupBy(*_NODE_KEYS)
        .agg(
            count("*").alias("degree"),
            F.sum(col("sign") * col("log_rate")).alias("residual"),
        )
        .join(connected, _NODE_KEYS, "left_semi")
        .withColumn(
            "scale", when(col("symbol") == numeraire, 0.0).otherwise(1 / col("degree"))
        )
        .withColumns(
            dict.fromkeys(
                ("log_value", "direction", "direction_effect", "error", "step"),
                lit(0.0),
            )
        )
    )
    with scratch_tables(quotes.sparkSession) as store:
        while True:
            preconditioned = store(_with_preconditioned_residual(state, adjacency))
            step_sizes = store(_compute_step_sizes(preconditioned))
            if step_sizes.filter(col("error") > RESIDUAL_TOLERANCE).isEmpty():
                return checkpoint(
                    preconditioned.select(*_NODE_KEYS, "log_value", "degree")
                )
            state = _apply_cg_step(
                preconditioned.drop("error", "step").join(step_sizes, "period")
            )


def _with_preconditioned_residual(state: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Add the preconditioned residual (``nudge``) and its product with the graph Laplacian (``nudge_effect``)."""
    preconditioned = state.withColumn("nudge", col("residual") * col("scale"))
    neighbours = preconditioned.select(
        "period", col("symbol").alias("neighbour"), "nudge"
    )
    neighbour_sums = (
        salted_join(adjacency, neighbours, ["period", "neighbour"])
        .groupBy(*_NODE_KEYS)
        .agg(F.sum("nudge").alias("pull"))
    )
    laplacian_product = col("degree") * col("nudge") - col("pull")
    return (
        preconditioned.join(neighbour_sums, _NODE_KEYS)
        .withColumn("nudge_effect", laplacian_product)
        .drop("pull")
    )


def _compute_step_sizes(preconditioned: DataFrame) -> DataFrame:
    """Compute each day's residual ``error``, ``momentum`` (CG beta) and ``step`` (CG alpha, 0 once converged)."""
    daily_totals = preconditioned.groupBy("period").agg(
        F.sum(col("nudge") * col("residual")).alias("new_error"),
        F.sum(col("nudge") * col("nudge_effect")).alias("curvature"),
        F.max("error").alias("last_error"),
        F.max("step").alias("last_step"),
    )
    error = col("new_error")
    has_previous_step = col("last_step") != 0
    momentum = when(has_previous_step, error / col("last_error")).otherwise(0.0)
    curvature = col("curvature") - when(
        has_previous_step, momentum * error / col("last_step")
    ).otherwise(0.0)
    step = when(error > RESIDUAL_TOLERANCE, error / curvature).otherwise(0.0)
    return daily_totals.select(
        "period", error.alias("error"), momentum.alias("momentum"), step.alias("step")
    )


def _apply_cg_step(state: DataFrame) -> DataFrame:
    direction = col("nudge") + col("momentum") * col("direction")
    laplacian_product = col("nudge_effect") + col("momentum") * col("direction_effect")
    updates = {
        "direction": direction,
        "direction_effect": laplacian_product,
        "log_value": col("log_value") + col("step") * direction,
        "residual": col("residual") - col("step") * laplacian_product,
    }
    return state.withColumns(updates).drop("momentum")
