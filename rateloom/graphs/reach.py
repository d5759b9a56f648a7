"""Conversion paths from each symbol to a destination currency, by fewest hops or by best rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rateloom.analytics.observations import (
    bucket_by_period,
    has_distinct_currencies,
    compute_median_rates,
)
from rateloom.functions.epoch import DAY, utc_day
from rateloom.graphs.kernels import breadth_first_search
from rateloom.operators.skew import apply_by_group_size, salted_join
from rateloom.schema import PAIR, USD
from rateloom.sources.storage import checkpoint, scratch_tables

_HOPS_SCHEMA = "period BIGINT, symbol STRING, hops INT, next_symbol STRING"


def compute_daily_hops(raw: DataFrame, destination: str = USD) -> DataFrame:
    """Return the minimum hop count to ``destination`` and the next hop per day and symbol, or nulls if unreachable."""

    def search_local(edges: DataFrame) -> DataFrame:
        return edges.groupBy("period").applyInArrow(
            lambda graph: breadth_first_search(graph, destination), _HOPS_SCHEMA
        )

    edges = checkpoint(bucket_by_period(raw, DAY).select("period", *PAIR).distinct())
    hops = apply_by_group_size(
        edges,
        ["period"],
        small=search_local,
        large=lambda graphs: compute_hops_distributed(graphs, destination),
    )
    return hops.select(utc_day("period").alias("day"), "symbol", "hops", "next_symbol")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``symbol``, ``neighbour`` and ``sign`` (1 from the base, otherwise -1)."""
    directions = (
        struct(
            col(src).alias("symbol"),
            col(dst).alias("neighbour"),
            lit(sign).alias("sign"),
        )
        for (src, dst), sign in ((PAIR, 1), (PAIR[::-1], -1))
    )
    return edges.select("*", inline(array(*directions))).drop(*PAIR)


def compute_hops_distributed(edges: DataFrame, destination: str) -> DataFrame:
    """Run breadth-first search over all periods at once, with one join per level and no depth limit."""
    adjacency = symmetrize_edges(edges).select("period", "symbol", "neighbour")
    initial_state = {
        "hops": when(col("symbol") == destination, 0),
        "next_symbol": lit(None).cast("string"),
    }
    with scratch_tables(edges.sparkSession) as store:
        symbols, level = (
            store(
                adjacency.select("period", "symbol")
                .distinct()
                .withColumns(initial_state)
            ),
            0,
        )
        while not symbols.filter(col("hops") == level).isEmpty():
            symbols, level = (
                store(_expand_frontier(level, symbols, adjacency)),
                level + 1,
            )
        return checkpoint(symbols)


def find_best_routes(
    raw: DataFrame,
    destination: str = USD,
    max_legs: int = 4,
    fee_multiplier: float = 0.999,
) -> DataFrame:
    """Find the highest-yielding route to ``destination`` per day and symbol, at daily median rates net of fees.

    Each iteration extends only each symbol's current best route by one leg, so cost is linear in the number of legs.
    """
    eligible_rates = raw.filter(
        has_distinct_currencies() & (col("base_currency") != destination)
    )
    legs = checkpoint(
        compute_median_rates(eligible_rates, DAY).withColumn(
            "rate", col("rate") * fee_multiplier
        )
    )
    direct_routes = legs.filter(col("target_currency") == destination).select(
        "period",
        col("base_currency").alias("symbol"),
        col("rate").alias("best_rate"),
        array(*PAIR).alias("route"),
    )
    best_routes = direct_routes
    for _ in range(max_legs - 1):
        route_suffixes = best_routes.withColumnRenamed("symbol", "target_currency")
        extended_routes = salted_join(
            legs, route_suffixes, ["period", "target_currency"]
        ).select(
            "period",
            col("base_currency").alias("symbol"),
            (col("rate") * col("best_rate")).alias("best_rate"),
            concat(array("base_currency"), "route").alias("route"),
        )
        candidates = direct_routes.unionByName(extended_routes).groupBy(
            "period", "symbol"
        )
        best_routes = candidates.agg(
            F.max(struct("best_rate", "route")).alias("best")
        ).select("period", "symbol", "best.*")
    return best_routes.select(
        utc_day("period").alias("day"), "symbol", "best_rate", "route"
    )


def _expand_frontier(level: int, symbols: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Assign ``level + 1`` and a next hop to the unvisited neighbours of the symbols at ``level``."""
    frontier = symbols.filter(col("hops") == level).select(
        "period", col("symbol").alias("neighbour")
    )
    frontier_edges = salted_join(adjacency, frontier, ["period", "neighbour"])
    next_hops = frontier_edges.groupBy("period", "symbol").agg(
        F.min("neighbour").alias("offer")
    )
    is_newly_reached = isnull("hops") & isnotnull("offer")
    updates = {
        "hops": when(is_newly_reached, level + 1).otherwise(col("hops")),
        "next_symbol": when(is_newly_reached, col("offer")).otherwise(
            col("next_symbol")
        ),
    }
    return (
        symbols.join(next_hops, ["period", "symbol"], "left")
        .withColumns(updates)
        .drop("offer")
    )
