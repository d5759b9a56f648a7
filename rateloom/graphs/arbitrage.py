"""Arbitrage detection: find profitable conversion cycles. Rates are used only as quoted, never inverted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exp,
    inline,
    least,
    lit,
    log,
    size,
    struct,
    timestamp_seconds,
    when,
)

from rateloom.analytics.observations import (
    compute_closes,
    has_distinct_currencies,
    deduplicate_points,
    filter_valid_rates,
)
from rateloom.functions.columns import let
from rateloom.functions.epoch import HOUR
from rateloom.graphs.kernels import MIN_IMPROVEMENT, profitable_loop
from rateloom.graphs.reach import symmetrize_edges
from rateloom.operators.skew import apply_by_group_size, salted_join, unchanged
from rateloom.schema import PAIR, SERIES, SNAPSHOT
from rateloom.sources.storage import checkpoint, empty_dataframe, scratch_tables

_GRAPH_KEYS = ["source", "period"]
_NODE_KEYS = [*_GRAPH_KEYS, "symbol"]
_CYCLE_SCHEMA = "source STRING, period BIGINT, symbols ARRAY<STRING>, log_gain DOUBLE"

# A linear scan per quote is only worthwhile for short symbol lists. Longer ones are filtered by the later joins.
_SHORT_LIST_THRESHOLD = 256


def find_triangular_arbitrage(
    raw_rates: DataFrame, min_product: float = 1.0002
) -> DataFrame:
    """Find three-symbol cycles whose rate product exceeds ``min_product``, per source and second.

    Each triangle is enumerated only from its lowest-degree symbol. This avoids pairing all edges of a hub such as
    USD, so a snapshot with m edges yields O(m^1.5) candidates, matching the upper bound on its triangle count.
    """
    quotes = filter_valid_rates(raw_rates.filter(has_distinct_currencies()))
    edges = _orient_edges_by_degree(
        deduplicate_points(
            apply_by_group_size(
                quotes, SNAPSHOT, small=_prune_dead_ends, large=unchanged
            )
        )
    )

    def as_leg(df: DataFrame, base: str, target: str) -> DataFrame:
        column_mapping = {
            "base_currency": base,
            "target_currency": target,
            "rate": f"{base}_rate",
        }
        return df.drop("ascends").withColumnsRenamed(column_mapping)

    vertices = ("first", "second", "third")
    triangles = (
        as_leg(edges.filter("ascends"), "first", "second")
        .join(
            as_leg(edges.filter("NOT ascends"), "third", "first"), [*SNAPSHOT, "first"]
        )
        .join(as_leg(edges, "second", "third"), [*SNAPSHOT, "second", "third"])
    )
    rotations = (
        struct(
            col(a).alias("symbol_a"),
            col(b).alias("symbol_b"),
            col(c).alias("symbol_c"),
            (col(f"{a}_rate") * col(f"{b}_rate") * col(f"{c}_rate")).alias("product"),
        )
        for a, b, c in (vertices[start:] + vertices[:start] for start in range(3))
    )
    cycles = triangles.select(
        "source",
        timestamp_seconds("timestamp").alias("ts"),
        least(*rotations).alias("loop"),
    )
    return cycles.select("source", "ts", "loop.*").filter(col("product") > min_product)


def find_arbitrage_cycles(
    raw_rates: DataFrame, after_fee_factor: float = 0.9999
) -> DataFrame:
    """Find at most one profitable cycle of any length and its ``gain`` per source and hour, using closes net of fees.

    Returns the best of the cycles Bellman-Ford detects first, whether a graph is solved in one task or with joins.
    """

    def find_cycles_in_task(graphs: DataFrame) -> DataFrame:
        return graphs.groupBy(*_GRAPH_KEYS).applyInArrow(profitable_loop, _CYCLE_SCHEMA)

    hourly_closes = compute_closes(
        raw_rates.filter(has_distinct_currencies()), SERIES, HOUR
    )
    legs = checkpoint(
        hourly_closes.select(
            *_GRAPH_KEYS, *PAIR, log(col("rate") * after_fee_factor).alias("log_worth")
        )
    )
    cycles = apply_by_group_size(
        legs, _GRAPH_KEYS, small=find_cycles_in_task, large=_find_cycles_distributed
    )
    min_symbol_position = array_position("symbols", array_min("symbols")).cast("int")
    return cycles.select(
        "source",
        timestamp_seconds("period").alias("hour_start"),
        F.slice(
            concat("symbols", "symbols"), min_symbol_position, size("symbols")
        ).alias("symbols"),
        exp("log_gain").alias("gain"),
    )


def _prune_dead_ends(quotes: DataFrame) -> DataFrame:
    """Prefilter small snapshots by dropping quotes with a symbol that is only bought or only sold, as most have."""

    def filter_quotes(symbols: Column) -> Column:
        def has_both_endpoints(quote: Column) -> Column:
            return array_contains(symbols, quote.base_currency) & array_contains(
                symbols, quote.target_currency
            )

        num_symbols = size(symbols)
        return when(num_symbols > _SHORT_LIST_THRESHOLD, col("quotes")).when(
            num_symbols >= 3, F.filter("quotes", has_both_endpoints)
        )

    snapshots = quotes.groupBy("timestamp", "source").agg(
        collect_list(struct(*PAIR, "rate")).alias("quotes")
    )
    bought_and_sold = array_intersect("quotes.base_currency", "quotes.target_currency")
    return snapshots.select(*SNAPSHOT, inline(let(bought_and_sold, filter_quotes)))


def _orient_edges_by_degree(edges: DataFrame) -> DataFrame:
    """Keep edges between symbols that are both bought and sold, flagging those whose target ranks higher by degree."""
    with scratch_tables(edges.sparkSession) as materialize:
        edges = materialize(edges)
        degrees = materialize(
            symmetrize_edges(edges)
            .groupBy(*SNAPSHOT, "symbol")
            .agg(count("*").alias("degree"), F.sum("sign").alias("balance"))
            .filter(F.abs("balance") < col("degree"))
        )
        for side in PAIR:
            rank = struct("degree", "symbol").alias(f"{side}_rank")
            edges = salted_join(
                edges,
                degrees.select(*SNAPSHOT, col("symbol").alias(side), rank),
                [*SNAPSHOT, side],
            )
        is_ascending = col("base_currency_rank") < col("target_currency_rank")
        return checkpoint(
            edges.select(*SNAPSHOT, *PAIR, "rate", is_ascending.alias("ascends"))
        )


def _find_cycles_distributed(legs: DataFrame) -> DataFrame:
    """Run Bellman-Ford with joins, keeping one row per symbol with its best path and cumulative log weights.

    If an improved path revisits a node, the subpath from that node is a profitable cycle and the search stops for
    that graph. All other paths remain acyclic, so the search terminates after at most one iteration per symbol.
    """
    outgoing_edges = legs.withColumnRenamed("base_currency", "symbol")
    initial_state = {
        "path": array("symbol"),
        "scores": array(lit(0.0)),
        "changed": lit(True),
    }
    path_updates = {
        name: when(
            col("changed"), array_append(f"offer.{name}", col(value_col))
        ).otherwise(col(name))
        for name, value_col in (("path", "symbol"), ("scores", "offer.score"))
    }
    with scratch_tables(legs.sparkSession) as materialize:
        paths = materialize(
            outgoing_edges.select(*_NODE_KEYS).distinct().withColumns(initial_state)
        )
        cycles = empty_dataframe(legs.sparkSession, _CYCLE_SCHEMA)
        while not paths.filter("changed").isEmpty():
            relaxed = materialize(_relax_edges(paths, outgoing_edges))
            cycles = materialize(
                cycles.unionByName(_extract_best_cycles(relaxed.filter("changed")))
            )
            paths = materialize(
                salted_join(
                    relaxed.withColumns(path_updates).drop("offer"),
                    cycles,
                    _GRAPH_KEYS,
                    "left_anti",
                )
            )
        return checkpoint(cycles)


def _relax_edges(paths: DataFrame, outgoing_edges: DataFrame) -> DataFrame:
    """Extend changed paths by one edge and set ``changed`` where the best candidate (``offer``) improves the score."""
    score = element_at("scores", -1)
    candidates = (
        salted_join(outgoing_edges, paths.filter("changed"), _NODE_KEYS)
        .groupBy(*_GRAPH_KEYS, col("target_currency").alias("symbol"))
        .agg(
            F.max(
                struct((score + col("log_worth")).alias("score"), "path", "scores")
            ).alias("offer")
        )
    )
    is_improved = coalesce(col("offer.score") > score + MIN_IMPROVEMENT, lit(False))
    return paths.join(candidates, _NODE_KEYS, "left").withColumn("changed", is_improved)


def _extract_best_cycles(improved_paths: DataFrame) -> DataFrame:
    """Return the most profitable cycle per graph among candidate paths that already contain their target symbol."""
    cycle_start = array_position("offer.path", col("symbol")).cast("int")
    cyclic_paths = improved_paths.withColumn("stop", cycle_start).filter(
        col("stop") > 0
    )
    cycle = struct(
        (col("offer.score") - element_at("offer.scores", col("stop"))).alias(
            "log_gain"
        ),
        F.slice("offer.path", col("stop"), size("offer.path")).alias("symbols"),
    )
    return (
        cyclic_paths.groupBy(*_GRAPH_KEYS)
        .agg(F.max(cycle).alias("loop"))
        .select(*_GRAPH_KEYS, "loop.symbols", "loop.log_gain")
    )
