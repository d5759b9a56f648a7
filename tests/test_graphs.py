"""Test the task-local and distributed (join-based) graph algorithms against brute-force results."""

import math
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from rateloom.operators.skew import GROUP_LIMIT_SETTING
from rateloom.plans import market
from rateloom.plans.shared_sql import CLOSE_RATE, OBSERVATIONS, PAIR, epoch_to_timestamp
from tests.support import (
    MARCH_1,
    assert_same_rows,
    at,
    collect_rows,
    run_sql,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    """Write three days of rates with different graph topologies.

    Day 1 has a cycle, a leaf node, a disconnected component and a self-loop. Day 2 has no USD. Day 3 has one quote.
    """
    rng = random.Random(5)
    cycle_edges = [
        (a, b, 1.001) for a, b in pairwise(["USD", "é", "B", "a", "C", "D", "USD"])
    ]
    first_day = [
        *cycle_edges,
        ("a", "TAIL", 30.0),
        ("TAIL", "a", 0.03),
        ("X", "Y", 2.0),
        ("Y", "X", 0.5),
        ("Z", "Z", 9.0),
    ]
    second_day = [
        (a, b, 0.9 + rng.random() / 20) for a in "PQR" for b in "PQR" if a != b
    ]
    daily_edges = [first_day, second_day, [("USD", "EUR", 0.9)]]
    rows = [
        ("desk", MARCH_1 + day * 86400, *edge, at(0))
        for day, edges in enumerate(daily_edges)
        for edge in edges
    ]
    return write_tables(tmp_path_factory.mktemp("shapes"), exchange_rates=rows)


@pytest.fixture(
    params=[
        f"{name}_dir{mode}"
        for name in ("sample", "awkward", "shapes")
        for mode in ("", " by joins")
    ]
)
def graph_dir(request):
    """Return each data directory; "by joins" lowers the group limit so nearly all graphs use the distributed path."""
    if request.param.endswith("by joins"):
        request.getfixturevalue("tiny_group_limit")
    return request.getfixturevalue(request.param.split()[0])


def build_graphs(data_dir, group_keys, rate_expr):
    edges = run_sql(
        data_dir,
        f"WITH {OBSERVATIONS} SELECT {group_keys}, {PAIR}, {rate_expr} FROM observations GROUP BY ALL",
    )
    graphs = defaultdict(dict)
    for *key, base, target, value in collect_rows(edges):
        graphs[tuple(key)][base, target] = value
    return graphs


def drop_self_loops(edges):
    return {
        (base, target): rate for (base, target), rate in edges.items() if base != target
    }


def hops_to_usd(edges):
    adjacency = defaultdict(set)
    for base, target in edges:
        adjacency[base].add(target)
        adjacency[target].add(base)
    reached = {"USD": (0, None)} if "USD" in adjacency else {}
    for depth in range(1, len(adjacency)):
        visited = set(reached)
        reached |= {
            s: (depth, min(neighbors & visited))
            for s, neighbors in adjacency.items()
            if s not in visited and neighbors & visited
        }
    return {symbol: reached.get(symbol, (None, None)) for symbol in adjacency}


def has_arbitrage_cycle(edges):
    symbols = sorted({symbol for pair in edges for symbol in pair})
    max_log_gain = np.full((len(symbols), len(symbols)), -np.inf)
    for (base, target), rate in edges.items():
        max_log_gain[symbols.index(base), symbols.index(target)] = math.log(rate)
    for via in range(len(symbols)):
        max_log_gain = np.maximum(
            max_log_gain, max_log_gain[:, [via]] + max_log_gain[[via], :]
        )
    return bool((max_log_gain.diagonal() > 0).any())


def test_conversion_hops_match_bfs(spark, graph_dir):
    expected = [
        (day, symbol, *hop_info)
        for (day,), edges in build_graphs(graph_dir, "day", "count(*)").items()
        for symbol, hop_info in hops_to_usd(edges).items()
    ]
    assert_same_rows(market.conversion_hops_to_usd(spark, graph_dir), expected)


def test_symbol_values_match_least_squares_solution(spark, graph_dir):
    expected = []
    for (day,), edges in build_graphs(graph_dir, "day", "median(rate)").items():
        quotes = drop_self_loops(edges)
        symbols = [
            symbol
            for symbol, (hops, _) in hops_to_usd(quotes).items()
            if hops is not None
        ]
        if symbols:
            design_matrix = np.array(
                [
                    [(s == base) - (s == target) for s in symbols]
                    for base, target in quotes
                ]
            )
            log_values = np.linalg.lstsq(design_matrix, np.log(list(quotes.values())))[
                0
            ]
            values = np.exp(log_values - log_values[symbols.index("USD")])
            expected += zip(
                [day] * len(symbols),
                symbols,
                values.tolist(),
                np.abs(design_matrix).sum(0).tolist(),
                strict=True,
            )
    assert_same_rows(
        market.consistent_symbol_values(spark, graph_dir), expected, tolerance=1e-9
    )


def test_best_routes_match_exhaustive_search(spark, graph_dir):
    daily_graphs = build_graphs(graph_dir, "day", "median(rate)")
    best_products = defaultdict(float)
    for (day,), edges in daily_graphs.items():
        incoming_edges = defaultdict(list)
        for (base, target), rate in drop_self_loops(edges).items():
            if base != "USD":
                incoming_edges[target].append((base, 0.999 * rate))
        routes = [("USD", 1.0)]
        for _ in range(4):
            routes = [
                (base, net_rate * rate_to_usd)
                for start, rate_to_usd in routes
                for base, net_rate in incoming_edges[start]
            ]
            for symbol, product in routes:
                best_products[day, symbol] = max(best_products[day, symbol], product)
    result = collect_rows(market.best_conversion_routes(spark, graph_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, product) for key, product in best_products.items()],
        tolerance=1e-12,
    )
    for day, symbol, product, route in result:
        assert route[0] == symbol and route.index("USD") == len(route) - 1 <= 4
        assert math.prod(
            0.999 * daily_graphs[(day,)][edge] for edge in pairwise(route)
        ) == pytest.approx(product)


def test_reports_one_arbitrage_cycle_per_profitable_source_hour(spark, graph_dir):
    hourly_graphs = build_graphs(
        graph_dir, f"source, {epoch_to_timestamp('hour')}", f"0.9999 * {CLOSE_RATE}"
    )
    result = collect_rows(market.arbitrage_cycles_any_length(spark, graph_dir))
    assert result
    profitable_keys = [
        key
        for key, edges in hourly_graphs.items()
        if has_arbitrage_cycle(drop_self_loops(edges))
    ]
    assert_same_rows([row[:2] for row in result], profitable_keys)
    for source, hour, symbols, gain in result:
        assert symbols[0] == min(symbols) and len(set(symbols)) == len(symbols) > 1
        product = math.prod(
            hourly_graphs[source, hour][edge]
            for edge in pairwise([*symbols, symbols[0]])
        )
        assert gain == pytest.approx(product, rel=1e-12) and gain > 1


def test_task_local_and_distributed_paths_report_same_cycles(spark, data_dir):
    task_local_rows = collect_rows(market.arbitrage_cycles_any_length(spark, data_dir))
    with session_settings(spark, {GROUP_LIMIT_SETTING: "4"}):
        assert_same_rows(
            market.arbitrage_cycles_any_length(spark, data_dir), task_local_rows
        )
