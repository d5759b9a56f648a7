"""NumPy kernels for ``applyInArrow`` that solve one small graph within a single task."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum gain in log weight needed to replace a path, so that rounding error is not mistaken for profit.
MIN_IMPROVEMENT = 1e-12

# The least-squares solver stops once the degree-weighted sum of squared residuals falls below this tolerance.
RESIDUAL_TOLERANCE = 1e-24


def breadth_first_search(edges: pa.Table, root: str) -> pa.Table:
    """Return each symbol's ``hops`` to ``root`` and next hop over undirected edges; ties use the smallest symbol."""
    symbols, base, target = _index_symbols(edges)
    src = np.concatenate([base, target])
    dst = np.concatenate([target, base])
    num_symbols = len(symbols)
    hops = np.where(_symbol_mask(symbols, root), 0, -1).astype(np.int32)
    parents = np.full(num_symbols, num_symbols)
    while (frontier_mask := (hops[src] >= 0) & (hops[dst] < 0)).any():
        np.minimum.at(parents, dst[frontier_mask], src[frontier_mask])
        hops[dst[frontier_mask]] = hops.max() + 1
    next_symbols = symbols.take(pa.array(parents, mask=parents == num_symbols))
    return _build_result_table(
        edges,
        ["period"],
        symbol=symbols,
        hops=pa.array(hops, mask=hops < 0),
        next_symbol=next_symbols,
    )


def solve_least_squares(quotes: pa.Table, root: str) -> pa.Table:
    """Fit ``log_value`` for each symbol connected to ``root`` using conjugate gradients on the graph Laplacian."""
    symbols, base, target = _index_symbols(quotes)
    num_symbols = len(symbols)
    is_connected = breadth_first_search(quotes, root)["hops"].is_valid().to_numpy()
    degree = np.bincount(base, minlength=num_symbols) + np.bincount(
        target, minlength=num_symbols
    )
    preconditioner = (is_connected & ~_symbol_mask(symbols, root)) / degree

    def compute_net_outflow(edge_values: np.ndarray) -> np.ndarray:
        return np.bincount(base, edge_values, num_symbols) - np.bincount(
            target, edge_values, num_symbols
        )

    log_value = np.zeros(num_symbols)
    residual = compute_net_outflow(quotes["log_rate"].to_numpy())
    direction = residual * preconditioner
    error = residual @ direction
    while error > RESIDUAL_TOLERANCE:
        laplacian_product = compute_net_outflow(direction[base] - direction[target])
        step = error / (direction @ laplacian_product)
        log_value += step * direction
        residual -= step * laplacian_product
        previous_error = error
        error = residual @ (residual * preconditioner)
        direction = residual * preconditioner + error / previous_error * direction
    return _build_result_table(
        quotes, ["period"], symbol=symbols, log_value=log_value, degree=degree
    ).filter(is_connected)


def profitable_loop(legs: pa.Table) -> pa.Table:
    """Find one cycle with a positive ``log_gain`` using multi-source Bellman-Ford, or return an empty table.

    Edge relaxation and tie-breaking match the distributed implementation, so both return the same cycle.
    """
    symbols, base, target = _index_symbols(legs)
    log_weights = legs["log_worth"].to_numpy()
    scores = np.zeros(len(symbols))
    changed = has_outgoing = np.bincount(base, minlength=len(symbols)) > 0
    paths = [((symbol,), (0.0,)) for symbol in range(len(symbols))]
    cycles = []
    while changed.any() and not cycles:
        candidate_scores = scores[base] + log_weights
        improving_edges = np.flatnonzero(
            changed[base]
            & has_outgoing[target]
            & (candidate_scores > scores[target] + MIN_IMPROVEMENT)
        )
        np.maximum.at(
            scores, target[improving_edges], candidate_scores[improving_edges]
        )
        changed = np.bincount(target[improving_edges], minlength=len(symbols)) > 0
        best_edges = improving_edges[
            candidate_scores[improving_edges] == scores[target[improving_edges]]
        ]
        candidate_paths = dict(
            sorted((int(target[edge]), paths[base[edge]]) for edge in best_edges)
        )
        for symbol, (path, path_scores) in candidate_paths.items():
            if symbol in path:
                cycle_start = path.index(symbol)
                cycles.append(
                    (scores[symbol] - path_scores[cycle_start], path[cycle_start:])
                )
            paths[symbol] = (*path, symbol), (*path_scores, scores[symbol])
    best_cycles = sorted(cycles)[-1:]
    return _build_result_table(
        legs,
        ["source", "period"],
        symbols=pa.array(
            [symbols.take(list(cycle)).to_pylist() for _, cycle in best_cycles],
            pa.list_(pa.string()),
        ),
        log_gain=pa.array([log_gain for log_gain, _ in best_cycles], pa.float64()),
    )


def _index_symbols(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct symbols in code point order, and each edge's base and target as indices into them."""
    base = edges["base_currency"]
    target = edges["target_currency"]
    symbols = pc.unique(pa.chunked_array(base.chunks + target.chunks)).sort()
    return (
        symbols,
        pc.index_in(base, symbols).to_numpy(),
        pc.index_in(target, symbols).to_numpy(),
    )


def _symbol_mask(symbols: pa.Array, symbol: str) -> np.ndarray:
    return pc.equal(symbols, symbol).to_numpy(zero_copy_only=False)


def _build_result_table(
    edges: pa.Table, keys: list[str], **columns: pa.Array | np.ndarray
) -> pa.Table:
    """Build a table of the graph's key columns, repeated on every row, followed by the result columns."""
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        {**{key: pa.repeat(edges[key][0], num_rows) for key in keys}, **columns}
    )
