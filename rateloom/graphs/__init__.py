"""Graph algorithms on rates: symbols are nodes, and each quoted pair is an edge from base to target.

Spark first aggregates the raw rows to one edge per pair and period, producing many independent graphs whose size
does not grow with traffic. The iterative algorithms solve each small graph within a single task and larger graphs
with distributed joins. Both strategies return the same results.
"""
