"""Structured Streaming jobs.

Rates can arrive days late and must still be included, so a watermark could never safely evict state store keys.
These jobs keep their state in their output tables instead: each micro-batch is reduced to partial aggregates,
which are merged into only the affected daily partitions. Every sink is idempotent if a batch is replayed after a
restart.
"""
