"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

Each document's expected copy count is its source's target divided by the source's size. The integer part is always
kept. Fractional parts are rounded in pairs by randomly shifting word mass between them until one is 0 or 1, which
preserves both each document's expected copy count and the source's total. The remaining fraction in each group of
documents moves up a reduction tree, and only the final fraction of a source is rounded independently.
"""

import random
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from rateloom.llm.spreading import Materializer, sum_column, with_offsets
from rateloom.llm.words import WORD_PATTERN
from rateloom.operators.skew import salted_join
from rateloom.sources.storage import checkpoint, scratch_tables, unique_name


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    with scratch_tables(documents.sparkSession) as materialize:
        sources = materialize(documents.select("source").distinct())
        ranked = with_offsets(
            sources, [col("source").asc_nulls_last()], lit(1), materialize
        )
        weight = lit([float(weight) for weight in cycle])[
            (col("offset") % len(cycle)).cast("int")
        ]
        return checkpoint(ranked.select("source", weight.alias("weight")))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 2_048,
) -> DataFrame:
    """Compute how many ``copies`` of each (``doc_id``, ``source``, ``text``) row to include in the mix.

    A document's ``size`` is its word count. A budget of ``total_share`` times the corpus word count is allocated in
    proportion to each ``source``'s ``weight`` in ``weights``. Each ``target`` is capped at ``max_copies`` times its
    ``source_size``, and the excess is redistributed to the other sources by weight. ``taken`` is copies times size;
    its sum per source is within half a document of the target. ``fingerprint`` identifies the row's content. Each
    reduction tree node processes about ``fan_in`` rows regardless of source size. The plan is deterministic for a
    given seed and independent of partitioning.

    Texts are read once, in full, and never shuffled. Null and empty texts have size 0 and get no copies. A null source
    is treated as a regular source, and missing weights default to 0. Each row is counted separately, even with a null
    or duplicate id. Other columns are ignored, and empty input produces an empty result.
    """
    if fan_in < 2:
        raise ValueError("A node of the reduction tree needs at least two inputs.")
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    with scratch_tables(documents.sparkSession) as materialize:
        doc_sizes = documents.select(
            "doc_id", _source_key(), size, _fingerprint().alias("fingerprint")
        )
        doc_stats = materialize(
            doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("repeats"))
        )
        source_targets = _compute_source_targets(
            doc_stats, weights, total_share, max_copies, materialize
        )
        expected = when(col("size") > 0, col("target") / col("source_size")).otherwise(
            0.0
        )
        rows = salted_join(doc_stats, source_targets, ["origin"]).withColumn(
            "copies", least(expected, lit(max_copies))
        )
        leaves = _assign_leaf_nodes(rows, fan_in)
        rounded = _round_hierarchically(leaves, seed, fan_in, materialize).withColumn(
            "copies", col("copies").cast("int")
        )
        sampled_words = (col("copies") * col("size")).alias("taken")
        return checkpoint(
            rounded.select(
                "doc_id",
                "size",
                "source_size",
                "target",
                sampled_words,
                "copies",
                "origin.source",
                "fingerprint",
            )
        )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its planned copy count, preserving all columns, including ``doc_id``.

    Rows with the same id, source and text are deduplicated, and the remaining row gets their combined copy count.
    """
    join_key = unique_name("fingerprint")
    copies_col = unique_name("copies")
    # Cast both keys to string so their types match exactly and the join can reuse the deduplication shuffle.
    grouped_plan = plan.filter("copies > 0").groupBy(
        col("fingerprint").cast("string").alias(join_key)
    )
    copy_counts = grouped_plan.agg(F.sum("copies").alias(copies_col))
    deduplicated = documents.withColumn(
        join_key, _fingerprint().cast("string")
    ).dropDuplicates([join_key])
    replicated = deduplicated.join(copy_counts, join_key).withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    )
    return replicated.drop(join_key, copies_col)


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _fingerprint() -> Column:
    hash_inputs = [
        expr
        for name in ("doc_id", "source", "text")
        for expr in (isnull(name), col(name))
    ]
    return struct("doc_id", xxhash64(*hash_inputs).alias("hash"))


def _compute_source_targets(
    doc_stats: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    materialize: Materializer,
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    word_count = F.sum(col("size") * col("repeats"))
    totals = doc_stats.groupBy("origin").agg(
        word_count.alias("source_size"), F.sum("repeats").alias("n_rows")
    )
    source_weights = weights.groupBy(_source_key()).agg(F.max("weight").alias("weight"))
    sources = materialize(
        totals.join(source_weights, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    budget = share * sum_column(sources, "source_size")
    cap = max_copies * col("source_size")
    weight = col("weight")
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < scale * weight
        aggregates = (
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "origin",
                "source_size",
                "n_rows",
                least(cap, scale * weight).alias("target"),
            )
        scale = max(scale, (budget - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _assign_leaf_nodes(df: DataFrame, fan_in: int) -> DataFrame:
    """Hash-partition each source's rows into leaf ``node``s, splitting rows whose ``repeats`` exceed ``fan_in``."""
    parts = df.withColumn(
        "part", explode(sequence(lit(0), ceil(col("repeats") / fan_in) - 1))
    )
    leaf_columns = {
        "node": pmod(xxhash64("fingerprint", "part"), ceil(col("n_rows") / fan_in)),
        "repeats": least(col("repeats") - col("part") * fan_in, lit(fan_in)),
    }
    return parts.withColumns(leaf_columns).drop("part")


def _round_hierarchically(
    df: DataFrame, seed: int, fan_in: int, materialize: Materializer
) -> DataFrame:
    """Round ``copies`` to integers one tree level at a time. ``n_rows`` bounds a source's row count at each level."""
    is_integer = col("copies") == floor("copies")
    levels = []
    while True:
        level = materialize(_round_within_nodes(df, f"{seed}/{len(levels)}", fan_in))
        levels.append(level.filter(is_integer))
        parent_columns = {
            "node": floor(col("node") / fan_in),
            "n_rows": ceil(col("n_rows") / fan_in),
        }
        df = level.filter(~is_integer).withColumns(parent_columns)
        if df.count() == 0:
            return reduce(lambda acc, level_df: acc.unionByName(level_df), levels)


def _round_within_nodes(df: DataFrame, seed: str, fan_in: int) -> DataFrame:
    """Round ``copies``, leaving at most one fractional value per node and none in a source's root node."""

    def round_node(node: pa.Table) -> pa.Table:
        # Pair the largest documents first so the remaining fraction tends to belong to a small one.
        hashes = node["fingerprint"].combine_chunks().field("hash").to_numpy()
        order = np.lexsort(
            (node["copies"].to_numpy(), hashes, -node["size"].to_numpy())
        )
        node = node.take(np.repeat(order, node["repeats"].to_numpy()[order]))
        fractions, integer_parts = np.modf(node["copies"].to_numpy())
        rng = random.Random(f"{seed}/{node['node'][0]}/{hashes.min()}")
        copies = integer_parts + round_pairwise(
            fractions.tolist(), node["size"].to_pylist(), rng
        )
        if node["n_rows"][0].as_py() <= fan_in:
            copies = np.round(copies)
        updated_columns = {"copies": copies, "repeats": np.ones(len(node), np.int64)}
        return pa.table(
            {name: updated_columns.get(name, node[name]) for name in node.column_names}
        )

    return df.groupBy("origin", "node").applyInArrow(round_node, df.schema)


def round_pairwise(
    fractions: list[float], sizes: list[int], rng: random.Random
) -> list[float]:
    """Round all but at most one fraction to 0 or 1, preserving each expected value and the size-weighted sum."""
    fractions, pivot = list(fractions), None
    for current in [i for i, fraction in enumerate(fractions) if 0 < fraction < 1]:
        if pivot is not None:
            mass = fractions[pivot] * sizes[pivot] + fractions[current] * sizes[current]
            upper = min(mass, sizes[pivot])
            lower = max(mass - sizes[current], 0)
            pivot_wins = (
                lower + rng.random() * (upper - lower) < fractions[pivot] * sizes[pivot]
            )
            winner, loser = (pivot, current) if pivot_wins else (current, pivot)
            fractions[winner] = min(mass / sizes[winner], 1.0)
            fractions[loser] = min(max(mass - sizes[winner], 0) / sizes[loser], 1.0)
        pivot = next(
            (i for i in (pivot, current) if i is not None and 0 < fractions[i] < 1),
            None,
        )
    return fractions
