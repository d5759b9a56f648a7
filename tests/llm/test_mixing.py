"""Test source mixing targets against a Python reference, and the guarantees of dependent rounding."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from rateloom.llm import plans
from rateloom.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    round_pairwise,
)
from tests.llm.support import words
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, budget, targets = (
        dict(zip(sources, cycle([5, 2, 1]))),
        Fraction(3, 2) * sum(sizes.values()),
        {},
    )
    while capped := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]
    return targets | {
        name: budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_near_targets(plan):
    violation = "abs(sum(taken) - max(target)) > max(size) / 2 + 1e-6 OR min(copies) < 0 OR max(copies) > 2"
    assert plan.sparkSession.sql(
        f"SELECT source FROM {{plan}} GROUP BY source HAVING {violation}", plan=plan
    ).isEmpty()


def test_targets_and_sampled_word_counts_match_reference(documents):
    rows = [
        (doc_id, source, len(words(text)))
        for doc_id, text, _, source, *_ in collect_rows(documents)
    ]
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets = expected_targets(sizes)
    plan = plan_mix(documents, assign_cyclic_weights(documents, (5, 2, 1)))
    expected = [
        (doc_id, size, sizes[source], float(targets[source]))
        for doc_id, source, size in rows
    ]
    assert_same_rows(
        plan.select("doc_id", "size", "source_size", "target"),
        expected,
        tolerance=1e-12,
    )
    assert_near_targets(plan)
    mixed_df = apply_mix(documents, plan)
    assert mixed_df.columns == documents.columns
    expected_copies = [
        (row.doc_id, row.source) for row in plan.collect() for _ in range(row.copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "source"), expected_copies)


def test_multilevel_rounding_of_skewed_source_with_duplicates_is_independent_of_partitioning(
    spark,
):
    rng = random.Random(1)
    rows = [
        (doc_id, "hot" if doc_id % 3 else "cold", "w " * rng.randint(1, 50))
        for doc_id in range(900)
    ]
    documents = make_df(spark, [*rows, *[(7, "hot", "w w w")] * 300], SCHEMA)
    weights = make_df(
        spark,
        [("hot", 2.0), ("cold", 1.0), ("unused", 9.0)],
        "source STRING, weight DOUBLE",
    )
    first_plan, second_plan = (
        plan_mix(documents.repartition(n), weights, total_share=0.7, fan_in=8)
        for n in (1, 5)
    )
    assert_near_targets(first_plan)
    assert_same_rows(first_plan.drop("fingerprint"), second_plan.drop("fingerprint"))


def test_apply_mix_shuffles_documents_and_plan_once_each(spark, as_if_large):
    documents = make_df(spark, [(1, "a", "one"), (2, "b", "two")], SCHEMA)
    mixed_df = apply_mix(
        documents, plan_mix(documents, assign_cyclic_weights(documents, [1]))
    )
    assert get_physical_plan(mixed_df).count("Exchange") == 2


def test_pairwise_rounding_preserves_expected_values_and_weighted_total():
    fractions = [0.2, 0.5, 0.9, 0.0, 0.35, 0.6]
    sizes = [10, 3, 7, 5, 1, 20]
    rng = random.Random(1)
    draws = np.array([round_pairwise(fractions, sizes, rng) for _ in range(20_000)])
    assert draws.mean(axis=0) == pytest.approx(fractions, abs=0.012)
    assert draws @ sizes == pytest.approx(np.dot(fractions, sizes))
    assert ((draws > 0) & (draws < 1)).sum(axis=1).max() <= 1


def test_source_mix_upsamples_corpus_by_50_percent(spark, sample_dir):
    corpus_size, sampled_size = (
        plans.source_mix(spark, sample_dir).groupBy().sum("size", "taken").first()
    )
    assert sampled_size == pytest.approx(1.5 * corpus_size, rel=0.01)
