"""Test the distributed helpers for connected components, skewed key salting and running totals."""

import random
from itertools import accumulate, pairwise

from pyspark.sql.functions import col, greatest, lit

from rateloom.llm.components import LINK_SCHEMA, connected_components
from rateloom.llm.spreading import KeySplits, with_offsets
from rateloom.sources.storage import checkpoint
from tests.llm.support import find_connected_components
from tests.support import assert_same_rows, make_df, collect_rows


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, written_plans
):
    nodes = random.Random(1).sample(range(-500, 500), 1000)
    edges = [
        *pairwise(nodes),
        *pairwise(range(1000, 1500)),
        *((2999, leaf) for leaf in range(2000, 2999)),
        (7, 7),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        make_df(spark, [*edges, (None, 1), (1200, None)], LINK_SCHEMA)
    )
    assert_same_rows(
        components_df,
        [
            (node, component)
            for node, component in expected.items()
            if node != component
        ],
    )
    assert len(written_plans) <= 14


def test_duplicate_rows_are_salted_into_bounded_groups(spark):
    skewed_df = spark.range(3000, numPartitions=2).select(
        greatest("id", lit(1000)).alias("key")
    )
    salted_df = KeySplits(skewed_df, col("key"), lit(1), 100).deal(
        skewed_df, col("key"), lit(30), "group"
    )
    sizes = [count for _, count in collect_rows(salted_df.groupBy("group").count())]
    assert sum(sizes) == 3000 and max(sizes) < 200


def test_running_totals_span_partitions(spark, as_if_large):
    offsets_df = with_offsets(spark.range(500), [col("id")], col("id"), checkpoint)
    assert_same_rows(offsets_df, enumerate(accumulate(range(499), initial=0)))
