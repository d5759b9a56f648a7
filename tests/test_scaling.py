"""Test scalability properties: skew handling, predicate pushdown and single-pass parsing."""

import math
import random
import re
import statistics
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    spark_partition_id,
    when,
)

from rateloom.analytics.averages import moving_bands, compute_close_ema
from rateloom.analytics.history import get_latest_points
from rateloom.operators.envelopes import message_rates
from rateloom.operators.matrix import build_matrix_cells
from rateloom.operators.quantiles import with_exact_medians
from rateloom.operators.skew import MAX_LISTED_GROUPS, apply_by_group_size, salted_join
from rateloom.operators.timeline import with_previous_period, with_trailing_aggregates
from rateloom.plans import collection, market, quality
from rateloom.sources.landed import read_raw_rates, read_table
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_physical_plan,
    collect_rows,
    session_settings,
)


def largest_task_share(df):
    counts = [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    skewed_df = spark.range(8000, numPartitions=8).select(
        least("id", lit(5)).alias("key")
    )
    lookup_df = spark.range(10).toDF("key")
    assert largest_task_share(skewed_df.join(lookup_df, "key")) > 0.99
    assert largest_task_share(salted_join(skewed_df, lookup_df, ["key"])) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    skewed_df = spark.range(3000, numPartitions=5).withColumn(
        "key", nullif(greatest("id", lit(1000)), lit(2000))
    )
    lookup_df = spark.range(0, 2500, 2).select(
        col("id").alias("key"), explode(lit(["a", "b"])).alias("text")
    )
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("large_groups", [3, MAX_LISTED_GROUPS + 1])
def test_groups_are_routed_by_size(spark, tiny_group_limit, large_groups):
    is_large = col("id") < large_groups
    groups_df = spark.range(2 * large_groups).select(
        nullif("id", lit(0)).alias("key"), is_large.alias("is_large")
    )
    input_df = groups_df.withColumn(
        "copy", explode(sequence(lit(1), when(col("is_large"), 5).otherwise(4)))
    )
    labeled_df = apply_by_group_size(
        input_df,
        ["key"],
        small=lambda df: df.withColumn("is_large", lit(False)),
        large=lambda df: df.withColumn("is_large", lit(True)),
    )
    assert_same_rows(labeled_df, input_df)


def test_single_matrix_is_distributed_across_partitions(spark, as_if_large):
    rows_df, columns_df = (
        spark.range(100).select(col("id").alias(name), (col("id") * 0).alias("day"))
        for name in "ab"
    )
    cells_df = build_matrix_cells(rows_df, "a", columns_df, "b", matrix="day")
    assert_same_rows(
        cells_df.select("a", "b"), [(a, b) for a in range(100) for b in range(100)]
    )
    assert largest_task_share(cells_df) < 0.4


def test_medians_are_exact_for_oversized_groups(spark, tiny_group_limit):
    rng = random.Random(4)
    groups = {
        "odd": [rng.lognormvariate(0, 3) for _ in range(20_001)],
        "even": [rng.random() for _ in range(2_000)],
        "gap in the middle": [
            rng.random() + offset for offset in (0, 1000) for _ in range(640)
        ],
        "mostly one value": [7.0] * 900 + [rng.uniform(0, 8) for _ in range(800)],
        "small": [3.0, 1.0],
    }
    input_df = make_df(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "name STRING, x DOUBLE",
    )
    result_df = with_exact_medians(
        input_df, ["name"], lambda df, medians: medians.summarize(df, ["name"], "x")
    )
    expected = [
        (name, len(xs), statistics.median(xs), min(xs), max(xs))
        for name, xs in groups.items()
    ]
    assert_same_rows(
        result_df.select("name", "n_values", "median", "low", "high"),
        expected,
        tolerance=1e-15,
    )


def test_windows_span_block_boundaries(spark):
    times = set(random.Random(6).sample(range(-2500, 2500), 4000))
    df = make_df(spark, [(time, time * 2) for time in times], "time BIGINT, x BIGINT")
    previous_df = with_previous_period(df, [], "time", 1, "x").select(
        "time", "previous"
    )
    assert_same_rows(
        previous_df, [(time, (time - 1) * 2) for time in times if time - 1 in times]
    )
    trailing_df = with_trailing_aggregates(df, [], "time", n=(F.count("x"), 7)).select(
        "time", "n"
    )
    assert_same_rows(
        trailing_df,
        [(time, len(times.intersection(range(time - 7, time)))) for time in times],
    )


def test_moving_bands_span_blocks_and_ignore_duplicate_and_invalid_rows(spark):
    rng = random.Random(8)
    points = {
        time: float(rng.randint(2, 99)) for time in rng.sample(range(-150, 150), 170)
    }
    rows = [
        ("desk", time, "USD", "EUR", rate)
        for time, max_rate in points.items()
        for rate in (max_rate, max_rate, max_rate - 1)
    ]
    rows += [
        ("desk", 3, "USD", "EUR", rate) for rate in (None, math.nan, math.inf, 0.0)
    ]
    rows += [
        (None, 3, "USD", "EUR", 1.0),
        ("desk", None, "USD", "EUR", 1.0),
        ("desk", 3, None, None, 1.0),
    ]
    expected = []
    for time, rate in points.items():
        window_rates = [
            points[second] for second in range(time - 6, time + 1) if second in points
        ]
        expected.append(
            (
                "desk",
                "USD",
                "EUR",
                at(time),
                rate,
                len(window_rates),
                sum(window_rates) / len(window_rates),
                min(window_rates),
                max(window_rates),
            )
        )
    assert_same_rows(moving_bands(make_df(spark, rows), window_seconds=7), expected)


@pytest.mark.parametrize("weight", [0.1, 0.99])
def test_ema_propagates_state_across_blocks(spark, weight):
    rng = random.Random(7)
    closes = pd.Series(
        {
            hour: rng.lognormvariate(0, 4)
            for hour in sorted(rng.sample(range(-3000, 9000), 2000))
        }
    )
    rates_df = make_df(
        spark,
        [("desk", hour * 3600, "USD", "EUR", rate) for hour, rate in closes.items()],
    )
    expected = [
        (at(hour * 3600), ema)
        for hour, ema in closes.ewm(alpha=weight, adjust=False).mean().items()
    ]
    assert_same_rows(
        compute_close_ema(rates_df, weight).select("hour_start", "smoothed_rate"),
        expected,
        tolerance=1e-12,
    )


def test_flattening_with_filter_avoids_shuffle_and_parses_json_once(spark, sample_dir):
    rates_df = message_rates(read_table(spark, sample_dir, "rate_messages")).where(
        "source = 'a' AND timestamp > 0"
    )
    nodes = get_physical_plan(rates_df).splitlines()
    assert not any("Exchange" in node or "Python" in node for node in nodes)
    assert sum("from_json" in node for node in nodes) == 1


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        single_column_plan = get_physical_plan(
            quality.check_accepted_bases(spark, sample_dir)
        )
        spread_plan = get_physical_plan(market.provider_spread(spark, sample_dir))
    assert "ReadSchema: struct<base_currency:string>" in single_column_plan
    assert (
        "In(source, [currencylayer,forex-python])" in spread_plan
        and "GreaterThan(rate,0.0)" in spread_plan
    )
    assert "loaded_at" not in spread_plan


def test_rate_spike_medians_share_one_shuffle(spark, sample_dir):
    assert (
        get_physical_plan(quality.rate_spikes(spark, sample_dir)).count("Exchange") == 1
    )


def test_consensus_uses_partial_aggregation_before_each_shuffle(spark, sample_dir):
    nodes = get_physical_plan(market.consensus_rates(spark, sample_dir)).splitlines()
    shuffle_inputs = [child for node, child in pairwise(nodes) if "Exchange" in node]
    assert len(shuffle_inputs) == 2 and all(
        "partial_collect" in node for node in shuffle_inputs
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir):
    for ranked_df in (
        get_latest_points(read_raw_rates(spark, sample_dir)),
        market.daily_top_movers(spark, sample_dir),
    ):
        nodes = get_physical_plan(ranked_df).splitlines()
        assert any("WindowGroupLimit" in node and "Partial" in node for node in nodes)


def find_file_scans(plans, folder=""):
    return [
        node
        for plan in plans
        for node in plan.splitlines()
        if "FileScan" in node and folder in node
    ]


@pytest.mark.parametrize("plan", [market.latest_rates, market.smoothed_hourly_rates])
def test_raw_table_is_scanned_once(spark, awkward_dir, written_plans, plan):
    physical_plan = get_physical_plan(plan(spark, awkward_dir))
    assert (
        len(find_file_scans([*written_plans, physical_plan], "exchange_rates.parquet"))
        == 1
    )


def test_publishing_scans_responses_once_per_provider(
    spark, awkward_dir, written_plans
):
    collection.publish_rates(spark, awkward_dir)
    quotes_scan, coins_scan = find_file_scans(
        written_plans, "provider_responses.parquet"
    )
    assert (
        "EqualTo(source,currencylayer)" in quotes_scan
        and "EqualTo(source,coingecko)" in coins_scan
    )


def test_cross_rates_have_no_shuffle_after_tiled_join(spark, awkward_dir, as_if_large):
    nodes = get_physical_plan(
        market.cross_rates_via_usd(spark, awkward_dir)
    ).splitlines()
    topmost_node = next(node for node in nodes if "Join" in node or "Exchange" in node)
    assert "Join" in topmost_node and "_tile_row" in topmost_node
