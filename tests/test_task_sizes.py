"""Tests that partition counts scale with input size so that rows per task stay bounded."""

import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import md5

from rateloom.analytics import agreement, averages, history, plausibility, risk
from rateloom.analytics.observations import bucket_by_period, repartition_rates
from rateloom.jobs.profiling import profile_columns
from rateloom.operators.checks import AcceptedValues
from rateloom.sources.storage import unique_name
from tests.support import assert_same_rows, make_df, get_physical_plan, session_settings

ROWS_PER_TASK = 40


@pytest.fixture(params=[3, 6])
def tasks(request, spark):
    """Set a small task size and yield a task count above both the core and shuffle partition counts."""
    with session_settings(spark, {"spark.rateloom.rowsPerTask": str(ROWS_PER_TASK)}):
        yield request.param * max(spark.sparkContext.defaultParallelism, 8)


def make_hourly_rates(spark, num_tasks, source="desk"):
    """Build synthetic hourly rates for both directions of one pair, enough to fill ``num_tasks`` tasks."""
    hours = range(num_tasks * ROWS_PER_TASK // 2)
    pairs = [("USD", "EUR"), ("EUR", "USD")]
    return make_df(
        spark,
        [
            (source, hour * 3600, *pair, hour % 7 + 1.0)
            for hour in hours
            for pair in pairs
        ],
    )


def count_first_shuffle_partitions(plan):
    """Return the partition count of the shuffle closest to the input.

    Assert that no aggregate or sort precedes it, since either would buffer rows in memory.
    """
    shuffle_subplan = plan.rpartition("Exchange ")[2]
    assert "Aggregate" not in shuffle_subplan and "Sort" not in shuffle_subplan
    return int(re.match(r"hashpartitioning\(.*, (\d+)\), ", shuffle_subplan)[1])


def test_spike_detection_partitions_scale_with_input(spark, tasks):
    assert (
        count_first_shuffle_partitions(
            get_physical_plan(
                plausibility.detect_spikes(make_hourly_rates(spark, tasks))
            )
        )
        == tasks
    )


def test_reciprocal_check_partitions_scale_with_input_in_one_shuffle(spark, tasks):
    plan = get_physical_plan(
        agreement.check_reciprocal_rates(make_hourly_rates(spark, tasks))
    )
    assert count_first_shuffle_partitions(plan) == tasks and plan.count("Exchange") == 1


def test_hot_key_is_deduplicated_before_repartitioning(spark, tiny_group_limit):
    hot_key_rows = [("desk", 5, "USD", "EUR", rate) for rate in (0.8, 0.9)] * 50
    unique_row = ("desk", 5, "USD", "GBP", 0.7)
    repartitioned_df = repartition_rates(
        bucket_by_period(make_df(spark, [*hot_key_rows, unique_row]), 60),
        ["period", "target_currency"],
    )
    assert_same_rows(repartitioned_df.drop("period"), [max(hot_key_rows), unique_row])


def test_validity_interval_partitions_scale_with_input(spark, tasks):
    assert (
        count_first_shuffle_partitions(
            get_physical_plan(
                history.build_validity_intervals(make_hourly_rates(spark, tasks))
            )
        )
        == tasks
    )


@pytest.mark.parametrize(
    "report", [averages.time_weighted_means, averages.moving_bands]
)
def test_overlapping_blocks_add_partitions_for_replicated_rows_in_one_shuffle(
    spark, tasks, report
):
    plan = get_physical_plan(report(make_hourly_rates(spark, tasks)))
    assert (
        tasks < count_first_shuffle_partitions(plan) <= 2 * tasks
        and plan.count("Exchange") == 1
    )


def test_moving_bands_replicate_a_quarter_of_rows_and_sort_twice(spark, tasks):
    plan = get_physical_plan(averages.moving_bands(make_hourly_rates(spark, tasks)))
    assert (
        count_first_shuffle_partitions(plan) == math.ceil(1.25 * tasks)
        and plan.count("Sort [") == 2
    )


def test_crypto_implied_rate_partitions_scale_with_input_in_one_shuffle(
    spark, tasks, written_plans
):
    agreement.compute_crypto_implied_rates(make_hourly_rates(spark, tasks, "coingecko"))
    (plan,) = written_plans
    assert count_first_shuffle_partitions(plan) == tasks and plan.count("Exchange") == 1


def test_drawdown_partitions_scale_with_input_and_only_daily_aggregates_are_reshuffled(
    spark, tasks
):
    plan = get_physical_plan(
        risk.compute_max_drawdowns(make_hourly_rates(spark, tasks))
    )
    assert count_first_shuffle_partitions(plan) == tasks and plan.count("Exchange") == 2


def test_profiling_scales_partitions_with_input_and_uses_partial_counts(
    spark, tasks, tmp_path, written_plans
):
    view_name = unique_name("keys")
    path = str(tmp_path / "keys")
    spark.range(tasks * ROWS_PER_TASK, numPartitions=1).select(
        md5(F.hex("id")).alias("key")
    ).write.parquet(path)
    spark.read.parquet(path).createTempView(view_name)
    config_keys = (
        "shuffle.partitions",
        "files.maxPartitionBytes",
        "adaptive.advisoryPartitionSizeInBytes",
    )
    original_settings = [spark.conf.get(f"spark.sql.{key}") for key in config_keys]
    profile_df = profile_columns(spark, view_name)
    (plan,) = (
        plan
        for plan in [*written_plans, get_physical_plan(profile_df)]
        if "Exchange" in plan
    )
    shuffle_node, partial_agg_node, *_ = plan.rpartition("Exchange ")[2].splitlines()
    assert int(re.match(r"hashpartitioning\(.*, (\d+)\), ", shuffle_node)[1]) >= tasks
    assert "functions=[partial_count(1)]" in partial_agg_node
    assert_same_rows(profile_df.select("n_distinct"), [(tasks * ROWS_PER_TASK,)])
    assert [
        spark.conf.get(f"spark.sql.{key}") for key in config_keys
    ] == original_settings
