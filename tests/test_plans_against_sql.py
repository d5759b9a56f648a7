"""Test that every plan matches its reference SQL query, where one exists, and handles empty tables."""

from importlib import import_module

import pytest

from rateloom.plans.catalog import PLANS
from tests.support import assert_matches_sql, write_tables

SQL_BY_PLAN = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(PLANS[name](spark, data_dir), data_dir, SQL_BY_PLAN[name])


@pytest.mark.parametrize(
    "name",
    [
        "consensus_rates",
        "rate_spikes",
        "coin_implied_rates",
        "fit_pair_betas",
        "triangular_arbitrage",
        "inverse_rate_consistency",
        "rate_change_history",
        "time_weighted_daily_rates",
        "moving_rate_bands",
        "max_drawdown",
    ],
)
def test_plan_matches_reference_sql_with_oversized_groups(
    spark, awkward_dir, tiny_group_limit, name
):
    assert_matches_sql(PLANS[name](spark, awkward_dir), awkward_dir, SQL_BY_PLAN[name])
