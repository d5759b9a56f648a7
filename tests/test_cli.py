"""Test the CLI end to end, from landed API responses to data quality check results."""

import pytest

from rateloom.cli import main
from rateloom.plans import modelling_sql, quality_sql
from rateloom.sources.database import create_embedded_database
from rateloom.sources.storage import unique_name
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    session_settings,
    write_tables,
)


def run(command):
    return main(command.split())


@pytest.fixture
def landed_dir(tmp_path):
    # The response bodies are synthetic test data.
    responses = [
        (
            1,
            1,
            "currencylayer",
            at(10),
            "USD",
            '{"success":true,"quotes":{"USDEUR":0.9}}',
            None,
        ),
        (1, 2, "coingecko", at(20), None, '{"alpha":{"usd":12.5}}', None),
    ]
    return write_tables(tmp_path, provider_responses=responses)


@pytest.fixture
def raw_table(tmp_path):
    return f"--namespace {unique_name('rate')} --warehouse {tmp_path}/warehouse"


def test_exit_code_reflects_quality_check_results(
    spark, landed_dir, raw_table, tmp_path
):
    topics_arg = f"--topics {tmp_path}/topics"
    build_command = f"build {raw_table} --keyed {tmp_path}/keyed"
    assert run(f"publish --data {landed_dir} {topics_arg} --route coingecko coins") == 0
    assert run(f"ingest {topics_arg} --checkpoint {tmp_path}/progress {raw_table}") == 0
    assert run(build_command) == 0
    assert run(f"backfill {topics_arg} --topic coins {raw_table}") == 0
    assert run(build_command) == 1
    assert run(f"{build_command} --accepted-bases USD ALPHA") == 0


def test_run_all_writes_report_with_check_results(
    spark, landed_dir, raw_table, tmp_path
):
    dir_args = " ".join(
        f"--{name} {tmp_path}/{name}"
        for name in ("topics", "checkpoint", "keyed", "output")
    )
    assert run(f"run-all --data {landed_dir} {raw_table} {dir_args}") == 1
    checks_df = spark.read.parquet(f"{tmp_path}/output/checks")
    assert_same_rows(
        checks_df.groupBy("status", "passed").count(),
        [("pass", False, 13), ("fail", False, 2)],
    )


def test_publish_live_feeds_database_ingest_build_and_export(
    spark, landed_dir, tmp_path
):
    run(
        f"publish-live --data {landed_dir} --topics {tmp_path}/topics --checkpoint {tmp_path}/publisher"
    )
    with session_settings(
        spark, {"spark.rateloom.jdbc.url": create_embedded_database(spark).url}
    ):
        run(
            f"ingest --database --topics {tmp_path}/topics --checkpoint {tmp_path}/progress"
        )
        assert (
            run(f"build --database --keyed {tmp_path}/keyed --accepted-bases USD ALPHA")
            == 0
        )
        run(f"export --output {tmp_path}/export")
    exported_df = spark.read.parquet(f"{tmp_path}/export")
    assert_same_rows(
        exported_df.select("base_currency", "rate"), [("USD", 0.9), ("ALPHA", 12.5)]
    )


def test_collect_live_loads_raw_table_and_custom_suite_validates_it(
    spark, landed_dir, raw_table, tmp_path
):
    dir_args = f"--topics {tmp_path}/topics --checkpoint {tmp_path}/progress"
    assert (
        run(
            f"collect-live --data {landed_dir} {dir_args} {raw_table} --route coingecko coins --close-after 60"
        )
        == 0
    )
    suite_path = tmp_path / "suite.toml"
    suite_path.write_text(
        '[stg_incremental_exchange_rates]\nunique = ["source"]\naccepted_values.rate = [0.9, 12.5]'
    )
    assert run(f"build {raw_table} --keyed {tmp_path}/keyed --suite {suite_path}") == 0
    assert spark.read.parquet(f"{tmp_path}/keyed").count() == 2
    suite_path.write_text('[provider_responses]\nunique = ["poll_id"]')
    assert run(f"check --data {landed_dir} --suite {suite_path}") == 1


def test_reports_and_tables_are_written_to_requested_paths(
    spark, awkward_dir, tmp_path
):
    run(f"report check_accepted_bases --data {awkward_dir} --save {tmp_path}/bases")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/bases"),
        awkward_dir,
        quality_sql.CHECK_ACCEPTED_BASES,
    )
    run(
        f"candles --data {awkward_dir} --output {tmp_path}/candles --loaded-since 2024-03-08"
    )
    candles_df = spark.read.parquet(f"{tmp_path}/candles").drop("day")
    assert_matches_sql(candles_df, awkward_dir, modelling_sql.HOURLY_RATE_CANDLES)


def test_maintenance_commands_run_on_ingested_table(
    spark, landed_dir, raw_table, tmp_path
):
    topics_arg = f"--topics {tmp_path}/topics"
    data_arg = f"--data {tmp_path}/warehouse"
    run(f"publish --data {landed_dir} {topics_arg}")
    run(f"ingest {topics_arg} --checkpoint {tmp_path}/progress {raw_table}")
    expected_row_counts = {
        f"report build_and_check {data_arg} --save": 15,
        f"compact {data_arg} --output": 2,
        f"correct {data_arg} --loaded-since 2001-01-01 --output": 2,
        f"growth {data_arg} --output": 1,
        f"replay {data_arg} --topics": 2,
        f"gate {raw_table} --output": 2,
        f"watch latest {topics_arg} --checkpoint {tmp_path}/watcher --output": 2,
        f"ingest-keyed {topics_arg} --checkpoint {tmp_path}/keyer --keyed": 2,
    }
    for i, (command, row_count) in enumerate(expected_row_counts.items()):
        assert run(f"{command} {tmp_path}/{i}") == 0
        assert spark.read.parquet(f"{tmp_path}/{i}").count() == row_count, command
