"""Data checks and quality reports on the raw table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rateloom.analytics import plausibility
from rateloom.jobs import models, rollups, upkeep
from rateloom.operators import checks, load_quality
from rateloom.operators.staging import as_of, to_keyed_rates, to_staged_rates
from rateloom.plans.workspace import EARLIER_RUNS
from rateloom.schema import STAGED_COLUMNS
from rateloom.sources.landed import read_raw_rates, read_table
from rateloom.sources.storage import scratch_folder
from rateloom.suites import read_suite, load_builtin_suite


def run_declared_checks(
    spark: SparkSession, data_dir: str, suite_path: str | None = None
) -> DataFrame:
    """Run a TOML check suite on the tables in ``data_dir``, defaulting to the built-in ``landed_calls`` suite.

    The report and its overall status are also written to a new ``checks`` directory on shared storage.
    """
    suite = (
        read_suite(spark, suite_path)
        if suite_path
        else load_builtin_suite("landed_calls")
    )
    report = models.run_checks(suite, lambda name: read_table(spark, data_dir, name))
    report.store(scratch_folder(spark, "checks"))
    return report.results.withColumnRenamed("model", "table_name")


def check_not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that fail a not-null check, once per failing column."""
    not_null_checks = [checks.NotNull(column) for column in STAGED_COLUMNS]
    return checks.get_failing_rows(
        to_staged_rates(read_raw_rates(spark, data_dir)), not_null_checks
    )


def check_unique_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate hash keys in the raw rates, with their row counts."""
    return checks.Unique("hash_key").failures(
        to_keyed_rates(read_raw_rates(spark, data_dir))
    )


def check_accepted_bases(
    spark: SparkSession, data_dir: str, accepted: Sequence[str] = checks.ACCEPTED_BASES
) -> DataFrame:
    """Return the base currencies that are not in the accepted list, with their row counts."""
    return checks.AcceptedValues("base_currency", accepted).failures(
        read_raw_rates(spark, data_dir)
    )


def check_rate_relationships(
    spark: SparkSession, data_dir: str, built_at: datetime = EARLIER_RUNS[-1]
) -> DataFrame:
    """Return the staged rows whose rate is missing from the hash-keyed table as of ``built_at``."""
    raw_df = read_raw_rates(spark, data_dir)
    check = checks.Relationships(
        "rate", parent=to_keyed_rates(as_of(raw_df, built_at)), field="rate"
    )
    return check.failures(to_staged_rates(raw_df))


def gate_rates_by_checks(
    spark: SparkSession, data_dir: str, accepted: Sequence[str] = checks.ACCEPTED_BASES
) -> DataFrame:
    """Split the staged rows into clean and quarantine tables using the row-level checks, and return both."""
    staged_df = to_staged_rates(read_raw_rates(spark, data_dir))
    return upkeep.gate(
        staged_df, checks.staged_row_checks(accepted), scratch_folder(spark, "gated")
    )


def daily_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per load day, a nightly incremental build's high-water mark and the rows it would never load."""
    return load_quality.nightly_build_losses(read_raw_rates(spark, data_dir))


def lookback_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per provider, the late rows missed by a nightly build that each candidate lookback would recover."""
    return load_quality.lookback_recovery(read_raw_rates(spark, data_dir))


def daily_source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid, late and duplicate rows per load day and provider."""
    return load_quality.source_quality(read_raw_rates(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles per provider, to help size the incremental load's lookback window."""
    return load_quality.lag_quantiles(read_raw_rates(spark, data_dir))


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per load day and use the sketches to estimate daily and cumulative distinct row counts."""
    sketch_table = rollups.get_sketch_table(spark, scratch_folder(spark, "sketches"))
    rollups.refresh_sketches(read_raw_rates(spark, data_dir), sketch_table)
    return load_quality.distinct_growth(sketch_table.read())


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's rate quantiles over the full history, for use as plausibility thresholds."""
    return plausibility.estimate_rate_percentiles(read_raw_rates(spark, data_dir))


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting rates for the same source, pair and second, which the hash key cannot detect."""
    return plausibility.find_conflicting_rates(read_raw_rates(spark, data_dir))


def frozen_feed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per provider and hour, stale feeds that kept responding with unchanged prices."""
    return plausibility.detect_frozen_hours(read_raw_rates(spark, data_dir))


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier ticks that deviate sharply from their pair's daily median."""
    return plausibility.detect_spikes(read_raw_rates(spark, data_dir))
