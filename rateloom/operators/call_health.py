"""Provider call health metrics: failures, incomplete polls and outages."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rateloom.functions.epoch import QUARTER_HOUR, floor_to_period, to_utc_date
from rateloom.operators.providers import (
    LandedCalls,
    validate_pair_calls,
    validate_responses,
    union_pair_calls,
)
from rateloom.operators.watchlists import count_expected_calls, join_to_polls
from rateloom.schema import COIN_PROVIDER, PAIR, PAIR_PROVIDER, QUOTE_PROVIDER

_CALL_KEY = ("poll_id", "source", "seq", "fetched_at")
_FAILURE_CAUSE_COLUMNS = (*PAIR, "reason", "error_code", "error_text")


class ClassifiedCalls(NamedTuple):
    """Deduplicated calls, split into disjoint accepted and rejected DataFrames."""

    accepted: DataFrame
    rejected: DataFrame


def get_call_outcomes(responses: DataFrame, pair_calls: DataFrame) -> DataFrame:
    """Return one row per distinct call. Failed calls have a ``reason`` and the scope of the data loss in ``lost``.

    Response bodies are validated and dropped before deduplication, so they are never shuffled.
    """
    return (
        union_pair_calls(validate_responses(responses), pair_calls)
        .select(*_CALL_KEY, "reason", _loss_scope())
        .distinct()
    )


def build_failure_report(validated_calls: DataFrame) -> DataFrame:
    """Return each distinct failed call with its loss scope, currency pair, and provider error code and text."""
    return (
        validated_calls.filter(isnotnull("reason"))
        .select(*_CALL_KEY, *_FAILURE_CAUSE_COLUMNS, _loss_scope())
        .distinct()
    )


def summarize_failure_causes(failures: DataFrame) -> DataFrame:
    """Return failure counts and first and last fetch times by UTC day, provider, base or pair, and cause."""
    return failures.groupBy(
        to_utc_date("fetched_at").alias("day"), "source", *_FAILURE_CAUSE_COLUMNS
    ).agg(
        count("*").alias("n_calls"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


def classify_calls(responses: DataFrame, pair_calls: DataFrame) -> ClassifiedCalls:
    """Split calls into accepted ones with usable results and rejected ones to report and skip."""
    outcomes = get_call_outcomes(responses, pair_calls)
    return ClassifiedCalls(
        outcomes.filter(isnull("reason")).drop("reason", "lost"),
        outcomes.filter(isnotnull("reason")),
    )


def detect_outages(outcomes: DataFrame, slot_seconds: int = QUARTER_HOUR) -> DataFrame:
    """Find consecutive time slots in which most of a provider's calls failed. Slots without calls are ignored.

    The window operates on one row per slot, so its size depends on the time range rather than the call volume.
    """
    slot_counts = outcomes.groupBy(
        "source",
        floor_to_period(unix_seconds("fetched_at"), slot_seconds).alias("slot"),
    ).agg(count("*").alias("n_calls"), count("reason").alias("n_failed"))
    is_down = col("n_failed") * 2 > col("n_calls")
    cumulative_healthy_slots = count_if(~is_down).over(
        Window.partitionBy("source").orderBy("slot")
    )
    return (
        slot_counts.withColumn("run", cumulative_healthy_slots)
        .filter(is_down)
        .groupBy("source", "run")
        .agg(
            timestamp_seconds(F.min("slot")).alias("started_at"),
            timestamp_seconds(F.max("slot") + slot_seconds).alias("ended_at"),
            F.sum("n_calls").alias("n_calls"),
            F.sum("n_failed").alias("n_failed"),
        )
        .drop("run")
    )


def compute_poll_progress(landed: LandedCalls) -> DataFrame:
    """Return expected, landed and errored call counts and a completion status per poll and provider."""
    columns = ("poll_id", "source", "seq", isnotnull("error").alias("raised"))
    responses = landed.responses.filter(
        col("source").isin(QUOTE_PROVIDER, COIN_PROVIDER)
    )
    calls = responses.select(*columns).unionByName(
        validate_pair_calls(landed.pair_calls).select(*columns)
    )
    actual_counts = (
        calls.distinct()
        .groupBy("poll_id", "source")
        .agg(count("*").alias("n_landed"), count_if("raised").alias("n_errors"))
    )
    status = (
        when(col("n_landed") >= col("n_expected"), "complete")
        .when(col("n_landed") == 0, "missing")
        .otherwise("partial")
    )
    expected_counts = join_to_polls(
        landed.polls, count_expected_calls(landed.watchlists)
    )
    return (
        expected_counts.join(actual_counts, ["poll_id", "source"], "left")
        .fillna(0)
        .withColumn("status", status)
    )


def _loss_scope() -> Column:
    """Return the scope of the data lost by a failed call: a base, a pair or the whole envelope."""
    source = col("source")
    scope = (
        when(source == QUOTE_PROVIDER, "base")
        .when(source == PAIR_PROVIDER, "pair")
        .otherwise("envelope")
    )
    return when(isnotnull("reason"), scope).alias("lost")
