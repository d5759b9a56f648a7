"""Data collection plans: watchlists, provider calls, envelopes and publishing."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.functions.envelope import extract_message_source
from rateloom.jobs import publishing
from rateloom.operators import call_health, providers, watchlists
from rateloom.operators.envelopes import Routing, describe_messages, flatten_envelopes
from rateloom.plans.workspace import landed_calls, new_topics
from rateloom.schema import COIN_PROVIDER, COIN_TOPIC, CURRENCY_TOPIC
from rateloom.sources.landed import read_raw_rates, read_table
from rateloom.sources.storage import scratch_folder
from rateloom.streaming.publishing import EnvelopePublisher

COINS_APART = Routing({COIN_PROVIDER: COIN_TOPIC})

_MESSAGE_SUMMARY = ("source", "timestamp", "n_bases", "n_rates")


def watchlist_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of every configured symbol list verbatim, with their positions."""
    return watchlists.explode_symbols(read_table(spark, data_dir, "watchlists"))


def pair_grid_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the single-pair calls required across all polls for each configured currency pair."""
    return watchlists.compute_pair_demand(
        read_table(spark, data_dir, "watchlists"), read_table(spark, data_dir, "polls")
    )


def poll_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the symbol parameters for each poll's requests to the pair-quote and coin-price providers."""
    parameters = watchlists.build_request_parameters(
        read_table(spark, data_dir, "watchlists")
    )
    return watchlists.join_to_polls(read_table(spark, data_dir, "polls"), parameters)


def pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile configured and stored series, classifying each as delivered, never delivered or unrequested."""
    return watchlists.compute_series_coverage(
        read_table(spark, data_dir, "watchlists"), read_raw_rates(spark, data_dir)
    )


def normalize_pair_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten pair-quote envelopes to one row per rate. Empty envelopes and bases produce rows with nulls."""
    return _flatten_poll_envelopes(
        providers.build_quote_envelopes(
            read_table(spark, data_dir, "provider_responses")
        )
    )


def normalize_pair_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten single-pair envelopes to one row per rate. A base without rates produces a row with nulls."""
    landed = landed_calls(spark, data_dir)
    return _flatten_poll_envelopes(
        providers.build_pair_envelopes(
            landed.pair_calls, landed.polls, landed.watchlists
        )
    )


def normalize_coin_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten coin-price envelopes to one row per price. Empty envelopes and coins produce rows with nulls."""
    return _flatten_poll_envelopes(
        providers.build_coin_envelopes(
            read_table(spark, data_dir, "provider_responses")
        )
    )


def accepted_provider_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated provider calls that have a valid response."""
    landed = landed_calls(spark, data_dir)
    return call_health.classify_calls(landed.responses, landed.pair_calls).accepted


def rejected_provider_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated failed provider calls, with the reason and how much of the envelope was lost."""
    landed = landed_calls(spark, data_dir)
    return call_health.classify_calls(landed.responses, landed.pair_calls).rejected


def provider_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily call failures by base or pair and cause, with the providers' error codes and messages."""
    landed = landed_calls(spark, data_dir)
    validated_calls = providers.union_pair_calls(
        providers.validate_responses(landed.responses), landed.pair_calls
    )
    return call_health.summarize_failure_causes(
        call_health.build_failure_report(validated_calls)
    )


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and landed call counts per poll and provider."""
    return call_health.compute_poll_progress(landed_calls(spark, data_dir))


def provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: consecutive 15-minute windows in which most calls to a provider failed."""
    landed = landed_calls(spark, data_dir)
    return call_health.detect_outages(
        call_health.get_call_outcomes(landed.responses, landed.pair_calls)
    )


def publish_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the envelopes of all three providers and return the messages read back from the topic."""
    topics = new_topics(spark)
    publishing.publish_envelopes(
        landed_calls(spark, data_dir),
        topics,
        rejected_path=scratch_folder(spark, "rejected"),
    )
    return describe_messages(topics.read(CURRENCY_TOPIC)).select(
        "topic", *_MESSAGE_SUMMARY, "value"
    )


def stream_publish_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish envelopes from streams of landed calls until they end, and return the messages with their poll IDs."""
    publisher = EnvelopePublisher(
        spark, data_dir, new_topics(spark), scratch_folder(spark, "publisher")
    )
    publisher.start().awaitTermination()
    publisher.finish()
    return describe_messages(publisher.read()).select("poll_id", *_MESSAGE_SUMMARY)


def route_messages_by_source(
    spark: SparkSession, data_dir: str, routing: Routing = COINS_APART
) -> DataFrame:
    """Republish a mixed feed, routing coin messages to their own topic, and return the messages read back."""
    topics = new_topics(spark)
    publishing.reroute(read_table(spark, data_dir, "rate_messages"), topics, routing)
    return topics.read(*routing.topics).select(
        "message_id", "topic", extract_message_source("value").alias("source"), "value"
    )


def republish_raw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw table as messages to backfill a new consumer, and return the messages read back."""
    topics = new_topics(spark)
    publishing.replay_history(read_raw_rates(spark, data_dir), topics)
    return describe_messages(topics.read(CURRENCY_TOPIC)).select(
        *_MESSAGE_SUMMARY, "value"
    )


def _flatten_poll_envelopes(envelopes: DataFrame) -> DataFrame:
    return flatten_envelopes(envelopes, keep=["poll_id"], keep_empty=True)
