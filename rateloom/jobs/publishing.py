"""Jobs that write messages to topics."""

import logging

from pyspark.sql import DataFrame

from rateloom.operators.call_health import build_failure_report
from rateloom.operators.envelopes import (
    SINGLE_TOPIC,
    Routing,
    nest_rates,
    reroute_messages,
    to_messages,
)
from rateloom.operators.providers import (
    LandedCalls,
    build_all_envelopes,
    validate_responses,
    build_envelopes_from_validated,
    union_pair_calls,
)
from rateloom.operators.revisions import latest_revisions
from rateloom.operators.skew import apply_by_group_size, unchanged
from rateloom.schema import PAIR, SNAPSHOT
from rateloom.sources.storage import materialized
from rateloom.sources.topics import Topics

log = logging.getLogger(__name__)


def publish_envelopes(
    landed: LandedCalls,
    topics: Topics,
    routing: Routing = SINGLE_TOPIC,
    rejected_path: str | None = None,
) -> None:
    """Publish one message per poll and provider. Failed calls are skipped and reported to ``rejected_path``, if set.

    Each response is parsed once. When writing both outputs, the validated responses are materialized without their
    bodies and reused.
    """
    if rejected_path is None:
        topics.publish(to_messages(build_all_envelopes(landed), routing))
    else:
        with materialized(validate_responses(landed.responses)) as responses:
            validated = union_pair_calls(responses, landed.pair_calls)
            topics.publish(
                to_messages(
                    build_envelopes_from_validated(
                        validated, landed.polls, landed.watchlists
                    ),
                    routing,
                )
            )
            build_failure_report(validated).write.parquet(rejected_path, mode="append")
        log.info("Reported the rejected calls in %s", rejected_path)
    log.info("Published envelopes to %s", ", ".join(routing.topics))


def reroute(messages: DataFrame, topics: Topics, routing: Routing) -> None:
    """Republish each message, byte for byte, to its provider's topic."""
    topics.publish(reroute_messages(messages, routing))


def replay_history(
    raw: DataFrame, topics: Topics, routing: Routing = SINGLE_TOPIC
) -> None:
    """Publish stored rates as one message per source and second, with each pair's latest revision.

    Snapshots too large for one task are deduplicated first, since a message only needs the latest revisions.
    """
    rates = apply_by_group_size(
        raw.dropna(subset=PAIR), SNAPSHOT, small=unchanged, large=latest_revisions
    )
    topics.publish(to_messages(nest_rates(rates, precedence=["loaded_at"]), routing))
