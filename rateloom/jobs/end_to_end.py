"""End-to-end pipeline: publish landed responses, ingest them into the raw table, then build and check both models."""

from dataclasses import replace

from rateloom.jobs.models import STAGING_VIEW, CheckReport, build_and_check_models
from rateloom.jobs.publishing import publish_envelopes
from rateloom.operators.envelopes import SINGLE_TOPIC, Routing
from rateloom.operators.providers import LandedCalls
from rateloom.sources.landed import BATCH_BYTES
from rateloom.sources.parquet_table import ParquetTable
from rateloom.sources.raw_table import RawTable
from rateloom.streaming.ingest import ingest_rates
from rateloom.streaming.publishing import EnvelopePublisher
from rateloom.streaming.subscription import Subscription


def run_end_to_end(
    landed: LandedCalls,
    subscription: Subscription,
    raw: RawTable,
    keyed_table: ParquetTable,
    report_dir: str,
    routing: Routing = SINGLE_TOPIC,
) -> CheckReport:
    """Publish landed calls, ingest all available messages, then build and check the models.

    The staging view is created in the raw table's namespace. ``rejected_calls`` and the latest ``checks`` are
    written under ``report_dir``; the latter includes the overall result in a ``passed`` column.
    """
    publish_envelopes(
        landed, subscription.topics, routing, f"{report_dir}/rejected_calls"
    )
    ingest_rates(replace(subscription, interval=None), raw).awaitTermination()
    report = build_and_check_models(
        raw.spark, raw.name, f"{raw.namespace}.{STAGING_VIEW}", keyed_table
    )
    report.store(f"{report_dir}/checks")
    return report


def run_live(
    publisher: EnvelopePublisher,
    checkpoint_path: str,
    raw: RawTable,
    interval: str | None = None,
    input_ends: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Run a publisher concurrently with a subscriber that appends rates from all its topics to the raw table.

    Without an ``interval``, both process the available data and stop, and the next run resumes from there. Open
    polls are finalized on shutdown only if ``input_ends`` signals that no more calls will arrive.
    ``checkpoint_path`` is the subscriber's checkpoint location.
    """
    topics = ",".join(publisher.routing.topics)
    ingest_query = ingest_rates(
        Subscription(
            publisher.topics, checkpoint_path, topics, interval=interval or "1 second"
        ),
        raw,
    )
    try:
        publish_query = publisher.start(interval, batch_bytes)
        while not publish_query.awaitTermination(1):
            if not ingest_query.isActive:
                publish_query.stop()
        if input_ends and ingest_query.isActive:
            publisher.finish()
        ingest_query.processAllAvailable()
    finally:
        ingest_query.stop()
