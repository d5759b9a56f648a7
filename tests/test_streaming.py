"""Tests that streaming results are consistent across batch boundaries, crashes and restarts."""

from dataclasses import replace

import pytest

from rateloom.jobs.end_to_end import run_live
from rateloom.operators.envelopes import describe_messages, parse_messages, to_messages
from rateloom.operators.providers import build_all_envelopes
from rateloom.plans.collection import COINS_APART
from rateloom.plans.workspace import landed_calls, new_raw_table
from rateloom.sources.landed import SCHEMAS, table_path
from rateloom.sources.topics import FolderTopics
from rateloom.streaming.market import SlidingStats
from rateloom.streaming.publishing import (
    CLOSE_WHEN_COMPLETE,
    AtDeadline,
    EnvelopePublisher,
)
from tests.support import (
    MARCH_1,
    assert_same_rows,
    at,
    envelope,
    make_df,
    make_messages_df,
    read_records,
    collect_rows,
)

CALL_TABLES = ("provider_responses", "pair_rate_calls")


def test_late_and_future_messages_are_written_to_side_output_once(spark, tmp_path):
    stats = SlidingStats(spark, str(tmp_path))
    clock_skews = [-7200, -7201, 7200, 7201]
    payloads = [
        envelope("desk", MARCH_1 + index + skew, {"USD": {"EUR": 1}})
        for index, skew in enumerate(clock_skews)
    ]
    for _ in range(2):
        stats.update(parse_messages(make_messages_df(spark, payloads)), "same load")
    assert_same_rows(
        stats.untimely.read().select("message_id", "value"),
        [(1, payloads[1]), (3, payloads[3])],
    )
    assert [row.n_rows for row in stats.read().collect()] == [1] * 8


@pytest.fixture
def land(spark, tmp_path):
    """Create empty landing tables in ``tmp_path`` and return a function that appends rows to one."""

    def append_rows(table_name, rows):
        make_df(spark, rows, SCHEMAS[table_name]).coalesce(1).write.parquet(
            table_path(tmp_path, table_name), mode="append"
        )

    for table_name in ("polls", "watchlists", *CALL_TABLES):
        append_rows(table_name, [])
    return append_rows


@pytest.fixture
def land_responses(land):
    """Return a function that appends provider responses from (poll_id, timestamp, base) tuples.

    Each poll's watchlist requests one currency quote and one crypto price. A tuple with no base
    produces the crypto response.
    """
    land("watchlists", [(1, "USD", "USD", "alpha")])
    land("polls", [(poll_id, 1, at(0)) for poll_id in range(10)])

    def make_response(poll_id, timestamp, base):
        # The response bodies are synthetic test data.
        quote_body = f'{{"success":true,"quotes":{{"{base}XAU":{poll_id}}}}}'
        crypto_body = f'{{"alpha":{{"usd":{poll_id}}}}}'
        source, body = (
            ("currencylayer", quote_body) if base else ("coingecko", crypto_body)
        )
        return poll_id, timestamp % 10**6, source, at(timestamp), base, body, None

    return lambda *calls: land(
        "provider_responses", [make_response(*call) for call in calls]
    )


def make_publisher(spark, data_dir, close_policy=CLOSE_WHEN_COMPLETE):
    topics = FolderTopics(spark, f"{data_dir}/topics")
    return EnvelopePublisher(
        spark, str(data_dir), topics, f"{data_dir}/work", COINS_APART, close_policy
    )


def test_publisher_completes_envelopes_across_batches_and_after_crash(
    spark, awkward_dir, land, tmp_path, monkeypatch
):
    def publish_then_crash(*args):
        original_publish(*args)
        raise RuntimeError("power cut")

    for table_name, num_files in (
        ("polls", 1),
        ("watchlists", 1),
        *((table_name, 2) for table_name in CALL_TABLES),
    ):
        for file_index in range(num_files):
            land(
                table_name,
                [
                    tuple(row.values())
                    for row in read_records(awkward_dir, table_name)[
                        file_index::num_files
                    ]
                ],
            )
    publisher = make_publisher(spark, tmp_path)
    original_publish = FolderTopics.publish
    publisher.start(batch_bytes=1).awaitTermination()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(FolderTopics, "publish", publish_then_crash)
        publisher.finish()
    for _ in range(2):
        make_publisher(spark, tmp_path).finish()
    expected_df = to_messages(
        build_all_envelopes(landed_calls(spark, awkward_dir)),
        COINS_APART,
        keep=["poll_id"],
    )
    assert_same_rows(publisher.read().select(*expected_df.columns), expected_df)
    published_df = publisher.topics.read(*COINS_APART.topics)
    assert published_df.count() == published_df.select("message_id").distinct().count()


def test_late_call_publishes_one_revision_without_resending_other_envelopes(
    spark, land_responses, tmp_path
):
    table = new_raw_table(spark)

    def ingest_and_collect(*calls):
        land_responses(*calls)
        run_live(make_publisher(spark, tmp_path), f"{tmp_path}/subscriber", table)
        return sorted(collect_rows(table.read().select("rate", "base_currency")))

    initial_rows = [(1.0, "ALPHA"), (1.0, "USD"), (2.0, "ALPHA"), (2.0, "USD")]
    assert (
        ingest_and_collect(
            (1, 0, "USD"), (1, 1, None), (2, 2, "USD"), (2, 3, None), (3, 1000, "USD")
        )
        == initial_rows
    )
    assert ingest_and_collect((1, 4, "EUR")) == sorted(
        [*initial_rows, (1.0, "EUR"), (1.0, "USD")]
    )


def test_future_dated_call_does_not_publish_incomplete_poll(
    spark, land_responses, tmp_path
):
    def publish_and_collect(*calls):
        land_responses(*calls)
        publisher = make_publisher(spark, tmp_path)
        publisher.start().awaitTermination()
        return sorted(
            collect_rows(describe_messages(publisher.read()).select("poll_id", "topic"))
        )

    assert (
        publish_and_collect((1, 0, "USD"), (2, MARCH_1, "USD"), (2, MARCH_1 + 1, None))
        == []
    )
    assert publish_and_collect((1, 1, None)) == [
        (1, "crypto_rates"),
        (1, "currency_rates"),
    ]


def test_poll_closes_at_deadline_not_on_job_shutdown(spark, land_responses, tmp_path):
    table = new_raw_table(spark)

    def ingest_and_collect(*calls, input_ends=False):
        land_responses(*calls)
        publisher = make_publisher(spark, tmp_path, AtDeadline(600))
        run_live(publisher, f"{tmp_path}/subscriber", table, input_ends=input_ends)
        return sorted(
            collect_rows(
                table.read_with_topics().select("timestamp", "topic", "base_currency")
            )
        )

    assert ingest_and_collect((1, 0, "USD"), (2, 600, "USD")) == []
    first_poll_rows = [(0, "currency_rates", "USD"), (600, "crypto_rates", "ALPHA")]
    assert ingest_and_collect((1, 600, None), (1, 601, "EUR")) == first_poll_rows
    assert ingest_and_collect((1, 602, "GBP"), input_ends=True) == [
        *first_poll_rows,
        (600, "currency_rates", "USD"),
    ]
