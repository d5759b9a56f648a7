"""Test provider calls, envelopes and messages against the brute-force reference implementation."""

import json
from collections import defaultdict
from itertools import groupby

import pytest

from rateloom.jobs.publishing import publish_envelopes
from rateloom.operators.envelopes import message_rates
from rateloom.operators.providers import build_quote_envelopes
from rateloom.plans import collection
from rateloom.plans.workspace import landed_calls, new_topics
from rateloom.sources.landed import SCHEMAS, read_table
from tests import brute_force
from tests.brute_force import JsonObjectPairs, canonicalize_rates
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    read_records,
    collect_rows,
    run_sql,
    to_epoch_second,
    write_tables,
)

NORMALIZERS = {
    "currencylayer": collection.normalize_pair_quotes,
    "forex-python": collection.normalize_pair_rates,
    "coingecko": collection.normalize_coin_prices,
}
FAILURE_SCOPE_BY_SOURCE = {
    "currencylayer": "base",
    "forex-python": "pair",
    "coingecko": "envelope",
}
JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    list: "array",
    JsonObjectPairs: "object",
}


def sizes(rates_by_base):
    return len(rates_by_base), sum(map(len, rates_by_base.values()))


def canonicalize_messages(messages_df):
    return [
        (*fields, canonicalize_rates(json.loads(value)))
        for *fields, value in collect_rows(messages_df)
    ]


def expected_message_row(source, timestamp, rates):
    payload = {"source": source, "timestamp": timestamp, "rates_by_base": rates}
    return source, timestamp, *sizes(rates), canonicalize_rates(payload)


@pytest.mark.parametrize("provider", NORMALIZERS)
def test_envelopes_match_reference(spark, data_dir, provider):
    expected = [
        (poll_id, source, timestamp, base, target, rate)
        for poll_id, source, timestamp, rates in brute_force.envelopes(data_dir)
        if source == provider
        for base, targets in (rates or {None: {}}).items()
        for target, rate in (targets or {None: None}).items()
    ]
    assert_same_rows(NORMALIZERS[provider](spark, data_dir), expected)


def test_prefix_only_strips_leading_base_from_quote_keys(spark):
    body = '{"success":true,"quotes":{"USDUSDT":1.001,"XUSD":2,"USDUSD":1}}'
    responses_df = make_df(
        spark,
        [(1, 1, "currencylayer", at(5), "USD", body, None)],
        SCHEMAS["provider_responses"],
    )
    assert build_quote_envelopes(responses_df).first().rates_by_base == {
        "USD": {"T": 1.001, "X": 2}
    }
    assert build_quote_envelopes(
        responses_df, prefix_only=True
    ).first().rates_by_base == {"USD": {"USDT": 1.001, "XUSD": 2}}


def test_every_call_is_either_accepted_or_rejected(spark, data_dir):
    calls = [
        (
            (call["poll_id"], call["source"], call["seq"], call["fetched_at"]),
            brute_force.get_rejection_reason(call),
        )
        for call in brute_force.read_distinct_calls(data_dir)
    ]
    rejected = [
        (*call, reason, FAILURE_SCOPE_BY_SOURCE[call[1]])
        for call, reason in calls
        if reason
    ]
    assert_same_rows(collection.rejected_provider_calls(spark, data_dir), rejected)
    assert_same_rows(
        collection.accepted_provider_calls(spark, data_dir),
        [call for call, reason in calls if not reason],
    )


def test_provider_outages(spark, data_dir):
    buckets = defaultdict(list)
    for call in brute_force.read_distinct_calls(data_dir):
        buckets[call["source"], to_epoch_second(call["fetched_at"]) // 900].append(
            brute_force.get_rejection_reason(call) is not None
        )
    expected = []
    for (source, is_down), run in groupby(
        sorted(buckets),
        lambda bucket: (bucket[0], 2 * sum(buckets[bucket]) > len(buckets[bucket])),
    ):
        run = list(run)
        failure_flags = [failed for bucket in run for failed in buckets[bucket]]
        if is_down:
            expected.append(
                (
                    source,
                    at(run[0][1] * 900),
                    at(run[-1][1] * 900 + 900),
                    len(failure_flags),
                    sum(failure_flags),
                )
            )
    assert_same_rows(collection.provider_outages(spark, data_dir), expected)


def test_published_messages_match_envelopes(spark, data_dir):
    expected = [
        ("currency_rates", *expected_message_row(*envelope[1:]))
        for envelope in brute_force.envelopes(data_dir)
    ]
    assert_same_rows(
        canonicalize_messages(collection.publish_rates(spark, data_dir)), expected
    )


def test_streaming_publishes_each_envelope_once(spark, data_dir):
    expected = [
        (*header, *sizes(rates)) for *header, rates in brute_force.envelopes(data_dir)
    ]
    assert_same_rows(collection.stream_publish_rates(spark, data_dir), expected)


def test_republished_messages_contain_latest_revisions(spark, data_dir):
    oldest_first_sql = """
        SELECT * EXCLUDE (loaded_at) FROM exchange_rates WHERE base_currency IS NOT NULL AND target_currency IS NOT NULL
        ORDER BY loaded_at, rate NULLS FIRST"""
    snapshots = defaultdict(lambda: defaultdict(dict))
    for source, timestamp, base, target, rate in collect_rows(
        run_sql(data_dir, oldest_first_sql)
    ):
        snapshots[source, timestamp][base][target] = rate
    expected = [
        expected_message_row(*snapshot_key, rates)
        for snapshot_key, rates in snapshots.items()
    ]
    assert_same_rows(
        canonicalize_messages(collection.republish_raw_rates(spark, data_dir)), expected
    )


def test_republishing_oversized_groups_produces_same_messages(
    spark, awkward_dir, request
):
    expected = collect_rows(collection.republish_raw_rates(spark, awkward_dir))
    request.getfixturevalue("tiny_group_limit")
    assert_same_rows(collection.republish_raw_rates(spark, awkward_dir), expected)


def test_flattens_messages_to_rate_rows(spark, data_dir):
    payloads = [message["value"] for message in read_records(data_dir, "rate_messages")]
    expected = [
        row for payload in payloads for row in brute_force.parse_message(payload)[1]
    ]
    assert_same_rows(
        message_rates(read_table(spark, data_dir, "rate_messages")), expected
    )


def test_routing_preserves_payload_bytes(spark, data_dir):
    expected = []
    for message in read_records(data_dir, "rate_messages"):
        if message["value"]:
            source = dict(brute_force.parse(message["value"]) or {}).get("source")
            topic = "crypto_rates" if source == "coingecko" else "currency_rates"
            expected.append((message["message_id"], topic, source, message["value"]))
    assert_same_rows(collection.route_messages_by_source(spark, data_dir), expected)


def test_failure_causes(spark, data_dir):
    timestamps_by_cause = defaultdict(list)
    for call in brute_force.read_distinct_calls(data_dir):
        if reason := brute_force.get_rejection_reason(call):
            group_key = (
                call["fetched_at"].date(),
                call["source"],
                call["base_currency"],
                call.get("target_currency"),
            )
            timestamps_by_cause[
                *group_key, reason, *brute_force.get_error_details(call)
            ].append(call["fetched_at"])
    expected = [
        (*cause, len(timestamps), min(timestamps), max(timestamps))
        for cause, timestamps in timestamps_by_cause.items()
    ]
    assert_same_rows(collection.provider_failure_causes(spark, data_dir), expected)


def test_rejection_report_includes_pair_and_error(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pair_rate_calls=[(1, 1, at(5), "USD", "XXX", None, "no such currency")] * 2,
    )
    publish_envelopes(
        landed_calls(spark, data_dir),
        new_topics(spark),
        rejected_path=f"{tmp_path}/rejected",
    )
    report_df = spark.read.parquet(f"{tmp_path}/rejected").select(
        "base_currency", "target_currency", "error_text", "lost"
    )
    assert collect_rows(report_df) == [("USD", "XXX", "no such currency", "pair")]
