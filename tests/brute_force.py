"""Row-by-row Python reference implementation of the feed rules, used to verify the Spark jobs."""

import json
from collections import defaultdict

from tests.support import read_records, to_epoch_second


class JsonObjectPairs(list):
    """A JSON object represented as key-value pairs, preserving duplicate keys."""


def parse(text):
    """Parse a JSON object into key-value pairs, or return None for any other input."""
    try:
        value = json.loads(
            text.decode() if isinstance(text, bytes) else text,
            object_pairs_hook=JsonObjectPairs,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, JsonObjectPairs) else None


def is_price_map(value):
    """Return whether a value is a JSON object containing only numbers and nulls."""
    return isinstance(value, JsonObjectPairs) and all(
        type(price) in (int, float, type(None)) for _, price in value
    )


def parse_rate(price):
    """Convert a JSON number to a float, preserving nulls."""
    return None if price is None else float(price)


def parse_message(value):
    """Return a message's error reason (None if valid) and its raw rate rows."""
    if not value or parse(value) is None:
        return "malformed" if value else "empty", []
    source, timestamp, bases = (
        dict(parse(value)).get(name)
        for name in ("source", "timestamp", "rates_by_base")
    )
    has_valid_rates = isinstance(bases, JsonObjectPairs) and all(
        rates is None or is_price_map(rates) for _, rates in bases
    )
    if bases is not None and not has_valid_rates:
        return "bad_rates", []
    epoch_second = (
        timestamp if type(timestamp) is int and -(2**63) <= timestamp < 2**63 else None
    )
    rows = [
        (source, epoch_second, base, target, parse_rate(rate))
        for base, rates in bases or []
        for target, rate in rates or []
    ]
    if timestamp is not None and epoch_second is None:
        return "bad_timestamp", rows
    return "missing_field" if None in (source, timestamp, bases) else None, rows


def get_rejection_reason(call):
    """Return the reason a call is rejected, or None if it is valid."""
    if call["error"] is not None:
        return "call_error"
    if "rate" in call:
        return "no_rate" if call["rate"] is None else None
    if (entries := parse(call["body"])) is None:
        return "malformed"
    if call["source"] == "coingecko":
        return (
            None if all(is_price_map(prices) for _, prices in entries) else "bad_price"
        )
    body = dict(entries)
    if body.get("success") is not True:
        return "unsuccessful"
    if not isinstance(body.get("quotes"), JsonObjectPairs):
        return "no_quotes"
    return None if is_price_map(body["quotes"]) else "bad_price"


def get_error_details(call):
    """Return the error code and message from a failed call or its response body."""
    if call["error"] is not None or get_rejection_reason(call) in (
        "no_rate",
        "malformed",
    ):
        return None, call["error"]

    def get_json_value(path):
        value = parse(call["body"])
        for name in path.split("."):
            value = (
                dict(value).get(name) if isinstance(value, JsonObjectPairs) else None
            )
        return value

    codes = map(get_json_value, ("error.code", "status.error_code"))
    messages = map(get_json_value, ("error.info", "error", "status.error_message"))
    code = next(
        (code for code in codes if type(code) is int and -(2**63) <= code < 2**63), None
    )
    return code, next(
        (message for message in messages if isinstance(message, str)), None
    )


def read_distinct_calls(data_dir):
    """Read the calls of all three providers, deduplicated and sorted by (poll_id, source, seq)."""
    raw_responses = read_records(data_dir, "provider_responses")
    responses = [
        call
        for call in raw_responses
        if call["source"] in ("currencylayer", "coingecko")
    ]
    pair_calls = [
        {**call, "source": "forex-python"}
        for call in read_records(data_dir, "pair_rate_calls")
    ]
    calls_by_key = {
        (call["poll_id"], call["source"], call["seq"]): call
        for call in responses + pair_calls
    }
    return [calls_by_key[key] for key in sorted(calls_by_key)]


def envelopes(data_dir):
    """Build the expected envelopes as (poll_id, source, timestamp, rates_by_base) tuples."""
    watchlists = {
        watchlist["watchlist_id"]: watchlist
        for watchlist in read_records(data_dir, "watchlists")
    }
    watchlist_by_poll = {
        poll["poll_id"]: watchlists.get(poll["watchlist_id"])
        for poll in read_records(data_dir, "polls")
    }
    grouped = defaultdict(list)
    for call in read_distinct_calls(data_dir):
        grouped[call["poll_id"], call["source"]].append(call)
    result = []
    for (poll_id, source), calls in grouped.items():
        valid_calls = [call for call in calls if get_rejection_reason(call) is None]
        if source == "forex-python":
            rates = _extract_pair_rates(valid_calls, watchlist_by_poll.get(poll_id))
        else:
            rates = (
                _extract_quote_rates(valid_calls)
                if source == "currencylayer"
                else _extract_coin_rates(valid_calls)
            )
        if rates is not None:
            result.append(
                (
                    poll_id,
                    source,
                    max(to_epoch_second(call["fetched_at"]) for call in calls),
                    rates,
                )
            )
    return result


def canonicalize_rates(rates_by_base):
    """Serialize a rate map to JSON with sorted keys, so maps can be compared even if they contain NaN."""
    return json.dumps(rates_by_base, sort_keys=True)


def _extract_quote_rates(calls):
    latest = {
        call["base_currency"]: dict(parse(call["body"]))["quotes"] for call in calls
    }
    latest.pop(None, None)
    return {
        base: {
            key.replace(base, ""): parse_rate(rate)
            for key, rate in quotes
            if key != base * 2
        }
        for base, quotes in latest.items()
    }


def _extract_coin_rates(calls):
    if not calls:
        return None
    rates = {}
    for coin, prices in parse(calls[-1]["body"]):
        rates[coin.upper()] = {
            code.upper(): parse_rate(price) for code, price in prices
        }
    return rates


def _extract_pair_rates(calls, watchlist):
    if watchlist is None:
        return None
    rates = {base: {} for base in watchlist["base_currencies"].split(",")}
    for call in calls:
        base, target = call["base_currency"], call["target_currency"]
        if (
            base in rates
            and target in watchlist["target_currencies"].split(",")
            and base != target
        ):
            rates[base][target] = round(call["rate"], 6)
    return rates
