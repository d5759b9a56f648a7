"""Normalize the three providers' landed responses into envelopes with a common schema.

Every envelope has ``poll_id``, ``source``, ``timestamp`` and ``rates_by_base``. The timestamp is the end of the
poll's last call to that provider, so a replay produces the same envelope. Landed calls may be duplicated or out of
order. They are first reduced to the latest valid response per base or pair, so no row ever collects more data than
the envelope itself.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat,
    create_map,
    explode_outer,
    forall,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    map_entries,
    map_values,
    max_by,
    replace,
    struct,
    substr,
    transform,
    transform_values,
    unix_seconds,
    upper,
    when,
)

from rateloom.functions.columns import map_entry, build_sorted_map
from rateloom.functions.envelope import build_rate_map
from rateloom.functions.json_text import (
    first_integer,
    first_string,
    is_object,
    mask_quoted_non_finite,
    parse_object,
)
from rateloom.functions.numbers import round_to_millionths
from rateloom.operators.watchlists import join_to_polls, items
from rateloom.schema import (
    COIN_PROVIDER,
    PAIR,
    PAIR_PROVIDER,
    QUOTE_PROVIDER,
    RATES_BY_BASE,
)

QUOTE_BODY_SCHEMA = "STRUCT<success: BOOLEAN, quotes: MAP<STRING, DOUBLE>>"
COIN_BODY_SCHEMA = RATES_BY_BASE

# JSON paths of the error code and message in the providers' error responses.
_ERROR_CODE_PATHS = ("error.code", "status.error_code")
_ERROR_TEXT_PATHS = ("error.info", "error", "status.error_message")


@dataclass(frozen=True)
class LandedCalls:
    """The data landed by the collectors, and their polling configuration."""

    responses: DataFrame
    pair_calls: DataFrame
    polls: DataFrame
    watchlists: DataFrame


def validate_quote_responses(responses: DataFrame) -> DataFrame:
    """Return the pair-quote responses with their parsed ``quotes`` and a rejection ``reason``, null if valid."""
    parsed = responses.filter(col("source") == QUOTE_PROVIDER).select(
        "*", inline_outer(array(_parse_body(QUOTE_BODY_SCHEMA)))
    )
    succeeded = col("success").eqNullSafe(True)
    reason = (
        when(isnotnull("error"), "call_error")
        .when(succeeded & isnotnull("quotes"), None)
        .when(~_body_is_object(), "malformed")
        .when(~succeeded, "unsuccessful")
        .when(_parse_body("STRUCT<quotes: STRUCT<>>").quotes.isNull(), "no_quotes")
        .otherwise("bad_price")
    )
    return parsed.withColumn("reason", reason)


def validate_coin_responses(responses: DataFrame) -> DataFrame:
    """Return the coin responses with their parsed ``prices`` and a rejection ``reason``, null if valid.

    This provider has no success flag, so a body that contains anything other than prices is treated as an error.
    """
    coin_responses = responses.filter(col("source") == COIN_PROVIDER)
    parsed = coin_responses.withColumn(
        "prices", explode_outer(array(_parse_body(COIN_BODY_SCHEMA)))
    )
    reason = (
        when(isnotnull("error"), "call_error")
        .when(forall(map_values("prices"), isnotnull), None)
        .when(~_body_is_object(), "malformed")
        .otherwise("bad_price")
    )
    return parsed.withColumn("reason", reason)


def validate_pair_calls(pair_calls: DataFrame) -> DataFrame:
    """Return the single-pair calls with their ``source`` and a rejection ``reason``, null if valid."""
    reason = when(isnotnull("error"), "call_error").when(isnull("rate"), "no_rate")
    return pair_calls.withColumns({"source": lit(PAIR_PROVIDER), "reason": reason})


def validate_responses(responses: DataFrame) -> DataFrame:
    """Validate pair-quote and coin responses, replacing each raw body with its parsed payload or rejection reason.

    For an error response, ``error_code`` and ``error_text`` come from the provider. For a call that raised an
    error, ``error_text`` holds that error.
    """
    validated_responses = validate_quote_responses(responses).unionByName(
        validate_coin_responses(responses), allowMissingColumns=True
    )
    output_columns = (
        "poll_id",
        "source",
        "seq",
        "fetched_at",
        "base_currency",
        "quotes",
        "prices",
        "reason",
    )
    return validated_responses.select(*output_columns, *_error_details())


def union_pair_calls(
    validated_responses: DataFrame, pair_calls: DataFrame
) -> DataFrame:
    """Validate the single-pair calls and union them with the other two providers' validated responses."""
    validated_pair_calls = validate_pair_calls(pair_calls).withColumnRenamed(
        "error", "error_text"
    )
    return validated_responses.unionByName(
        validated_pair_calls, allowMissingColumns=True
    )


def build_quote_envelopes(responses: DataFrame, prefix_only: bool = False) -> DataFrame:
    """Build one envelope per poll of the pair-quote provider. A failed response affects only its own base.

    Quotes are keyed like ``USDEUR``. The target is the key with every occurrence of the base removed, which turns
    ``USDUSDT`` into ``T``; ``prefix_only`` strips only the leading base. The base-to-base quote is dropped.
    """
    return _build_quote_envelopes(validate_quote_responses(responses), prefix_only)


def build_coin_envelopes(responses: DataFrame) -> DataFrame:
    """Build one envelope per poll with a valid coin response, uppercasing the coin IDs and currencies."""
    return _build_coin_envelopes(validate_coin_responses(responses))


def build_pair_envelopes(
    pair_calls: DataFrame, polls: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Build one envelope per poll of the single-pair provider, with its watchlist's rates rounded to six decimals.

    A failed call affects only its own pair, and a base whose calls all failed is kept with an empty map.
    """
    return _build_pair_envelopes(validate_pair_calls(pair_calls), polls, watchlists)


def build_all_envelopes(landed: LandedCalls) -> DataFrame:
    """Build and union the envelopes of all three providers. Their rates for the same pair are not reconciled."""
    validated_calls = union_pair_calls(
        validate_responses(landed.responses), landed.pair_calls
    )
    return build_envelopes_from_validated(
        validated_calls, landed.polls, landed.watchlists
    )


def build_envelopes_from_validated(
    validated_calls: DataFrame, polls: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Build the same envelopes as ``build_all_envelopes`` from calls that are already validated."""
    quote_calls, pair_calls, coin_calls = (
        validated_calls.filter(col("source") == source)
        for source in (QUOTE_PROVIDER, PAIR_PROVIDER, COIN_PROVIDER)
    )
    return (
        _build_quote_envelopes(quote_calls)
        .union(_build_pair_envelopes(pair_calls, polls, watchlists))
        .union(_build_coin_envelopes(coin_calls))
    )


@cache
def _parse_body(data_type: str) -> Column:
    """Parse the body. This expression and the next two are cached, being slower to build than to run on a small batch."""
    return parse_object(mask_quoted_non_finite(col("body")), data_type)


@cache
def _body_is_object() -> Column:
    return is_object(col("body"))


@cache
def _error_details() -> tuple[Column, Column]:
    is_error_response = ~col("reason").isin("call_error", "malformed")
    body = col("body")
    return (
        when(is_error_response, first_integer(body, _ERROR_CODE_PATHS)).alias(
            "error_code"
        ),
        when(is_error_response, first_string(body, _ERROR_TEXT_PATHS))
        .otherwise(col("error"))
        .alias("error_text"),
    )


def _build_quote_envelopes(
    validated_calls: DataFrame, prefix_only: bool = False
) -> DataFrame:
    base = col("base_currency")

    def extract_target(key: Column) -> Column:
        if prefix_only:
            return when(key.startswith(base), substr(key, length(base) + 1)).otherwise(
                key
            )
        return replace(key, base)

    by_base = _get_latest_accepted(validated_calls, ["base_currency"], "quotes")
    non_identity_quotes = F.filter(
        map_entries("quotes"), lambda quote: quote.key != concat(base, base)
    )
    rates_by_target = build_sorted_map(
        transform(
            non_identity_quotes,
            lambda quote: map_entry(extract_target(quote.key), quote.value),
        )
    )
    base_entry = when(
        base.isNotNull() & isnotnull("quotes"), map_entry(base, rates_by_target)
    )
    by_poll = by_base.groupBy("poll_id").agg(
        _max_fetched_at(), collect_list(base_entry).alias("bases")
    )
    return _as_envelopes(by_poll, QUOTE_PROVIDER, build_sorted_map(col("bases")))


def _build_coin_envelopes(validated_calls: DataFrame) -> DataFrame:
    def uppercase_keys(prices: Column) -> Column:
        return build_sorted_map(
            transform(
                map_entries(prices),
                lambda entry: map_entry(upper(entry.key), entry.value),
            )
        )

    by_poll = _get_latest_accepted(validated_calls, [], "prices").filter(
        isnotnull("prices")
    )
    rates = transform_values(
        uppercase_keys(col("prices")), lambda coin, prices: uppercase_keys(prices)
    )
    return _as_envelopes(by_poll, COIN_PROVIDER, rates)


def _build_pair_envelopes(
    validated_calls: DataFrame, polls: DataFrame, watchlists: DataFrame
) -> DataFrame:
    base, target = (col(column) for column in PAIR)
    watchlist_currencies = watchlists.select(
        "watchlist_id",
        items("base_currencies").alias("bases"),
        items("target_currencies").alias("targets"),
    )
    latest_rates = _get_latest_accepted(validated_calls, PAIR, "rate").join(
        join_to_polls(polls, watchlist_currencies), "poll_id"
    )
    is_watchlist_pair = (
        array_contains("bases", base)
        & array_contains("targets", target)
        & (base != target)
    )
    rate_entry = when(
        is_watchlist_pair & isnotnull("rate"),
        struct(*PAIR, round_to_millionths("rate").alias("rate")),
    )
    by_poll = latest_rates.withColumn("rate", rate_entry).groupBy("poll_id", "bases")
    poll_rates = by_poll.agg(
        _max_fetched_at(),
        map_entries(build_rate_map(collect_list("rate"))).alias("answered"),
    )
    default_entries = transform(
        "bases",
        lambda currency: map_entry(currency, create_map().cast("MAP<STRING, DOUBLE>")),
    )
    return _as_envelopes(
        poll_rates, PAIR_PROVIDER, build_sorted_map(concat(default_entries, "answered"))
    )


def _get_latest_accepted(
    validated_calls: DataFrame, keys: Sequence[str], payload_column: str
) -> DataFrame:
    """Return the latest accepted payload and the latest fetch time across all calls, per poll and ``keys``."""
    accepted_seq = when(isnull("reason"), col("seq"))
    calls = validated_calls.select(
        "poll_id",
        *keys,
        "fetched_at",
        payload_column,
        accepted_seq.alias("accepted_seq")
    )
    return calls.groupBy("poll_id", *keys).agg(
        _max_fetched_at(), max_by(payload_column, "accepted_seq").alias(payload_column)
    )


def _max_fetched_at() -> Column:
    return F.max("fetched_at").alias("fetched_at")


def _as_envelopes(by_poll: DataFrame, source: str, rates_by_base: Column) -> DataFrame:
    return by_poll.select(
        "poll_id",
        lit(source).alias("source"),
        unix_seconds("fetched_at").alias("timestamp"),
        rates_by_base.alias("rates_by_base"),
    )
