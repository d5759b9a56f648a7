"""Convert between messages, envelopes and flat rates. Parsing and flattening support both batch and streaming."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    explode_outer,
    inline_outer,
    isnotnull,
    length,
    lit,
    struct,
    try_element_at,
)

from rateloom.functions.envelope import (
    count_bases,
    count_rates,
    encode_envelope,
    extract_message_source,
    decode_message,
    parse_envelope,
    build_rate_map,
)
from rateloom.schema import CURRENCY_TOPIC, PAIR, RAW_COLUMNS


@dataclass(frozen=True)
class Routing:
    """Provider-to-topic routing. Providers not listed in ``routes`` use the default topic."""

    routes: Mapping[str, str] = field(default_factory=dict)
    default_topic: str = CURRENCY_TOPIC

    @property
    def topics(self) -> list[str]:
        """All destination topics, including the default."""
        return sorted({self.default_topic, *self.routes.values()})

    def topic_of(self, source: Column) -> Column:
        """Return the topic for a provider label."""
        if not self.routes:
            return lit(self.default_topic)
        topic_map = create_map(
            *(lit(text) for route in self.routes.items() for text in route)
        )
        return coalesce(try_element_at(topic_map, source), lit(self.default_topic))


SINGLE_TOPIC = Routing()


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``source``, ``timestamp`` and ``rates_by_base``, null where they cannot be parsed.

    The fields are extracted with a generator so that each message is parsed once. Otherwise the optimizer would
    inline the parsing expression into every filter on them.
    """
    return messages.select("*", inline_outer(array(_parsed_envelope_column())))


def flatten_envelopes(
    envelopes: DataFrame, keep: Sequence[str] = (), keep_empty: bool = False
) -> DataFrame:
    """Explode envelopes into one raw row per target entry, with the ``keep`` columns first.

    With ``keep_empty``, an envelope without bases or a base without rates produces one row padded with nulls.
    """
    bases = envelopes.select(
        "*", explode_outer("rates_by_base").alias("base_currency", "_targets")
    )
    rates = bases.select(
        "*", explode_outer("_targets").alias("target_currency", "rate")
    ).select(*keep, *RAW_COLUMNS)
    return rates if keep_empty else rates.filter(isnotnull("target_currency"))


def message_rates(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract raw rates from messages without a shuffle. Duplicates are kept and unparseable messages are skipped."""
    return flatten_envelopes(parse_messages(messages), keep)


def nest_rates(rates: DataFrame, precedence: Sequence[str] = ()) -> DataFrame:
    """Aggregate raw rates into one envelope per source and timestamp. Each envelope must fit in a task's memory.

    Duplicate pairs are resolved by the greatest ``precedence`` values, with ties broken by the highest rate.
    """
    rate_entries = collect_list(struct(*PAIR, *precedence, "rate"))
    return rates.groupBy("timestamp", "source").agg(
        build_rate_map(rate_entries).alias("rates_by_base")
    )


def to_messages(
    envelopes: DataFrame, routing: Routing = SINGLE_TOPIC, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize each envelope, including empty ones, to a message with a ``topic`` and a JSON ``value``."""
    return envelopes.select(
        *keep,
        routing.topic_of(col("source")).alias("topic"),
        encode_envelope().alias("value")
    )


def reroute_messages(messages: DataFrame, routing: Routing) -> DataFrame:
    """Route messages to their provider's topic without changing the payload. Null or empty messages are dropped."""
    return messages.filter(length("value") > 0).withColumn(
        "topic", routing.topic_of(extract_message_source("value"))
    )


def describe_messages(messages: DataFrame) -> DataFrame:
    """Add each message's envelope fields, ``n_bases`` and ``n_rates``, and decode its ``value`` to a string."""
    return parse_messages(messages).withColumns(
        {
            "n_bases": count_bases("rates_by_base"),
            "n_rates": count_rates("rates_by_base"),
            "value": decode_message("value"),
        }
    )


@cache
def _parsed_envelope_column() -> Column:
    """Return the parsing expression, cached because building it takes longer than parsing a small batch."""
    return parse_envelope("value")
