"""Currency conversion using direct rates, inverse rates or cross rates through a pivot currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from rateloom.analytics.observations import (
    compute_closes,
    has_distinct_currencies,
    filter_valid_rates,
)
from rateloom.functions.epoch import DAY, utc_day
from rateloom.operators.matrix import build_matrix_cells
from rateloom.operators.skew import salted_join
from rateloom.operators.timeline import carry_forward
from rateloom.schema import PAIR, USD
from rateloom.sources.storage import checkpoint

# A pair's symbols in sorted order, so that quotes in both directions share a join key.
_MARKET_KEYS = ("first_symbol", "second_symbol")
_DIRECTIONS = ("outward", "back")


def compute_daily_cross_rates(raw: DataFrame, pivot: str = USD) -> DataFrame:
    """Build the daily cross-rate matrix for all symbols with a close against ``pivot``, alongside any quoted closes."""
    base, target = (col(column) for column in PAIR)
    daily_closes = checkpoint(
        compute_closes(raw.filter(has_distinct_currencies()), PAIR, DAY).drop(
            "timestamp"
        )
    )
    pivot_values = compute_pivot_values(daily_closes, pivot)
    base_values = pivot_values.withColumnsRenamed(
        {"symbol": "base_currency", "value": "base_value"}
    )
    target_values = pivot_values.withColumnsRenamed(
        {"symbol": "target_currency", "value": "target_value"}
    )
    quoted_rates = daily_closes.withColumnRenamed("rate", "known")
    cells = build_matrix_cells(
        base_values,
        "base_currency",
        target_values,
        "target_currency",
        matrix="period",
        known=quoted_rates,
    )
    return cells.filter(base != target).select(
        utc_day("period").alias("day"),
        *PAIR,
        (col("base_value") / col("target_value")).alias("cross_rate"),
        col("known").alias("quoted_rate"),
    )


def compute_pivot_values(daily_closes: DataFrame, pivot: str) -> DataFrame:
    """Compute each symbol's ``value`` in ``pivot`` per period from the direct close, falling back to the inverse."""
    base, target = (col(column) for column in PAIR)
    is_direct = target == pivot
    direct_rate = F.max(when(is_direct, col("rate")))
    reverse_rate = F.max(when(~is_direct, col("rate")))
    return (
        daily_closes.filter(has_distinct_currencies() & (is_direct | (base == pivot)))
        .groupBy("period", when(is_direct, base).otherwise(target).alias("symbol"))
        .agg(coalesce(direct_rate, 1 / reverse_rate).alias("value"))
    )


def convert_amounts(
    requests: DataFrame, raw: DataFrame, max_age_seconds: int = DAY, pivot: str = USD
) -> DataFrame:
    """Convert each amount using the latest quote from any source as of the request time, up to ``max_age_seconds`` old.

    ``method`` is the first available of ``same``, ``direct``, ``inverse`` and ``via_<pivot>``, or ``none`` otherwise.
    """
    legs = _build_conversion_legs(requests, pivot)
    quoted_legs = salted_join(
        legs,
        _get_asof_quotes(legs, raw, max_age_seconds),
        [*_MARKET_KEYS, "timestamp"],
        "left",
    )
    is_forward = col("origin") == col("first_symbol")
    direct_rate = when(is_forward, col("outward")).otherwise(col("back"))
    reverse_rate = when(is_forward, col("back")).otherwise(col("outward"))
    effective_rate = coalesce(direct_rate, 1 / reverse_rate)

    def get_leg_rate(leg_name: str, rate: Column) -> Column:
        return F.max(when(col("leg") == leg_name, rate))

    rates_by_method = {
        "same": get_leg_rate("same", lit(1.0)),
        "direct": get_leg_rate("whole", direct_rate),
        "inverse": get_leg_rate("whole", 1 / reverse_rate),
        f"via_{pivot.lower()}": get_leg_rate("to_pivot", effective_rate)
        * get_leg_rate("from_pivot", effective_rate),
    }
    priced_requests = quoted_legs.groupBy("request_id", "amount").agg(
        coalesce(
            *(
                when(rate.isNotNull(), method)
                for method, rate in rates_by_method.items()
            ),
            lit("none"),
        ).alias("method"),
        coalesce(*rates_by_method.values()).alias("rate"),
    )
    return priced_requests.select(
        "request_id",
        "method",
        "rate",
        (col("amount") * col("rate")).alias("converted_amount"),
    )


def _build_conversion_legs(requests: DataFrame, pivot: str) -> DataFrame:
    """Explode each request into one or more candidate conversion legs, with timestamps in half-second units.

    Quotes have whole-second timestamps, so all requests strictly between two seconds match the same quotes. Mapping
    them to the midpoint keeps the age limit exact and bounds the number of distinct timestamps per market.
    """
    from_currency = col("from_currency")
    to_currency = col("to_currency")

    def build_leg(name: str, origin: Column, destination: Column) -> Column:
        return struct(
            lit(name).alias("leg"),
            origin.alias("origin"),
            *_market_key_columns(origin, destination),
        )

    direct_leg = build_leg("whole", from_currency, to_currency)
    empty_symbol = lit("")
    legs = (
        when(
            from_currency.isNull() | to_currency.isNull() | isnull("requested_at"),
            array(build_leg("none", empty_symbol, empty_symbol)),
        )
        .when(
            from_currency == to_currency,
            array(build_leg("same", empty_symbol, empty_symbol)),
        )
        .when((from_currency == pivot) | (to_currency == pivot), array(direct_leg))
        .otherwise(
            array(
                direct_leg,
                build_leg("to_pivot", from_currency, lit(pivot)),
                build_leg("from_pivot", lit(pivot), to_currency),
            )
        )
    )
    epoch_seconds = unix_seconds("requested_at")
    half_seconds = epoch_seconds * 2 + (
        col("requested_at") > timestamp_seconds(epoch_seconds)
    ).cast("int")
    return requests.select(
        "request_id",
        "amount",
        zeroifnull(half_seconds).alias("timestamp"),
        inline(legs),
    )


def _get_asof_quotes(
    legs: DataFrame, raw: DataFrame, max_age_seconds: int
) -> DataFrame:
    """Look up the latest non-stale quote per direction, if any, for each market and half-second timestamp in ``legs``."""
    base, target = (col(column) for column in PAIR)
    quotes = filter_valid_rates(raw.filter(has_distinct_currencies())).select(
        *_market_key_columns(base, target),
        (col("timestamp") * 2).alias("timestamp"),
        when(base < target, col("rate")).alias("outward"),
        when(base > target, col("rate")).alias("back"),
    )
    lookup_keys = legs.select(*_MARKET_KEYS, "timestamp", lit(True).alias("asked"))
    timeline = (
        quotes.unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy(*_MARKET_KEYS, "timestamp")
        .agg(*(F.max(column).alias(column) for column in (*_DIRECTIONS, "asked")))
    )
    return (
        carry_forward(timeline, _MARKET_KEYS, _DIRECTIONS, max_age_seconds * 2)
        .filter("asked")
        .drop("asked")
    )


def _market_key_columns(symbol_a: Column, symbol_b: Column) -> tuple[Column, Column]:
    return least(symbol_a, symbol_b).alias("first_symbol"), greatest(
        symbol_a, symbol_b
    ).alias("second_symbol")
