"""Parse watchlist symbol lists and derive the provider calls they require.

Lists are parsed verbatim to match the collectors: no trimming or case normalization, and empty or duplicate items
are kept. The pair grid is exploded from each watchlist row, once per watchlist rather than once per poll.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    size,
    split,
    transform,
    upper,
    when,
)

from rateloom.functions.columns import ColumnOrName
from rateloom.operators.skew import salted_join
from rateloom.schema import COIN_PROVIDER, PAIR, PAIR_PROVIDER, QUOTE_PROVIDER, SERIES

LIST_COLUMNS = ("base_currencies", "target_currencies", "coin_ids")


def items(symbol_list: ColumnOrName) -> Column:
    """Split a comma-separated list into an array. An empty string yields one empty item."""
    return split(symbol_list, ",")


def explode_symbols(watchlists: DataFrame) -> DataFrame:
    """Explode each watchlist's three symbol lists into one row per item, with its zero-based position."""
    unpivoted = watchlists.unpivot(
        "watchlist_id", list(LIST_COLUMNS), "list_name", "text"
    )
    return unpivoted.select(
        "watchlist_id", "list_name", posexplode(items("text")).alias("pos", "code")
    )


def build_pair_grid(watchlists: DataFrame) -> DataFrame:
    """Return all combinations of differing base and target currencies, one row per single-pair call in a poll."""
    return _explode_pairs(watchlists, "base_currencies").filter(
        col("base_currency") != col("target_currency")
    )


def join_to_polls(polls: DataFrame, watchlist_rows: DataFrame) -> DataFrame:
    """Join per-watchlist rows to their polls. The join is salted because one watchlist may account for most polls."""
    return salted_join(
        polls.select("poll_id", "watchlist_id"), watchlist_rows, ["watchlist_id"]
    ).drop("watchlist_id")


def compute_pair_demand(watchlists: DataFrame, polls: DataFrame) -> DataFrame:
    """Count the watchlists, polls and required calls for each configured pair."""
    poll_counts = polls.groupBy("watchlist_id").agg(count("*").alias("polls"))
    pair_counts = (
        build_pair_grid(watchlists)
        .groupBy("watchlist_id", *PAIR)
        .agg(count("*").alias("repeats"))
    )
    return (
        pair_counts.join(poll_counts, "watchlist_id", "left")
        .fillna({"polls": 0})
        .groupBy(*PAIR)
        .agg(
            count("*").alias("n_watchlists"),
            F.sum("polls").alias("n_polls"),
            F.sum(col("polls") * col("repeats")).alias("n_calls"),
        )
    )


def build_request_parameters(watchlists: DataFrame) -> DataFrame:
    """Build the symbol parameters per watchlist: one pair-quote request per base item and one coin-price request."""
    bases = watchlists.select(
        "*", posexplode(items("base_currencies")).alias("pos", "subject")
    )
    other_targets = array_join(
        array_remove(items("target_currencies"), col("subject")), ","
    )
    quote_requests = bases.select(
        "watchlist_id",
        lit(QUOTE_PROVIDER).alias("source"),
        "pos",
        "subject",
        other_targets.alias("symbols"),
    )
    coin_requests = watchlists.select(
        "watchlist_id",
        lit(COIN_PROVIDER).alias("source"),
        lit(0).alias("pos"),
        col("coin_ids").alias("subject"),
        lower("target_currencies").alias("symbols"),
    )
    return quote_requests.unionByName(coin_requests)


def count_expected_calls(watchlists: DataFrame) -> DataFrame:
    """Count the calls expected in one complete poll, per watchlist and provider."""
    bases = items("base_currencies")
    targets_per_base = transform(
        bases, lambda base: size(array_remove(items("target_currencies"), base))
    )
    counts = {
        QUOTE_PROVIDER: size(bases),
        PAIR_PROVIDER: aggregate(
            targets_per_base, lit(0).cast("bigint"), lambda total, n: total + n
        ),
        COIN_PROVIDER: lit(1),
    }
    counts_by_provider = map_from_arrays(lit(list(counts)), array(*counts.values()))
    return watchlists.select(
        "watchlist_id", explode(counts_by_provider).alias("source", "n_expected")
    )


def compute_series_coverage(watchlists: DataFrame, raw_rates: DataFrame) -> DataFrame:
    """Classify each configured or stored series as ``delivered``, ``never_delivered`` or ``unrequested``."""
    currency_series = build_pair_grid(watchlists).withColumn(
        "source", explode(lit([QUOTE_PROVIDER, PAIR_PROVIDER]))
    )
    coin_series = _explode_pairs(watchlists, "coin_ids").withColumns(
        {
            "source": lit(COIN_PROVIDER),
            **{col_name: upper(col_name) for col_name in PAIR},
        }
    )
    configured = (
        currency_series.unionByName(coin_series)
        .groupBy(*SERIES)
        .agg(count_distinct("watchlist_id").alias("n_watchlists"))
    )
    stored = (
        raw_rates.dropna(subset=SERIES).groupBy(*SERIES).agg(count("*").alias("n_rows"))
    )
    status = when(isnull("n_rows"), "never_delivered").when(
        isnull("n_watchlists"), "unrequested"
    )
    return (
        configured.join(stored, list(SERIES), "full")
        .withColumn("status", status.otherwise("delivered"))
        .fillna(0)
    )


def _explode_pairs(watchlists: DataFrame, base_list_col: str) -> DataFrame:
    bases = watchlists.withColumn("base_currency", explode(items(base_list_col)))
    return bases.select(
        "watchlist_id",
        "base_currency",
        explode(items("target_currencies")).alias("target_currency"),
    )
