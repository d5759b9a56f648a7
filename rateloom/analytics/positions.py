"""Currency positions resulting from conversions, and their mark-to-market revaluation."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    lag,
    last,
    lit,
    struct,
    when,
)

from rateloom.analytics.conversion import convert_amounts, compute_pivot_values
from rateloom.analytics.observations import compute_closes
from rateloom.functions.epoch import DAY, utc_day, to_utc_date
from rateloom.schema import PAIR, USD
from rateloom.sources.storage import checkpoint


def compute_daily_flows(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the net ``flow`` per currency and day. Request amounts are inflows and converted amounts are outflows.

    Same-currency requests and requests without a finite converted amount are not booked.
    """
    is_booked = (col("method") != "same") & (F.abs("converted_amount") < math.inf)
    booked_requests = requests.join(
        convert_amounts(requests, raw).filter(is_booked), "request_id"
    )
    entries = array(
        struct(col("from_currency").alias("currency"), col("amount").alias("flow")),
        struct(
            col("to_currency").alias("currency"),
            (-col("converted_amount")).alias("flow"),
        ),
    )
    ledger = booked_requests.select(
        to_utc_date("requested_at").alias("day"), inline(entries)
    )
    return ledger.groupBy("currency", "day").agg(F.sum("flow").alias("flow"))


def revalue_positions(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Value each currency's running balance at its last known USD close, on every booking day from its first onward.

    ``revaluation_gain`` is the previous balance times the change in that rate. Requests and rates are first
    aggregated to one row per currency and day, so the windows and the booking-day array scale with the number of days.
    """
    flows = checkpoint(compute_daily_flows(requests, raw))
    first_days = flows.groupBy("currency").agg(F.min("day").alias("first_day"))
    calendar = first_days.withColumn(
        "days", flows.agg(collect_set("day")).scalar()
    ).withColumn("day", explode("days"))
    reporting_days = calendar.filter("day >= first_day").select(
        "currency", "day", lit(True).alias("reported")
    )
    usd_values = compute_pivot_values(compute_closes(raw, PAIR, DAY), USD)
    usd_rates = usd_values.select(
        col("symbol").alias("currency"), utc_day("period").alias("day"), "value"
    )
    timeline = reporting_days.join(flows, ["currency", "day"], "left").join(
        usd_rates, ["currency", "day"], "full"
    )

    currency_window = Window.partitionBy("currency").orderBy("day")
    last_rate = when(col("currency") == USD, 1.0).otherwise(
        last("value", ignorenulls=True).over(currency_window)
    )
    positions = timeline.withColumns(
        {"balance": F.sum("flow").over(currency_window), "usd_rate": last_rate}
    ).filter("reported")
    rate_change = col("usd_rate") - lag("usd_rate").over(currency_window)
    return positions.select(
        "currency",
        "day",
        "balance",
        "usd_rate",
        (col("balance") * col("usd_rate")).alias("usd_value"),
        (lag("balance").over(currency_window) * rate_change).alias("revaluation_gain"),
    )
