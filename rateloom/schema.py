"""Constants, column names and schemas shared by all jobs."""

# Provider labels, as they appear in the ``source`` field of messages and rates.
QUOTE_PROVIDER = "currencylayer"
PAIR_PROVIDER = "forex-python"
COIN_PROVIDER = "coingecko"

CURRENCY_TOPIC = "currency_rates"
COIN_TOPIC = "crypto_rates"

USD = "USD"

PAIR = ("base_currency", "target_currency")
SERIES = ("source", *PAIR)
SNAPSHOT = ("source", "timestamp")

RAW_COLUMNS = ("source", "timestamp", *PAIR, "rate")
STAGED_COLUMNS = ("source", "ts", *PAIR, "rate")

RATES_BY_BASE = "MAP<STRING, MAP<STRING, DOUBLE>>"
ENVELOPE = f"STRUCT<source: STRING, timestamp: BIGINT, rates_by_base: {RATES_BY_BASE}>"

PAIR_SCHEMA = "base_currency STRING, target_currency STRING"
SERIES_SCHEMA = f"source STRING, {PAIR_SCHEMA}"
RAW_SCHEMA = f"source STRING, timestamp BIGINT, {PAIR_SCHEMA}, rate DOUBLE"
STAGED_SCHEMA = f"source STRING, ts TIMESTAMP, {PAIR_SCHEMA}, rate DOUBLE"
KEYED_SCHEMA = f"hash_key STRING, {STAGED_SCHEMA}"
MESSAGE_SCHEMA = "message_id BIGINT, topic STRING, appended_at TIMESTAMP, value BINARY"

# Unique key of a message, which also sorts messages in arrival order.
MESSAGE_KEY = ("appended_at", "message_id")

# Catalog column descriptions for the raw table and both models.
DESCRIPTIONS = {
    "hash_key": "MD5 of the five raw values. Repeated rows share it, and a corrected rate gets its own.",
    "source": "The provider that quoted the rate.",
    "timestamp": "When the collector got the rate, in epoch seconds by its own clock.",
    "ts": "When the collector got the rate; null if its clock was outside the years 1 to 9999.",
    "base_currency": "The currency code or upper-case coin id of which one unit is priced.",
    "target_currency": "The currency in which the price is given.",
    "rate": "Units of the target per unit of the base, exactly as delivered.",
}
