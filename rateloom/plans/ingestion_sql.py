"""DuckDB reference queries for the ingestion plans."""

from rateloom.plans.shared_sql import HASH_KEY, MESSAGE_RATES, PAIR, SERIES, TS

INGEST_RATES_STREAM = (
    f"WITH {MESSAGE_RATES} SELECT source, timestamp, {PAIR}, rate FROM message_rates"
)

KEYED_MESSAGE_RATES = f"""
WITH {MESSAGE_RATES}
SELECT {HASH_KEY} AS hash_key, source, {TS} AS ts, {PAIR}, rate FROM message_rates"""

STREAM_MESSAGES_TO_KEYED_TABLE = (
    f"SELECT DISTINCT ON (hash_key) * FROM ({KEYED_MESSAGE_RATES})"
)

INGEST_RATES_TO_DATABASE = f"""
WITH {MESSAGE_RATES}
SELECT {SERIES}, count(*) AS n_rows, count(*) FILTER (rate IS NULL OR isnan(rate)) AS n_missing_rates,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM message_rates GROUP BY ALL"""

REDELIVERED_MESSAGES = """
SELECT topic, sha256(value) AS digest, count(*) AS n_deliveries,
    make_timestamp(epoch_us(min(appended_at))) AS first_appended_at,
    make_timestamp(epoch_us(max(appended_at))) AS last_appended_at
FROM rate_messages WHERE octet_length(value) > 0 GROUP BY ALL HAVING n_deliveries > 1"""
