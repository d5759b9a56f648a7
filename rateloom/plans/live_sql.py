"""DuckDB reference queries for the output of the streaming plans once the topic is fully consumed."""

from rateloom.plans.shared_sql import (
    CLOSE_RATE,
    IS_OBSERVATION,
    MESSAGE_RATES,
    PAIR,
    SERIES,
    floor_to,
    epoch_to_timestamp,
    timestamp_to_epoch,
)

_VALID_RATES = f"{MESSAGE_RATES}, usable AS (FROM message_rates WHERE {IS_OBSERVATION})"

STREAM_LATEST_RATES = f"""
WITH {_VALID_RATES}
SELECT {SERIES}, {epoch_to_timestamp("max(timestamp)")} AS ts, {CLOSE_RATE} AS rate FROM usable GROUP BY ALL"""

STREAM_SLIDING_RATE_STATS = f"""
WITH {_VALID_RATES},
windowed AS (
    SELECT *, {floor_to("timestamp", 900)} - unnest([0, 900, 1800, 2700]) AS first_second
    FROM usable WHERE abs(timestamp - {timestamp_to_epoch("appended_at")}) <= 7200)
SELECT {PAIR}, {epoch_to_timestamp("first_second")} AS window_start, count(*) AS n_rows, avg(rate) AS mean_rate,
    min(rate) AS low_rate, max(rate) AS high_rate
FROM windowed GROUP BY ALL"""

STREAM_PROVIDER_DIVERGENCE = f"""
WITH {_VALID_RATES},
minutes AS (
    SELECT {PAIR}, {epoch_to_timestamp(floor_to("timestamp", 60))} AS minute_start,
        {CLOSE_RATE} FILTER (source = 'currencylayer') AS quote_rate,
        {CLOSE_RATE} FILTER (source = 'forex-python') AS pair_rate
    FROM usable WHERE source IN ('currencylayer', 'forex-python') GROUP BY ALL)
SELECT *, CASE WHEN quote_rate IS NULL OR pair_rate IS NULL THEN 'one_sided'
    WHEN greatest(quote_rate, pair_rate) / least(quote_rate, pair_rate) > 1.001 THEN 'diverged'
    ELSE 'agreed' END AS status
FROM minutes"""

STREAM_RATE_JUMP_ALERTS = f"""
WITH {_VALID_RATES},
arrivals AS (SELECT {SERIES}, appended_at, message_id, timestamp, max(rate) AS rate FROM usable GROUP BY ALL),
accepted AS (
    FROM arrivals QUALIFY coalesce(timestamp > max(timestamp) OVER (
        PARTITION BY {SERIES} ORDER BY appended_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT {SERIES}, {epoch_to_timestamp("timestamp")} AS ts, message_id, rate, {epoch_to_timestamp("lag(timestamp) OVER series")} AS previous_ts,
    lag(rate) OVER series AS previous_rate, rate / previous_rate AS ratio
FROM accepted WINDOW series AS (PARTITION BY {SERIES} ORDER BY timestamp) QUALIFY ratio > 1.05 OR ratio < 0.95"""

STREAM_FEED_SESSIONS = f"""
WITH {_VALID_RATES},
gaps AS (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY {SERIES} ORDER BY timestamp) AS gap FROM usable),
numbered AS (SELECT *, count(*) FILTER (gap > 300) OVER (PARTITION BY {SERIES} ORDER BY timestamp) AS session FROM gaps)
SELECT {SERIES}, {epoch_to_timestamp("min(timestamp)")} AS first_ts, {epoch_to_timestamp("max(timestamp)")} AS last_ts, count(*) AS n_rows
FROM numbered GROUP BY {SERIES}, session"""

STREAM_CHECK_COUNTS = f"""
WITH {MESSAGE_RATES}
SELECT {epoch_to_timestamp(floor_to(timestamp_to_epoch("documents.appended_at"), 3600))} AS hour_start,
    count(DISTINCT message_id) AS n_messages,
    count(*) FILTER (base_currency IS NULL) AS n_barren,
    count(base_currency) AS n_rows,
    count(base_currency) FILTER (source IS NULL) AS n_null_source,
    count(base_currency) FILTER (timestamp IS NULL) AS n_null_timestamp,
    count(base_currency) FILTER (rate IS NULL) AS n_null_rate,
    count(*) FILTER (base_currency NOT IN ('USD', 'EUR', 'GBP')) AS n_unaccepted_base
FROM documents LEFT JOIN message_rates USING (message_id) GROUP BY ALL"""
