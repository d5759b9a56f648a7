"""Reference DuckDB SQL for the expected output of the exact (non-approximate) quality plans."""

from rateloom.plans.shared_sql import (
    CLOSE_RATE,
    IN_TIMESTAMP_RANGE,
    KEYED,
    LOAD_DAY,
    OBSERVATIONS,
    PAIR,
    SECOND_RUN,
    SERIES,
    TS,
    epoch_to_timestamp,
    timestamp_to_epoch,
)

_STAGED_COLUMNS = f"source, ts, {PAIR}, rate"

CHECK_NOT_NULL_FAILURES = f"""
WITH {KEYED}
SELECT 'source' AS column_name, {_STAGED_COLUMNS} FROM keyed WHERE source IS NULL
UNION ALL SELECT 'ts', {_STAGED_COLUMNS} FROM keyed WHERE ts IS NULL
UNION ALL SELECT 'base_currency', {_STAGED_COLUMNS} FROM keyed WHERE base_currency IS NULL
UNION ALL SELECT 'target_currency', {_STAGED_COLUMNS} FROM keyed WHERE target_currency IS NULL
UNION ALL SELECT 'rate', {_STAGED_COLUMNS} FROM keyed WHERE rate IS NULL"""

CHECK_UNIQUE_HASH_KEYS = f"WITH {KEYED} SELECT hash_key, count(*) AS n_rows FROM keyed GROUP BY ALL HAVING n_rows > 1"

CHECK_ACCEPTED_BASES = """
SELECT base_currency, count(*) AS n_rows FROM exchange_rates
WHERE base_currency NOT IN ('USD', 'EUR', 'GBP') GROUP BY ALL"""

CHECK_RATE_RELATIONSHIPS = f"""
WITH {KEYED}
SELECT {_STAGED_COLUMNS} FROM keyed ANTI JOIN (FROM keyed WHERE loaded < {SECOND_RUN}) USING (rate) WHERE rate IS NOT NULL"""

GATE_RATES_BY_CHECKS = f"""
WITH {KEYED},
checked AS (
    SELECT concat_ws(',',
        CASE WHEN source IS NULL THEN 'not_null_source' END,
        CASE WHEN ts IS NULL THEN 'not_null_ts' END,
        CASE WHEN base_currency IS NULL THEN 'not_null_base_currency' END,
        CASE WHEN target_currency IS NULL THEN 'not_null_target_currency' END,
        CASE WHEN rate IS NULL THEN 'not_null_rate' END,
        CASE WHEN base_currency NOT IN ('USD', 'EUR', 'GBP') THEN 'accepted_values_base_currency' END
    ) AS failed_checks, {_STAGED_COLUMNS} FROM keyed)
SELECT CASE WHEN failed_checks = '' THEN 'clean' ELSE 'quarantine' END AS destination, * FROM checked"""

_HIGH_WATER_MARKS = f"""arrivals AS (SELECT {LOAD_DAY} AS load_day, source, {TS} AS ts FROM exchange_rates),
marks AS (
    SELECT load_day,
        (SELECT max(ts) FROM arrivals WHERE load_day < days.load_day) AS mark_before,
        (SELECT max(ts) FROM arrivals WHERE load_day <= days.load_day) AS mark_after
    FROM (SELECT DISTINCT load_day FROM arrivals) days)"""

LOOKBACK_RECOVERY = f"""
WITH {_HIGH_WATER_MARKS},
late AS (
    SELECT *, unnest([0, 3600, 21600, 86400, 259200]) AS lookback_seconds
    FROM arrivals JOIN marks USING (load_day) WHERE ts <= mark_before)
SELECT source, count(*) AS n_late, lookback_seconds,
    count(*) FILTER (ts >= mark_before - to_seconds(lookback_seconds)) AS n_recovered
FROM late GROUP BY ALL"""

DAILY_LOAD_AUDIT = f"""
WITH {_HIGH_WATER_MARKS}
SELECT load_day, mark_before, mark_after, count(*) AS n_arrived,
    count(*) FILTER (mark_before IS NULL OR ts > mark_before) AS n_loaded,
    count(*) FILTER (ts <= mark_before) AS n_late,
    count(*) FILTER (mark_before IS NOT NULL AND ts IS NULL) AS n_timeless
FROM arrivals JOIN marks USING (load_day) GROUP BY ALL"""

DAILY_SOURCE_QUALITY = f"""
SELECT {LOAD_DAY} AS load_day, source, count(*) AS n_rows,
    count(*) FILTER (
        source IS NULL OR timestamp IS NULL OR base_currency IS NULL OR target_currency IS NULL OR rate IS NULL
    ) AS n_incomplete,
    count(*) FILTER (NOT {IN_TIMESTAMP_RANGE}) AS n_bad_times,
    count(*) FILTER (rate <= 0 OR NOT isfinite(rate)) AS n_bad_rates,
    count(*) FILTER (base_currency = target_currency) AS n_self_pairs,
    count(*) FILTER ({IN_TIMESTAMP_RANGE} AND timestamp < {timestamp_to_epoch("loaded_at")} - 3600) AS n_late,
    count(*) - count(DISTINCT (timestamp, {PAIR}, rate)) AS n_copies
FROM exchange_rates GROUP BY ALL"""

CONFLICTING_OBSERVATIONS = f"""
WITH {OBSERVATIONS}
SELECT source, timestamp, {PAIR}, count(*) AS n_rates, min(rate) AS low_rate, max(rate) AS high_rate,
    max(rate) / min(rate) AS ratio
FROM observations GROUP BY ALL HAVING n_rates > 1"""

FROZEN_FEED_HOURS = f"""
WITH {OBSERVATIONS},
closes AS (SELECT {SERIES}, hour, {CLOSE_RATE} AS rate FROM observations GROUP BY ALL)
SELECT source, {epoch_to_timestamp("later.hour")} AS hour_start, count(*) AS n_pairs,
    count(*) FILTER (later.rate = earlier.rate) AS n_unchanged, n_unchanged * 10 >= n_pairs * 9 AS frozen
FROM closes later JOIN closes earlier USING ({SERIES}) WHERE later.hour = earlier.hour + 3600
GROUP BY source, later.hour"""

RATE_SPIKES = f"""
WITH {OBSERVATIONS},
centred AS (SELECT *, median(rate) OVER (PARTITION BY {PAIR}, day) AS median_rate FROM observations)
SELECT source, {epoch_to_timestamp("timestamp")} AS ts, {PAIR}, rate, median_rate,
    median(abs(rate - median_rate)) OVER pair_day AS mad
FROM centred WINDOW pair_day AS (PARTITION BY {PAIR}, day)
QUALIFY count(*) OVER pair_day >= 5 AND abs(rate - median_rate) > greatest(10 * mad, 0.02 * median_rate)"""

RUN_DECLARED_CHECKS = """
WITH counts(table_name, column_name, check_name, failures) AS (
    SELECT 'provider_responses', 'body', 'not_null', count(*) - count(body) FROM provider_responses
    UNION ALL SELECT 'provider_responses', 'fetched_at', 'not_null', count(*) - count(fetched_at)
        FROM provider_responses
    UNION ALL SELECT 'pair_rate_calls', 'rate', 'not_null', count(*) - count(rate) FROM pair_rate_calls
    UNION ALL SELECT 'polls', 'poll_id', 'unique', count(poll_id)
        FROM (SELECT poll_id FROM polls GROUP BY poll_id HAVING count(*) > 1)
    UNION ALL SELECT 'provider_responses', 'body', 'unique', count(body)
        FROM (SELECT body FROM provider_responses GROUP BY body HAVING count(*) > 1)
    UNION ALL SELECT 'provider_responses', 'source', 'accepted_values', count(DISTINCT source)
        FROM provider_responses WHERE source NOT IN ('currencylayer', 'coingecko')
    UNION ALL SELECT 'provider_responses', 'base_currency', 'accepted_values', count(DISTINCT base_currency)
        FROM provider_responses WHERE base_currency NOT IN ('USD', 'EUR', 'GBP')
    UNION ALL SELECT 'pair_rate_calls', 'base_currency', 'accepted_values', count(DISTINCT base_currency)
        FROM pair_rate_calls WHERE base_currency NOT IN ('USD', 'EUR', 'GBP')
    UNION ALL SELECT 'provider_responses', 'poll_id', 'relationships', count(poll_id)
        FROM provider_responses ANTI JOIN polls USING (poll_id)
    UNION ALL SELECT 'pair_rate_calls', 'poll_id', 'relationships', count(poll_id)
        FROM pair_rate_calls ANTI JOIN polls USING (poll_id)
    UNION ALL SELECT 'polls', 'poll_id', 'relationships', count(poll_id)
        FROM polls ANTI JOIN provider_responses USING (poll_id)
    UNION ALL SELECT 'polls', 'watchlist_id', 'relationships', count(watchlist_id)
        FROM polls ANTI JOIN watchlists USING (watchlist_id))
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts"""
