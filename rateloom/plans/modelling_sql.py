"""Reference DuckDB SQL for the expected output of the modelling plans, using the default run times."""

from rateloom.plans.shared_sql import (
    CLOSE_RATE,
    FIRST_RUN,
    KEYED,
    OBSERVATIONS,
    OPEN_RATE,
    PAIR,
    SECOND_RUN,
    SERIES,
    epoch_to_timestamp,
)

_RUN_INPUTS = f"""{KEYED},
first_run AS (FROM keyed WHERE loaded < {FIRST_RUN}),
seen_by_second_run AS (FROM keyed WHERE loaded < {SECOND_RUN})"""


def _incremental_run_sql(target_table: str, source_table: str) -> str:
    high_water_mark = f"(SELECT max(ts) FROM {target_table})"
    return f"FROM {target_table} WHERE {high_water_mark} IS NOT NULL UNION ALL FROM {source_table} WHERE {high_water_mark} IS NULL OR ts > {high_water_mark}"


def _lookback_run_sql(target_table: str, source_table: str) -> str:
    high_water_mark = f"(SELECT max(ts) FROM {target_table})"
    updates_sql = f"FROM {source_table} WHERE {high_water_mark} IS NULL OR ts >= {high_water_mark} - INTERVAL 6 HOURS"
    return f"FROM {target_table} WHERE hash_key NOT IN (SELECT hash_key {updates_sql}) UNION ALL {updates_sql}"


_INCREMENTAL_RUNS = f"""{_RUN_INPUTS},
second_run AS ({_incremental_run_sql("first_run", "seen_by_second_run")}),
third_run AS ({_incremental_run_sql("second_run", "keyed")})"""

INCREMENTAL_RATES_FULL_REFRESH = f"WITH {KEYED} SELECT * EXCLUDE (loaded) FROM keyed"

INCREMENTAL_RATES_LOAD = (
    f"WITH {_INCREMENTAL_RUNS} SELECT * EXCLUDE (loaded) FROM third_run"
)

INCREMENTAL_RATES_LOOKBACK = f"""
WITH {_RUN_INPUTS}, second_run AS ({_lookback_run_sql("first_run", "seen_by_second_run")})
SELECT * EXCLUDE (loaded) FROM ({_lookback_run_sql("second_run", "keyed")})"""

RECONCILE_KEYED_TABLE = f"""
WITH {_INCREMENTAL_RUNS},
tallied AS (
    SELECT ts, source, 'expected' AS tally FROM keyed
    UNION ALL SELECT ts, source, 'stored' FROM third_run
    UNION ALL SELECT ts, source, 'missing' FROM (FROM keyed EXCEPT ALL FROM third_run)
    UNION ALL SELECT ts, source, 'surplus' FROM (FROM third_run EXCEPT ALL FROM keyed))
SELECT ts::DATE AS day, source,
    count(*) FILTER (tally = 'expected') AS n_expected, count(*) FILTER (tally = 'stored') AS n_stored,
    count(*) FILTER (tally = 'missing') AS n_missing, count(*) FILTER (tally = 'surplus') AS n_surplus
FROM tallied GROUP BY ALL"""

BUILD_AND_CHECK = f"""
WITH {_INCREMENTAL_RUNS},
nulls AS (
    SELECT 'stg_exchange_rates' AS model, count(*) - count(COLUMNS(* EXCLUDE (hash_key, loaded))) AS '\\0' FROM keyed
    UNION ALL BY NAME
    SELECT 'stg_incremental_exchange_rates' AS model, count(*) - count(COLUMNS(* EXCLUDE (loaded))) AS '\\0'
    FROM third_run),
counts AS (
    SELECT model, column_name, 'not_null' AS check_name, failures
    FROM nulls UNPIVOT (failures FOR column_name IN (hash_key, source, ts, {PAIR}, rate))
    UNION ALL
    SELECT 'stg_exchange_rates', 'base_currency', 'accepted_values', count(DISTINCT base_currency)
    FROM keyed WHERE base_currency NOT IN ('USD', 'EUR', 'GBP')
    UNION ALL
    SELECT 'stg_exchange_rates', 'rate', 'relationships', count(rate) FROM keyed ANTI JOIN third_run USING (rate)
    UNION ALL
    SELECT 'stg_incremental_exchange_rates', 'base_currency', 'accepted_values', count(DISTINCT base_currency)
    FROM third_run WHERE base_currency NOT IN ('USD', 'EUR', 'GBP')
    UNION ALL
    SELECT 'stg_incremental_exchange_rates', 'hash_key', 'unique', count(*)
    FROM (SELECT hash_key FROM third_run GROUP BY hash_key HAVING count(*) > 1))
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts"""

UPSERT_CORRECTED_RATES = f"""
SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM exchange_rates
WHERE source IS NOT NULL AND timestamp IS NOT NULL AND base_currency IS NOT NULL AND target_currency IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {SERIES}, timestamp ORDER BY loaded_at DESC, rate DESC NULLS LAST) = 1"""

COMPACT_RAW_RATES = f"""
SELECT source, timestamp, {PAIR}, rate, make_timestamp(epoch_us(min(loaded_at))) AS first_loaded_at, count(*) AS copies
FROM exchange_rates GROUP BY ALL"""

HOURLY_RATE_CANDLES = f"""
WITH {OBSERVATIONS}
SELECT {SERIES}, {epoch_to_timestamp("hour")} AS hour_start, {OPEN_RATE} AS open_rate, max(rate) AS high_rate,
    min(rate) AS low_rate, {CLOSE_RATE} AS close_rate, count(*) AS n_observations
FROM observations GROUP BY ALL"""
