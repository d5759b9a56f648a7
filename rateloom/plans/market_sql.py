"""DuckDB reference queries for the market plans. Iterative plans are tested by brute force instead."""

from rateloom.plans.shared_sql import (
    CLOSE_RATE,
    HOURLY_RETURNS,
    IS_OBSERVATION,
    LOAD_DAY,
    OBSERVATIONS,
    OPEN_RATE,
    PAIR,
    POINTS,
    SERIES,
    epoch_to_date,
    floor_to,
    epoch_to_timestamp,
    timestamp_to_epoch,
)

_SERIES_WINDOW = f"WINDOW series AS (PARTITION BY {SERIES} ORDER BY timestamp)"
_DAILY_CLOSES = f"{OBSERVATIONS}, closes AS (SELECT {PAIR}, day, {CLOSE_RATE} AS rate FROM observations GROUP BY ALL)"

LATEST_RATES = f"""
WITH {POINTS}
SELECT {SERIES}, {epoch_to_timestamp("timestamp")} AS ts, rate, {epoch_to_timestamp("lag(timestamp) OVER series")} AS previous_ts,
    lag(rate) OVER series AS previous_rate, max(timestamp) OVER () - timestamp AS age_seconds
FROM points {_SERIES_WINDOW} QUALIFY lead(timestamp) OVER series IS NULL"""

RATE_CHANGE_HISTORY = f"""
WITH {POINTS},
marked AS (SELECT *, rate IS DISTINCT FROM lag(rate) OVER series AS changed FROM points {_SERIES_WINDOW}),
numbered AS (SELECT *, count(*) FILTER (changed) OVER series AS run FROM marked {_SERIES_WINDOW}),
runs AS (SELECT {SERIES}, run, rate, min(timestamp) AS timestamp, count(*) AS n_points FROM numbered GROUP BY ALL)
SELECT {SERIES}, {epoch_to_timestamp("timestamp")} AS valid_from, {epoch_to_timestamp("lead(timestamp) OVER series")} AS valid_to,
    rate, n_points
FROM runs {_SERIES_WINDOW}"""

HOURLY_FILLED_RATES = f"""
WITH {POINTS},
grid AS (SELECT DISTINCT {SERIES}, hour + 3600 * unnest(range(8)) AS second FROM points)
SELECT grid.source, grid.base_currency, grid.target_currency, {epoch_to_timestamp("second")} AS grid_ts, rate,
    second - timestamp AS age_seconds
FROM grid ASOF JOIN points ON grid.source = points.source AND grid.base_currency = points.base_currency
    AND grid.target_currency = points.target_currency AND second >= timestamp
WHERE age_seconds < 21600"""

TIME_WEIGHTED_DAILY_RATES = f"""
WITH {POINTS},
spans AS (SELECT *, least(lead(timestamp) OVER series, timestamp + 3600) AS until FROM points {_SERIES_WINDOW}),
days AS (SELECT *, {floor_to("timestamp", 86400)} + unnest([0, 86400]) AS midnight FROM spans),
pieces AS (SELECT *, least(until, midnight + 86400) - greatest(timestamp, midnight) AS stood FROM days)
SELECT {SERIES}, {epoch_to_date("midnight")} AS day, sum(stood)::BIGINT AS covered_seconds,
    sum(rate * stood) / sum(stood) AS mean_rate
FROM pieces WHERE stood > 0 GROUP BY {SERIES}, midnight"""

PERIOD_AVERAGE_RATES = f"""
WITH {_DAILY_CLOSES}
SELECT {PAIR}, period_kind, date_trunc(period_kind, day)::DATE AS period_start, count(*) AS n_days,
    avg(rate) AS average_rate, arg_max(rate, day) AS closing_rate
FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM closes) GROUP BY ALL"""

MOVING_RATE_BANDS = f"""
WITH {POINTS}
SELECT {SERIES}, {epoch_to_timestamp("timestamp")} AS ts, rate, count(*) OVER past AS n_points, avg(rate) OVER past AS mean_rate,
    min(rate) OVER past AS low_rate, max(rate) OVER past AS high_rate
FROM points WINDOW past AS (PARTITION BY {SERIES} ORDER BY timestamp RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW)"""

SMOOTHED_HOURLY_RATES = f"""
WITH {POINTS},
closes AS (SELECT {SERIES}, hour AS timestamp, arg_max(rate, points.timestamp) AS rate FROM points GROUP BY ALL),
histories AS (SELECT *, list(rate) OVER series AS history FROM closes {_SERIES_WINDOW})
SELECT {SERIES}, {epoch_to_timestamp("timestamp")} AS hour_start, rate AS close_rate,
    list_reduce(history, lambda level, newest: 0.1 * newest + 0.9 * level) AS smoothed_rate
FROM histories"""

DAILY_TOP_MOVERS = f"""
WITH {OBSERVATIONS},
days AS (
    SELECT day, {PAIR}, {OPEN_RATE} AS open_rate, {CLOSE_RATE} AS close_rate
    FROM observations GROUP BY ALL HAVING count(DISTINCT timestamp) > 1),
moves AS (SELECT *, greatest(open_rate, close_rate) / least(open_rate, close_rate) AS move_factor FROM days)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY move_factor DESC, {PAIR})::INT AS place, * EXCLUDE (day)
FROM moves QUALIFY place <= 10"""

DAILY_REALIZED_VOLATILITY = f"""
WITH {POINTS},
slots AS (SELECT {SERIES}, day, {floor_to("timestamp", 300)} AS slot, {CLOSE_RATE} AS rate FROM points GROUP BY ALL),
steps AS (SELECT *, ln(rate / lag(rate) OVER (PARTITION BY {SERIES}, day ORDER BY slot)) AS log_return FROM slots)
SELECT {SERIES}, day, count(*) AS n_returns, sqrt(sum(log_return * log_return)) AS volatility
FROM steps WHERE log_return IS NOT NULL GROUP BY ALL"""

MAX_DRAWDOWN = f"""
WITH {POINTS},
peaks AS (SELECT *, max(rate) OVER series AS peak_rate FROM points {_SERIES_WINDOW})
SELECT {SERIES}, {epoch_to_timestamp(f"min(timestamp) OVER (PARTITION BY {SERIES}, peak_rate)")} AS peak_ts, peak_rate,
    {epoch_to_timestamp("timestamp")} AS trough_ts, rate AS trough_rate, rate / peak_rate AS trough_ratio
FROM peaks QUALIFY row_number() OVER (PARTITION BY {SERIES} ORDER BY trough_ratio, timestamp) = 1"""

RETURN_CORRELATIONS = f"""
WITH {HOURLY_RETURNS}, in_usd AS (FROM hourly_returns WHERE target_currency = 'USD')
SELECT a.base_currency AS symbol_a, b.base_currency AS symbol_b, count(*) AS n_hours,
    CASE WHEN least(stddev_pop(a.log_return), stddev_pop(b.log_return)) >= 1e-12 THEN corr(a.log_return, b.log_return)
    END AS correlation
FROM in_usd a JOIN in_usd b USING (hour) WHERE a.base_currency < b.base_currency GROUP BY ALL HAVING n_hours >= 3"""

CONSENSUS_RATES = f"""
WITH {OBSERVATIONS}, votes AS (SELECT {SERIES}, hour, median(rate) AS vote FROM observations GROUP BY ALL)
SELECT {PAIR}, {epoch_to_timestamp("hour")} AS hour_start, count(*) AS n_sources, median(vote) AS rate, min(vote) AS low_rate,
    max(vote) AS high_rate
FROM votes GROUP BY ALL"""

PROVIDER_SPREAD = f"""
WITH {POINTS},
ratios AS (
    SELECT {PAIR}, own.day, CASE WHEN own.timestamp - other.timestamp <= 300 THEN own.rate / other.rate END AS ratio
    FROM (FROM points WHERE source = 'currencylayer') own
    ASOF LEFT JOIN (FROM points WHERE source = 'forex-python') other USING ({PAIR}, timestamp))
SELECT {PAIR}, day, count(*) AS n_points, count(ratio) AS n_matched, avg(ratio) AS mean_ratio,
    min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM ratios GROUP BY ALL"""

INVERSE_RATE_CONSISTENCY = f"""
WITH {POINTS},
trips AS (
    SELECT source, day, there.base_currency AS symbol_a, back.base_currency AS symbol_b, there.rate * back.rate AS trip
    FROM points there JOIN points back USING (source, timestamp, day)
    WHERE there.base_currency = back.target_currency AND there.target_currency = back.base_currency)
SELECT source, day, symbol_a, symbol_b, count(*) AS n_snapshots,
    count(*) FILTER (abs(trip - 1) > 0.0005) AS n_inconsistent, min(trip) AS min_round_trip, max(trip) AS max_round_trip
FROM trips WHERE symbol_a < symbol_b GROUP BY ALL"""

COIN_IMPLIED_RATES = f"""
WITH {POINTS},
implied AS (
    SELECT other.target_currency AS currency, hour, count(*) AS n_quotes, median(other.rate / usd.rate) AS implied_rate
    FROM points other JOIN points usd USING (source, base_currency, timestamp, hour)
    WHERE source = 'coingecko' AND usd.target_currency = 'USD' AND other.target_currency <> 'USD' GROUP BY ALL),
market AS (
    SELECT target_currency AS currency, hour, median(rate) AS market_rate
    FROM observations WHERE source <> 'coingecko' AND base_currency = 'USD' GROUP BY ALL)
SELECT currency, {epoch_to_timestamp("hour")} AS hour_start, n_quotes, implied_rate, market_rate,
    implied_rate / market_rate AS premium_ratio
FROM implied LEFT JOIN market USING (currency, hour)"""

_USD_VALUES = """usd_values AS (
    SELECT day, symbol, coalesce(direct.rate, 1 / inverse.rate) AS usd_value
    FROM (SELECT day, base_currency AS symbol, rate FROM closes WHERE target_currency = 'USD') direct
    FULL JOIN (SELECT day, target_currency AS symbol, rate FROM closes WHERE base_currency = 'USD') inverse
    USING (day, symbol) WHERE symbol <> 'USD')"""

CROSS_RATES_VIA_USD = f"""
WITH {_DAILY_CLOSES}, {_USD_VALUES}
SELECT base.day, base.symbol AS base_currency, target.symbol AS target_currency,
    base.usd_value / target.usd_value AS cross_rate, closes.rate AS quoted_rate
FROM usd_values base JOIN usd_values target ON base.day = target.day AND base.symbol <> target.symbol
LEFT JOIN closes ON closes.day = base.day AND closes.base_currency = base.symbol
    AND closes.target_currency = target.symbol"""

CONVERT_AMOUNTS_ASOF = f"""
WITH {OBSERVATIONS},
quotes AS (SELECT {PAIR}, timestamp * 1000000 AS micros, max(rate) AS rate FROM observations GROUP BY ALL),
lookups AS (
    SELECT request_id, epoch_us(requested_at) AS micros, unnest(range(6)) AS place,
        unnest([from_currency, to_currency, from_currency, 'USD', 'USD', to_currency]) AS base_currency,
        unnest([to_currency, from_currency, 'USD', from_currency, to_currency, 'USD']) AS target_currency
    FROM conversion_requests),
found AS (
    SELECT request_id, list(CASE WHEN lookups.micros - quotes.micros <= 86400000000 THEN rate END ORDER BY place) AS r
    FROM lookups ASOF LEFT JOIN quotes USING ({PAIR}, micros) GROUP BY ALL),
candidates AS (
    SELECT *, [
        CASE WHEN from_currency = to_currency AND requested_at IS NOT NULL THEN 1.0 END,
        r[1], 1 / r[2], coalesce(r[3], 1 / r[4]) * coalesce(r[5], 1 / r[6])] AS rates,
        list_position([rate IS NOT NULL FOR rate IN rates], true) AS choice
    FROM conversion_requests JOIN found USING (request_id))
SELECT request_id, coalesce(['same', 'direct', 'inverse', 'via_usd'][choice], 'none') AS method,
    rates[choice] AS rate, amount * rates[choice] AS converted_amount
FROM candidates"""

TRIANGULAR_ARBITRAGE = f"""
WITH {POINTS}
SELECT source, {epoch_to_timestamp("timestamp")} AS ts, a.base_currency AS symbol_a, b.base_currency AS symbol_b,
    c.base_currency AS symbol_c, a.rate * b.rate * c.rate AS product
FROM points a JOIN points b USING (source, timestamp) JOIN points c USING (source, timestamp)
WHERE a.target_currency = b.base_currency AND b.target_currency = c.base_currency
    AND c.target_currency = a.base_currency
    AND symbol_a < symbol_b AND symbol_a < symbol_c AND symbol_b <> symbol_c AND product > 1.0002"""

RESTATED_DAILY_CLOSES = f"""
WITH known AS (
    SELECT {SERIES}, timestamp, rate, {epoch_to_date("timestamp")} AS day, min(loaded_at) AS known_at, min({LOAD_DAY}) AS since
    FROM exchange_rates WHERE {IS_OBSERVATION} GROUP BY ALL),
nightly AS (
    SELECT {PAIR}, day, night, first(rate ORDER BY timestamp DESC, known_at DESC, rate DESC) AS close_rate
    FROM (SELECT DISTINCT {PAIR}, day, since AS night FROM known) JOIN known USING ({PAIR}, day)
    WHERE since <= night GROUP BY ALL),
changes AS (
    FROM nightly QUALIFY close_rate IS DISTINCT FROM lag(close_rate) OVER (PARTITION BY {PAIR}, day ORDER BY night))
SELECT {PAIR}, day, (row_number() OVER nights)::INT AS version, close_rate, night AS known_from,
    lead(night) OVER nights AS known_to
FROM changes WINDOW nights AS (PARTITION BY {PAIR}, day ORDER BY night)"""

REVALUE_CURRENCY_POSITIONS = f"""
WITH {_DAILY_CLOSES}, {_USD_VALUES},
booked AS (
    SELECT *, {epoch_to_date(timestamp_to_epoch("requested_at"))} AS day
    FROM conversion_requests JOIN ({CONVERT_AMOUNTS_ASOF}) USING (request_id)
    WHERE method <> 'same' AND isfinite(converted_amount)),
flows AS (
    SELECT from_currency AS currency, day AS booked_on, amount AS flow FROM booked
    UNION ALL SELECT to_currency, day, -converted_amount FROM booked),
balances AS (
    SELECT currency, day, sum(flow) AS balance
    FROM flows JOIN (SELECT DISTINCT day FROM booked) ON booked_on <= day GROUP BY ALL),
priced AS (
    SELECT balances.*, CASE WHEN currency = 'USD' THEN 1.0 ELSE usd_value END AS usd_rate
    FROM balances ASOF LEFT JOIN usd_values ON currency = symbol AND balances.day >= usd_values.day)
SELECT *, balance * usd_rate AS usd_value,
    lag(balance) OVER days * (usd_rate - lag(usd_rate) OVER days) AS revaluation_gain
FROM priced WINDOW days AS (PARTITION BY currency ORDER BY day)"""
