"""DuckDB reference queries for the watchlist and poll plans."""

from rateloom.plans.shared_sql import PAIR, SERIES

_ITEMS = """items AS (
    SELECT watchlist_id, list_name,
        generate_subscripts(string_split(text, ','), 1)::INT - 1 AS pos, unnest(string_split(text, ',')) AS code
    FROM watchlists UNPIVOT (text FOR list_name IN (base_currencies, target_currencies, coin_ids)))"""

_GRID = f"""{_ITEMS},
combinations AS (
    SELECT watchlist_id, base.list_name, base.code AS base_currency, target.code AS target_currency
    FROM items base JOIN items target USING (watchlist_id) WHERE target.list_name = 'target_currencies'),
grid AS (FROM combinations WHERE list_name = 'base_currencies' AND base_currency <> target_currency)"""

WATCHLIST_SYMBOLS = f"WITH {_ITEMS} FROM items"

PAIR_GRID_DEMAND = f"""
WITH {_GRID}
SELECT {PAIR}, count(DISTINCT watchlist_id) AS n_watchlists, count(DISTINCT poll_id) AS n_polls,
    count(poll_id) AS n_calls
FROM grid LEFT JOIN polls USING (watchlist_id) GROUP BY ALL"""

POLL_REQUEST_PLAN = f"""
WITH {_ITEMS}
SELECT poll_id, 'currencylayer' AS source, base.pos, base.code AS subject,
    coalesce(string_agg(target.code, ',' ORDER BY target.pos) FILTER (target.code <> base.code), '') AS symbols
FROM polls JOIN items base USING (watchlist_id) JOIN items target USING (watchlist_id)
WHERE base.list_name = 'base_currencies' AND target.list_name = 'target_currencies'
GROUP BY poll_id, base.pos, base.code
UNION ALL
SELECT poll_id, 'coingecko', 0, coin_ids, lower(target_currencies) FROM polls JOIN watchlists USING (watchlist_id)"""

# DuckDB uppercases character by character, so replace the sharp s with "ss" first.
PAIR_COVERAGE = f"""
WITH {_GRID},
wishes AS (
    SELECT watchlist_id, unnest(['currencylayer', 'forex-python']) AS source, {PAIR} FROM grid
    UNION ALL
    SELECT watchlist_id, 'coingecko', upper(replace(base_currency, 'ß', 'ss')),
        upper(replace(target_currency, 'ß', 'ss'))
    FROM combinations WHERE list_name = 'coin_ids'),
wanted AS (SELECT {SERIES}, count(DISTINCT watchlist_id) AS n FROM wishes GROUP BY ALL),
stored AS (
    SELECT {SERIES}, count(*) AS n FROM exchange_rates
    WHERE source IS NOT NULL AND base_currency IS NOT NULL AND target_currency IS NOT NULL GROUP BY ALL)
SELECT {SERIES}, coalesce(wanted.n, 0) AS n_watchlists, coalesce(stored.n, 0) AS n_rows,
    CASE WHEN stored.n IS NULL THEN 'never_delivered' WHEN wanted.n IS NULL THEN 'unrequested' ELSE 'delivered' END
        AS status
FROM wanted FULL JOIN stored USING ({SERIES})"""

POLL_COMPLETENESS = f"""
WITH {_GRID},
expected AS (
    SELECT watchlist_id, 'currencylayer' AS source, len(string_split(base_currencies, ',')) AS n_expected
    FROM watchlists
    UNION ALL
    SELECT watchlist_id, 'forex-python', count(base_currency) FROM watchlists LEFT JOIN grid USING (watchlist_id)
    GROUP BY watchlist_id
    UNION ALL
    SELECT watchlist_id, 'coingecko', 1 FROM watchlists),
calls AS (
    SELECT poll_id, seq, source, error FROM provider_responses WHERE source IN ('currencylayer', 'coingecko')
    UNION
    SELECT poll_id, seq, 'forex-python', error FROM pair_rate_calls)
SELECT poll_id, source, n_expected, count(seq) AS n_landed, count(error) AS n_errors,
    CASE WHEN count(seq) >= n_expected THEN 'complete' WHEN count(seq) = 0 THEN 'missing' ELSE 'partial' END AS status
FROM polls JOIN expected USING (watchlist_id) LEFT JOIN calls USING (poll_id, source)
GROUP BY poll_id, source, n_expected"""
