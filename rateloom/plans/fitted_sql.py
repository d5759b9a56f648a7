"""DuckDB reference query for pair betas, the only model with a closed-form solution."""

from rateloom.plans.shared_sql import HOURLY_RETURNS, PAIR

FIT_PAIR_BETAS = f"""
WITH {HOURLY_RETURNS},
benchmark AS (
    SELECT hour, log_return AS market FROM hourly_returns WHERE base_currency = 'USD' AND target_currency = 'EUR')
SELECT {PAIR}, count(*) AS n_hours,
    CASE WHEN stddev_pop(market) >= 1e-12 THEN regr_intercept(log_return, market) END AS alpha,
    CASE WHEN stddev_pop(market) >= 1e-12 THEN regr_slope(log_return, market) END AS beta
FROM hourly_returns JOIN benchmark USING (hour) GROUP BY ALL HAVING n_hours >= 3"""
