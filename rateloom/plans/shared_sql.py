"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The reference queries define each plan's expected output and favour clarity over scalability. The tests compare each
plan with the query of the same name; the library itself never runs them.
"""

IN_TIMESTAMP_RANGE = "timestamp BETWEEN -62135596800 AND 253402300799"
IS_OBSERVATION = f"""
    source IS NOT NULL AND base_currency IS NOT NULL AND target_currency IS NOT NULL
    AND {IN_TIMESTAMP_RANGE} AND rate > 0 AND isfinite(rate)"""

PAIR = "base_currency, target_currency"
SERIES = f"source, {PAIR}"


def epoch_to_timestamp(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timestamp."""
    return f"make_timestamp(({epoch_seconds})::BIGINT * 1000000)"


def timestamp_to_epoch(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch seconds, rounding down."""
    return f"floor(epoch_us({timestamp}) / 1000000)::BIGINT"


def floor_to(epoch_seconds: str, period_seconds: int) -> str:
    """Return SQL that rounds epoch seconds down to the start of their period."""
    return f"(floor(({epoch_seconds}) / {period_seconds})::BIGINT * {period_seconds})"


def epoch_to_date(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"{epoch_to_timestamp(epoch_seconds)}::DATE"


TS = f"CASE WHEN {IN_TIMESTAMP_RANGE} THEN {epoch_to_timestamp('timestamp')} END"
LOAD_DAY = epoch_to_date(timestamp_to_epoch("loaded_at"))

# Default times of the earlier runs (1 and 8 March 2024), in epoch seconds.
FIRST_RUN = 1709251200
SECOND_RUN = 1709856000

# DuckDB switches to scientific notation at 1e16 and the hash key at 1e15, so keys differ for rates in between.
_RATE_TEXT = r"replace(replace(regexp_replace(rate::VARCHAR, '\.0$', ''), 'nan', 'NaN'), 'inf', 'Infinity')"
HASH_KEY = f"md5(concat_ws('||', source, timestamp, {PAIR}, {_RATE_TEXT}))"

KEYED = f"""keyed AS (
    SELECT {HASH_KEY} AS hash_key, source, {TS} AS ts, {PAIR}, rate, {timestamp_to_epoch("loaded_at")} AS loaded
    FROM exchange_rates)"""

OBSERVATIONS = f"""observations AS (
    SELECT DISTINCT {SERIES}, timestamp, rate, {epoch_to_date("timestamp")} AS day, {floor_to("timestamp", 3600)} AS hour
    FROM exchange_rates WHERE {IS_OBSERVATION})"""

POINTS = f"""{OBSERVATIONS},
points AS (SELECT {SERIES}, timestamp, day, hour, max(rate) AS rate FROM observations GROUP BY ALL)"""

OPEN_RATE = "first(rate ORDER BY timestamp, rate DESC)"
CLOSE_RATE = "first(rate ORDER BY timestamp DESC, rate DESC)"

HOURLY_RETURNS = f"""{OBSERVATIONS},
medians AS (SELECT {PAIR}, hour, median(rate) AS rate FROM observations GROUP BY ALL),
hourly_returns AS (
    SELECT {PAIR}, later.hour, ln(later.rate / earlier.rate) AS log_return
    FROM medians later JOIN medians earlier USING ({PAIR}) WHERE later.hour = earlier.hour + 3600)"""

MESSAGE_RATES = f"""texts AS (
    SELECT message_id, appended_at, try(decode(value)) AS text FROM rate_messages WHERE topic = 'currency_rates'),
fields AS (
    SELECT message_id, field.key, arg_max(field.value, field.id) AS last_copy
    FROM texts, json_each(CASE WHEN json_valid(text) THEN text::JSON END) field
    WHERE field.key IN ('source', 'timestamp', 'rates_by_base') GROUP BY ALL),
objects AS (SELECT message_id, json_group_object(key, last_copy) AS document FROM fields GROUP BY ALL),
documents AS (SELECT message_id, appended_at, document FROM texts LEFT JOIN objects USING (message_id)),
bases AS (
    SELECT message_id, base.key AS base_currency, base.value AS targets, base.type
    FROM documents, json_each(document -> 'rates_by_base') base
    WHERE json_type(document -> 'rates_by_base') = 'OBJECT'),
targets AS (
    SELECT message_id, base_currency, target.key AS target_currency, target.value AS rate, target.type
    FROM bases, json_each(targets) target WHERE bases.type = 'OBJECT'),
message_rates AS (
    SELECT message_id, appended_at, document ->> 'source' AS source,
        CASE WHEN json_type(document -> 'timestamp') LIKE '%BIGINT' THEN try_cast(document ->> 'timestamp' AS BIGINT)
        END AS timestamp,
        {PAIR}, try_cast(rate::VARCHAR AS DOUBLE) AS rate
    FROM targets JOIN documents USING (message_id)
    WHERE message_id NOT IN (SELECT message_id FROM bases WHERE type NOT IN ('OBJECT', 'NULL'))
        AND message_id NOT IN (SELECT message_id FROM targets WHERE type NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))
)"""
