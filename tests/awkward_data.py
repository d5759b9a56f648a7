"""Small input tables covering edge cases: ties, period boundaries and invalid values.

All data is synthetic, including the deliberately corrupted messages and response bodies.
"""

import json
import math
import random

from tests.support import MARCH_1, MARCH_8, at, envelope

SOURCES = (
    ["currencylayer"] * 5
    + ["forex-python"] * 5
    + ["coingecko"] * 4
    + ["coingecko ", "", None]
)
SYMBOLS = (
    ["USD"] * 8
    + ["EUR"] * 7
    + ["GBP"] * 4
    + ["JPY", "usd", " EUR", "", "￦", "𝔘SD", None]
)
RATES = [0.9, 0.9, 0.9, 0.91, 0.905, 1.0, 1.0, 1.1, 1.1] * 3 + [
    *(
        65000.0,
        15234567.5,
        0.00063,
        1.2e-05,
        0.0,
        -1.5,
        math.nan,
        math.inf,
        -math.inf,
        None,
    )
]
OFFSET_SECONDS = [
    0,
    1,
    59,
    60,
    299,
    300,
    301,
    601,
    3599,
    3600,
    3601,
    7200,
    10800,
    14400,
    21599,
    21600,
    21601,
    86400,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -3601,
    85,
    MARCH_1 * 1000,
    2**63 - 1,
    -(2**63),
    253_402_300_800,
    -62_135_596_801,
]

# Suffixes that could break out of the outer JSON value that a parser wraps around its input.
JSON_INJECTION_SUFFIXES = [
    '],"x":[1',
    '],"closed":true} junk',
    ',"x":null}} junk',
    '},"items":{"x":{}',
    ',"x":{}',
]
_VALID_MESSAGE = '{"source": "a", "timestamp": 5, "rates_by_base": {"USD": {"EUR": 1}}}'

MALFORMED_MESSAGES = [
    *((_VALID_MESSAGE + suffix).encode() for suffix in JSON_INJECTION_SUFFIXES),
    b'{"source": "a", "timestamp": 5, "rates_by_base": {"USD": {"EUR": "\\u004eaN"}}}',
    b'{"source": "a", "timestamp": 5, "rates_by_base": {"USD": {"EUR": "\\u002BI\\u004EF"}}}',
    b'{"source": "a", "timestamp": 5, "rates_by_base": {"USD": {"EUR": +INF}}}',
    b'{"source": "a", "timestamp": 5, "rates_by_base": {"USD": {"EUR": +Infinity}}}',
    b'{"source": "+INF", "timestamp": 5, "rates_by_base": {"INF": {"+Infinity": -Infinity}}}',
    b'{"source": "a", "timestamp": 5, "rates_by_base": {"USD": {"EUR": 1}}, "rates_by_base": {"USD": {"EUR": "2"}}}',
    b'{"source": "a", "timestamp": 5, "rates_by_base": {"USD": {"EUR": "1"}}, "rates_by_base": {"USD": {"EUR": NaN}}}',
    b'{"source": "a", "timestamp": 5, "rates_by_base": {"USD": {"EUR": 8}}, "timestamp": "late"}',
    None,
    b"",
    b" ",
    b"collector alive",
    b"\xff\xc0\x8b",
    b"null",
    b"{}",
    b'{"source": "curr\xffency", "timestamp": 5, "rates_by_base": {"USD": {"EUR": 1}}}',
    b'[{"source": "a", "timestamp": 5, "rates_by_base": {"USD": {"EUR": 1}}}]',
    b'{"source": "coingecko", "timestamp": 5, "rates_by_base": {"USD": {"EUR": 1}}',
    b'{"source": "coingecko", "timestamp": 5, "rates_by_base": {"USD": {"EUR": 1}}} and more',
    b'{"source": "a", "timestamp": 5, "rates_by_base": {"USD": {"EUR": 1}}}{"source": "b"}',
    b"{'source': 'a', 'timestamp': 5, 'rates_by_base': {'USD': {'EUR': 1}}}",
    b'{"source": "a", "timestamp": 5, "rates_by_base": {"USD": {"EUR": oops}}}',
    b'{"source": "coingecko", "timestamp": 5, "rates_by_base": {"GBP": {"USD": 1}, "USD": {"EUR": "0.9"}}}',
    b'{"source": "a", "timestamp": 5, "rates_by_base": {"USD": {"EUR": "NaN"}}}',
    b'{"source": "a", "timestamp": 5, "rates_by_base": {"USD": {"EUR": true}}}',
    b'{"rates_by_base": {"USD": {"EUR": [1]}, "GBP": {"timestamp": 1}}, "source": "a", "timestamp": 5}',
    b'{"source": "a", "timestamp": 5, "rates_by_base": {"USD": 3, "GBP": {"USD": 1}}}',
    b'{"source": "a", "timestamp": "late", "rates_by_base": []}',
    b'{"source": "a", "timestamp": 5, "rates_by_base": ""}',
    b'{"source": "a", "timestamp": 5, "rates_by_base": null}',
    b'{"source": "a", "timestamp": 5, "rates": {"USD": {"EUR": 1}}}',
    b'{"source": "a", "timestamp": 5.0, "rates_by_base": {"USD": {"EUR": 1, "GBP": null}}}',
    b'{"source": "a", "timestamp": "5", "rates_by_base": {"USD": {"EUR": 2}}}',
    b'{"source": "a", "timestamp": 1e3, "rates_by_base": {"USD": {"EUR": 3}}}',
    b'{"source": "a", "timestamp": 99999999999999999999, "rates_by_base": {"USD": {"EUR": 4}}}',
    b'{"Source": "coingecko", "timestamp": 5, "rates_by_base": {"USD": {"EUR": 1}}, "meta": {"source": "coingecko"}}',
    b'{"source": "NaN", "timestamp": 5, "rates_by_base": {"NaN": {"NaN": NaN}}, "x": NaN, "y": "NaN", "z": [], "z": 1}',
    b'{"source": "a \\"b\\" \\\\", "timestamp": 6,\n "rates_by_base": {"A": {}, "B": null, "\\u20acUR": {"": 7}}}\n',
    b'{"source": "forex-python", "timestamp": %d, "rates_by_base": {"USD": {"EUR": 1, "EUR": 2}}, "": false}'
    % MARCH_1,
]

MALFORMED_QUOTE_BODIES = [
    *(
        '{"success":true,"quotes":{"USDEUR":1}}' + suffix
        for suffix in JSON_INJECTION_SUFFIXES
    ),
    '{"success":true,"quotes":{"USDEUR":"\\u004eaN"}}',
    '{"success":true,"quotes":{"USDEUR":+INF}}',
    '{"success":true,"quotes":{"USDEUR":1},"quotes":{"USDEUR":"2"}}',
    '{"success":true,"quotes":{"USDEUR":1},"quotes":3}',
    '{"success":true,"quotes":{"USDEUR":1},"success":"no"}',
    '{"success":false,"error":{"code":"101","info":" no \\"key\\" \\u20ac"},"status":{"error_code":-7}}',
    '{"success":false,"error":{"code":1.0,"info":5},"status":{"error_code":99999999999999999999}}',
    '{"success":false,"error":{"code":1,"code":2,"info":"first"},"error":{"code":3,"code":4,"info":null}}',
    '{"success":false,"error":"{\\"code\\":5}"}',
    None,
    "",
    "<html>\n<h1>Resting</h1>\n</html>",
    '{"success":true',
    '[{"success":true,"quotes":{}}]',
    '{"success":true,"quotes":{"USDEUR":1}} trailing',
    '{"success":false,"error":{"code":17},"quotes":{"USDEUR":"x"}}',
    '{"success":"true","quotes":{"USDEUR":1}}',
    '{"success":1,"quotes":{"USDEUR":1}}',
    '{"quotes":{"USDEUR":1}}',
    '{"success":true}',
    '{"success":true,"quotes":null}',
    '{"success":true,"quotes":[]}',
    '{"success":true,"quotes":"{}"}',
    '{"success":true,"quotes":{}}',
    '{"quotes":{"USDEUR":"0.9","USDGBP":1},"success":true}',
    '{"success":true,"quotes":{"USDEUR":"NaN"}}',
    '{"success":true,"quotes":{"USDEUR":{"bid":1}}}',
    '{"success":true,\n"quotes":{"USDUSD":1,"USDUSDX":2,"USDXUSD":3,"USDEUR":4,"USDEUR":null,"usdeur":NaN,"":5}}',
]

MALFORMED_COIN_BODIES = [
    *('{"alpha":{"usd":1}}' + suffix for suffix in JSON_INJECTION_SUFFIXES),
    '{"alpha":{"usd":"\\u004eaN"}}',
    '{"alpha":{"usd":-INF}}',
    '{"alpha":{"usd":1},"alpha":{"usd":"2"}}',
    None,
    "{",
    "{}",
    "[]",
    '{"error":"being rebuilt"}',
    '{"status":{"error_code":429,"error_message":"slow down"}}',
    '{"alpha":null}',
    '{"alpha":{"usd":"1"}}',
    '{"alpha":{"usd":false}}',
    '{"alpha":{},"beta":{"usd":null}}',
    '{"alpha":{"usd":1,"eur":2},"ALPHA":{"gbp":3,"GBP":4},"grüße":{"grüsse":5}}',
]

WATCHLISTS = [
    (1, "USD,EUR,GBP", "USD,EUR,GBP,JPY", "alpha,beta"),
    (2, "USD,USD, EUR,", "EUR,EUR,,usd", "grüße,alpha,ALPHA"),
    (3, "", "", ""),
    (4, "USD", "USD", "alpha"),
    (5, "JPY", "￦", "never-polled"),
]


def generate_tables(seed=11):
    """Generate the rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    polls = [
        (poll_id, rng.choice([1, 1, 1, 2, 2, 3, 4, 99]), at(_random_epoch_second(rng)))
        for poll_id in range(70)
    ]
    return {
        "exchange_rates": _generate_raw_rates(rng),
        "rate_messages": _generate_messages(rng),
        "watchlists": WATCHLISTS,
        "polls": polls[2:],
        "provider_responses": _shuffle_with_duplicates(
            rng, _generate_responses(rng, polls[:-2])
        ),
        "pair_rate_calls": _shuffle_with_duplicates(
            rng, _generate_pair_calls(rng, polls[:-2])
        ),
        "conversion_requests": _generate_requests(rng),
    }


def _random_epoch_second(rng):
    anchor = rng.choice(
        [MARCH_1, MARCH_1, MARCH_1 + 3 * 86400, MARCH_8, MARCH_8 + 3 * 86400]
    )
    return anchor + rng.choice([-1, 1]) * rng.choice(OFFSET_SECONDS)


def _random_arrival_time(rng, timestamp):
    return at(
        timestamp
        + rng.choice(
            [0, 0, 0, 0.5, 1, 2, 60, -5, 3600, 3601, 7200.5, 7201, 30000, 400000]
        )
    )


def _maybe_corrupt_timestamp(rng, timestamp):
    return rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.05 else timestamp


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_raw_rates(rng):
    rows = []
    for _ in range(5000):
        timestamp = _random_epoch_second(rng)
        pair = rng.choices(SYMBOLS, k=2)
        rows.append(
            (
                rng.choice(SOURCES),
                _maybe_corrupt_timestamp(rng, timestamp),
                *pair,
                rng.choice(RATES),
                _random_arrival_time(rng, timestamp),
            )
        )
    for timestamp in range(MARCH_1 - 3 * 86400, MARCH_1 + 86400, 3600):
        rows.append(("currencylayer", timestamp, "PEG", "USD", 7.8, at(timestamp)))
    return _shuffle_with_duplicates(rng, rows)


def _generate_messages(rng):
    values = [(_random_epoch_second(rng), value) for value in MALFORMED_MESSAGES]
    symbols = [symbol for symbol in SYMBOLS if symbol is not None]
    for _ in range(500):
        timestamp, bases = _random_epoch_second(rng), rng.choices(
            symbols, k=rng.randrange(4)
        )
        rates = {
            base: {target: rng.choice(RATES) for target in rng.choices(symbols, k=3)}
            for base in bases
        }
        values.append(
            (
                timestamp,
                envelope(
                    rng.choice(SOURCES), _maybe_corrupt_timestamp(rng, timestamp), rates
                ),
            )
        )
    topics = ["currency_rates"] * 9 + ["crypto_rates"]
    return [
        (
            message_id,
            "currency_rates" if value in MALFORMED_MESSAGES else rng.choice(topics),
            _random_arrival_time(rng, timestamp),
            value,
        )
        for message_id, (timestamp, value) in enumerate(
            _shuffle_with_duplicates(rng, values)
        )
    ]


def _generate_responses(rng, polls):
    def random_prices(prefix):
        return {
            prefix + code: rng.choice(RATES)
            for code in rng.sample(["USD", "EUR", "gbp"], 2)
        }

    responses = [("currencylayer", "USD", body) for body in MALFORMED_QUOTE_BODIES] * 2
    responses += [("coingecko", None, body) for body in MALFORMED_COIN_BODIES] * 2
    responses += [
        (
            "coingecko",
            None,
            json.dumps({"alpha": random_prices(""), "beta": random_prices("")}),
        )
        for _ in range(25)
    ]
    responses += [("elsewhere", "USD", "{}"), ("forex-python", "USD", "{}")] * 2
    for base in rng.choices(SYMBOLS, k=70):
        responses.append(
            (
                "currencylayer",
                base,
                json.dumps({"success": True, "quotes": random_prices(base or "")}),
            )
        )
    rng.shuffle(responses)
    rows = []
    for seq, (source, base, body) in enumerate(responses):
        poll_id, _, started_at = rng.choice(polls)
        error = "timed out" if rng.random() < 0.1 else None
        rows.append(
            (
                poll_id,
                seq,
                source,
                at(started_at.timestamp() + rng.random() * 9),
                base,
                body,
                error,
            )
        )
    return rows


def _generate_pair_calls(rng, polls):
    rows = []
    symbols = [symbol for symbol in SYMBOLS if symbol is not None]
    for seq in range(400):
        poll_id, _, started_at = rng.choice(polls)
        rate = rng.choice([rng.choice(RATES), rng.random(), 0.8612345, 4e-7])
        error = rng.choice(["no rate ☹", ""]) if rng.random() < 0.3 else None
        fetched_at = at(started_at.timestamp() + rng.random() * 9)
        rows.append((poll_id, seq, fetched_at, *rng.choices(symbols, k=2), rate, error))
    return rows


def _generate_requests(rng):
    def random_request_time():
        return (
            None
            if rng.random() < 0.03
            else at(
                _random_epoch_second(rng)
                + rng.choice([0, 0, 86400, 86400.000001, -0.5, 0.5])
            )
        )

    amounts = [10.0, -2.5, 0.0, None]
    return [
        (
            request_id,
            random_request_time(),
            *rng.choices([*SYMBOLS, "PEG"], k=2),
            rng.choice(amounts),
        )
        for request_id in range(1500)
    ]
