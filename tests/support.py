"""Test helpers for building input tables and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rateloom.schema import MESSAGE_SCHEMA, RAW_SCHEMA
from rateloom.sources.landed import SCHEMAS, table_path

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MARCH_1 = 1_709_251_200
MARCH_8 = 1_709_856_000

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(seconds):
    """Convert epoch seconds to a UTC datetime."""
    return EPOCH + timedelta(seconds=seconds)


def to_epoch_second(timestamp):
    """Convert a datetime to epoch seconds, rounding down."""
    return (timestamp - EPOCH) // timedelta(seconds=1)


def envelope(source, timestamp, rates_by_base):
    """Encode a JSON message in the format the collectors publish."""
    return json.dumps(
        {"source": source, "timestamp": timestamp, "rates_by_base": rates_by_base}
    ).encode()


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples and a flat Spark DDL schema."""
    fields = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def make_df(spark, rows, schema=RAW_SCHEMA):
    """Build a DataFrame from tuples, using the raw rates schema by default."""
    return spark.createDataFrame(make_arrow_table(list(rows), schema), schema)


def make_messages_df(spark, values, first_id=0, topic="currency_rates"):
    """Build a DataFrame of topic messages with arrival times one second apart."""
    rows = [
        (message_id, topic, at(MARCH_1 + message_id), value)
        for message_id, value in enumerate(values, first_id)
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def read_records(data_dir, name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result):
    """Collect a DataFrame, Arrow table or iterable into a list of tuples, casting timestamp columns to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if not isinstance(result, pa.Table):
        return [tuple(row) for row in result]
    utc_type = _ARROW_TYPES["TIMESTAMP"]
    columns = (
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in result.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(actual, expected, tolerance=0.0):
    """Assert that rows match in any order. NaN equals NaN, and other floats may differ by a relative tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row}; {len(actual)} rows against {len(expected)}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame has the same column names and rows as a DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected, tolerance=1e-9)


def get_physical_plan(df):
    """Return the physical plan as text. After an action, it reflects adaptive query execution (AQE) changes."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark runtime configuration, restoring it on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row):
    non_float_keys = [
        (value is None, value) if not isinstance(value, float) else (False, 0)
        for value in row
    ]
    floats = [value for value in row if isinstance(value, float)]
    return non_float_keys, [
        (True, 0.0) if math.isnan(value) else (False, value) for value in floats
    ]


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return a == b
