"""Helper for comparing a plan's output with a DuckDB reference query."""

import duckdb
import pyarrow as pa

from rateloom.llm.tables import SCHEMAS
from rateloom.sources.landed import table_path
from tests.support import assert_same_rows


def assert_matches_corpus_sql(result, data_dir, sql):
    """Assert that a DataFrame matches a DuckDB query, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        expected = pa.table(connection.sql(sql))
    assert_same_rows(result.select(expected.column_names), expected, tolerance=1e-12)
