"""Column profiling for published tables and views."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, catalog
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from rateloom.operators.skew import bounded_tasks
from rateloom.sources.storage import checkpoint

# Spark's column limit for a single grouping sets aggregation.
_COLUMNS_PER_SCAN = 64


def profile_columns(spark: SparkSession, table_name: str) -> DataFrame:
    """Return catalog metadata and current, exact row, null and distinct counts for each column of a table or view.

    Each scan profiles up to 64 columns. All NaNs count as one non-null value, as do 0.0 and -0.0.
    """
    table = spark.table(table_name)
    columns = list(enumerate(spark.catalog.listColumns(table_name), start=1))
    profiles = (
        _profile_column_batch(
            table,
            table_name.rpartition(".")[2],
            columns[start : start + _COLUMNS_PER_SCAN],
        )
        for start in range(0, len(columns), _COLUMNS_PER_SCAN)
    )
    with bounded_tasks(table):
        return checkpoint(reduce(DataFrame.unionByName, profiles))


def _profile_column_batch(
    table: DataFrame, relation: str, columns: Sequence[tuple[int, catalog.Column]]
) -> DataFrame:
    """Profile columns from their value counts, as ``count_distinct`` would buffer every other aggregate per value."""
    names = [column.name for _, column in columns]
    value_counts = table.groupingSets([[name] for name in names], *names).agg(
        count("*").alias("_rows")
    )
    # Each row is counted once per grouping set, and columns outside that set are null.
    n_rows = expr(f"coalesce(sum(_rows), 0) div {len(names)}")
    column_profiles = [
        struct(
            lit(relation).alias("relation"),
            lit(column.name).alias("column_name"),
            lit(position).alias("position"),
            lit(column.dataType).alias("data_type"),
            lit(column.description).cast("string").alias("description"),
            n_rows.alias("n_rows"),
            (
                n_rows - zeroifnull(F.sum(when(isnotnull(column.name), col("_rows"))))
            ).alias("n_nulls"),
            count(column.name).alias("n_distinct"),
        )
        for position, column in columns
    ]
    return value_counts.agg(array(*column_profiles).alias("columns")).select(
        inline("columns")
    )
