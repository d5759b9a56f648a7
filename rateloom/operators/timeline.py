"""Time series window operations that avoid processing an entire series in a single task.

Each series is partitioned into time blocks. With at most one row per second, the block duration bounds its row count
regardless of data volume. History from other blocks is supplied through overlapping rows or per-block aggregates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    sequence,
    when,
)

from rateloom.functions.epoch import DAY, floor_to_period

BLOCK = "block_start"

_PERIODS_PER_BLOCK = 1000


def assign_time_blocks(
    df: DataFrame, time_col: str, block_seconds: int, lookback_seconds: int
) -> DataFrame:
    """Add ``BLOCK`` and replicate each row into every later block that starts within ``lookback_seconds`` of it."""
    first_block = floor_to_period(time_col, block_seconds)
    last_block = floor_to_period(col(time_col) + lookback_seconds, block_seconds)
    return df.withColumn(
        BLOCK, explode(sequence(first_block, last_block, lit(block_seconds)))
    )


def drop_block_overlap(blocks_df: DataFrame, time_col: str) -> DataFrame:
    """Drop the replicated rows and the ``BLOCK`` column added by ``assign_time_blocks``."""
    return blocks_df.filter(col(time_col) >= col(BLOCK)).drop(BLOCK)


def with_previous_period(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    period_seconds: int,
    value_col: str,
) -> DataFrame:
    """Add the prior period's value as ``previous`` and drop rows without one. Rows must be unique per key and period."""
    window = Window.partitionBy(*keys, BLOCK).orderBy(start_col)
    is_consecutive = lag(start_col).over(window) == col(start_col) - period_seconds
    blocks_df = assign_time_blocks(
        df, start_col, period_seconds * _PERIODS_PER_BLOCK, period_seconds
    )
    lagged_df = blocks_df.withColumn(
        "previous", when(is_consecutive, lag(value_col).over(window))
    )
    return drop_block_overlap(lagged_df, start_col).filter(isnotnull("previous"))


def carry_forward(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], max_age_seconds: int
) -> DataFrame:
    """Forward-fill nulls in ``value_cols`` per key, using values that are at most ``max_age_seconds`` old.

    Rows must be unique per key and ``timestamp``. Applied to the union of two tables, this implements an as-of join
    with a single sort and no pairwise row matching.
    """
    running_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def forward_fill(col_name: str) -> Column:
        last_non_null_ts = F.max(when(isnotnull(col_name), col("timestamp"))).over(
            running_window
        )
        return when(
            col("timestamp") - last_non_null_ts <= max_age_seconds,
            last(col_name, ignorenulls=True).over(running_window),
        )

    blocks_df = assign_time_blocks(
        df, "timestamp", max(DAY, 4 * max_age_seconds), max_age_seconds
    )
    return drop_block_overlap(
        blocks_df.withColumns(
            {col_name: forward_fill(col_name) for col_name in value_cols}
        ),
        "timestamp",
    )


def with_trailing_aggregates(
    df: DataFrame, keys: Sequence[str], time_col: str, **aggregates: tuple[Column, int]
) -> DataFrame:
    """Add trailing window aggregates that exclude the current row.

    Each aggregate is an ``(expression, lookback)`` tuple, with the lookback in the unit of ``time_col``.
    Rows must be unique per key and time.
    """
    max_lookback = max(lookback for _, lookback in aggregates.values())
    window = Window.partitionBy(*keys, BLOCK).orderBy(time_col)
    trailing_cols = {
        name: agg_expr.over(window.rangeBetween(-lookback, -1))
        for name, (agg_expr, lookback) in aggregates.items()
    }
    return drop_block_overlap(
        assign_time_blocks(df, time_col, 4 * max_lookback, max_lookback).withColumns(
            trailing_cols
        ),
        time_col,
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the maximum ``value`` over all earlier rows per key. Rows must be unique per key and ``timestamp``."""
    return _with_running_extreme(df, keys, value, output_col, F.max, greatest, asc)


def with_following_min(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the minimum ``value`` over all later rows per key. Rows must be unique per key and ``timestamp``."""
    return _with_running_extreme(df, keys, value, output_col, F.min, least, desc)


def _with_running_extreme(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    combine_func: Callable[..., Column],
    sort_order: Callable[[str], Column],
) -> DataFrame:
    """Compute a running min or max by combining an intraday window with a window over daily aggregates."""
    preceding_frame = (Window.unboundedPreceding, -1)
    blocks_df = df.withColumn(BLOCK, floor_to_period("timestamp", DAY))
    daily_df = blocks_df.groupBy(*keys, BLOCK).agg(agg_func(value).alias(output_col))
    cross_day_extreme = agg_func(output_col).over(
        Window.partitionBy(*keys)
        .orderBy(sort_order(BLOCK))
        .rowsBetween(*preceding_frame)
    )
    intraday_extreme = agg_func(value).over(
        Window.partitionBy(*keys, BLOCK)
        .orderBy(sort_order("timestamp"))
        .rowsBetween(*preceding_frame)
    )
    joined_df = blocks_df.join(
        daily_df.withColumn(output_col, cross_day_extreme), [*keys, BLOCK]
    )
    return joined_df.withColumn(
        output_col, combine_func(output_col, intraday_extreme)
    ).drop(BLOCK)
