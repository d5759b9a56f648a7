"""OHLC candles and time-weighted, calendar-period, rolling and exponential moving averages."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    lead,
    least,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    timestamp_seconds,
    trunc,
    try_divide,
    when,
)

from rateloom.analytics.observations import (
    deduplicate_points_by_block,
    compute_closes,
    closing_point,
    bucket_by_period,
    opening_rate,
    filter_valid_rates,
)
from rateloom.functions.epoch import DAY, HOUR, floor_to_period, utc_day
from rateloom.operators.timeline import BLOCK, assign_time_blocks, drop_block_overlap
from rateloom.schema import PAIR, SERIES, SERIES_SCHEMA
from rateloom.sources.storage import checkpoint

CANDLE_SCHEMA = (
    f"{SERIES_SCHEMA}, hour_start TIMESTAMP, "
    "open_rate DOUBLE, high_rate DOUBLE, low_rate DOUBLE, close_rate DOUBLE, n_observations BIGINT"
)

# Limits the EMA block length so that decayed weights stay safely within double range: about eight weeks at alpha 0.1.
_DECAY_PER_BLOCK = 1e-60

# Blocks in moving_bands overlap by one window. Longer blocks duplicate fewer rows but need more aggregates.
_WINDOWS_PER_BLOCK = 4


def build_hourly_candles(raw: DataFrame) -> DataFrame:
    """Build hourly open, high, low and close (OHLC) candles for each series."""
    observations = bucket_by_period(raw, HOUR).distinct()
    return observations.groupBy(
        *SERIES, timestamp_seconds("period").alias("hour_start")
    ).agg(
        opening_rate().alias("open_rate"),
        F.max("rate").alias("high_rate"),
        F.min("rate").alias("low_rate"),
        closing_point().rate.alias("close_rate"),
        count("*").alias("n_observations"),
    )


def time_weighted_means(raw: DataFrame, max_standing_seconds: int = HOUR) -> DataFrame:
    """Compute the time-weighted average rate for each series and day.

    A rate remains in effect until the next point, for at most ``max_standing_seconds``, and can carry past midnight.
    """
    points = deduplicate_points_by_block(
        assign_time_blocks(
            filter_valid_rates(raw), "timestamp", DAY, max_standing_seconds
        ),
        BLOCK,
    )
    next_timestamp = lead("timestamp").over(
        Window.partitionBy(BLOCK, *SERIES).orderBy("timestamp")
    )
    valid_to = least(
        next_timestamp, col("timestamp") + max_standing_seconds, col(BLOCK) + DAY
    )
    intervals = points.withColumn(
        "seconds", valid_to - greatest("timestamp", BLOCK)
    ).filter(col("seconds") > 0)
    # Weighting by seconds can overflow for very large rates; weighting by days can underflow for very small ones.
    weights = col("seconds"), col("seconds") / DAY
    mean_by_seconds, mean_by_days = (
        F.sum(col("rate") * weight) / F.sum(weight) for weight in weights
    )
    daily_means = intervals.groupBy(*SERIES, BLOCK).agg(
        F.sum("seconds").alias("covered_seconds"),
        when(mean_by_seconds < math.inf, mean_by_seconds)
        .otherwise(least(mean_by_days, F.max("rate")))
        .alias("mean_rate"),
    )
    return daily_means.select(
        *SERIES, utc_day(BLOCK).alias("day"), "covered_seconds", "mean_rate"
    )


def compute_period_averages(
    raw: DataFrame, period_kinds: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Compute the average and last daily close for each pair and calendar period. Weeks start on Monday."""
    period_starts = map_from_arrays(
        lit(list(period_kinds)),
        array(*(trunc(utc_day("period"), kind) for kind in period_kinds)),
    )
    daily_closes = compute_closes(raw, PAIR, DAY).select(
        "*", explode(period_starts).alias("period_kind", "period_start")
    )
    return daily_closes.groupBy(*PAIR, "period_kind", "period_start").agg(
        count("*").alias("n_days"),
        avg("rate").alias("average_rate"),
        max_by("rate", "period").alias("closing_rate"),
    )


def moving_bands(raw: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Return each point with the rolling count, mean, min and max of its series over ``(t - window_seconds, t]``.

    Spark recomputes a sliding frame for every row. To avoid this, time is bucketed into window-length periods, so
    each window is the tail of one period plus the head of the next. Running aggregates compute both parts in
    constant time per row. No values are subtracted, so a spike causes no rounding error after it leaves the window.
    The head aggregates reuse the existing sort order; only the tail aggregates need another sort.
    """
    rates_by_block = assign_time_blocks(
        filter_valid_rates(raw),
        "timestamp",
        _WINDOWS_PER_BLOCK * window_seconds,
        window_seconds,
    )
    period_index = floor((col("timestamp") - col(BLOCK)) / window_seconds)
    block_window = Window.partitionBy(BLOCK, *SERIES).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tail_order = desc("offset"), desc("timestamp")
    head_window = block_window.orderBy("timestamp")
    tail_window = block_window.orderBy(*tail_order)
    head_stats = _with_running_stats(
        deduplicate_points_by_block(rates_by_block, BLOCK),
        "head",
        head_window,
        period_index,
        periods_back=0,
    )
    with_offsets = head_stats.withColumn(
        "offset", pmod("timestamp", lit(window_seconds))
    )
    # Sort explicitly, because the window's implicit sort would also carry one rate column per period.
    sorted_points = with_offsets.sortWithinPartitions(BLOCK, *SERIES, *tail_order)
    partial_stats = _with_running_stats(
        sorted_points, "tail", tail_window, period_index, periods_back=1
    )
    n_points = col("head_count") + col("tail_count")
    band_columns = {
        "n_points": n_points,
        "mean_rate": try_divide(
            col("head_sum") + coalesce("tail_sum", lit(0.0)), n_points
        ),
        "low_rate": least("head_min", "tail_min"),
        "high_rate": greatest("head_max", "tail_max"),
    }
    with_bands = drop_block_overlap(
        partial_stats.withColumns(band_columns), "timestamp"
    )
    return with_bands.select(
        *SERIES, timestamp_seconds("timestamp").alias("ts"), "rate", *band_columns
    )


def compute_close_ema(raw: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Compute the exponential moving average (EMA) of each series' hourly closes with smoothing factor ``alpha``.

    The recurrence is linear, so within a block of hours the EMA is ``kept * initial EMA + added``. The cumulative
    decay (``kept``) and the weighted sum of closes (``added``) are both running aggregates. Folding over the final
    terms of the preceding blocks gives each block's initial EMA.
    """
    if not 0 < alpha < 1:
        raise ValueError("weight must lie between 0 and 1")
    block_seconds = int(math.log(_DECAY_PER_BLOCK, 1 - alpha)) * HOUR
    block_window = Window.partitionBy(*SERIES, BLOCK).orderBy("period")
    rate = col("rate")

    def sum_weighted_rates(condition: Column, scale: Column) -> Column:
        return (
            F.sum(when(condition, alpha * scale * rate).otherwise(0.0)).over(
                block_window
            )
            / scale
        )

    # Scale small rates up and large rates down to avoid double underflow and overflow.
    inverse_decay = 1 / col("kept")
    ema_terms = checkpoint(
        compute_closes(raw, SERIES, HOUR)
        .withColumn(BLOCK, floor_to_period("period", block_seconds))
        .withColumn("kept", F.pow(1 - alpha, row_number().over(block_window)))
        .withColumn(
            "added",
            sum_weighted_rates(rate < 1, inverse_decay)
            + sum_weighted_rates(rate >= 1, inverse_decay * _DECAY_PER_BLOCK),
        )
    )
    ema = _apply_ema_step(col("level"), struct("kept", "added"))
    return ema_terms.join(_compute_initial_ema(ema_terms), [*SERIES, BLOCK]).select(
        *SERIES,
        timestamp_seconds("period").alias("hour_start"),
        rate.alias("close_rate"),
        when(col("period") == col("first_period"), rate)
        .otherwise(ema)
        .alias("smoothed_rate"),
    )


def _with_running_stats(
    points: DataFrame,
    prefix: str,
    window: WindowSpec,
    period_index: Column,
    periods_back: int,
) -> DataFrame:
    """Add running ``<prefix>_count``, ``_sum``, ``_min`` and ``_max`` of the rates ``periods_back`` periods earlier.

    Each period in a block is aggregated separately over ``window``, and each row selects its values by ``period_index``.
    """
    period_indices = range(_WINDOWS_PER_BLOCK)
    rate_columns = {
        f"rate_for_{i}": when(period_index == i - periods_back, col("rate"))
        for i in period_indices
    }
    stat_columns = {
        f"{prefix}_{stat}": coalesce(
            *(
                when(period_index == i, agg_func(column).over(window))
                for i, column in enumerate(rate_columns)
            )
        )
        for stat, agg_func in {
            "count": count,
            "sum": F.sum,
            "min": F.min,
            "max": F.max,
        }.items()
    }
    return (
        points.withColumns(rate_columns).withColumns(stat_columns).drop(*rate_columns)
    )


def _compute_initial_ema(ema_terms: DataFrame) -> DataFrame:
    """Compute the EMA before the first close of each series and block. Each series is seeded with its first close."""
    block_terms = ema_terms.groupBy(*SERIES, BLOCK).agg(
        F.min("period").alias("first_period"),
        min_by("rate", "period").alias("first_rate"),
        *(max_by(term, "period").alias(term) for term in ("kept", "added")),
    )
    series_window = Window.partitionBy(*SERIES).orderBy(BLOCK)
    preceding_terms = collect_list(struct("kept", "added")).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_history = block_terms.withColumns(
        {
            "earlier_blocks": preceding_terms,
            "first_period": first("first_period").over(series_window),
            "first_rate": first("first_rate").over(series_window),
        }
    )
    initial_ema = aggregate("earlier_blocks", "first_rate", _apply_ema_step)
    return with_history.select(
        *SERIES, BLOCK, "first_period", initial_ema.alias("level")
    )


def _apply_ema_step(level: Column, step: Column) -> Column:
    return step.kept * level + step.added
