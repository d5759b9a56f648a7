"""Rollup tables that are refreshed incrementally, without a full scan of the raw table."""

from datetime import UTC, date, datetime, time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds, year

from rateloom.analytics.averages import CANDLE_SCHEMA, build_hourly_candles
from rateloom.analytics.observations import bucket_by_period
from rateloom.functions.epoch import HOUR, to_utc_date
from rateloom.operators.load_quality import SKETCH_SCHEMA, daily_sketches
from rateloom.operators.staging import loaded_between
from rateloom.sources.parquet_table import ParquetTable
from rateloom.sources.storage import materialized

_MAX_FILTER_RANGES = 32

# Above this many affected periods, fall back to a coarser granularity.
MAX_LISTED_PERIODS = 10_000


def get_candle_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the hourly candle table, partitioned by UTC day."""
    return ParquetTable(spark, path, CANDLE_SCHEMA, to_utc_date("hour_start"))


def refresh_candles(
    raw: DataFrame, table: ParquetTable, loaded_since: datetime | None = None
) -> None:
    """Build the candle table, or refresh only the hours affected by rows loaded since ``loaded_since``.

    A late row may duplicate one that is already aggregated, so affected hours are recomputed from the raw table.
    Only a bounded list of periods is collected, to build a time filter that can be pushed down to the Parquet reader.
    """
    if loaded_since is None or not table.exists():
        table.replace(build_hourly_candles(raw))
        return
    ranges = _find_affected_ranges(loaded_between(raw, loaded_since, None))

    def is_affected(seconds: Column) -> Column:
        return reduce(or_, (seconds.between(start, end - 1) for start, end in ranges))

    if ranges:
        candles = build_hourly_candles(raw.filter(is_affected(col("timestamp"))))
        table.merge(
            candles,
            lambda existing, updates: existing.filter(
                ~is_affected(unix_seconds("hour_start"))
            ).unionByName(updates),
        )


def _find_affected_ranges(df: DataFrame) -> list[tuple[int, int]]:
    """Return a bounded number of hour-aligned ranges covering all rows, even with widely scattered bad timestamps."""
    period_seconds = HOUR
    while True:
        starts = (
            bucket_by_period(df, period_seconds)
            .select("period")
            .distinct()
            .orderBy("period")
            .take(MAX_LISTED_PERIODS + 1)
        )
        if len(starts) <= MAX_LISTED_PERIODS:
            return compute_covering_ranges(
                [start for (start,) in starts], period_seconds, _MAX_FILTER_RANGES
            )
        period_seconds *= 24


def compute_covering_ranges(
    starts: list[int], period_seconds: int, max_ranges: int
) -> list[tuple[int, int]]:
    """Return at most ``max_ranges`` half-open ranges that cover all given periods and exclude the widest gaps."""
    starts = sorted(starts)
    if not starts:
        return []
    gaps = [
        (prev + period_seconds, curr)
        for prev, curr in zip(starts, starts[1:], strict=False)
        if curr > prev + period_seconds
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [
        starts[0],
        *(bound for gap in widest_gaps for bound in gap),
        starts[-1] + period_seconds,
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def get_sketch_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of distinct-row sketches, one per load day, partitioned by year."""
    return ParquetTable(spark, path, SKETCH_SCHEMA, year("load_day"), "year")


def refresh_sketches(
    raw: DataFrame, table: ParquetTable, first_day: date | None = None
) -> None:
    """Upsert sketches for all load days, or from ``first_day`` onward without rereading earlier days."""
    start = None if first_day is None else datetime.combine(first_day, time(), UTC)
    with materialized(daily_sketches(loaded_between(raw, start, None))) as sketches:
        table.upsert(sketches, ["load_day"])
