"""Point-in-time rate views: latest snapshot, validity intervals, forward-filled grids and nightly close versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rateloom.analytics.observations import (
    deduplicate_points_by_block,
    closing_point,
    bucket_by_period,
    is_valid_observation,
    deduplicate_points,
    filter_valid_rates,
)
from rateloom.functions.epoch import DAY, HOUR, floor_to_period, utc_day, to_utc_date
from rateloom.schema import PAIR, RAW_COLUMNS, SERIES
from rateloom.sources.storage import checkpoint


def build_rate_snapshot(raw: DataFrame) -> DataFrame:
    """Return the two latest points of each series and its lag behind the latest observation across all series."""
    snapshot = checkpoint(get_latest_points(raw))
    epoch_seconds = unix_seconds("ts")
    return snapshot.withColumn(
        "age_seconds", snapshot.agg(F.max(epoch_seconds)).scalar() - epoch_seconds
    )


def get_latest_points(raw: DataFrame) -> DataFrame:
    """Return the latest and previous points of each series.

    Spark applies a rank filter before the window's shuffle. Ranking within each input partition first therefore
    limits each task's output to two timestamps per series and prevents skew from heavily duplicated rows.
    """
    rates = filter_valid_rates(raw).withColumn("split", spark_partition_id())
    partition_rank = dense_rank().over(
        Window.partitionBy(*SERIES, "split").orderBy(desc("timestamp"))
    )
    candidates = deduplicate_points(
        rates.withColumn("place", partition_rank).filter(col("place") <= 2)
    )
    recency_window = Window.partitionBy(*SERIES).orderBy(desc("timestamp"))
    latest_two = candidates.withColumn(
        "place", row_number().over(recency_window)
    ).filter(col("place") <= 2)
    is_previous = col("place") == 2
    return latest_two.groupBy(*SERIES).agg(
        timestamp_seconds(F.max("timestamp")).alias("ts"),
        max_by("rate", "timestamp").alias("rate"),
        timestamp_seconds(F.max(when(is_previous, col("timestamp")))).alias(
            "previous_ts"
        ),
        F.max(when(is_previous, col("rate"))).alias("previous_rate"),
    )


def build_close_versions(raw: DataFrame) -> DataFrame:
    """Build a bitemporal history of each pair's daily close so that past nightly reports can be reproduced.

    An observation becomes known at its earliest ``loaded_at``. For each load date, the close is the known rate with
    the latest timestamp. Ties are broken by latest ``known_at``, so corrections take effect, then by highest rate.
    A version starts on the date that rate changes (``known_from``) and ends at ``known_to``, which is null for the
    current version. Window partitions contain one row per load date.
    """
    observations = (
        raw.filter(is_valid_observation())
        .groupBy(*RAW_COLUMNS)
        .agg(F.min("loaded_at").alias("known_at"))
    )
    by_load_date = observations.groupBy(
        utc_day("timestamp").alias("day"),
        *PAIR,
        to_utc_date("known_at").alias("known_from"),
    )
    version_window = Window.partitionBy(*PAIR, "day").orderBy("known_from")
    changes = (
        by_load_date.agg(F.max(struct("timestamp", "known_at", "rate")).alias("newest"))
        .withColumn("close_rate", F.max("newest").over(version_window).rate)
        .withColumn(
            "unchanged",
            lag("close_rate").over(version_window).eqNullSafe(col("close_rate")),
        )
        .filter(~col("unchanged"))
    )
    version = row_number().over(version_window).alias("version")
    known_to = lead("known_from").over(version_window).alias("known_to")
    return changes.select(*PAIR, "day", version, "close_rate", "known_from", known_to)


def build_validity_intervals(raw: DataFrame) -> DataFrame:
    """Collapse each series' runs of equal rates into intervals. ``valid_to`` is exclusive, and null for the last one.

    Runs are detected per day. Only the first and last run of a day can span midnight, so only those two go through
    the series-wide window.
    """
    runs = _find_intraday_runs(
        deduplicate_points_by_block(bucket_by_period(raw, DAY), "period")
    )
    columns = (*SERIES, "valid_from", "valid_to", "rate", "n_points")
    interior_runs = runs.filter(~col("at_edge")).select(*columns)
    intervals = interior_runs.unionByName(
        _merge_adjacent_runs(runs.filter("at_edge")).select(*columns)
    )
    return intervals.withColumns(
        {bound: timestamp_seconds(bound) for bound in ("valid_from", "valid_to")}
    )


def forward_fill_rates(
    raw: DataFrame, step_seconds: int = HOUR, stale_seconds: int = 6 * HOUR
) -> DataFrame:
    """Forward-fill each series onto a regular time grid, using only rates less than ``stale_seconds`` old.

    The last point of each grid interval is exploded to all grid timestamps until it becomes stale. The most recent
    candidate is then selected for each grid timestamp.
    """
    next_grid_second = floor_to_period(
        col("timestamp") + (step_seconds - 1), step_seconds
    ).alias("first_second")
    latest_points = (
        filter_valid_rates(raw)
        .groupBy(next_grid_second, *SERIES)
        .agg(closing_point().alias("point"))
    )
    offsets = sequence(lit(0), lit(stale_seconds - 1), lit(step_seconds))
    grid_second = col("first_second") + col("step")
    candidates = latest_points.withColumn("step", explode(offsets)).select(
        *SERIES,
        timestamp_seconds(grid_second).alias("grid_ts"),
        "point.rate",
        (grid_second - col("point.timestamp")).alias("age"),
    )
    return (
        candidates.filter(col("age") < stale_seconds)
        .groupBy(*SERIES, "grid_ts")
        .agg(min_by("rate", "age").alias("rate"), F.min("age").alias("age_seconds"))
    )


def _find_intraday_runs(series_points: DataFrame) -> DataFrame:
    day_window = Window.partitionBy("period", *SERIES).orderBy("timestamp")
    numbered_points = series_points.withColumns(
        {
            "place": row_number().over(day_window),
            "points_of_day": count("*").over(
                day_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "changed": ~lag("rate").over(day_window).eqNullSafe(col("rate")),
        }
    )
    next_run_position = lead("place").over(day_window)
    return numbered_points.filter("changed").select(
        *SERIES,
        "rate",
        col("timestamp").alias("valid_from"),
        lead("timestamp").over(day_window).alias("valid_to"),
        (coalesce(next_run_position, col("points_of_day") + 1) - col("place")).alias(
            "n_points"
        ),
        ((col("place") == 1) | next_run_position.isNull()).alias("at_edge"),
    )


def _merge_adjacent_runs(boundary_runs: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SERIES).orderBy("valid_from")
    is_continuation = lag("valid_to").over(series_window).isNull() & lag("rate").over(
        series_window
    ).eqNullSafe(col("rate"))
    run_end = coalesce("valid_to", lead("valid_from").over(series_window))
    return (
        boundary_runs.withColumns({"goes_on": is_continuation, "end": run_end})
        .withColumn("run", count_if(~col("goes_on")).over(series_window))
        .groupBy(*SERIES, "run", "rate")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("end", "valid_from").alias("valid_to"),
            F.sum("n_points").alias("n_points"),
        )
    )
