"""Exact medians and approximate quantiles for groups of any size.

Spark's exact ``median`` holds all distinct values of a group in one task's memory. ``with_exact_medians`` counts
the rows per group first, computes small groups in memory, and uses distributed selection for the rest.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    median,
    percentile_approx,
    shiftright,
    sort_array,
    struct,
    when,
)

from rateloom.functions.numbers import midpoint
from rateloom.operators.skew import (
    apply_by_group_size,
    get_group_row_limit,
    salted_join,
    compute_partition_count,
)
from rateloom.sources.storage import checkpoint, checkpoint_result

# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2000

# Each iteration splits a group into this many slices, of which at most two keep their individual ranges.
_NUM_SLICES = 64


def approximate_quantiles(value_column: str, **probabilities: float) -> list[Column]:
    """Return aggregate expressions that estimate the named quantiles from one mergeable sketch per group."""
    estimates = percentile_approx(
        value_column, list(probabilities.values()), _SKETCH_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


class MedianStrategy(Protocol):
    """A strategy for computing exact medians. For an even count, the median is the mean of the middle two values.

    With ``distinct_rows``, rows are first deduplicated on all columns.
    """

    def summarize(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value_column: str,
        distinct_rows: bool = False,
    ) -> DataFrame:
        """Return one row per group with ``n_values``, ``median``, ``low`` and ``high``."""

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value_column: str,
        output_column: str,
        distinct_rows: bool = False,
    ) -> DataFrame:
        """Add the group's size as ``n_values`` and its median as ``output_column`` to every row."""


def with_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame, MedianStrategy], DataFrame],
) -> DataFrame:
    """Run a computation that needs medians, choosing the median strategy by group size.

    ``compute`` must treat the groups of ``keys`` independently; it may take medians over these or finer groups.
    """
    return apply_by_group_size(
        df,
        keys,
        small=lambda groups: compute(groups, _InMemoryMedians()),
        large=lambda groups: compute(groups, _DistributedMedians()),
    )


class _InMemoryMedians:
    """Median strategy for groups that are known to fit in a single task's memory."""

    def summarize(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value_column: str,
        distinct_rows: bool = False,
    ) -> DataFrame:
        sorted_values = col("ordered")
        size = F.size("ordered")
        non_key_struct = struct(
            *(column for column in df.columns if column not in keys)
        )
        values = (
            collect_set(non_key_struct)[value_column]
            if distinct_rows
            else collect_list(value_column)
        )
        groups = df.groupBy(*keys).agg(sort_array(values).alias("ordered"))
        return groups.select(
            *keys,
            size.cast("bigint").alias("n_values"),
            midpoint(
                sorted_values[shiftright(size - 1, 1)],
                sorted_values[shiftright(size, 1)],
            ).alias("median"),
            sorted_values[0].alias("low"),
            sorted_values[size - 1].alias("high"),
        )

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value_column: str,
        output_column: str,
        distinct_rows: bool = False,
    ) -> DataFrame:
        if distinct_rows:
            # Repartition by the group keys so that deduplication and the window share one shuffle.
            df = df.repartition(compute_partition_count(df), *keys).distinct()
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {
                "n_values": count("*").over(window),
                output_column: median(value_column).over(window),
            }
        )


class _DistributedMedians:
    """Median strategy for large groups that iteratively narrows the candidate values.

    A group is represented as disjoint value ranges (``low``, ``high``) with exact row counts, initially one per
    distinct value. A quantile sketch picks slice boundaries, and each slice without a median rank is merged into one
    range. The sketch affects only the speed of convergence; the counts, and therefore the median, stay exact.
    """

    def summarize(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value_column: str,
        distinct_rows: bool = False,
    ) -> DataFrame:
        df = df.distinct() if distinct_rows else df
        value_counts = df.groupBy(*keys, col(value_column).alias("low")).agg(
            count("*").alias("n_values")
        )
        ranges = checkpoint_result(
            df.sparkSession, lambda: self._narrow_until_small(value_counts, keys)
        )
        middle_value = when(col("holds_middle"), col("low"))
        return (
            self._mark_middle(ranges, keys)
            .groupBy(*keys)
            .agg(
                *self._collapsed(),
                midpoint(F.min(middle_value), F.max(middle_value)).alias("median"),
            )
        )

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value_column: str,
        output_column: str,
        distinct_rows: bool = False,
    ) -> DataFrame:
        df = checkpoint((df.distinct() if distinct_rows else df).drop("n_values"))
        medians = self.summarize(df, keys, value_column).select(
            *keys, "n_values", col("median").alias(output_column)
        )
        return salted_join(df, checkpoint(medians), keys)

    def _narrow_until_small(
        self, value_counts: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        ranges = checkpoint(value_counts.withColumn("high", col("low")))
        max_ranges = max(
            get_group_row_limit(value_counts.sparkSession), 2 * _NUM_SLICES
        )
        while (
            not ranges.groupBy(*keys)
            .count()
            .filter(col("count") > max_ranges)
            .isEmpty()
        ):
            ranges = checkpoint(self._narrow(ranges, keys))
        return ranges

    def _narrow(self, ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
        probabilities = [step / _NUM_SLICES for step in range(1, _NUM_SLICES)]
        boundaries = ranges.groupBy(*keys).agg(
            percentile_approx("low", probabilities, _SKETCH_ACCURACY).alias("cuts")
        )
        sliced_ranges = salted_join(ranges, checkpoint(boundaries), keys).select(
            *ranges.columns,
            F.size(F.filter("cuts", lambda boundary: boundary < col("low"))).alias(
                "slice"
            ),
        )
        slices = checkpoint(
            self._mark_middle(
                sliced_ranges.groupBy(*keys, "slice").agg(*self._collapsed()), keys
            )
        )
        middle_slices = slices.filter("holds_middle").select(*keys, "slice")
        candidate_ranges = salted_join(
            sliced_ranges, middle_slices, [*keys, "slice"], "left_semi"
        )
        return candidate_ranges.select(*ranges.columns).unionByName(
            slices.filter("NOT holds_middle").select(*ranges.columns)
        )

    @staticmethod
    def _collapsed() -> list[Column]:
        return [
            F.sum("n_values").alias("n_values"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        ]

    @staticmethod
    def _mark_middle(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Flag the ranges that contain a median rank: those with at most half of the group's rows on either side."""
        window = Window.partitionBy(*keys)
        total_count = F.sum("n_values").over(window)
        cumulative_count = F.sum("n_values").over(window.orderBy("low"))
        count_below = cumulative_count - col("n_values")
        count_above = total_count - cumulative_count
        return ranges.withColumn(
            "holds_middle", greatest(count_below, count_above) * 2 <= total_count
        )
