"""Helpers for size-bounded bucketing, salting skewed keys, and running totals without a single-partition window."""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from rateloom.operators.skew import get_shuffle_partitions
from rateloom.sources.storage import checkpoint

# Number of hash slots used to track hot keys, regardless of key cardinality.
_HASH_SLOTS = 8_192

Materializer = Callable[[DataFrame], DataFrame]


def sum_column(df: DataFrame, column: str) -> int:
    """Return the sum of a column, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def compute_bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return the number of hash buckets needed for each to fit in a task, with at least one per shuffle partition."""
    return max(get_shuffle_partitions(spark), math.ceil(total_size / bucket_size))


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` column from a single literal, avoiding a JVM call per element."""
    return from_json(lit(str(list(values))), "array<bigint>")


class KeySplits:
    """Per-key split counts (salt factors) that keep the weight of each split near a limit.

    Key weights are computed in one aggregation, and the split counts are stored in a fixed-size hash table. A key that
    collides with a heavier one is simply split more than necessary.
    """

    def __init__(self, df: DataFrame, key: Column, weight: Column, limit: int) -> None:
        split_counts_df = df.groupBy(key.alias("key")).agg(
            ceil(F.sum(weight) / limit).alias("parts")
        )
        self._parts = dict(
            split_counts_df.filter("parts > 1")
            .groupBy(self._slot(col("key")))
            .max("parts")
            .collect()
        )

    def of(self, key: Column) -> Column:
        """Return the split count for a key, which is 1 unless its hash slot holds a hot key."""
        if not self._parts:
            return lit(1).cast("long")
        return long_array(self._parts.get(slot, 1) for slot in range(_HASH_SLOTS))[
            self._slot(key)
        ]

    def deal(
        self, df: DataFrame, key: Column, n_buckets: Column, output_col: str
    ) -> DataFrame:
        """Add a hash bucket column for ``key``, salting hot keys round-robin across their splits.

        Rows may be exact duplicates, so they are checkpointed first and salted by their position in the files. This
        keeps the assignment deterministic across task retries.
        """
        bucket = pmod(xxhash64(key), n_buckets)
        if not self._parts:
            return df.withColumn(output_col, bucket)
        return checkpoint(df).withColumn(
            output_col,
            (bucket + monotonically_increasing_id() % self.of(key)) % n_buckets,
        )

    @staticmethod
    def _slot(key: Column) -> Column:
        return pmod(xxhash64(key), lit(_HASH_SLOTS)).cast("int")


def with_offsets(
    df: DataFrame, order_by: Sequence[Column], amount: Column, materialize: Materializer
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount``. ``order_by`` must order the rows without ties.

    Each range partition is summed in its own task, and only one total per partition is collected to the driver.
    """
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    cumsum_df = materialize(
        partitioned_df.withColumn("_end", F.sum(amount).over(window))
    )
    totals = dict(cumsum_df.groupBy("_range").max("_end").collect())
    base_offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return cumsum_df.select(
        *df.columns,
        (long_array(base_offsets)[col("_range")] + col("_end") - amount).alias(
            "offset"
        ),
    )
