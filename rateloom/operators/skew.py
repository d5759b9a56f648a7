"""Data skew utilities that keep a hot key or large group from overloading a single task."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from rateloom.sources.storage import checkpoint

GROUP_LIMIT_SETTING = "spark.rateloom.groupRowLimit"
DEFAULT_GROUP_LIMIT = 500_000

TASK_ROWS_SETTING = "spark.rateloom.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# Maximum number of oversized groups to match with an IN list. Above this, a join is used.
MAX_LISTED_GROUPS = 1_000

# Histogram buckets per shuffle partition, high enough that only a hot key produces an oversized bucket.
_BUCKETS_PER_TASK = 32

# File or shuffle size of a row of two incompressible numbers. The same row is many times larger in a hash table.
_STORED_BYTES_PER_ROW = 16

_TASK_BYTES_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

Transform = Callable[[DataFrame], DataFrame]


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may hold in memory."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(rows: DataFrame) -> int:
    """Return a partition count that keeps the rows per task bounded as the input grows. Triggers a count."""
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(rows.count() / rows_per_task)
    )


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so a high-cardinality aggregation of stored rows uses more tasks, not larger ones.

    The scan is divided into small splits, with at least one shuffle partition per split. Unlike ``repartition``,
    this preserves map-side aggregation, so hot keys cause no skew, and it needs no upfront row count.
    """
    spark = rows.sparkSession
    task_bytes = (
        int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
        * _STORED_BYTES_PER_ROW
    )
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    original_conf = {
        name: spark.conf.get(name)
        for name in (*_TASK_BYTES_SETTINGS, "spark.sql.shuffle.partitions")
    }
    try:
        for name in _TASK_BYTES_SETTINGS:
            spark.conf.set(name, min(parse_bytes(original_conf[name]), task_bytes))
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            max(get_shuffle_partitions(spark), rows.rdd.getNumPartitions()),
        )
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (the identity transform)."""
    return rows


def apply_by_group_size(
    rows: DataFrame, keys: Sequence[str], small: Transform, large: Transform
) -> DataFrame:
    """Apply ``small`` to the groups that fit in a single task and ``large`` to the rest, then union the results.

    Group sizes are counted first, which reads only the keys and uses map-side aggregation. ``large`` is not called
    if every group fits. Groups are identified by hash; at worst, a collision treats a small group as large.
    """
    hashed = rows.withColumn("_group", xxhash64(*keys))
    oversized = (
        hashed.groupBy("_group")
        .count()
        .filter(col("count") > get_group_row_limit(rows.sparkSession))
        .drop("count")
    )
    oversized_hashes = [
        str(group_hash)
        for (group_hash,) in oversized.orderBy("_group").take(MAX_LISTED_GROUPS + 1)
    ]
    if not oversized_hashes:
        return small(rows)
    if len(oversized_hashes) <= MAX_LISTED_GROUPS:
        flagged = hashed.withColumn(
            "_large", expr(f"_group IN ({', '.join(oversized_hashes)})")
        )
    else:
        flags = checkpoint(oversized).withColumn("_large", lit(True))
        flagged = salted_join(hashed, flags, ["_group"], "left").fillna(
            {"_large": False}
        )
    small_groups, large_groups = (
        flagged.filter(col("_large") == is_large).select(*rows.columns)
        for is_large in (False, True)
    )
    return small(small_groups).unionByName(large(large_groups))


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table, salting hot keys. The lookup can be any size but must have few rows per key.

    One extra pass builds a fixed-size histogram of the join keys. A bucket larger than half an average partition is
    salted in proportion to its size, and only its lookup rows are replicated. The salt is derived from the row's
    partition ID, which is stable across task retries and also spreads exact duplicates. Spark can still broadcast
    a lookup that turns out to be small. ``how`` must be ``inner`` or any left join type.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(num_partitions * _BUCKETS_PER_TASK)).cast("int")
    histogram = dict(rows.groupBy(bucket).count().collect())
    skew_threshold = sum(histogram.values()) / num_partitions / 2
    salt_map_entries = [
        f"{bucket_id}, {math.ceil(count / skew_threshold)}"
        for bucket_id, count in histogram.items()
        if count > skew_threshold
    ]
    if not salt_map_entries:
        return rows.join(lookup, list(keys), how)
    num_salts = coalesce(
        try_element_at(expr(f"map({', '.join(salt_map_entries)})"), bucket), lit(1)
    )
    salted_rows = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition the input only if it would leave over half of the cores idle. Use before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if rows.rdd.getNumPartitions() * 2 < num_cores
        else rows
    )
