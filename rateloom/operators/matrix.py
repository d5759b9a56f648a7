"""Tiled computation of matrix-shaped results, such as cross rates."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
)

from rateloom.operators.skew import get_shuffle_partitions

# Tiles are hash-partitioned, so the load is balanced only if there are several per task.
_TILES_PER_TASK = 4


def build_matrix_cells(
    rows_df: DataFrame,
    row_label: str,
    columns_df: DataFrame,
    column_label: str,
    matrix: str,
    known: DataFrame | None = None,
) -> DataFrame:
    """Build the cells of one matrix per value of ``matrix``, each with the data of its row and column.

    Labels are hashed into buckets, and each pair of row and column buckets forms a tile. This distributes even a
    single matrix across the cluster, while input replication grows only with the square root of the task count. A
    cell maps to the same tile in every matrix, so aggregating across matrices benefits from partial aggregation
    before the next shuffle.

    ``known`` optionally supplies cell values in a column ``known``, keyed by matrix and both labels. These values
    are joined to the rows before the cells are built, which avoids shuffling the cells.
    """
    num_partitions = get_shuffle_partitions(rows_df.sparkSession)
    num_buckets = math.ceil(math.sqrt(num_partitions * _TILES_PER_TASK))
    all_buckets = explode(sequence(lit(0), lit(num_buckets - 1)))
    row_bucket, column_bucket = (
        pmod(F.hash(label), lit(num_buckets)) for label in (row_label, column_label)
    )
    left = rows_df.withColumn("_tile_row", row_bucket).withColumn(
        "_tile_column", all_buckets
    )
    right = columns_df.withColumn("_tile_column", column_bucket).withColumn(
        "_tile_row", all_buckets
    )
    if known is not None:
        join_keys = [matrix, row_label, "_tile_column"]
        known_values = map_from_entries(
            collect_list(struct(column_label, "known"))
        ).alias("known")
        left = left.join(
            known.withColumn("_tile_column", column_bucket)
            .groupBy(*join_keys)
            .agg(known_values),
            join_keys,
            "left",
        )
    # An explicit partition count stops adaptive query execution from coalescing partitions with small inputs.
    tile_keys = [matrix, "_tile_row", "_tile_column"]
    cells = (
        left.repartition(num_partitions, *tile_keys)
        .join(right.repartition(num_partitions, *tile_keys), tile_keys)
        .drop(*tile_keys[1:])
    )
    return (
        cells
        if known is None
        else cells.withColumn("known", try_element_at("known", column_label))
    )
