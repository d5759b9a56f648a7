"""Shard a corpus by minimax contiguous partitioning, using only built-in Spark expressions.

Documents with identical text form a group that is never split. Groups are sorted by text digest, which gives the
corpus a pseudorandom order. A binary search finds the smallest capacity at which greedy packing fits in the given
number of shards, and shard boundaries are then chosen within that capacity.
"""

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    size,
    spark_partition_id,
    transform,
)

from rateloom.llm.spreading import long_array, sum_column, with_offsets
from rateloom.sources.storage import scratch_tables, unique_name

# Maximum number of groups fetched to the driver per candidate boundary.
_GROUPS_PER_LOOK = 256

POSITION_COLUMN = "shard_position"


def write_shards(documents: DataFrame, path: str, n_shards: int = 8) -> DataFrame:
    """Write documents to ``shard=<n>/`` partitions in the new directory ``path``, minimizing the largest shard.

    Size is measured by ``document_size``. Returns the written rows with ``shard`` and ``slot``, the zero-based row
    index within the shard. Files are sorted in that order and have an ascending ``shard_position``. The texts are
    shuffled once, and multiple tasks write each shard, even if it contains a single group.

    Null text is grouped with empty text. Ties are broken by ``doc_id``, nulls first, and each duplicate row gets its
    own slot. A text or group larger than the average shard size produces an oversized shard. Shards are empty only
    when there are too few groups, and empty input returns an empty result. All input columns are preserved, except
    those that share a name with one of the three added columns.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    digest_col = unique_name("digest")
    partition_id_col = unique_name("origin")
    boundaries = lit(_find_boundary_digests(documents, n_shards)).cast("array<string>")
    keyed_df = documents.drop("slot").withColumns(
        {digest_col: _text_digest(), partition_id_col: spark_partition_id()}
    )
    sort_cols = "shard", digest_col, "doc_id", partition_id_col
    sharded_df = keyed_df.withColumn(
        "shard",
        size(F.filter(boundaries, lambda boundary: boundary <= col(digest_col))),
    )
    sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    output_df = sorted_df.withColumn(
        POSITION_COLUMN, monotonically_increasing_id()
    ).drop(digest_col, partition_id_col)
    output_df.write.partitionBy("shard").parquet(path)
    return _with_slots(
        documents.sparkSession.read.schema(output_df.schema).parquet(path)
    )


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def _text_digest() -> Column:
    return sha2(coalesce("text", lit("")), 256)


def _with_slots(df: DataFrame) -> DataFrame:
    """Replace the position column with ``slot``, broadcasting only one row per file.

    Positions are consecutive within each write task and hold its partition ID above the lower 33 bits.
    """
    task_col = unique_name("task")
    offset_col = unique_name("shift")
    position = col(POSITION_COLUMN)
    with_task_df = df.withColumn(task_col, shiftright(position, 33))
    file_stats_df = with_task_df.groupBy("shard", task_col).agg(
        count("*").alias("n"), F.max(position).alias("last")
    )
    last_slot = F.sum("n").over(Window.partitionBy("shard").orderBy(task_col)) - 1
    offsets_df = file_stats_df.select(
        "shard", task_col, (last_slot - col("last")).alias(offset_col)
    )
    indexed_df = with_task_df.join(
        broadcast(offsets_df), ["shard", task_col]
    ).withColumn("slot", position + col(offset_col))
    return indexed_df.drop(task_col, offset_col, POSITION_COLUMN)


def _find_boundary_digests(documents: DataFrame, n_shards: int) -> list[str]:
    """Return the starting digest of each non-empty shard after the first."""
    with scratch_tables(documents.sparkSession) as materialize:
        groups_df = materialize(
            documents.groupBy(_text_digest().alias("digest")).agg(
                F.sum(document_size()).alias("size")
            )
        )
        index = GroupOffsetIndex(
            with_offsets(groups_df, [col("digest")], col("size"), materialize)
        )
        return [
            index.digest_at(boundary)
            for boundary in find_minimax_boundaries(index, n_shards)
            if boundary < index.total
        ]


class GroupOffsetIndex:
    """Lazy index over groups (``digest``, ``offset``, ``size``) that loads only those near shard boundaries.

    An offset whose group is not yet loaded is treated as a group boundary and recorded in ``unread``.
    """

    def __init__(self, groups_df: DataFrame) -> None:
        self._groups = groups_df
        self._known: list[tuple[int, int, str]] = []
        self.total = sum_column(groups_df, "size")
        self._radius = self.total // max(groups_df.count(), 1) * _GROUPS_PER_LOOK // 2
        self.unread: set[int] = set()

    def bounds(self, place: int) -> tuple[int, int]:
        """Return the byte offset ``place`` rounded down and up to the nearest group boundaries."""
        place = min(max(place, 0), self.total)
        group = self._group_at(place)
        if group is None and place < self.total:
            self.unread.add(place)
        return group[:2] if group and group[0] < place else (place, place)

    def digest_at(self, place: int) -> str:
        """Return the digest of the group at byte offset ``place``. The group must already be loaded."""
        return self._group_at(place)[2]

    def read_unread(self) -> None:
        """Load the groups at the offsets in ``unread``, along with their nearest neighbours."""
        start = col("offset")
        end = col("offset") + col("size")
        distances = transform(
            long_array(self.unread),
            lambda place: greatest(start - place, place - end + 1),
        )
        nearby_df = self._groups.withColumn("distance", array_min(distances)).filter(
            col("distance") <= self._radius
        )
        rows = (
            nearby_df.orderBy("distance")
            .select(start, end, "digest")
            .take(_GROUPS_PER_LOOK * len(self.unread))
        )
        self._known = sorted({*self._known, *map(tuple, rows)})

    def _group_at(self, place: int) -> tuple[int, int, str] | None:
        i = bisect_right(self._known, place, key=lambda group: group[0])
        return self._known[i - 1] if i and place < self._known[i - 1][1] else None


def find_minimax_boundaries(index: GroupOffsetIndex, n_shards: int) -> list[int]:
    """Return the start offset of each shard after the first, minimizing the largest shard.

    Treating unloaded offsets as boundaries gives a lower bound on the capacity, so the result is optimal once choosing
    the boundaries touches no unloaded offset. This takes a few reads, each of a bounded number of groups.
    """

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = index.bounds(offset + capacity)[0]
        return offset == index.total

    while True:
        capacity = bisect_left(range(index.total), True, key=is_feasible)
        index.unread.clear()
        boundaries = _choose_balanced_boundaries(index, capacity, n_shards)
        if not index.unread:
            return boundaries
        index.read_unread()


def _choose_balanced_boundaries(
    index: GroupOffsetIndex, capacity: int, n_shards: int
) -> list[int]:
    """Choose the boundaries closest to an even split within a feasible capacity, to avoid undersized shards."""
    lower_bounds = [index.total]
    for _ in range(n_shards - 1):
        lower_bounds.append(index.bounds(lower_bounds[-1] - capacity)[1])
    boundaries = [0]
    for n_remaining in range(n_shards - 1, 0, -1):
        start = boundaries[-1]
        target = start + (index.total - start) // (n_remaining + 1)
        before, after = index.bounds(target)
        candidate = max(
            before if target - before <= after - target else after,
            lower_bounds[n_remaining],
            index.bounds(start + 1)[1],
        )
        boundaries.append(index.bounds(min(candidate, start + capacity))[0])
    return boundaries[1:]
