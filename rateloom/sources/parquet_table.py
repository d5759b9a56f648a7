"""A plain Parquet table with crash-safe appends and merges."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, spark_partition_id
from pyspark.sql.types import StructType

from rateloom.operators.skew import Transform, salted_join, unchanged
from rateloom.sources.storage import (
    SharedPath,
    StagingFolder,
    materialized,
    empty_dataframe,
)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# The ``gather_ways`` value for tables that retain exact duplicates.
DUPLICATE_SALT_BUCKETS = 16

# Prefix in the pending marker for a commit that overwrites the entire table.
_REBUILD = "rebuild "
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, eq=False)
class ParquetTable:
    """A single-writer table, optionally partitioned by ``partition``, a date, numeric or string expression.

    Parquet does not support in-place updates, so a merge rewrites only the partitions its batch affects. Every
    change is first staged in a hidden sibling directory and marked as pending. If the job fails during the commit,
    the next write completes it from the staged data, so no rows are lost.

    Rows go through ``rebalance_by_partition`` before writing to avoid small files; ``gather_ways=0`` skips that
    shuffle. If the table is registered in the catalog as ``sql_name``, it is refreshed after every commit.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: Column | None = None
    partition_name: str = "day"
    gather_ways: int = 1
    sql_name: str | None = None

    def exists(self) -> bool:
        """Return whether the table exists."""
        return SharedPath(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist."""
        return self._read_folders([""] if self.exists() else [])

    def read_last_partition(self) -> DataFrame:
        """Read the lexicographically last non-null partition, found by listing directories without scanning data."""
        non_null_folders = sorted(
            folder
            for folder in self._stored_folders()
            if not folder.endswith(NULL_PARTITION)
        )
        return self._read_folders(non_null_folders[-1:])

    def read_beside(self, batch_df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions a batch affects, without listing files in other partitions."""
        return self._read_folders(self._folders_beside(batch_df))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Existing rows stay readable until all new rows have been staged."""
        self.recover()
        self._commit(df, overwritten=[], intent=_REBUILD)

    def append(self, df: DataFrame) -> None:
        """Append rows as an all-or-nothing write, without reading existing data."""
        self.recover()
        self._commit(df, overwritten=[])

    def merge(
        self, batch_df: DataFrame, merge_fn: MergeFunction, *, associative: bool = False
    ) -> None:
        """Overwrite the partitions a batch affects with ``merge_fn(existing_df, batch_df)``.

        The batch is evaluated twice, so cache it if it is expensive. ``merge_fn`` cannot empty a partition directory.
        If it is commutative and associative, like a maximum, set ``associative`` to evaluate the batch only once.
        """
        self.recover()
        if associative and (existing_folders := self._stored_folders()):
            self._merge_in_steps(batch_df, merge_fn, sorted(existing_folders))
            return
        folders = self._folders_beside(batch_df)
        self._commit(
            merge_fn(self._read_folders(folders), batch_df), overwritten=folders
        )

    def upsert(self, batch_df: DataFrame, keys: Sequence[str]) -> None:
        """Delete existing rows whose key is in the batch, then insert the whole batch, including duplicates.

        Here and in ``insert_missing``, the key columns must be non-null and determine the partition.
        """

        def replace_matching_rows(
            existing_df: DataFrame, new_df: DataFrame
        ) -> DataFrame:
            return salted_join(
                existing_df, new_df.select(*keys).distinct(), keys, "left_anti"
            ).unionByName(new_df)

        self.merge(batch_df, replace_matching_rows)

    def insert_missing(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        expand_lookup: Transform = unchanged,
    ) -> None:
        """Deduplicate the batch by key and append the rows whose key is not in the table yet.

        If a key may already exist in a different partition, ``expand_lookup`` must map the batch to rows covering
        every partition to check. The batch is evaluated once.
        """
        self.recover()
        deduplicated_df = batch_df.dropDuplicates(list(keys))
        if not self.exists():
            self.append(deduplicated_df)
            return
        with materialized(deduplicated_df) as incoming_df:
            existing_df = self.read_beside(expand_lookup(incoming_df))
            # With existing rows on the left, Spark can broadcast a small batch instead of shuffling whole partitions.
            existing_keys = (
                existing_df.join(incoming_df, list(keys), "left_semi")
                .select(*keys)
                .distinct()
            )
            self.append(incoming_df.join(existing_keys, list(keys), "left_anti"))

    def recover(self) -> None:
        """Complete the pending commit, if any. This is idempotent and runs before every write."""
        stage_name = self._pending.read_text()
        if not stage_name:
            return
        if stage_name.startswith(_REBUILD):
            stage_name = stage_name.removeprefix(_REBUILD)
            truncate_writer = self._writer(
                self._laid_out(empty_dataframe(self.spark, self.schema))
            )
            truncate_writer.option("partitionOverwriteMode", "static").parquet(
                self.path, mode="overwrite"
            )
            self._pending.write_text(stage_name)
        overwrites, appends = (
            f"{self._work_folder}/{stage_name}/overwrites={flag}"
            for flag in ("true", "false")
        )
        if SharedPath(self.spark, overwrites).exists():
            schema = (
                self.schema
                if self.partition is None
                else f"{self.schema}, {self.partition_name} STRING"
            )
            writer = self._writer(self.spark.read.schema(schema).parquet(overwrites))
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )
        SharedPath(self.spark, appends).move_files_into(self.path)
        self._pending.write_text("")
        if self.sql_name and self.spark.catalog.tableExists(self.sql_name):
            self.spark.catalog.refreshTable(self.sql_name)

    def _commit(self, df: DataFrame, overwritten: list[str], intent: str = "") -> None:
        """Stage and commit rows, replacing the ``overwritten`` partitions and appending to all others."""
        self._claim()
        stage = StagingFolder(self.spark, self._work_folder)
        try:
            self._stage(self._laid_out(df), overwritten, stage.path)
        except Exception:
            stage.discard()
            raise
        self._pending.write_text(intent + stage.name)
        self.recover()
        stage.discard()

    def _merge_in_steps(
        self, batch_df: DataFrame, merge_fn: MergeFunction, existing_folders: list[str]
    ) -> None:
        """Pre-aggregate and stage the batch, merge only the staged partitions that already exist, then commit."""
        self._claim()
        empty_df = empty_dataframe(self.spark, self.schema)
        stage = StagingFolder(self.spark, self._work_folder)
        overwrites, late = (
            SharedPath(self.spark, f"{stage.path}/{name}")
            for name in ("overwrites=true", "late")
        )
        try:
            self._stage(
                self._laid_out(merge_fn(empty_df, batch_df)),
                existing_folders,
                stage.path,
            )
            if overwrites.exists():
                overwrites.move_to(late)
                paths = (
                    f"{parent}/{folder}"
                    for folder in late.children()
                    for parent in (self.path, late.path)
                )
                combined_df = (
                    self.spark.read.schema(self.schema)
                    .parquet(*paths)
                    .select(*self._columns)
                )
                self._writer(self._laid_out(merge_fn(empty_df, combined_df))).parquet(
                    overwrites.path
                )
        except Exception:
            stage.discard()
            raise
        self._pending.write_text(stage.name)
        self.recover()
        stage.discard()

    def _stage(self, df: DataFrame, overwritten: list[str], folder: str) -> None:
        if self.partition is None:
            df.write.parquet(
                f"{folder}/overwrites={'true' if overwritten else 'false'}"
            )
        else:
            flagged_df = df.withColumn(
                "overwrites",
                self._folder_of(col(self.partition_name)).isin(overwritten),
            )
            flagged_df.write.partitionBy("overwrites", self.partition_name).parquet(
                folder
            )

    def _claim(self) -> None:
        """Reject a non-empty directory this table does not manage, so a mistyped path cannot destroy other data."""
        folder = SharedPath(self.spark, self.path)
        if not self._pending.exists() and folder.exists() and folder.children():
            raise FileExistsError(
                f"{self.path} holds files but has no {self._work_folder}, so it is not this table."
            )

    @property
    def _work_folder(self) -> str:
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}.{name}.work"

    @property
    def _pending(self) -> SharedPath:
        return SharedPath(self.spark, f"{self._work_folder}/pending")

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folder_of(self, partition: Column) -> Column:
        return concat(
            lit(f"{self.partition_name}="),
            coalesce(partition.cast("string"), lit(NULL_PARTITION)),
        )

    def _stored_folders(self) -> set[str]:
        names = SharedPath(self.spark, self.path).children() if self.exists() else []
        return {name for name in names if name.startswith(f"{self.partition_name}=")}

    def _folders_beside(self, batch_df: DataFrame) -> list[str]:
        """Return the existing partition directories a batch affects. Only their names are collected to the driver."""
        if not self.exists():
            return []
        if self.partition is None:
            return [""]
        affected_folders = {
            name
            for (name,) in batch_df.select(self._folder_of(self.partition))
            .distinct()
            .collect()
        }
        return sorted(affected_folders & self._stored_folders())

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        paths = (f"{self.path}/{folder}" for folder in folders)
        return (
            self.spark.read.schema(self.schema).parquet(*paths).select(*self._columns)
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = df.select(*self._columns)
        if self.partition is None:
            return df
        if self.gather_ways:
            df = rebalance_by_partition(df, self.partition, self.gather_ways)
        return df.withColumn(self.partition_name, self.partition)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write
            if self.partition is None
            else df.write.partitionBy(self.partition_name)
        )


def rebalance_by_partition(
    df: DataFrame, partition: Column, salt_buckets: int = 1
) -> DataFrame:
    """Shuffle rows by partition value, coalescing small partitions and splitting large ones across tasks.

    Spark splits by compressed size, which underestimates partitions with many exact duplicates. For such data, set
    ``salt_buckets`` to also split every partition up front.
    """
    salt = spark_partition_id() % salt_buckets if salt_buckets > 1 else lit(0)
    salted_df = df.withColumns({"_partition": partition, "_way": salt})
    return salted_df.hint("rebalance", "_partition", "_way").drop("_partition", "_way")
