"""Shared storage utilities: temporary directories, reliable checkpoints and small marker files."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline
from pyspark.sql.types import ArrayType, StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_temp_checkpoint_folder: ContextVar[str | None] = ContextVar(
    "passing_folder", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="rateloom-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(label: str) -> str:
    """Generate a unique name that is valid for a directory, namespace or table."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique directory path on shared storage."""
    return f"{shared_folder(spark)}/{unique_name(label)}"


def checkpoint(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage so that it survives executor loss.

    Unlike ``DataFrame.checkpoint``, Parquet allows column pruning downstream and gives the planner the actual size
    instead of an estimate inflated by every upstream join.
    """
    spark = rows.sparkSession
    path = f"{folder or _temp_checkpoint_folder.get() or shared_folder(spark)}/{unique_name('checkpoint')}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` and delete its intermediate checkpoints."""
    target = _temp_checkpoint_folder.get() or shared_folder(spark)
    stage = StagingFolder(spark, shared_folder(spark))
    token = _temp_checkpoint_folder.set(stage.path)
    try:
        return checkpoint(compute(), target)
    finally:
        _temp_checkpoint_folder.reset(token)
        stage.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily allow enough concurrent file writers for a task to write ``partitions`` partitions without a sort."""
    previous_limit = spark.conf.get(_WRITERS_SETTING)
    # Spark falls back to sorting as soon as the limit is reached, not once it is exceeded.
    spark.conf.set(_WRITERS_SETTING, max(int(previous_limit), partitions + 1))
    try:
        yield
    finally:
        spark.conf.set(_WRITERS_SETTING, previous_limit)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``checkpoint`` function for iterative jobs, deleting its tables when the context exits."""
    stage = StagingFolder(spark, shared_folder(spark))
    try:
        yield lambda rows: checkpoint(rows, stage.path)
    finally:
        stage.discard()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame in a temporary table that is deleted when the context exits.

    Use this for shuffle output in a stream, where permanent checkpoints would accumulate and a cache would retain
    every shuffle partition regardless of batch size.
    """
    with scratch_tables(rows.sparkSession) as checkpoint_fn:
        yield checkpoint_fn(rows)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from joins and unions."""
    return (
        spark.range(1)
        .select(inline(array().cast(ArrayType(StructType.fromDDL(schema)))))
        .limit(0)
    )


class SharedPath:
    """A path on a Hadoop-compatible file system, for operations the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._path)

    def create_folder_if_missing(self) -> None:
        """Create the directory and its parents unless the path already exists."""
        if not self.exists():
            self._files.mkdirs(self._path)

    def children(self) -> list[str]:
        """List the names of the entries in this directory."""
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def move_to(self, target: "SharedPath") -> None:
        """Move this file or directory to ``target``, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def move_files_into(self, folder: str) -> None:
        """Recursively move this directory's contents, if any, into ``folder`` without overwriting existing files."""
        destination = SharedPath(self._spark, folder)
        destination.create_folder_if_missing()
        for name in self.children() if self.exists() else []:
            source, target = (
                SharedPath(self._spark, f"{parent}/{name}")
                for parent in (self.path, folder)
            )
            if not target.exists():
                source.move_to(target)
            elif not source.is_file():
                source.move_files_into(target.path)

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class StagingFolder(SharedPath):
    """A uniquely named staging directory. No other writer uses it, so its creator can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = unique_name("stage")
        super().__init__(spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._files.delete(self._path, True)
