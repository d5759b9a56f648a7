"""JDBC access to the raw rate table in a relational database."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, isnotnull, isnull, lit, when

from rateloom.schema import RAW_COLUMNS
from rateloom.sources.storage import cached, is_local, scratch_folder

SETTING_PREFIX = "spark.rateloom.jdbc."

# Concurrent writes to one table are slow in Derby, so the embedded database serializes them with table locks.
_EMBEDDED_SETTINGS = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
}

_JDBC_BATCH_SIZE = 10_000
_STAGING_ATTEMPTS = 3
_BOUNDARY_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``properties`` holds ``user``, ``password``, ``driver`` or any Spark JDBC option."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @property
    def is_derby(self) -> bool:
        """Whether this is Derby, which cannot compare CLOBs or store NaN, infinite or subnormal numbers."""
        return self.url.startswith("jdbc:derby:")

    @property
    def text_type(self) -> str:
        """The database's SQL type for text of any length."""
        return "CLOB" if self.is_derby else "TEXT"

    @property
    def options(self) -> dict[str, str]:
        """The options for Spark's JDBC data source."""
        size_options = {
            "batchsize": str(_JDBC_BATCH_SIZE),
            "fetchsize": str(_JDBC_BATCH_SIZE),
        }
        return {
            **size_options,
            "pushDownPredicate": str(not self.is_derby).lower(),
            **self.properties,
        }

    def can_hold(self, rate: Column) -> Column:
        """Return a boolean column indicating whether the database can store the rate as a number."""
        abs_rate = F.abs(rate)
        return (
            (abs_rate == 0) | abs_rate.between(sys.float_info.min, sys.float_info.max)
            if self.is_derby
            else lit(True)
        )

    def insert(self, rates_df: DataFrame, table: str) -> None:
        """Insert rates into an existing table in parallel, writing null for rates the database cannot store."""
        rates_df = rates_df.withColumn(
            "rate", when(self.can_hold(col("rate")), col("rate"))
        )
        rates_df.write.option("numPartitions", self.max_connections).jdbc(
            self.url, table, "append", self.options
        )


def get_configured_database(spark: SparkSession) -> Database:
    """The database in the settings ``spark.rateloom.jdbc.{url,user,password,driver,maxConnections}``."""

    def get_setting(name: str) -> str | None:
        return spark.conf.get(SETTING_PREFIX + name, None)

    if not (url := get_setting("url")):
        raise ValueError(
            f"Set {SETTING_PREFIX}url to the JDBC address of the database."
        )
    properties = {
        name: value
        for name in ("user", "password", "driver")
        if (value := get_setting(name))
    }
    return Database(
        url, properties, int(get_setting("maxConnections") or Database.max_connections)
    )


def configured_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to a new embedded one if no JDBC URL is set."""
    return (
        get_configured_database(spark)
        if spark.conf.get(f"{SETTING_PREFIX}url", None)
        else create_embedded_database(spark)
    )


def create_embedded_database(spark: SparkSession) -> Database:
    """Create a Derby database in this JVM for local testing. It opens no port, so no other process can connect."""
    if not is_local(spark):
        raise ValueError(
            f"Executors cannot reach an embedded database; set {SETTING_PREFIX}url."
        )
    location = urlparse(scratch_folder(spark, "database"))
    for name, value in {
        **_EMBEDDED_SETTINGS,
        "derby.stream.error.field": "java.lang.System.err",
    }.items():
        spark._jvm.java.lang.System.getProperties().putIfAbsent(name, value)
    storage_type = "directory" if location.scheme in ("", "file") else "memory"
    return Database(f"jdbc:derby:{storage_type}:{location.path};create=true")


@dataclass(frozen=True)
class DatabaseTable:
    """A table with the five raw columns and no primary key, in PostgreSQL or another standard SQL database.

    It supports a single writer at a time and uses three auxiliary tables. ``<table>_incoming`` stages the current
    load, and ``<table>_loads`` records completed loads. A rate outside the database's numeric range is stored as null,
    and its row is copied to ``<table>_extremes`` with the rate as text so that ``read`` can restore it.
    """

    spark: SparkSession
    database: Database
    schema: str = "rate"
    table: str = "exchange_rates"

    @property
    def name(self) -> str:
        """The quoted, schema-qualified table name."""
        return self._sibling("")

    def create(self) -> None:
        """Create the schema and tables if they do not exist."""
        text_type = self.database.text_type
        sql_types = (text_type, "BIGINT", text_type, text_type, "DOUBLE PRECISION")
        raw_ddl = ", ".join(
            f'"{column}" {sql_type}'
            for column, sql_type in zip(RAW_COLUMNS, sql_types, strict=True)
        )
        extended_ddl = f'{raw_ddl}, "rate_text" {text_type}'
        tables = {
            "": raw_ddl,
            "_incoming": extended_ddl,
            "_extremes": extended_ddl,
            "_loads": "id VARCHAR(200) PRIMARY KEY",
        }
        with self._transaction() as statement:
            metadata = statement.getConnection().getMetaData()
            if not metadata.getSchemas(None, self.schema).next():
                statement.execute(f'CREATE SCHEMA "{self.schema}"')
            for suffix, columns in tables.items():
                if not metadata.getTables(
                    None, self.schema, self.table + suffix, None
                ).next():
                    statement.execute(
                        f"CREATE TABLE {self._sibling(suffix)} ({columns})"
                    )
                    if not suffix:
                        statement.execute(
                            f'CREATE INDEX "{self.table}_by_time" ON {self.name} ("timestamp")'
                        )

    def append(self, rates_df: DataFrame, load_id: str) -> None:
        """Append rates exactly once per ``load_id``.

        Spark commits each partition separately, so a crash or task retry could leave a partial load or duplicate
        rows. Tasks therefore write to the staging table, and a single transaction moves its rows to the target table
        and records the load.
        """
        staging_table, extremes_table, loads_table = map(
            self._sibling, ("_incoming", "_extremes", "_loads")
        )
        quoted_id = "'" + load_id.replace("'", "''") + "'"
        if self._count(f"{loads_table} WHERE id = {quoted_id}"):
            return
        rate = col("rate")
        columns = ", ".join(f'"{column}"' for column in RAW_COLUMNS)
        extreme_rate = when(
            ~self.database.can_hold(rate) & ~isnan(rate), rate.cast("string")
        )
        self._stage(
            rates_df.select(*RAW_COLUMNS, extreme_rate.alias("rate_text")),
            staging_table,
        )
        with self._transaction() as statement:
            statement.execute(f"INSERT INTO {loads_table} VALUES ({quoted_id})")
            statement.execute(
                f"INSERT INTO {self.name} SELECT {columns} FROM {staging_table}"
            )
            statement.execute(
                f'INSERT INTO {extremes_table} SELECT * FROM {staging_table} WHERE "rate_text" IS NOT NULL'
            )
            statement.execute(f"TRUNCATE TABLE {staging_table}")

    def read(self) -> DataFrame:
        """Read every row once over parallel connections, restoring the rates the database could not store."""
        rates_df = self._read_ranges()
        extremes_table = self._sibling("_extremes")
        if not self._count(extremes_table):
            return rates_df
        extremes_df = self._select(extremes_table)
        restored_df = extremes_df.withColumn(
            "rate", col("rate_text").cast("double")
        ).select(*RAW_COLUMNS)
        null_rates_df = rates_df.filter(isnull("rate")).exceptAll(
            extremes_df.select(*RAW_COLUMNS)
        )
        return (
            rates_df.filter(isnotnull("rate")).union(null_rates_df).union(restored_df)
        )

    def _read_ranges(self) -> DataFrame:
        """Read the table range-partitioned on the indexed timestamp, with one partition per connection.

        With Spark's equal-width strides, a few outlier timestamps would skew nearly all rows into one task,
        so the partition boundaries come from the quantiles of a small sample instead.
        """
        fraction = min(1.0, _BOUNDARY_SAMPLE_ROWS / max(self._count(self.name), 1))
        sample_df = self._select(
            f'(SELECT "timestamp" FROM {self.name} WHERE RANDOM() < {fraction:.15f}) sampled'
        )
        num_partitions = self.database.max_connections
        quantiles = sample_df.approxQuantile(
            "timestamp",
            [i / num_partitions for i in range(1, num_partitions + 1)],
            0.001,
        )
        bounds = sorted(
            {int(min(max(quantile, -(2**62)), 2**62)) for quantile in quantiles[:-1]}
        ) or [0]
        predicates = [
            f'"timestamp" < {bounds[0]} OR "timestamp" IS NULL',
            *(
                f'"timestamp" >= {start} AND "timestamp" < {end}'
                for start, end in pairwise(bounds)
            ),
            f'"timestamp" >= {bounds[-1]}',
        ]
        return self._select(self.name, predicates)

    def _stage(self, rates_df: DataFrame, staging_table: str) -> None:
        """Load the staging table, truncating and retrying on a row count mismatch.

        A task that is lost after its commit gets rerun, which leaves duplicate rows.
        """
        with cached(rates_df):
            expected_count = rates_df.count()
            for _ in range(_STAGING_ATTEMPTS):
                with self._transaction() as statement:
                    statement.execute(f"TRUNCATE TABLE {staging_table}")
                self.database.insert(rates_df, staging_table)
                if self._count(staging_table) == expected_count:
                    return
        raise RuntimeError(
            f"{staging_table} never held the {expected_count} rows written to it; is another job loading it?"
        )

    def _sibling(self, suffix: str) -> str:
        return f'"{self.schema}"."{self.table}{suffix}"'

    def _select(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        database = self.database
        return self.spark.read.jdbc(
            database.url, relation, predicates=predicates, properties=database.options
        )

    def _count(self, relation: str) -> int:
        with self._transaction() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {relation}")
            result.next()
            return result.getLong(1)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a JDBC statement and commit if the block succeeds. Spark has no API for such statements."""
        jvm = self.spark._jvm
        if driver_class := self.database.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.database.properties))
        connection = jvm.java.sql.DriverManager.getConnection(
            self.database.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
