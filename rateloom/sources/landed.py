"""Schemas and readers for the input tables, each stored at ``<data_dir>/<name>.parquet`` (a file or directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rateloom.schema import MESSAGE_SCHEMA, PAIR_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from rateloom.sources.storage import SharedPath

SCHEMAS = {
    "exchange_rates": f"{RAW_SCHEMA}, loaded_at TIMESTAMP",
    "rate_messages": MESSAGE_SCHEMA,
    "watchlists": "watchlist_id BIGINT, base_currencies STRING, target_currencies STRING, coin_ids STRING",
    "polls": "poll_id BIGINT, watchlist_id BIGINT, started_at TIMESTAMP",
    "provider_responses": (
        "poll_id BIGINT, seq INT, source STRING, fetched_at TIMESTAMP, base_currency STRING, body STRING, error STRING"
    ),
    "pair_rate_calls": f"poll_id BIGINT, seq INT, fetched_at TIMESTAMP, {PAIR_SCHEMA}, rate DOUBLE, error STRING",
    "conversion_requests": (
        "request_id BIGINT, requested_at TIMESTAMP, from_currency STRING, to_currency STRING, amount DOUBLE"
    ),
}

# Streams process a backlog in micro-batches of this size, so only one batch is cached or reprocessed after a crash.
BATCH_BYTES = 8 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch-read a table from ``data_dir``, applying its declared schema if it is one of the input tables."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def raw_rates_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the raw rates in ``data_dir``, which may also be the namespace the ingest job writes to."""
    landed_path = table_path(data_dir, "exchange_rates")
    ingested_path = f"{data_dir}/exchange_rates"
    return (
        ingested_path
        if not SharedPath(spark, landed_path).exists()
        and SharedPath(spark, ingested_path).exists()
        else landed_path
    )


def read_raw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rates with ``loaded_at``, which is the file modification time for rows the ingest job wrote."""
    path = raw_rates_path(spark, data_dir)
    if path == table_path(data_dir, "exchange_rates"):
        return read_table(spark, data_dir, "exchange_rates")
    written_at = col("_metadata.file_modification_time")
    return (
        spark.read.schema(RAW_SCHEMA)
        .parquet(path)
        .select(*RAW_COLUMNS, written_at.alias("loaded_at"))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream that picks up files as they land."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name], batch_bytes)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None
) -> DataFrame:
    """Stream a Parquet directory, oldest file first, or a single Parquet file.

    Each micro-batch reads whole files (at least one) up to ``batch_bytes``; without a limit it reads all new files.
    """
    reader = spark.readStream.schema(schema)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if SharedPath(spark, path).is_file():
        # Disable partition discovery, which requires a directory.
        reader = reader.option("recursiveFileLookup", True)
    return reader.parquet(path)
