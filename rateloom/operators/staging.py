"""Staged and keyed models over the raw table. Neither cleans the data; the data quality checks report any problems."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    explode,
    lit,
    regexp_extract_all,
    rint,
    transform,
    when,
)

from rateloom.functions.epoch import (
    MIN_EPOCH_SECOND,
    MAX_EPOCH_SECOND,
    epoch_to_timestamp,
)
from rateloom.functions.keys import hash_key
from rateloom.schema import PAIR

# Kept as SQL because a catalog view stores its definition as text.
STAGED_SELECT_LIST = (
    "source",
    f"CASE WHEN timestamp BETWEEN {MIN_EPOCH_SECOND} AND {MAX_EPOCH_SECOND} THEN timestamp_seconds(timestamp) END AS ts",
    *PAIR,
    "rate",
)


def to_staged_rates(raw: DataFrame) -> DataFrame:
    """Return raw rows with epoch seconds converted to the timestamp ``ts``, null outside years 1 to 9999."""
    return raw.selectExpr(*STAGED_SELECT_LIST)


def to_keyed_rates(raw: DataFrame) -> DataFrame:
    """Return staged rows with ``hash_key`` as the first column. Duplicate rows have the same key."""
    return raw.withColumn("hash_key", hash_key()).selectExpr(
        "hash_key", *STAGED_SELECT_LIST
    )


def get_candidate_timestamps(keyed_rates: DataFrame) -> DataFrame:
    """Return every possible ``ts`` of a row that shares a hash key with one of the input rows.

    The hash input skips nulls, so the position of the timestamp is ambiguous: source ``5`` with a null timestamp
    has the same key as timestamp 5 with a null source. Every integer in a row is therefore a candidate, as is null.
    """
    integer_rate = when(col("rate") == rint("rate"), col("rate").try_cast("bigint"))
    integer_tokens = regexp_extract_all(
        concat_ws("|", "source", *PAIR, integer_rate), lit(r"(?<![^|])-?\d+(?![^|])"), 0
    )
    candidate_timestamps = transform(
        integer_tokens, lambda token: epoch_to_timestamp(token.try_cast("bigint"))
    )
    null_timestamp_df = keyed_rates.sparkSession.range(1).select(
        lit(None).cast("timestamp")
    )
    return keyed_rates.select(
        explode(array_append(candidate_timestamps, col("ts"))).alias("ts")
    ).union(null_timestamp_df)


def loaded_between(
    raw: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the raw rows loaded from ``start`` (inclusive) to ``end`` (exclusive). ``None`` means unbounded."""
    if start is not None:
        raw = raw.filter(col("loaded_at") >= start)
    return raw if end is None else raw.filter(col("loaded_at") < end)


def as_of(raw: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return a point-in-time view of the raw table: the rows loaded before ``cutoff``, or all rows if it is ``None``."""
    return loaded_between(raw, None, cutoff)
