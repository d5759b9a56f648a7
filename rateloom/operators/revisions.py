"""Rate deduplication, revisions and reconciliation. All use aggregations, so duplicates are combined map-side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, least, lit, struct

from rateloom.functions.epoch import to_utc_date
from rateloom.schema import PAIR, RAW_COLUMNS, SERIES, SNAPSHOT


def deduplicate_rates(raw: DataFrame) -> DataFrame:
    """Return each distinct raw row with its earliest load time and occurrence count."""
    return raw.groupBy(*RAW_COLUMNS).agg(
        F.min("loaded_at").alias("first_loaded_at"), count("*").alias("copies")
    )


def count_duplicates(raw: DataFrame) -> DataFrame:
    """Return each distinct raw row with its occurrence count."""
    return raw.groupBy(*RAW_COLUMNS).agg(count("*").alias("copies"))


def latest_revisions(raw: DataFrame) -> DataFrame:
    """Return the last loaded rate per source, second and pair. Ties go to the highest rate (NaN highest, null lowest)."""
    latest_rates = raw.groupBy("timestamp", *SERIES).agg(
        F.max(struct("loaded_at", "rate")).alias("winner")
    )
    return latest_rates.select(*SNAPSHOT, *PAIR, "winner.rate", "winner.loaded_at")


def find_missing_rates(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct candidate rows missing from ``stored``. Matching is null-safe, and NaN equals NaN."""
    flagged_candidates = candidates.select(*RAW_COLUMNS, lit(True).alias("missing"))
    combined = flagged_candidates.unionByName(
        stored.select(*RAW_COLUMNS, lit(False).alias("missing"))
    )
    return (
        combined.groupBy(*RAW_COLUMNS)
        .agg(every("missing").alias("missing"))
        .filter("missing")
        .drop("missing")
    )


def reconcile(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare two tables of keyed rates, counting the missing and surplus rows in ``stored`` per day and source."""
    combined = expected.withColumn("is_stored", lit(False)).unionByName(
        stored.withColumn("is_stored", lit(True))
    )
    key_counts = combined.groupBy(
        to_utc_date("ts").alias("day"), "source", "hash_key"
    ).agg(
        count_if(~col("is_stored")).alias("expected"),
        count_if("is_stored").alias("stored"),
    )
    matched_count = least("expected", "stored")
    return key_counts.groupBy("day", "source").agg(
        F.sum("expected").alias("n_expected"),
        F.sum("stored").alias("n_stored"),
        F.sum(col("expected") - matched_count).alias("n_missing"),
        F.sum(col("stored") - matched_count).alias("n_surplus"),
    )
