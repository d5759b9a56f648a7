"""Streaming publisher that builds rate envelopes from incoming provider calls."""

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    every,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from rateloom.functions.epoch import MINUTE
from rateloom.operators.envelopes import SINGLE_TOPIC, Routing, to_messages
from rateloom.operators.providers import (
    validate_responses,
    build_envelopes_from_validated,
    union_pair_calls,
)
from rateloom.operators.skew import salted_join
from rateloom.operators.watchlists import count_expected_calls, join_to_polls
from rateloom.schema import MESSAGE_SCHEMA, PAIR, PAIR_SCHEMA, RATES_BY_BASE
from rateloom.sources.landed import BATCH_BYTES, read_table, stream_table
from rateloom.sources.parquet_table import ParquetTable
from rateloom.sources.storage import (
    SharedPath,
    empty_dataframe,
    scratch_tables,
    unique_name,
)
from rateloom.sources.topics import Topics
from rateloom.streaming.subscription import start_stream

_PAYLOAD_COLUMNS = ("rate", "quotes", "prices")
_RESPONSE_SCHEMA = (
    f"poll_id BIGINT, source STRING, {PAIR_SCHEMA}, fetched_at TIMESTAMP, landed ARRAY<INT>, "
    f"seq INT, rate DOUBLE, quotes MAP<STRING, DOUBLE>, prices {RATES_BY_BASE}"
)
_POLL_SCHEMA = "poll_id BIGINT, first_micros BIGINT, last_micros BIGINT"
_OPEN_POLL_SCHEMA = f"{_POLL_SCHEMA}, complete BOOLEAN"
_SENT_SCHEMA = (
    "poll_id BIGINT, source STRING, revision INT, digest STRING, message_id BIGINT"
)
_OUTBOX_SCHEMA = f"{_SENT_SCHEMA}, topic STRING, value BINARY"
_MICROS_PER_SECOND = 1_000_000

# Assign poll id ranges round-robin to a fixed number of partitions, so a batch reads only a few of them.
_POLL_PARTITION_EXPR = "pmod(poll_id div 100000, 256)"


@dataclass(frozen=True)
class CloseWhenComplete:
    """Publish a poll once all calls expected by its watchlist have arrived and ``settle_seconds`` have passed.

    Other polls stay open until the end of the input. If a late call changes a published envelope, a new revision of
    that envelope is appended, so the latest revisions are independent of arrival order.
    """

    settle_seconds: int = 10 * MINUTE


@dataclass(frozen=True)
class AtDeadline:
    """Close a poll ``seconds`` after its first call, complete or not, and drop calls fetched after the deadline.

    Envelopes are never revised. Calls must arrive in fetch order.
    """

    seconds: int = 10 * MINUTE


CLOSE_WHEN_COMPLETE = CloseWhenComplete()


class EnvelopePublisher:
    """Publishes one message per poll and provider to routed topics as calls arrive in a data directory.

    Polls have no end marker, so the ``closing`` policy determines when their envelopes are published. Progress is
    tracked by a persisted, monotonic event-time clock derived from the calls. Only the latest valid response per
    poll, source and currency pair is retained.

    Published messages are never modified or resent. Messages are staged in an outbox, published under a single load
    id and then recorded in the sent log, so every step is safe to retry after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        topics: Topics,
        work_dir: str,
        routing: Routing = SINGLE_TOPIC,
        closing: CloseWhenComplete | AtDeadline = CLOSE_WHEN_COMPLETE,
    ) -> None:
        self.topics, self.routing = topics, routing
        self._spark = spark
        self._data_dir = data_dir
        self._closing = closing
        self._checkpoint = f"{work_dir}/checkpoint"
        self._clock, self._sending = (
            SharedPath(spark, f"{work_dir}/{name}") for name in ("clock", "sending")
        )
        self._open_polls = ParquetTable(
            spark, f"{work_dir}/open_polls", _OPEN_POLL_SCHEMA
        )
        self._outbox = ParquetTable(spark, f"{work_dir}/outbox", _OUTBOX_SCHEMA)
        self._sightings, self._answers, self._sent = (
            ParquetTable(
                spark, f"{work_dir}/{name}", schema, expr(_POLL_PARTITION_EXPR), "polls"
            )
            for name, schema in (
                ("sightings", _POLL_SCHEMA),
                ("answers", _RESPONSE_SCHEMA),
                ("sent", _SENT_SCHEMA),
            )
        )

    def start(
        self, interval: str | None = None, batch_bytes: int | None = BATCH_BYTES
    ) -> StreamingQuery:
        """Stream calls from the last checkpoint. Without an ``interval``, stop after processing all available data."""
        responses, pair_calls = (
            stream_table(self._spark, self._data_dir, name, batch_bytes)
            for name in ("provider_responses", "pair_rate_calls")
        )
        calls = responses.unionByName(pair_calls, allowMissingColumns=True)
        return start_stream(
            calls, lambda batch, _: self._take_in(batch), self._checkpoint, interval
        )

    def finish(self) -> None:
        """Publish all remaining open polls. Call this once no more calls will arrive."""
        self._open_polls.recover()
        self._publish(self._open_polls.read())
        self._open_polls.replace(empty_dataframe(self._spark, _OPEN_POLL_SCHEMA))

    def read(self) -> DataFrame:
        """Return the latest revision of each envelope with its ``poll_id``. Topics must preserve message ids."""
        latest = (
            self._sent.read()
            .groupBy("poll_id", "source")
            .agg(max_by("message_id", "revision").alias("id"))
        )
        has_sent = self._sent.exists()
        messages = (
            self.topics.read(*self.routing.topics)
            if has_sent
            else empty_dataframe(self._spark, MESSAGE_SCHEMA)
        )
        return messages.join(
            latest.select(col("id").alias("message_id"), "poll_id"), "message_id"
        )

    def _take_in(self, calls: DataFrame) -> None:
        """Store a micro-batch's responses, publish due polls, and only then remove them from the open polls table."""
        micros = unix_micros("fetched_at")
        is_pair_call = isnull("source").alias("is_pair_call")
        times = calls.select(
            "poll_id",
            is_pair_call,
            micros.alias("first_micros"),
            micros.alias("last_micros"),
        )
        with scratch_tables(self._spark) as materialize:
            time_ranges = materialize(
                times.groupBy("poll_id", "is_pair_call").agg(*_time_range_aggregates())
            )
            now = self._advance_clock(time_ranges)
            self._answers.append(
                _get_latest_responses(self._in_time(calls, time_ranges))
            )
            self._open_polls.recover()
            combined = self._open_polls.read().unionByName(
                self._with_completeness(time_ranges.drop("is_pair_call"))
            )
            polls = materialize(
                combined.groupBy("poll_id").agg(
                    *_time_range_aggregates(), bool_or("complete").alias("complete")
                )
            )
            self._publish(polls.filter(self._is_due(now)))
            self._open_polls.replace(polls.filter(~self._is_due(now)))

    def _advance_clock(self, time_ranges: DataFrame) -> int:
        """Advance the clock to the slower stream's latest event time, ignoring polls with future timestamps."""
        valid_ranges = time_ranges.filter(
            col("last_micros") <= int(time.time() * _MICROS_PER_SECOND)
        )
        max_event_times = [
            micros
            for _, micros in valid_ranges.groupBy("is_pair_call")
            .max("last_micros")
            .collect()
        ]
        now = max(int(self._clock.read_text() or 0), min(max_event_times, default=0))
        self._clock.write_text(str(now))
        return now

    def _in_time(self, calls: DataFrame, time_ranges: DataFrame) -> DataFrame:
        if isinstance(self._closing, CloseWhenComplete):
            return calls
        self._sightings.append(time_ranges)
        poll_ranges = (
            self._sightings.read_beside(time_ranges)
            .join(time_ranges, "poll_id", "semi")
            .groupBy("poll_id")
            .agg(*_time_range_aggregates())
        )
        deadline = col("first_micros") + self._closing.seconds * _MICROS_PER_SECOND
        on_time_calls = salted_join(calls, poll_ranges, ["poll_id"]).filter(
            unix_micros("fetched_at") <= deadline
        )
        return on_time_calls.select(*calls.columns)

    def _is_due(self, now: int) -> Column:
        if isinstance(self._closing, AtDeadline):
            return (
                col("first_micros") + self._closing.seconds * _MICROS_PER_SECOND < now
            )
        return col("complete") & (
            col("last_micros") + self._closing.settle_seconds * _MICROS_PER_SECOND
            <= now
        )

    def _with_completeness(self, polls: DataFrame) -> DataFrame:
        """Flag polls as ``complete`` if all expected calls have arrived. Always false under ``AtDeadline``."""
        if isinstance(self._closing, AtDeadline):
            return polls.withColumn("complete", lit(False))
        responses = self._answers.read_beside(polls).join(polls, "poll_id", "semi")
        calls = responses.select("poll_id", "source", explode("landed")).distinct()
        received = calls.groupBy("poll_id", "source").count()
        poll_metadata = self._static("polls").join(polls, "poll_id", "semi")
        expected = join_to_polls(
            poll_metadata, count_expected_calls(self._static("watchlists"))
        )
        is_complete = every(zeroifnull("count") >= col("n_expected")).alias("complete")
        completeness = (
            expected.join(received, ["poll_id", "source"], "left")
            .groupBy("poll_id")
            .agg(is_complete)
        )
        return polls.join(completeness, "poll_id", "left").fillna({"complete": False})

    def _publish(self, due_polls: DataFrame) -> None:
        """Publish due polls. Filter responses by id range to avoid a shuffle; join only the envelopes on exact id."""
        self._send_outbox()
        min_poll_id, max_poll_id = due_polls.agg(
            F.min("poll_id"), F.max("poll_id")
        ).first()
        if min_poll_id is None:
            return
        in_range = col("poll_id").between(min_poll_id, max_poll_id)
        responses = (
            self._answers.read_beside(due_polls)
            .filter(in_range)
            .withColumn("reason", lit(None).cast("string"))
        )
        envelopes = build_envelopes_from_validated(
            responses,
            self._static("polls").filter(in_range),
            self._static("watchlists"),
        )
        messages = to_messages(
            envelopes.join(due_polls, "poll_id", "semi"),
            self.routing,
            keep=["poll_id", "source"],
        )
        self._outbox.replace(
            self._unsent(messages, self._sent.read_beside(due_polls).filter(in_range))
        )
        self._sending.write_text(unique_name("envelopes"))
        self._send_outbox()

    def _unsent(self, messages: DataFrame, sent: DataFrame) -> DataFrame:
        latest = sent.groupBy("poll_id", "source").agg(
            F.max(struct("revision", "digest")).alias("latest")
        )
        joined = messages.withColumn("digest", sha2("value", 256)).join(
            latest, ["poll_id", "source"], "left"
        )
        is_revision = (col("digest") != col("latest.digest")) & isinstance(
            self._closing, CloseWhenComplete
        )
        unsent = joined.filter(isnull("latest") | is_revision)
        versioned = unsent.withColumn("revision", zeroifnull("latest.revision") + 1)
        return versioned.withColumn(
            "message_id", xxhash64("poll_id", "source", "revision")
        )

    def _send_outbox(self) -> None:
        if load_id := self._sending.read_text():
            self.topics.publish(self._outbox.read(), load_id)
            self._sent.append(self._outbox.read())
            self._sending.write_text("")

    def _static(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)


def _time_range_aggregates() -> tuple[Column, Column]:
    return F.min("first_micros").alias("first_micros"), F.max("last_micros").alias(
        "last_micros"
    )


def _get_latest_responses(calls: DataFrame) -> DataFrame:
    """Return the last fetch time, received sequence numbers and latest valid payload per poll, source and pair."""
    pair_calls = calls.filter(isnull("source")).drop("body")
    validated = union_pair_calls(validate_responses(calls), pair_calls)
    valid_seq = when(isnull("reason"), col("seq"))
    return validated.groupBy("poll_id", "source", *PAIR).agg(
        F.max("fetched_at").alias("fetched_at"),
        collect_set("seq").alias("landed"),
        F.max(valid_seq).alias("seq"),
        *(max_by(column, valid_seq).alias(column) for column in _PAYLOAD_COLUMNS),
    )
