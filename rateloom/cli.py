"""Command-line interface. Job inputs and outputs are passed as options; Spark settings come from the Spark config."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from rateloom.jobs import models, publishing, rollups, upkeep
from rateloom.jobs.end_to_end import run_end_to_end, run_live
from rateloom.operators.checks import ACCEPTED_BASES, staged_row_checks
from rateloom.operators.envelopes import Routing
from rateloom.operators.load_quality import distinct_growth
from rateloom.operators.staging import loaded_between, to_staged_rates
from rateloom.plans.catalog import PLANS
from rateloom.plans.workspace import landed_calls
from rateloom.schema import CURRENCY_TOPIC
from rateloom.session import build_session
from rateloom.sources.database import DatabaseTable, get_configured_database
from rateloom.sources.landed import BATCH_BYTES, read_raw_rates, read_table
from rateloom.sources.raw_table import RawTable
from rateloom.sources.topics import FolderTopics, KafkaTopics, Topics
from rateloom.streaming.alerts import JumpAlerts
from rateloom.streaming.ingest import ingest_keyed_rates, ingest_rates, quarantine_table
from rateloom.streaming.market import LatestRates, ProviderDivergence, SlidingStats
from rateloom.streaming.monitoring import CheckCounts, FeedSessions
from rateloom.streaming.publishing import (
    CLOSE_WHEN_COMPLETE,
    AtDeadline,
    EnvelopePublisher,
)
from rateloom.streaming.subscription import Subscription
from rateloom.suites import build_model_suite, read_suite, load_builtin_suite

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], int | None]

_KAFKA_PREFIX = "kafka://"

_LIVE_JOBS = {
    "latest": LatestRates,
    "sliding": SlidingStats,
    "divergence": ProviderDivergence,
    "jumps": JumpAlerts,
    "sessions": FeedSessions,
    "counts": CheckCounts,
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "plan": {
        "choices": sorted(PLANS),
        "metavar": "PLAN",
        "help": "one of: %(choices)s",
    },
    "summary": {"choices": sorted(_LIVE_JOBS)},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder to write to"},
    "--save": {
        "help": "new folder for the whole result; without it the first rows are shown"
    },
    "--topics": {
        "required": True,
        "help": f"{_KAFKA_PREFIX}host:port, or a folder with one subfolder per topic",
    },
    "--kafka-option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "most bytes of files that a micro-batch takes",
    },
    "--topic": {
        "default": CURRENCY_TOPIC,
        "help": "topic to read, or to write to where no route applies",
    },
    "--route": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("SOURCE", "TOPIC"),
    },
    "--rejected": {"help": "folder for the report of failed calls"},
    "--close-after": {
        "type": int,
        "help": "close a poll so many seconds after its first call, complete or not",
    },
    "--more-to-come": {
        "action": "store_true",
        "help": "leave open polls open when the landed calls run dry",
    },
    "--checkpoint": {
        "required": True,
        "help": "shared folder in which the stream saves its progress",
    },
    "--starting": {
        "choices": ["earliest", "latest"],
        "default": "earliest",
        "help": "where a first start begins",
    },
    "--interval": {
        "help": "keep running with this trigger, such as '1 minute'; without it, catch up and end"
    },
    "--namespace": {"default": "rate", "help": "namespace of the raw table"},
    "--table": {"default": "exchange_rates", "help": "name of the raw table"},
    "--warehouse": {"help": "folder of the namespace; by default the catalog chooses"},
    "--database": {
        "action": "store_true",
        "help": "use the database in spark.rateloom.jdbc.url, not the catalog",
    },
    "--quarantine": {"help": "folder for faulty messages"},
    "--keyed": {"required": True, "help": "folder of the hash-keyed table"},
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the hash-keyed table from all raw rows",
    },
    "--lookback-seconds": {
        "type": int,
        "help": "also reload this span before the newest stored row",
    },
    "--accepted-bases": {"nargs": "+", "default": ACCEPTED_BASES, "metavar": "CODE"},
    "--suite": {"help": "TOML file with the checks to run in place of the usual ones"},
    "--loaded-since": {
        "type": _instant,
        "help": "start of the previous run, in UTC unless an offset is given",
    },
    "--first-day": {"type": date.fromisoformat, "help": "first load day to summarize"},
}

_COMMANDS: dict[Command, Sequence[str]] = {}
_TOPIC_OPTIONS = ("--topics", "--kafka-option", "--batch-bytes", "--topic")
_SUBSCRIPTION_OPTIONS = (*_TOPIC_OPTIONS, "--checkpoint", "--starting", "--interval")
_RAW_TABLE_OPTIONS = ("--namespace", "--table", "--warehouse")
_PUBLISH_OPTIONS = ("--data", *_TOPIC_OPTIONS, "--route")
_LIVE_PUBLISH_OPTIONS = (
    *_PUBLISH_OPTIONS,
    "--checkpoint",
    "--interval",
    "--close-after",
    "--more-to-come",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="rateloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rateloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"rateloom {options.command.__name__}"
    )
    return options.command(spark, options) or 0


def _command(*option_names: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = option_names
        return command

    return register


@_command("plan", "--data", "--save")
def report(spark: SparkSession, options: Options) -> None:
    """Run a named plan over a data folder."""
    result_df = PLANS[options.plan](spark, options.data)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


@_command(*_PUBLISH_OPTIONS, "--rejected")
def publish(spark: SparkSession, options: Options) -> None:
    """Publish one message per poll and provider from the landed calls."""
    landed = landed_calls(spark, options.data)
    publishing.publish_envelopes(
        landed, _build_topics(spark, options), _build_routing(options), options.rejected
    )


@_command(*_LIVE_PUBLISH_OPTIONS)
def publish_live(spark: SparkSession, options: Options) -> None:
    """Stream landed calls and publish their messages as they arrive."""
    publisher = _build_publisher(spark, options)
    publisher.start(options.interval, options.batch_bytes).awaitTermination()
    if not options.more_to_come:
        publisher.finish()


@_command(*_LIVE_PUBLISH_OPTIONS, *_RAW_TABLE_OPTIONS)
def collect_live(spark: SparkSession, options: Options) -> None:
    """Publish landed calls as they arrive while ingesting all routed topics into the raw table."""
    publisher = _build_publisher(spark, options)
    raw_table = _get_raw_table(spark, options)
    checkpoint_path = f"{options.checkpoint}/subscriber"
    run_live(
        publisher,
        checkpoint_path,
        raw_table,
        options.interval,
        not options.more_to_come,
        options.batch_bytes,
    )


@_command(*_PUBLISH_OPTIONS)
def reroute(spark: SparkSession, options: Options) -> None:
    """Republish each archived message to its provider's topic."""
    publishing.reroute(
        read_table(spark, options.data, "rate_messages"),
        _build_topics(spark, options),
        _build_routing(options),
    )


@_command(*_PUBLISH_OPTIONS)
def replay(spark: SparkSession, options: Options) -> None:
    """Replay stored rates as messages to bootstrap a new consumer."""
    publishing.replay_history(
        read_raw_rates(spark, options.data),
        _build_topics(spark, options),
        _build_routing(options),
    )


@_command(*_SUBSCRIPTION_OPTIONS, *_RAW_TABLE_OPTIONS, "--database", "--quarantine")
def ingest(spark: SparkSession, options: Options) -> None:
    """Stream a topic's rates into the raw table."""
    sink = (
        _get_database_table(spark, options)
        if options.database
        else _get_raw_table(spark, options)
    )
    quarantine = (
        quarantine_table(spark, options.quarantine) if options.quarantine else None
    )
    ingest_rates(
        _build_subscription(spark, options), sink, quarantine
    ).awaitTermination()


@_command(*_SUBSCRIPTION_OPTIONS, "--keyed")
def ingest_keyed(spark: SparkSession, options: Options) -> None:
    """Stream a topic's rates directly into the hash-keyed table, deduplicating by key."""
    ingest_keyed_rates(
        _build_subscription(spark, options), models.keyed_table(spark, options.keyed)
    ).awaitTermination()


@_command("summary", *_SUBSCRIPTION_OPTIONS, "--output")
def watch(spark: SparkSession, options: Options) -> None:
    """Maintain a streaming summary of a topic."""
    _LIVE_JOBS[options.summary](spark, options.output).start(
        _build_subscription(spark, options)
    ).awaitTermination()


@_command(
    *_RAW_TABLE_OPTIONS,
    "--database",
    "--keyed",
    "--full-refresh",
    "--lookback-seconds",
    "--accepted-bases",
    "--suite",
)
def build(spark: SparkSession, options: Options) -> int:
    """Build and validate the staging view and the hash-keyed table. Exits with 1 if any check fails."""
    if options.database:
        _get_database_table(spark, options).read().createOrReplaceTempView(
            options.table
        )
        raw_table_name = options.table
        view_name = models.STAGING_VIEW
    else:
        raw_table_name = _get_raw_table(spark, options).name
        view_name = f"{options.namespace}.{models.STAGING_VIEW}"
    check_report = models.build_and_check_models(
        spark,
        raw_table_name,
        view_name,
        models.keyed_table(spark, options.keyed),
        full_refresh=options.full_refresh,
        lookback_seconds=options.lookback_seconds,
        suite=(
            read_suite(spark, options.suite)
            if options.suite
            else build_model_suite(options.accepted_bases)
        ),
    )
    return _to_exit_code(check_report)


@_command("--data", "--suite")
def check(spark: SparkSession, options: Options) -> int:
    """Validate the tables in a data folder (the landed calls by default). Exits with 1 if any check fails."""
    suite = (
        read_suite(spark, options.suite)
        if options.suite
        else load_builtin_suite("landed_calls")
    )
    return _to_exit_code(
        models.run_checks(suite, lambda name: read_table(spark, options.data, name))
    )


@_command(
    "--data",
    "--route",
    *_SUBSCRIPTION_OPTIONS,
    *_RAW_TABLE_OPTIONS,
    "--keyed",
    "--output",
)
def run_all(spark: SparkSession, options: Options) -> int:
    """Run the publish, ingest, build and check steps end to end. Exits with 1 if any check fails."""
    landed = landed_calls(spark, options.data)
    keyed_table = models.keyed_table(spark, options.keyed)
    subscription = _build_subscription(spark, options)
    raw_table = _get_raw_table(spark, options)
    return _to_exit_code(
        run_end_to_end(
            landed,
            subscription,
            raw_table,
            keyed_table,
            options.output,
            _build_routing(options),
        )
    )


@_command(*_TOPIC_OPTIONS, *_RAW_TABLE_OPTIONS)
def backfill(spark: SparkSession, options: Options) -> None:
    """Backfill missing rates into the raw table from a topic or its archive."""
    inserted_df = upkeep.backfill(
        _build_topics(spark, options).read(options.topic),
        _get_raw_table(spark, options),
    )
    print(f"Inserted {inserted_df.count()} rates")


@_command(*_RAW_TABLE_OPTIONS, "--accepted-bases", "--output")
def gate(spark: SparkSession, options: Options) -> None:
    """Split the staged rows into clean and quarantine tables."""
    staged_df = to_staged_rates(_get_raw_table(spark, options).read())
    upkeep.gate(staged_df, staged_row_checks(options.accepted_bases), options.output)


@_command("--namespace", "--table", "--output")
def export(spark: SparkSession, options: Options) -> None:
    """Export the raw table from the database, partitioned by day."""
    upkeep.export_by_day(_get_database_table(spark, options), options.output)


@_command("--data", "--output")
def compact(spark: SparkSession, options: Options) -> None:
    """Deduplicate the raw rates and write the result."""
    upkeep.compact(read_raw_rates(spark, options.data), options.output)


@_command("--data", "--output", "--loaded-since")
def correct(spark: SparkSession, options: Options) -> None:
    """Upsert raw rates into a table, replacing earlier rates with their corrections."""
    batch_df = loaded_between(
        read_raw_rates(spark, options.data), options.loaded_since, None
    )
    upkeep.merge_corrections(batch_df, upkeep.corrected_table(spark, options.output))


@_command("--data", "--output", "--loaded-since")
def candles(spark: SparkSession, options: Options) -> None:
    """Build or refresh the hourly candles."""
    table = rollups.get_candle_table(spark, options.output)
    rollups.refresh_candles(
        read_raw_rates(spark, options.data), table, options.loaded_since
    )


@_command("--data", "--output", "--first-day")
def growth(spark: SparkSession, options: Options) -> None:
    """Update the daily sketches and show the estimated number of distinct rates."""
    table = rollups.get_sketch_table(spark, options.output)
    rollups.refresh_sketches(
        read_raw_rates(spark, options.data), table, options.first_day
    )
    distinct_growth(table.read()).orderBy("load_day", ascending=False).show()


def _build_topics(spark: SparkSession, options: Options) -> Topics:
    if options.topics.startswith(_KAFKA_PREFIX):
        return KafkaTopics(
            spark,
            options.topics.removeprefix(_KAFKA_PREFIX),
            dict(options.kafka_option),
        )
    return FolderTopics(spark, options.topics, options.batch_bytes)


def _build_publisher(spark: SparkSession, options: Options) -> EnvelopePublisher:
    close_policy = (
        CLOSE_WHEN_COMPLETE
        if options.close_after is None
        else AtDeadline(options.close_after)
    )
    topics = _build_topics(spark, options)
    return EnvelopePublisher(
        spark,
        options.data,
        topics,
        options.checkpoint,
        _build_routing(options),
        close_policy,
    )


def _build_routing(options: Options) -> Routing:
    return Routing(dict(options.route), options.topic)


def _build_subscription(spark: SparkSession, options: Options) -> Subscription:
    return Subscription(
        _build_topics(spark, options),
        options.checkpoint,
        options.topic,
        options.starting,
        options.interval,
    )


def _get_raw_table(spark: SparkSession, options: Options) -> RawTable:
    table = RawTable(spark, options.namespace, options.table, options.warehouse)
    table.create()
    return table


def _get_database_table(spark: SparkSession, options: Options) -> DatabaseTable:
    return DatabaseTable(
        spark, get_configured_database(spark), options.namespace, options.table
    )


def _to_exit_code(check_report: models.CheckReport) -> int:
    check_report.results.orderBy("model", "column_name", "check_name").show(
        truncate=False
    )
    return 0 if check_report.passed else 1
