"""Tests for Parquet merges, the database table, topics and shared storage."""

import math
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    nullif,
    raise_error,
    spark_partition_id,
)
from rateloom.sources import storage
from rateloom.sources.database import (
    Database,
    DatabaseTable,
    configured_database,
    create_embedded_database,
)
from rateloom.sources.parquet_table import ParquetTable
from rateloom.sources.topics import BATCH_MESSAGES, FolderTopics, KafkaTopics
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_messages_df,
    collect_rows,
    session_settings,
)

SCHEMA = "id INT, text STRING"
KAFKA_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture(params=["partitioned", "plain"])
def table(request, spark, tmp_path):
    partition_expr = (
        nullif(floor(col("id") / 10), lit(0))
        if request.param == "partitioned"
        else None
    )
    parquet_table = ParquetTable(
        spark, str(tmp_path / "table"), SCHEMA, partition_expr, "tens"
    )
    parquet_table.replace(
        make_df(
            spark,
            [(1, "old"), (2, "old"), (11, "old"), (12, "old"), (21, "old")],
            SCHEMA,
        )
    )
    return parquet_table


@pytest.fixture
def database_table(spark):
    db_table = DatabaseTable(spark, create_embedded_database(spark))
    db_table.create()
    return db_table


def inject_overwrite_failure(patch, spark, table):
    """Patch the Parquet writer so the next write to the table path loses rows and then fails."""
    writer_cls = type(spark.range(0).write)
    original_write = writer_cls.parquet

    def write_partially_then_crash(self, path, **options):
        original_write(self, path, **options)
        if path == table.path:
            partial_writer = make_df(
                spark, [(11, "half written", 1)], f"{SCHEMA}, tens INT"
            ).write
            partial_writer = partial_writer.option("partitionOverwriteMode", "dynamic")
            original_write(
                partial_writer,
                path,
                mode="overwrite",
                partitionBy=None if table.partition is None else "tens",
            )
            raise SimulatedCrash

    patch.setattr(writer_cls, "parquet", write_partially_then_crash)


def test_interrupted_upsert_completes_on_retry(spark, table, monkeypatch):
    batch_df = make_df(
        spark, [(1, "new"), (11, "new"), (11, "newer"), (31, "new")], SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_overwrite_failure(patch, spark, table)
        table.upsert(batch_df, ["id"])
    table.upsert(batch_df, ["id"])
    assert_same_rows(
        table.read(), [*collect_rows(batch_df), (2, "old"), (12, "old"), (21, "old")]
    )


def test_interrupted_associative_merge_recovers_from_staged_rows(
    spark, table, monkeypatch
):
    def merge_max_text(existing_df, incoming_df):
        return (
            existing_df.unionByName(incoming_df)
            .groupBy("id")
            .agg(F.max("text").alias("text"))
        )

    batch_df = make_df(
        spark,
        [(1, "young"), (11, "young"), (11, "younger"), (12, "ancient"), (31, "young")],
        SCHEMA,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_overwrite_failure(patch, spark, table)
        table.merge(batch_df, merge_max_text, associative=True)
    table.recover()
    assert_same_rows(
        table.read(),
        [
            (1, "young"),
            (2, "old"),
            (11, "younger"),
            (12, "old"),
            (21, "old"),
            (31, "young"),
        ],
    )


def test_interrupted_append_recovers_without_duplicates(spark, table, monkeypatch):
    original_rows = collect_rows(table.read())
    new_rows = [(3, "new"), (13, "new"), (33, "new"), (43, "new")]
    original_children = storage.SharedPath.children

    def crash_after_one_file(folder):
        yield max(original_children(folder))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage.SharedPath, "children", crash_after_one_file)
        table.append(make_df(spark, new_rows, SCHEMA))
    assert (
        len(original_rows) < table.read().count() < len(original_rows) + len(new_rows)
    )
    table.insert_missing(make_df(spark, new_rows, SCHEMA), ["id"])
    assert_same_rows(table.read(), original_rows + new_rows)


def test_failed_replace_preserves_existing_rows(spark, table):
    original_rows = collect_rows(table.read())
    with pytest.raises(PySparkException, match="lost task"):
        table.replace(
            make_df(spark, [(1, "new")], SCHEMA).filter(
                raise_error(lit("lost task")).isNull()
            )
        )
    assert_same_rows(table.read(), original_rows)
    table.insert_missing(make_df(spark, [(1, "new"), (3, "new")], SCHEMA), ["id"])
    assert_same_rows(table.read(), [*original_rows, (3, "new")])


def test_replace_interrupted_during_overwrite_completes_on_next_write(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_overwrite_failure(patch, spark, table)
        table.replace(make_df(spark, [(1, "new")], SCHEMA))
    table.append(make_df(spark, [(2, "newer")], SCHEMA))
    assert_same_rows(table.read(), [(1, "new"), (2, "newer")])


def test_replace_ignores_session_partition_overwrite_mode(spark, table):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.replace(make_df(spark, [(11, "new")], SCHEMA))
    assert collect_rows(table.read()) == [(11, "new")]


@pytest.mark.parametrize("write", [ParquetTable.replace, ParquetTable.append])
def test_write_rejects_folder_with_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write(
            ParquetTable(spark, str(tmp_path), SCHEMA),
            make_df(spark, [(1, "new")], SCHEMA),
        )
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_merge_cleans_up_staged_files(spark, table, tmp_path):
    table.upsert(make_df(spark, [(11, "new")], SCHEMA), ["id"])
    assert all(file.is_relative_to(table.path) for file in tmp_path.rglob("*.parquet"))


def test_database_append_preserves_values_and_is_idempotent(spark, database_table):
    rows = [
        ("desk ", 2**63 - 1, "€" * 40_000, "", 1e-300),
        (None,) * 5,
        *[("desk", -(2**63), "usd", "EUR", -0.5)] * 2,
    ]
    database_table.create()
    for _ in range(2):
        database_table.append(
            make_df(spark, [*rows, ("desk", 1, "USD", "EUR", math.nan)]),
            "it's one load",
        )
    assert_same_rows(database_table.read(), [*rows, ("desk", 1, "USD", "EUR", None)])
    assert database_table.read().filter(col("source") == "desk").count() == 3


def test_database_round_trips_infinite_and_subnormal_rates(spark, database_table):
    rows = [
        ("desk", 1, "USD", "EUR", rate)
        for rate in (math.inf, math.inf, -math.inf, 5e-324, None, 0.9)
    ]
    for _ in range(2):
        database_table.append(make_df(spark, rows), "load")
    assert_same_rows(database_table.read(), rows)


def test_repeated_task_commit_does_not_duplicate_database_rows(
    spark, database_table, monkeypatch
):
    original_insert = Database.insert
    repeat_counts = iter([2, 1])
    monkeypatch.setattr(
        Database,
        "insert",
        lambda *args: [original_insert(*args) for _ in range(next(repeat_counts))],
    )
    database_table.append(make_df(spark, [("desk", 1, "USD", "EUR", 0.9)]), "load")
    assert database_table.read().count() == 1


def test_outlier_timestamps_do_not_skew_read_partitions(spark, database_table):
    timestamps = [*range(1_700_000_000, 1_700_000_800), 0, 10**15, None]
    database_table.append(
        make_df(
            spark, [("desk", timestamp, "USD", "EUR", 0.9) for timestamp in timestamps]
        ),
        "load",
    )
    partition_sizes = [
        count
        for _, count in collect_rows(
            database_table.read().groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == len(timestamps) and max(partition_sizes) < 110


def test_database_uses_session_settings_and_hides_password_in_repr(spark):
    # The URL and credentials are dummy test values.
    credentials = {"user": "loader", "password": "made-up"}
    settings = {
        "url": "jdbc:postgresql://db.invalid/rates",
        **credentials,
        "maxConnections": "3",
    }
    with session_settings(
        spark,
        {f"spark.rateloom.jdbc.{name}": value for name, value in settings.items()},
    ):
        database = configured_database(spark)
    assert database == Database(settings["url"], credentials, 3)
    assert database.text_type == "TEXT" and "made-up" not in repr(database)


def test_kafka_subscribe_passes_options_and_renames_columns(spark):
    kafka_df = make_df(spark, [("rates", 0, 7, at(1), b"{}")], KAFKA_SCHEMA)
    session = MagicMock()
    reader = session.readStream.format.return_value
    reader.options.return_value.load.return_value = kafka_df
    topics = KafkaTopics(session, "broker.invalid:9092", {"minPartitions": "64"})
    messages_df = topics.subscribe("rates", "latest", "unused")
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "rates",
        "startingOffsets": "latest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": str(BATCH_MESSAGES),
    }
    assert collect_rows(
        messages_df.select("message_id", "topic", "appended_at", "value")
    ) == [(7, "rates", at(1), b"{}")]


def test_kafka_reads_multiple_topics(spark):
    session = MagicMock()
    reader = session.read.format.return_value
    reader.options.return_value.load.return_value = make_df(
        spark, [("b", 1, 7, at(1), b"{}")], KAFKA_SCHEMA
    )
    assert collect_rows(KafkaTopics(session, "broker.invalid:9092").read("a", "b")) == [
        (2**48 + 7, "b", at(1), b"{}")
    ]
    session.read.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
    }


def test_kafka_publish_writes_topic_and_value_without_key(spark):
    messages_df = MagicMock()
    KafkaTopics(spark, "broker.invalid:9092", {"kafka.acks": "all"}).publish(
        messages_df
    )
    messages_df.select.assert_called_once_with("topic", "value")
    mock_format = messages_df.select.return_value.write.format
    mock_format.assert_called_once_with("kafka")
    mock_options = mock_format.return_value.options
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.acks": "all",
    }
    mock_options.return_value.save.assert_called_once_with()


def test_folder_topics_publish_is_idempotent_after_crash(spark, tmp_path, monkeypatch):
    topics = FolderTopics(spark, str(tmp_path))
    messages_df = make_messages_df(spark, [b"1", b"2"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            storage.SharedPath, "move_to", MagicMock(side_effect=SimulatedCrash)
        )
        topics.publish(messages_df, "load")
    for _ in range(2):
        topics.publish(messages_df, "load")
    assert_same_rows(topics.read("currency_rates").select("value"), [(b"1",), (b"2",)])


def test_materialized_files_are_cleaned_up_on_error(spark):
    with pytest.raises(SimulatedCrash), storage.materialized(
        spark.range(3)
    ) as materialized_df:
        files = [
            storage.SharedPath(spark, path) for path in materialized_df.inputFiles()
        ]
        assert materialized_df.count() == 3 and all(file.exists() for file in files)
        raise SimulatedCrash
    assert not any(file.exists() for file in files)


def test_checkpoint_result_removes_intermediate_checkpoints(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    result_df = storage.checkpoint_result(
        spark, lambda: storage.checkpoint(spark.range(3)).filter("id > 0")
    )
    assert result_df.count() == 2 and len(list(tmp_path.iterdir())) == 1


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert storage.scratch_folder(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/trial_"
    )


def test_shared_folder_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark_context = MagicMock(master="local[2]", getCheckpointDir=lambda: None)
    folder = storage.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    assert folder.startswith(str(tmp_path))
    spark_context.setCheckpointDir.assert_called_once_with(folder)


@pytest.mark.parametrize("needs_sharing", [storage.shared_folder, configured_database])
def test_cluster_session_does_not_fall_back_to_local_storage(needs_sharing):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="[Ss]et spark"):
        needs_sharing(cluster_session)
