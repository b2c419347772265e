"""Tests for keyed tables, append-only tables, topics and temporary storage."""

import json
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, current_timestamp, desc, lit, raise_error

from tests.support import (
    at,
    get_parquet_mtimes,
    frame,
    make_message,
    get_physical_plan,
    rows,
)
from tillstream.queries.topics import keyed_topic_sink
from tillstream.schemas import (
    ORDER_LINE_WITH_ARRIVAL,
    INT,
    MESSAGE,
    PAGE_EVENT,
    STRING,
    build_schema,
)
from tillstream.session import configured, materialize, workspace, get_shared_dir
from tillstream.sources import folders, kafka, keyed_table
from tillstream.sources.append_table import AppendTable
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.streams import decode_messages
from tillstream.sources.topics import (
    FileTopics,
    open_topics,
    to_outgoing_messages,
    to_forwarded_messages,
)

ROW_SCHEMA = build_schema(day=STRING, id=INT, value=INT)


@pytest.fixture
def given(spark):
    return lambda *records: frame(spark, ROW_SCHEMA, records)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["id"], partition="day")


class TestKeyedTable:
    def test_upsert_replaces_whole_rows_and_preserves_other_partitions(
        self, table, given, tmp_path
    ):
        table.upsert(given(("mon", 1, 10), ("mon", 2, 20), ("tue", 1, 30)))
        tuesday_mtimes = get_parquet_mtimes(tmp_path / "day=tue")
        snapshot_df = table.read()
        for _ in range(2):
            table.upsert(given(("mon", 1, None), ("wed", 3, 40)))
            assert rows(table.read()) == [
                ("mon", 1, None),
                ("mon", 2, 20),
                ("tue", 1, 30),
                ("wed", 3, 40),
            ]
        assert get_parquet_mtimes(tmp_path / "day=tue") == tuesday_mtimes
        assert rows(snapshot_df, "value") == [(10,), (20,), (30,)]
        assert rows(
            table.matching(given(("mon", 2, 0), ("fri", 1, 0)).where("day = 'mon'"))
        ) == [("mon", 2, 20)]

    def test_read_scans_only_requested_partitions(self, table, given, tmp_path):
        table.upsert(given(("mon", 1, 10), ("tue", 1, 30)))
        for path in get_parquet_mtimes(tmp_path / "day=tue"):
            path.write_text("a file damaged on purpose")
        assert rows(table.read(["mon", "sun"])) == [("mon", 1, 10)]
        assert "Exchange" not in get_physical_plan(table.read(["mon"]))
        assert rows(table.read(["sun"])) == []
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            table.read(["tue"]).collect()

    def test_read_raises_until_table_is_created(self, table):
        with pytest.raises(FileNotFoundError):
            table.read()
        assert rows(table.create().read()) == []

    def test_path_unsafe_partition_values_round_trip(self, table, given):
        records = [
            (day, 1, 1)
            for day in (
                None,
                "",
                "../up",
                "007",
                "__HIVE_DEFAULT_PARTITION__",
                "x" * 300,
                "六月",
            )
        ]
        table.upsert(given(*records))
        table.upsert(given(*records))
        assert rows(table.read()) == records
        assert rows(table.read([None, "六月"]), "day") == [(None,), ("六月",)]

    def test_failed_upsert_preserves_existing_rows(self, table, given):
        table.upsert(given(("mon", 1, 10)))
        with pytest.raises(PySparkException):
            table.upsert(
                given(("mon", 1, 0))
                .repartition(2)
                .withColumn("value", raise_error("on purpose"))
            )
        assert rows(table.read()) == [("mon", 1, 10)]

    def test_upsert_interrupted_between_partitions_can_be_retried(
        self, table, given, monkeypatch
    ):
        table.upsert(given(("mon", 1, 1), ("tue", 1, 1), ("tue", 2, 1)))
        original_rename = folders.rename

        def fail_on_tuesday(spark, source, target):
            if "day=tue" in target:
                raise OSError("on purpose")
            original_rename(spark, source, target)

        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(folders, "rename", fail_on_tuesday)
            table.upsert(given(("mon", 1, 2), ("tue", 1, 2)))
        assert rows(table.read(["tue"])) == [("tue", 1, 1), ("tue", 2, 1)]
        table.upsert(given(("mon", 1, 2), ("tue", 1, 2)))
        assert rows(table.read()) == [("mon", 1, 2), ("tue", 1, 2), ("tue", 2, 1)]

    def test_replace_partitions_overwrites_only_matching_partitions(self, table, given):
        table.upsert(given(("mon", 1, 1), ("mon", 2, 1), ("tue", 1, 1)))
        table.replace_partitions(given(("mon", 3, 2)))
        assert rows(table.read()) == [("mon", 3, 2), ("tue", 1, 1)]

    def test_snapshot_remains_readable_after_compaction(
        self, table, given, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
        table.upsert(given(("mon", 1, 0)))
        snapshot_df = table.read()
        for value in range(1, 6):
            table.upsert(given(("mon", 1, value)))
        assert (rows(snapshot_df), rows(table.read())) == (
            [("mon", 1, 0)],
            [("mon", 1, 5)],
        )

    def test_compaction_preserves_rows_and_previous_run_files(
        self, spark, given, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
        monkeypatch.setattr(keyed_table, "READ_GRACE_SECONDS", 0)

        def open_table():
            return KeyedTable(
                spark,
                str(tmp_path),
                ROW_SCHEMA,
                ["id"],
                partition="day",
                prefer=[desc("value")],
            )

        open_table().upsert(given(("mon", 0, 50)), deleted=lit(True))
        previous_run_mtimes = get_parquet_mtimes(tmp_path)
        table = open_table()
        for value in range(1, 10):
            table.upsert(
                given(("mon", 0, value), ("mon", 1, -value), ("mon", 2, value))
            )
        assert rows(table.read()) == [("mon", 1, -1), ("mon", 2, 9)]
        assert len(table.read().inputFiles()) == 2
        assert len(get_parquet_mtimes(tmp_path)) <= 5
        assert previous_run_mtimes.items() <= get_parquet_mtimes(tmp_path).items()

        table.compact()
        assert len(table.read().inputFiles()) == 1
        assert rows(table.read()) == [("mon", 1, -1), ("mon", 2, 9)]


def test_append_is_idempotent_per_batch_id(spark, given, tmp_path):
    table = AppendTable(spark, str(tmp_path), ROW_SCHEMA).create()
    assert rows(table.read()) == []
    table.seal("empty")
    for batch_id in ("first", "first", "second", "empty"):
        table.append(given(("mon", 1, 1)), batch_id)
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="value"):
        table.append(given().drop("value"), "third")


class TestTopics:
    @pytest.mark.usefixtures("tiny_pieces")
    def test_keyed_page_views_round_trip_in_order(self, spark, odd_shop):
        source_rows = odd_shop.rows(
            f"SELECT DISTINCT log_id, {', '.join(PAGE_EVENT.names)} FROM page_log"
        )
        events_by_id = {
            log_id: dict(zip(PAGE_EVENT.names, values))
            for log_id, *values in source_rows
        }
        messages = (
            keyed_topic_sink(spark, odd_shop.path)
            .orderBy("partition_id", "msg_offset")
            .collect()
        )
        assert sorted(m.log_id for m in messages) == sorted(events_by_id)
        offsets_by_partition = defaultdict(list)
        entries_by_key = defaultdict(list)
        for m in messages:
            event = events_by_id[m.log_id]
            assert json.loads(m.payload) == {
                name: value for name, value in event.items() if value is not None
            }
            assert m.msg_key == event["mid"]
            assert all(
                m[name] == event[name] for name in ("page_id", "page_item", "ts")
            )
            offsets_by_partition[m.partition_id].append(m.msg_offset)
            entries_by_key[m.msg_key].append((m.log_id, m.partition_id))
        assert sorted(offsets_by_partition) == [0, 1, 2, 3]
        assert all(
            offsets == list(range(len(offsets)))
            for offsets in offsets_by_partition.values()
        )
        assert len({partition for _, partition in entries_by_key.pop(None)}) == 4
        assert all(
            entries == sorted(entries)
            and len({partition for _, partition in entries}) == 1
            for entries in entries_by_key.values()
        )

    def test_offsets_continue_across_batches_and_retries_are_idempotent(
        self, spark, given, tmp_path
    ):
        topics = FileTopics(spark, str(tmp_path), partitions=3)
        for batch_id, ids in (("first", (2, 1)), ("first", (2, 1)), ("second", (3,))):
            topics.publish(
                to_outgoing_messages(
                    given(*(("key", i, 0) for i in ids)),
                    "news",
                    ["id"],
                    "id",
                    key="day",
                ),
                batch_id,
            )
        assert rows(topics.read("news"), "msg_offset", "payload") == [
            (0, '{"id":1}'),
            (1, '{"id":2}'),
            (2, '{"id":3}'),
        ]

    def test_publish_does_not_read_existing_messages(self, spark, given, tmp_path):
        topics = FileTopics(spark, str(tmp_path), partitions=1)
        topics.publish(
            to_outgoing_messages(given(("key", 1, 0)), "news", ["id"], "id"), "first"
        )
        [first_file] = get_parquet_mtimes(tmp_path / "topic=news")
        original_bytes = first_file.read_bytes()
        first_file.write_text("a file damaged on purpose")
        topics.publish(
            to_outgoing_messages(given(("key", 2, 0)), "news", ["id"], "id"), "second"
        )
        topics.publish(to_outgoing_messages(given(), "news", ["id"], "id"), "empty")
        first_file.write_bytes(original_bytes)
        assert rows(topics.read("news"), "msg_offset", "sequence") == [(0, 1), (1, 2)]

    def test_messages_are_decoded_by_field_name(self, spark):
        messages_df = frame(
            spark,
            MESSAGE,
            [
                make_message(
                    0, {"id": "5", "order_price": 1.5, "sku_name": 7, "other": 1}
                )
            ],
        )
        lines_df = decode_messages(messages_df, ORDER_LINE_WITH_ARRIVAL)
        assert lines_df.columns == ORDER_LINE_WITH_ARRIVAL.names
        assert rows(lines_df, "id", "order_id", "order_price", "sku_name") == [
            (5, None, 1.5, "7")
        ]

    def test_kafka_options_and_record_conversion(self, spark, given):
        options = kafka.build_reader_options("kafka://a:9092,b:9092/logs", {0: 5, 1: 0})
        assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
            "a:9092,b:9092",
            "logs",
        )
        assert json.loads(options["startingOffsets"]) == {"logs": {"0": 5, "1": 0}}
        assert (
            kafka.build_reader_options("kafka://a:9092/logs")["startingOffsets"]
            == "latest"
        )
        custom_options = kafka.build_reader_options(
            "kafka://a:9092/logs?startingOffsets=earliest&kafka.security.protocol=SSL"
        )
        assert custom_options.items() >= {
            ("startingOffsets", "earliest"),
            ("kafka.security.protocol", "SSL"),
        }
        with pytest.raises(ValueError):
            kafka.build_reader_options("kafka://a:9092")

        kafka_schema = "partition int, offset long, timestamp timestamp, value binary"
        consumed_df = frame(spark, kafka_schema, [(1, 2, at("2024-06-01"), b"{}")])
        assert kafka.to_messages(consumed_df).schema == MESSAGE
        sink = open_topics(spark, "kafka://a:9092")
        assert sink.writer_options["kafka.acks"] == "all"
        records_df = sink.as_records(
            to_outgoing_messages(
                given(("key", 2, None), ("key", 1, None)),
                "news",
                ["id"],
                "id",
                key="day",
            )
        )
        assert [tuple(row) for row in records_df.collect()] == [
            ("news", "key", '{"id":1}'),
            ("news", "key", '{"id":2}'),
        ]

    def test_forwarded_message_preserves_origin_in_kafka_headers(self, spark):
        incoming_df = frame(
            spark, MESSAGE, [(3, 9, at("2024-06-01 10:00:00.000123"), "{}")]
        )
        produced_df = kafka.KafkaTopics.as_records(
            to_forwarded_messages(incoming_df, lit("news"), col("payload"), lit(1)),
            "first",
        )
        consumed_df = produced_df.withColumns(
            {"partition": lit(0), "offset": lit(0), "timestamp": current_timestamp()}
        )
        origin_df = kafka.to_messages(consumed_df).select("origin.*")
        assert produced_df.first().key is None and rows(origin_df) == rows(
            incoming_df, *origin_df.columns
        )


def test_workspace_deletes_its_tables_on_exit(spark):
    with workspace(spark) as store:
        [path] = store(spark.range(0, 3, 1, 1)).inputFiles()
        assert folders.exists(spark, path)
    assert not folders.exists(spark, path)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert all(
                str(tmp_path) in path
                for path in materialize(spark.range(3)).inputFiles()
            )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
