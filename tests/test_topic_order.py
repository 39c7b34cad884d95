"""Messages with the same key must share a partition and preserve change log order."""

import json
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from caseledger import schemas
from caseledger.files import Folder
from caseledger.operators.documents import IdStrategy, Route, decode_documents
from caseledger.operators.messages import encode_json
from caseledger.plans import changes
from caseledger.sources.topics import FolderBroker, to_kafka_records
from caseledger.streaming import capture, document_sinks
from caseledger.streaming.control import await_termination
from tests.support import (
    FileStreamFixture,
    collect_rows,
    read_table_rows,
    collect_tuples,
)


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, tmp_path / "topics", partitions=4)


def test_change_log_is_published_in_commit_order(spark, dataset):
    events = collect_rows(changes.publish_changes_in_order(spark, dataset))
    changes_by_seq = {
        row["seq"]: row for row in read_table_rows(dataset, "row_changes")
    }
    assert sorted(event["seq"] for event in events) == sorted(changes_by_seq)
    last_offsets = {}
    partition_by_key = {}
    key_positions = defaultdict(int)
    for event in sorted(events, key=lambda event: event["seq"]):
        change = changes_by_seq[event["seq"]]
        partition = (event["topic"], event["partition_no"])
        key = (f"covid.{change['source_table']}", change["row_id"])
        key_positions[key] += 1
        assert (event["topic"], event["row_id"], event["ts"]) == (*key, change["ts"])
        assert partition_by_key.setdefault(key, partition) == partition
        assert event["offset_no"] > last_offsets.get(partition, -1)
        assert event["key_position"] == key_positions[key]
        last_offsets[partition] = event["offset_no"]


def test_kafka_records_with_same_key_are_ordered_in_one_spark_partition(spark):
    source_df = spark.range(40, numPartitions=4).selectExpr("id % 2 AS k", "-id AS seq")
    records_df = to_kafka_records(encode_json(source_df, "t", key=["k"], order="seq"))
    seqs_by_key_task = defaultdict(list)
    for row in records_df.withColumn("task", spark_partition_id()).collect():
        seqs_by_key_task[bytes(row.key), row.task].append(json.loads(row.value)["seq"])
    assert len(seqs_by_key_task) == 2 and all(
        seqs == sorted(seqs) for seqs in seqs_by_key_task.values()
    )


def test_sink_keeps_latest_message_across_input_partitions(spark, tmp_path, broker):
    source_df = spark.range(4, numPartitions=4).selectExpr(
        "'a' AS id", "double(id) AS amount"
    )
    broker.publish(encode_json(source_df, "sites", key=["id"], value=["amount"]))
    stream_df = decode_documents(broker.subscribe("sites"))
    store = document_sinks.DocumentStore(
        spark, tmp_path / "store", message=stream_df.schema
    )
    route = Route("sites", IdStrategy.FROM_KEY)
    await_termination(
        document_sinks.sink_documents(
            stream_df, store, f"{tmp_path}/c", ["sites"], route, {}
        )
    )
    assert collect_tuples(
        store.documents("sites").select("value.amount"), "amount"
    ) == [(3,)]


def test_lookup_finds_document_added_after_stream_starts(spark, tmp_path, broker):
    change_source = FileStreamFixture(
        spark, tmp_path / "changes", schemas.DOCUMENT_CHANGE
    )
    document_source = FileStreamFixture(
        spark, tmp_path / "documents", schemas.STORED_DOCUMENT
    )
    document_source.deliver({"doc_id": "old"})
    read_collection = partial(spark.read.parquet, f"{tmp_path}/documents")
    args = (
        change_source.stream,
        read_collection,
        broker,
        f"{tmp_path}/checkpoint",
        "health.sites",
    )
    query = capture.publish_document_changes(*args, interval="100 milliseconds")
    try:
        document_source.deliver({"doc_id": "new", "kind": "clinic"})
        change_source.deliver({"seq": 1, "doc_id": "new", "op": "update"})
        query.processAllAvailable()
    finally:
        query.stop()
    [(value,)] = collect_tuples(broker.read("health.sites"), "value")
    assert json.loads(value)["full_document"] == {"kind": "clinic"}


def test_publish_does_not_list_previous_batches(spark, tmp_path, broker, monkeypatch):
    for batch_id in range(300):
        (tmp_path / "topics" / "covid" / f"earlier-{batch_id}").mkdir(parents=True)
    listed, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda self: listed.extend(list_names(self)) or list_names(self),
    )
    broker.publish(encode_json(spark.range(1), "covid"))
    assert len(listed) < 10
