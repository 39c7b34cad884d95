"""Tests for schemaless collections and the view that joins sites with their rates."""

import json
from contextlib import suppress

import pytest
from pyspark.sql.functions import lit

from caseledger import schemas
from caseledger.functions.json_text import filter_json_paths
from caseledger.operators.documents import IdStrategy, Route, DocumentTransform
from caseledger.plans import documents
from caseledger.sources.feeds import read_feed_stream
from caseledger.streaming import document_sinks
from caseledger.streaming.control import await_termination
from caseledger.streaming.schemaless_sinks import (
    FieldProjection,
    JsonCollections,
    store_json_documents,
)
from caseledger.streaming.site_views import SiteView, maintain_site_view
from tests.support import (
    FileStreamFixture,
    make_row_change,
    make_df,
    day_of_2021,
    make_message,
    collect_rows,
    read_table_rows,
    collect_tuples,
)

VALUE = {"a": {"b": 2**70, "c": [1, {"c": None}]}, "A": 'x"\né', "a.b": True, "n": None}


@pytest.mark.parametrize(
    ("allow", "block", "expected"),
    [
        (None, ["absent", "A.b", "a.c.c"], VALUE),
        (
            None,
            ["a.b", "n"],
            {"a": {"c": [1, {"c": None}]}, "A": VALUE["A"], "a.b": True},
        ),
        (["a.b", "n", "A.b"], [], {"a": {"b": 2**70}, "n": None}),
        (["a", "n"], ["a.c", "n"], {"a": {"b": 2**70}}),
        ([], [], {}),
    ],
)
def test_filter_json_paths_preserves_remaining_fields(spark, allow, block, expected):
    [filtered_json] = (
        spark.range(1)
        .select(filter_json_paths(lit(json.dumps(VALUE)), allow, block))
        .first()
    )
    assert json.loads(filtered_json) == expected


def test_processes_backlog_in_bounded_batches_and_stores_rejects(spark, tmp_path):
    feed = FileStreamFixture(spark, tmp_path / "feed", schemas.MESSAGE)
    feed.deliver(make_message(2, {"v": "new"}, key=b'{ "row_id": 7, "node": "b" }'))
    key = b'{"row_id":7}'
    feed.deliver(make_message(1, {"v": "old"}, key=key), make_message(3, None, key=key))
    feed.deliver(make_message(4, "[]", key=key), make_message(5, {}, key=b'{"node":1}'))
    messages_df = read_feed_stream(
        spark, f"{tmp_path}/feed", schemas.MESSAGE, max_bytes=1
    )
    store = JsonCollections(spark, tmp_path / "store")
    query = store_json_documents(
        messages_df, store, f"{tmp_path}/checkpoint", FieldProjection(["row_id"])
    )
    await_termination(query)
    assert len(query.recentProgress) == 3
    assert collect_tuples(store.read("covid"), "doc_id", "document") == [
        ('{"row_id":7}', '{"v":"new"}')
    ]
    assert collect_tuples(store.rejected.read(), "offset_no") == [(4,), (5,)]


def test_schema_drift_feed_matches_reference_implementation(spark, data_dir):
    expected = {}
    sort_columns = ("sent_at", "partition_no", "offset_no", "topic", "key", "value")
    for *_, offset, topic, key, value in collect_tuples(
        read_table_rows(data_dir, "drift_messages"), *sort_columns
    ):
        with suppress(TypeError, ValueError, KeyError):
            doc_id, document = '{"row_id":%d}' % json.loads(key)["row_id"], json.loads(
                value
            )
            document.pop("schema", None)
            for envelope in (document, document.get("payload", {})):
                envelope.pop("before", None)
                (envelope.get("after") or {}).pop("entered_by", None)
            expected[topic, doc_id] = (offset, document)
    actual = {
        (row["collection"], row["doc_id"]): (
            row["offset_no"],
            json.loads(row["document"]),
        )
        for row in collect_rows(documents.store_schemaless_documents(spark, data_dir))
    }
    assert actual == expected


def test_blocked_key_fields_are_excluded_from_document_ids(spark, tmp_path):
    feed = FileStreamFixture(
        spark, tmp_path / "feed", schemas.DOCUMENT_MESSAGE
    ).deliver(
        *(
            {"seq": n, "topic": "t", "key": {"id": "a", "shard": n}, "value": {}}
            for n in (1, 2)
        )
    )
    store = document_sinks.DocumentStore(
        spark, tmp_path / "store", DocumentTransform(key_block=["shard"])
    )
    route = Route("sites", IdStrategy.WHOLE_KEY)
    await_termination(
        document_sinks.sink_documents(
            feed, store, f"{tmp_path}/checkpoint", ["t"], route, {}
        )
    )
    assert collect_tuples(store.documents("sites"), "doc_id", "seq") == [
        ('{"id":"a"}', 2)
    ]


def test_site_view_handles_join_key_updates_deletes_and_late_changes(spark, tmp_path):
    def make_observation(location, day):
        return {"location": location, "date": day_of_2021(day)}

    sites_df = make_df(
        spark, schemas.STORED_DOCUMENT, [{"doc_id": "s", "location": "Alba"}]
    )
    snapshot_df = make_df(
        spark,
        schemas.SNAPSHOT,
        [{"row_id": n, **make_observation("Alba", n)} for n in (1, 2)],
    )
    messages = FileStreamFixture(spark, tmp_path / "messages", schemas.DOCUMENT_MESSAGE)
    change_log = FileStreamFixture(spark, tmp_path / "log", schemas.ROW_CHANGE)

    def refresh_and_read_view():
        view = SiteView(spark, tmp_path / "view")
        await_termination(
            maintain_site_view(
                messages.stream,
                sites_df,
                change_log.stream,
                snapshot_df,
                view,
                f"{tmp_path}/c",
            )
        )
        return collect_tuples(view.read(), "location", "row_id")

    assert refresh_and_read_view() == [("Alba", 2)]
    change_log.deliver(make_row_change(5, 2, "u", make_observation("Bree", 2)))
    assert refresh_and_read_view() == [("Alba", 1)]
    change_log.deliver(
        make_row_change(4, 2, "u", make_observation("Alba", 9)),
        make_row_change(6, 1, "d"),
    )
    assert refresh_and_read_view() == [("Alba", None)]
    messages.deliver({"seq": 1, "key": {"id": "s"}, "value": {"location": "Bree"}})
    assert refresh_and_read_view() == [("Bree", 2)]
