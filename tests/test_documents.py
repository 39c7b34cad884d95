import pytest

from caseledger.operators import documents
from caseledger.operators.documents import IdStrategy
from caseledger.plans import documents as plans
from caseledger.plans import documents_sql
from caseledger.schemas import DOCUMENT_CHANGE, DOCUMENT_MESSAGE, MESSAGE
from caseledger.sources.dataset import load
from caseledger.streaming.control import await_termination
from caseledger.streaming.document_sinks import DocumentStore, sink_documents
from tests.support import (
    FileStreamFixture,
    assert_same_rows,
    make_df,
    make_message,
    collect_rows,
    run_duckdb_query,
    collect_tuples,
)


@pytest.fixture(scope="module")
def nested(spark):
    inner_type = "struct<k: int, x: int>"
    schema = f"value struct<a: int, ab: int, props: {inner_type}, items: array<{inner_type}>>"
    return spark.createDataFrame([((1, 2, (3, 4), [(5, 6), None]),)], schema)


@pytest.mark.parametrize(
    ("lists", "expected"),
    [
        ({"allow": ["a"]}, {"a": 1}),
        ({"allow": ["props", "ab"]}, {"ab": 2, "props": {"k": 3, "x": 4}}),
        ({"allow": ["a", "props.absent", "ab.c", "A"]}, {"a": 1}),
        ({"allow": ["items.k"]}, {"items": [{"k": 5}, None]}),
        ({"allow": ["props"], "block": ["props.k"]}, {"props": {"x": 4}}),
        ({"block": ["a", "items", "props.x", "k"]}, {"ab": 2, "props": {"k": 3}}),
    ],
)
def test_projection_matches_exact_paths_and_ignores_unknown_paths(
    nested, lists, expected
):
    assert collect_rows(documents.project_fields(nested, "value", **lists)) == [
        {"value": expected}
    ]


def test_rename_patterns_apply_in_order_to_nested_fields(nested):
    rules = [("^k$", "n"), ("^n$", "level")]
    renamed_df = documents.rename_fields_by_pattern(nested, ["value"], rules)
    [row] = collect_rows(renamed_df)
    assert (row["value"]["props"]["level"], row["value"]["items"][0]["level"]) == (3, 5)


def test_rename_collision_raises_error(nested):
    with pytest.raises(ValueError, match="two fields called ab"):
        documents.rename_fields(nested, {"value.a": "ab"})


def test_inverse_rename_restores_messages(spark, awkward_dir):
    inverse_mapping = {
        f"{path.rpartition('.')[0]}.{name}": path.rpartition(".")[2]
        for path, name in plans.SITE_NAMES.items()
    }
    restored_df = documents.rename_fields(
        plans.rename_document_fields(spark, awkward_dir), inverse_mapping
    )
    assert_same_rows(restored_df, load(spark, awkward_dir, "doc_messages"))


def test_batch_upsert_with_deletes_is_idempotent(spark, awkward_dir):
    messages_df = load(spark, awkward_dir, "doc_messages").filter("topic = 'sourceB'")
    merged_df = load(spark, awkward_dir, "stored_docs")
    for _ in range(2):
        merged_df = documents.upsert_documents(
            merged_df.drop("last_seq"),
            messages_df,
            IdStrategy.FROM_KEY,
            delete_on_null=True,
        )
    assert_same_rows(
        merged_df,
        run_duckdb_query(awkward_dir, documents_sql.UPSERT_DOCUMENTS_WITH_DELETES),
    )


def test_filter_without_collation_requires_exact_match(spark):
    rows = [
        {"op": "insert", "doc": {"kind": kind}}
        for kind in ("clinic", "Clinic", "clínic")
    ]
    changes_df = make_df(spark, DOCUMENT_CHANGE, rows)
    filtered_df = documents.filter_changes(
        changes_df, ["insert"], {"doc.kind": "clinic"}
    )
    assert collect_tuples(filtered_df.select("doc.kind"), "kind") == [("clinic",)]


def test_messages_without_id_are_rejected_once(spark, tmp_path):
    source = FileStreamFixture(spark, tmp_path / "inbox", DOCUMENT_MESSAGE)
    store = DocumentStore(spark, tmp_path / "store")
    route = documents.Route("sites", IdStrategy.FROM_VALUE)
    for _ in range(2):
        values = [{"_id": "a"}, {"kind": "lab"}, None]
        source.deliver(
            *(
                {"seq": seq, "topic": "t", "value": value}
                for seq, value in enumerate(values)
            )
        )
        await_termination(
            sink_documents(
                source.stream, store, f"{tmp_path}/checkpoint", ["t"], route, {}
            )
        )
    assert collect_tuples(store.documents("sites"), "doc_id", "seq") == [("a", 0)]
    assert collect_tuples(store.rejected.read(), "seq") == [(1,)]


@pytest.mark.parametrize(
    ("delete_on_null", "expected"), [(False, ["a", "b"]), (True, ["b"])]
)
def test_tombstones_delete_only_when_enabled_and_supersede_late_messages(
    spark, tmp_path, delete_on_null, expected
):
    source = FileStreamFixture(spark, tmp_path / "inbox", DOCUMENT_MESSAGE)
    store = DocumentStore(spark, tmp_path / "store")
    checkpoint = f"{tmp_path}/checkpoint"
    route = documents.Route("sites", IdStrategy.FROM_KEY)
    for batch in ([(3, "a", None), (4, "b", None)], [(1, "a", {}), (5, "b", {})]):
        source.deliver(
            *(
                {"seq": seq, "topic": "t", "key": {"id": key}, "value": v}
                for seq, key, v in batch
            )
        )
        await_termination(
            sink_documents(
                source.stream, store, checkpoint, ["t"], route, {}, delete_on_null
            )
        )
    assert [
        doc_id for (doc_id,) in collect_tuples(store.documents("sites"), "doc_id")
    ] == expected


def test_sink_projects_and_renames_fields_and_preserves_document_id(spark, tmp_path):
    transform = documents.DocumentTransform(
        allow=["amount", "props"],
        block=["props.src_rev"],
        renames={"props.k": "level"},
        rename_patterns=[("^src_", "source_")],
    )
    value = {
        "_id": "a",
        "amount": 2.0,
        "note": "x",
        "props": {"k": 1, "src_name": "desk"},
    }
    messages_df = FileStreamFixture(
        spark, tmp_path / "inbox", DOCUMENT_MESSAGE
    ).deliver({"seq": 1, "topic": "t", "value": value})
    store = DocumentStore(spark, tmp_path / "store", transform)
    route = documents.Route("sites", IdStrategy.FROM_VALUE)
    await_termination(
        sink_documents(messages_df, store, f"{tmp_path}/checkpoint", ["t"], route, {})
    )
    expected_value = {"amount": 2.0, "props": {"level": 1, "source_name": "desk"}}
    assert collect_rows(store.documents("sites")) == [
        {"doc_id": "a", "seq": 1, "value": expected_value}
    ]


def test_sink_stores_valid_messages_and_rejects_malformed_without_deleting(
    spark, tmp_path
):
    # The truncated payloads are synthetic test data.
    key = b'{"id":"a"}'
    truncated_json = b'{"kind":"cli'
    raw_df = FileStreamFixture(spark, tmp_path / "inbox", MESSAGE).deliver(
        make_message(0, {"kind": "lab"}, topic="keyed", key=key),
        make_message(1, truncated_json, topic="keyed", key=key),
        make_message(0, {"kind": "ward"}, topic="plain"),
        make_message(0, {"kind": "ward"}, topic="plain", partition_no=1),
        make_message(1, truncated_json, topic="plain"),
    )
    decoded_df = documents.decode_documents(raw_df)
    checkpoint = f"{tmp_path}/checkpoint"
    store = DocumentStore(spark, tmp_path / "store", message=decoded_df.schema)
    default_route = documents.Route("log")
    keyed_route = documents.Route("sites", IdStrategy.FROM_KEY)
    topics = ["keyed", "plain"]
    overrides = {"keyed": keyed_route}
    await_termination(
        sink_documents(
            decoded_df,
            store,
            checkpoint,
            topics,
            default_route,
            overrides,
            delete_on_null=True,
        )
    )
    assert collect_tuples(store.documents("sites"), "doc_id", "seq") == [("a", 0)]
    assert store.documents("log").count() == 2
    rejected = collect_tuples(store.rejected.read(), "topic", "unreadable")
    assert rejected == [("keyed", truncated_json), ("plain", truncated_json)]
