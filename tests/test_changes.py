import json
import math
import random
from collections import defaultdict
from contextlib import suppress
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from caseledger import schemas
from caseledger.operators import changes
from caseledger.operators.components import connected_components
from caseledger.plans import changes as plans
from caseledger.sources.dataset import load
from caseledger.streaming.control import await_termination
from caseledger.streaming.evolving_replicas import (
    EvolvingReplicas,
    maintain_evolving_replicas,
)
from tests.support import (
    FileStreamFixture,
    assert_same_rows,
    make_df,
    make_message,
    collect_rows,
    read_table_rows,
    collect_tuples,
)


def test_applying_diff_to_old_snapshot_yields_new_snapshot(spark, dataset):
    old_df = load(spark, dataset, "snapshot_old")
    new_df = load(spark, dataset, "snapshot_new")
    changes_df = changes.diff_snapshots(old_df, new_df).withColumn(
        "seq", lit(1).cast("long")
    )
    assert_same_rows(
        changes.apply_changes(changes_df, base=old_df).drop("last_seq"), new_df
    )


def test_deduplicated_snapshot_changes_rebuild_table(spark, awkward_dir):
    snapshot_df = load(spark, awkward_dir, "snapshot_old")
    inserts_df = changes.snapshot_to_changes(snapshot_df, "covid_data")
    rebuilt_df = changes.apply_changes(
        changes.dedupe_changes(inserts_df.union(inserts_df))
    )
    assert_same_rows(rebuilt_df.drop("last_seq"), snapshot_df)


def test_log_compaction_preserves_final_state(spark, dataset):
    changes_df = load(spark, dataset, "row_changes")
    keys = changes.TABLE_ROW_KEY
    compacted_df = changes.compact_changes(changes_df).withColumnRenamed(
        "last_seq", "seq"
    )
    assert_same_rows(
        changes.apply_changes(compacted_df, keys),
        changes.apply_changes(changes_df, keys),
    )


@pytest.mark.parametrize(
    ("prefix", "suffix", "topic"),
    [("a", "z", "a.t.z"), ("a", None, "a.t"), ("", "", "t")],
)
def test_topic_names_omit_missing_prefix_and_suffix(spark, prefix, suffix, topic):
    changes_df = make_df(spark, schemas.ROW_CHANGE, [{"source_table": "t"}])
    assert changes.route_changes(changes_df, prefix, suffix).first().topic == topic


def find_connected_components(groups):
    """Merge overlapping groups and map each node to its connected component."""
    components = {}
    for group in groups:
        merged = set(group).union(*(components.get(node, ()) for node in group))
        components.update(dict.fromkeys(merged, merged))
    return components


def test_replay_groups_match_brute_force_search(spark, dataset):
    tx_ids_by_row, first_seq = defaultdict(set), {}
    for row in sorted(
        read_table_rows(dataset, "row_changes"), key=lambda row: row["seq"]
    ):
        tx_ids_by_row[row["source_table"], row["row_id"]].add(row["tx_id"])
        first_seq.setdefault(row["tx_id"], row["seq"])
    expected = [
        {
            "tx_id": tx,
            "group_id": min(group),
            "group_size": len(group),
            "replay_order": sum(
                first_seq[other_tx] <= first_seq[tx] for other_tx in group
            ),
        }
        for tx, group in find_connected_components(tx_ids_by_row.values()).items()
    ]
    assert_same_rows(plans.transaction_replay_groups(spark, dataset), expected)


def test_connected_components_handles_chains_and_stars_with_few_edges_in_memory(spark):
    nodes = random.Random(3).sample(range(-(2**62), 2**62 - 1), 400)
    chain = nodes[:150]
    star = nodes[150:350]
    pairs = nodes[350:]
    star_edges = [(max(star), node) for node in star]
    edges = [*zip(chain, chain[1:]), *star_edges, *zip(pairs[::2], pairs[1::2])]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_in_memory=4
    )
    roots = [
        (node, min(group)) for node, group in find_connected_components(edges).items()
    ]
    assert collect_tuples(components_df, "node", "root") == sorted(
        edge for edge in roots if edge[0] != edge[1]
    )


def test_replicas_add_and_widen_columns_without_data_loss(spark, tmp_path):
    source = FileStreamFixture(spark, tmp_path / "feed", schemas.MESSAGE)
    replicas = EvolvingReplicas(spark, tmp_path / "replicas")

    def apply_events(*events):
        source.deliver(
            *(
                make_message(
                    seq,
                    dict(
                        source_table=table,
                        op="u" if after else "d",
                        seq=seq,
                        after=after,
                    ),
                    key=json.dumps({"row_id": row_id}).encode(),
                )
                for seq, table, row_id, after in events
            )
        )
        await_termination(
            maintain_evolving_replicas(
                source.stream, replicas, f"{tmp_path}/checkpoint"
            )
        )
        return replicas.read("sites").drop("source_table", "last_seq")

    sites_df = apply_events(
        (1, "sites", 1, {"doses": 5, "opened": "2021-01-02", "open": None}),
        (9, "sites", 2, None),
        (3, "../Other", 1, {"doses": "many", "Doses": 1, "open": None, "row_id": 7}),
    )
    assert sites_df.dtypes[1:] == [
        ("doses", "bigint"),
        ("open", "string"),
        ("opened", "date"),
    ]

    sites_df = apply_events(
        (4, "sites", 2, {"doses": 1}),
        (
            5,
            "sites",
            3,
            {"doses": 0.5, "opened": "soon", "open": True, "review": {"by": "desk"}},
        ),
    )
    assert collect_tuples(sites_df, "row_id", "doses", "open", "opened", "review") == [
        (1, 5.0, None, "2021-01-02", None),
        (3, 0.5, True, "soon", '{"by":"desk"}'),
    ]
    [other_row] = collect_rows(replicas.read("../Other"))
    assert list(other_row.values()) == ["../Other", 1, 3, 1, "many", None, 7]
    all_rows = collect_tuples(replicas.read_all(), "doses", "open")
    assert all_rows == [("0.5", True), ("5", None), ("many", None)]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2**53 + 1, 0.5], ["1", "9007199254740993", "0.5"]),
        ([1, 2**64], [Decimal(1), Decimal(2**64)]),
    ],
)
@pytest.mark.parametrize("step", [1, -1])
def test_replicas_preserve_precision_regardless_of_arrival_order(
    spark, tmp_path, values, expected, step
):
    source = FileStreamFixture(spark, tmp_path / "feed", schemas.MESSAGE)
    replicas = EvolvingReplicas(spark, tmp_path / "replicas")
    for seq, doses in list(enumerate(values))[::step]:
        event = {
            "source_table": "sites",
            "op": "c",
            "seq": seq,
            "after": {"doses": doses},
        }
        source.deliver(
            make_message(seq, event, key=json.dumps({"row_id": seq}).encode())
        )
        await_termination(
            maintain_evolving_replicas(
                source.stream, replicas, f"{tmp_path}/checkpoint"
            )
        )
    assert collect_tuples(replicas.read("sites"), "row_id", "doses") == list(
        enumerate(expected)
    )


def test_replicas_preserve_values_under_schema_drift(spark, data_dir):
    events_by_key = {}
    for row in read_table_rows(data_dir, "drift_messages"):
        with suppress(TypeError, ValueError, KeyError):
            value = json.loads(row["value"])
            event = value.get("payload", value)
            events_by_key[
                event["source_table"], json.loads(row["key"])["row_id"], event["seq"]
            ] = event
    replica_rows = collect_rows(
        plans.evolve_replica_schema(spark, data_dir, feed="drift_messages")
    )
    assert replica_rows
    for table, row_id, seq, *values in map(dict.values, replica_rows):
        source_values = (events_by_key[table, row_id, seq].get("after") or {}).values()
        assert sum(v is not None for v in values) == sum(
            v is not None for v in source_values
        )
        large_integers = {
            str(v) for v in source_values if isinstance(v, int) and abs(v) > 2**53
        }
        assert large_integers <= set(map(str, values))


def test_quoted_infinity_keeps_column_numeric(spark, tmp_path):
    events = [
        make_message(
            seq,
            {"source_table": "sites", "op": "c", "seq": seq, "after": {"doses": doses}},
            key=json.dumps({"row_id": seq}).encode(),
        )
        for seq, doses in enumerate([5, "Infinity"])
    ]
    stream_df = FileStreamFixture(spark, tmp_path / "feed", schemas.MESSAGE).deliver(
        *events
    )
    replicas = EvolvingReplicas(spark, tmp_path / "replicas")
    await_termination(
        maintain_evolving_replicas(stream_df, replicas, f"{tmp_path}/checkpoint")
    )
    assert collect_tuples(replicas.read("sites"), "doses") == [(5.0,), (math.inf,)]


def test_evolved_replicas_contain_all_fields_of_latest_change_per_row(spark, data_dir):
    latest_events = {}
    for row in read_table_rows(data_dir, "change_messages"):
        try:
            key, value = json.loads(row["key"]), json.loads(row["value"])
        except (TypeError, ValueError):
            continue
        event = value.get("payload", value)
        if "seq" in event and event["op"] in ("c", "u", "d"):
            row_key = (event["source_table"], key["row_id"])
            latest_events[row_key] = max(
                event, latest_events.get(row_key, event), key=lambda e: e["seq"]
            )

    def cast_field(name, field_value):
        if isinstance(field_value, dict):
            return json.dumps(field_value, separators=(",", ":"), ensure_ascii=False)
        return (
            date.fromisoformat(field_value)
            if name == "date" and field_value
            else field_value
        )

    result_df = plans.evolve_replica_schema(spark, data_dir)
    expected = [
        dict.fromkeys(result_df.columns)
        | {"source_table": table, "row_id": row_id, "last_seq": event["seq"]}
        | {
            name: cast_field(name, field_value)
            for name, field_value in event["after"].items()
        }
        for (table, row_id), event in latest_events.items()
        if event["op"] != "d"
    ]
    assert_same_rows(result_df, expected)
