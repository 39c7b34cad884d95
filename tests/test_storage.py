import math
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, raise_error, spark_partition_id, udf
from pyspark.sql.streaming import DataStreamReader

from caseledger import workspace
from caseledger.jobs.exports import export_table
from caseledger.jobs.report_stores import (
    backfill,
    open_monthly_report,
    store_report_documents,
)
from caseledger.operators.messages import encode_json
from caseledger.plans import reports
from caseledger.plans.sandbox import JDBC_URL_SETTING, Sandbox
from caseledger.schemas import (
    DATE,
    DOUBLE,
    LOADED_OBSERVATION,
    LONG,
    STRING,
    build_schema,
)
from caseledger.sources import topics
from caseledger.sources.database import ParquetWarehouse, embedded_database
from caseledger.sources.dataset import (
    load,
    offset_ordered_deliveries,
    unordered_deliveries,
)
from caseledger.sources.tables import AppendTable, KeyedTable
from caseledger.streaming.control import await_termination, write_batches
from caseledger.streaming.report_loads import compute_offset_ranges
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    settings,
    collect_tuples,
    write_dataset,
)

ENTRY = build_schema(key=STRING, version=LONG, text=STRING)
READING = build_schema(id=LONG, location=STRING, date=DATE, value=DOUBLE)
KAFKA_RECORD = """key binary, value binary, topic string, partition int, offset long,
    timestamp timestamp, headers array<struct<key: string, value: binary>>"""


def make_entries_df(spark, *rows):
    return make_df(spark, ENTRY, [dict(zip(ENTRY.names, row)) for row in rows])


def test_append_table_writes_are_idempotent_per_token_and_atomic(spark, tmp_path):
    table = AppendTable(spark, tmp_path, ENTRY)
    assert collect_rows(table.read()) == []
    df = make_entries_df(spark, ("a", 1, "x"))
    table.append(df, "first")
    table.append(df, "first")
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.append(
            df.withColumn("text", raise_error("text").cast("string")), "second"
        )
    assert table.read().count() == 1
    assert [path.name for path in tmp_path.iterdir()] == ["first"]


def test_keyed_table_keeps_highest_version_across_deltas_and_compactions(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ENTRY, ["key"], ["version"])
    table.initialize(
        make_entries_df(
            spark, ("a", None, "base"), ("b", None, "base"), (None, None, "base")
        )
    )
    table.initialize(make_entries_df(spark, ("ignored", None, "base")))
    late_rows = [("a", 3, "late"), (None, 1, "new"), ("c", -1, "new"), ("a", 4, "late")]
    for row in [("a", 5, None), *late_rows]:
        table.merge(make_entries_df(spark, row))
    expected = [(None, 1, "new"), ("a", 5, None), ("b", None, "base"), ("c", -1, "new")]
    assert collect_tuples(table.read(), *ENTRY.names) == expected
    keys_df = make_entries_df(spark, (None,), ("a",), ("a",), ("absent",)).select("key")
    assert collect_tuples(table.read(matching=keys_df), *ENTRY.names) == expected[:2]
    active_files = table.read().inputFiles()
    assert table.superseded()
    assert not any(
        folder in file for folder in table.superseded() for file in active_files
    )


def test_small_deltas_are_compacted_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("caseledger.sources.tables.MAX_DELTAS", 2)
    table = KeyedTable(spark, tmp_path, ENTRY, ["key"], ["version"])
    base_df = spark.range(5000).selectExpr(
        "string(id) key", "id version", "md5(string(id)) text"
    )
    table.initialize(base_df)
    for key in "abcdef":
        table.merge(make_entries_df(spark, (key, 0, "new")))
    written_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert written_df.filter("text <> 'new'").count() == 5000
    assert table.read().count() == 5006
    assert table.revision - len(table.superseded()) == 3


def test_merge_without_ordering_is_last_write_wins_and_skips_duplicate_tokens(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ENTRY, ["key"])
    for token, text in [("1", "first"), ("2", "second"), ("1", "retried")]:
        table.merge(make_entries_df(spark, ("a", 0, text)), token)
    assert collect_tuples(table.read(), "text", "revision") == [("second", 2)]


def test_merged_after_returns_latest_rows_changed_since_revision(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ENTRY, ["key"])
    table.initialize(make_entries_df(spark, ("a", 1), ("b", 1), ("c", 1)))
    table.merge(make_entries_df(spark, ("b", 2), ("c", 2)))
    table.merge(make_entries_df(spark, ("c", 3)))
    latest_rows = [("a", 1), ("b", 2), ("c", 3)]
    for revision in range(4):
        assert (
            collect_tuples(table.merged_after(revision), "key", "version")
            == latest_rows[revision:]
        )


def make_observations_df(spark, *rows):
    columns = ("obs_id", "date", "total_deaths")
    common_fields = {"location": "Alba", "total_cases": 100}
    return make_df(
        spark,
        LOADED_OBSERVATION,
        [dict(zip(columns, row)) | common_fields for row in rows],
    )


def test_backfill_is_idempotent_and_skips_unaffected_partitions(spark, tmp_path):
    def get_march_mtimes():
        paths = (tmp_path / "month=2021-03-01").rglob("*")
        return {path: path.stat().st_mtime_ns for path in paths}

    march, april, may = (date(2021, month, 9) for month in (3, 4, 5))
    report = open_monthly_report(spark, tmp_path)
    backfill(
        make_observations_df(spark, (1, march, 1), (2, april, 2), (9, may, 3)), report
    )
    original_mtimes = get_march_mtimes()
    for _ in range(2):
        backfill(make_observations_df(spark, (3, april, 20), (4, may, 30)), report)
        assert collect_tuples(report.read(), "date", "total_deaths") == [
            (march, 1),
            (april, 20),
            (may, 3),
        ]
    assert original_mtimes and get_march_mtimes() == original_mtimes


def test_store_report_documents_replaces_existing_documents(spark, tmp_path):
    store_report_documents(
        make_observations_df(spark, (1, date(2021, 3, 9), 1)), tmp_path
    )
    revised_df = make_observations_df(
        spark, (1, date(2021, 3, 9), 1), (2, date(2021, 3, 2), 4)
    )
    documents = store_report_documents(revised_df, tmp_path).read()
    assert collect_tuples(documents, "doc_id", "day_count") == [("Alba|2021-03", 2)]


@pytest.mark.parametrize("open_database", [embedded_database, ParquetWarehouse])
def test_database_round_trip_preserves_values(spark, tmp_path, open_database):
    values = [None, 0.1, -0.0, 5e-324, 1.7e308, math.nan, math.inf, -math.inf]
    rows = [
        {
            "id": i,
            "location": [None, "", " Zoë's ", "x" * 40_000][i % 4],
            "date": date(2020 + i, 1, 1) if i else None,
            "value": value,
        }
        for i, value in enumerate(values)
    ]
    database = open_database(spark, f"{tmp_path}/db")
    database.create("readings", READING)
    assert database.read("readings", split_by="date").count() == 0
    database.append(make_df(spark, READING, rows), "readings")
    database.create("readings", READING)
    stored_df = database.read("readings", split_by="date")
    assert_same_rows(stored_df, rows)
    assert [
        repr(value) for _, value in collect_tuples(stored_df, "id", "value")
    ] == list(map(repr, values))
    assert stored_df.rdd.getNumPartitions() > 1


def test_date_range_partitions_are_balanced_despite_skew_and_outliers(spark, tmp_path):
    sparse_dates = [date(2020, 1, 1) + timedelta(7 * week) for week in range(100)]
    dense_dates = [date(2021, 7, 1) + timedelta(i % 20) for i in range(300)]
    rows = [
        {"id": i, "date": day}
        for i, day in enumerate([None, date.max, *sparse_dates, *dense_dates])
    ]
    database = embedded_database(spark, f"{tmp_path}/db")
    database.append(make_df(spark, READING, rows), "readings")
    stored_df = database.read("readings", split_by="date")
    assert_same_rows(stored_df.select("id", "date"), rows)
    sizes = [
        size
        for (size,) in collect_tuples(
            stored_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert len(sizes) == database.connections
    assert max(sizes) < 1.2 * len(rows) / database.connections


def get_partition_sizes(df):
    return [
        size
        for (size,) in collect_tuples(df.groupBy(spark_partition_id()).count(), "count")
    ]


@pytest.mark.parametrize("busy_day", [date(2021, 1, 9), None])
def test_hot_date_is_read_by_multiple_tasks(spark, tmp_path, busy_day):
    days = [busy_day] * 100 + [date(2021, 1, 1) + timedelta(i) for i in range(100)]
    rows = [{"id": i, "date": day} for i, day in enumerate(days)]
    database = replace(embedded_database(spark, f"{tmp_path}/db"), connections=8)
    database.append(make_df(spark, READING, rows), "readings")
    stored_df = database.read("readings")
    assert_same_rows(stored_df.select("id", "date"), rows)
    assert max(get_partition_sizes(stored_df)) < 40


def test_hot_topic_partition_is_read_by_multiple_tasks(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "int(if(id < 150, 0, id % 5)) partition_no", "id offset_no"
    )
    database = embedded_database(spark, f"{tmp_path}/db")
    database.append(df, "report")
    stored_df = database.read_spans(
        "report", compute_offset_ranges(df.filter("offset_no >= 10"))
    )
    assert_same_rows(stored_df, df.filter("offset_no >= 10"))
    assert len(get_partition_sizes(stored_df.filter("partition_no = 0"))) > 1


@pytest.mark.parametrize("column", ["id", "string(id)"])
def test_exports_table_without_date_column(spark, tmp_path, column):
    database = embedded_database(spark, f"{tmp_path}/db")
    database.append(spark.range(9).selectExpr(f"{column} AS code"), "sites")
    broker = topics.FolderBroker(spark, tmp_path / "topics")
    export_table(database, broker, "sites", "sites")
    assert broker.read("sites").count() == 9


def test_connection_limit_does_not_reduce_upstream_parallelism(spark, tmp_path):
    database = embedded_database(spark, f"{tmp_path}/db")
    partition_id_udf = udf(lambda: TaskContext.get().partitionId(), "int")
    database.append(
        spark.range(12, numPartitions=12).select(partition_id_udf().alias("task")),
        "tasks",
    )
    assert database.read("tasks").distinct().count() == 12 > database.connections


def test_append_preserves_existing_table_schema(spark, tmp_path):
    database = embedded_database(spark, f"{tmp_path}/db")
    make_df(spark, READING, []).write.jdbc(database.url, "readings")
    database.append(
        make_df(spark, READING, [{"value": 1.5}, {"value": math.nan}]), "readings"
    )
    stored_df = spark.read.jdbc(database.url, "readings")
    assert stored_df.columns == READING.names and collect_tuples(
        stored_df, "value"
    ) == [(None,), (1.5,)]


def test_report_uses_configured_database_regardless_of_row_count(spark, tmp_path):
    observation = {"obs_id": 1, "date": date(2021, 1, 2)}
    for count in (10, 200_001):
        data_dir = write_dataset(
            tmp_path / f"data-{count}", observations=[observation] * count
        )
        database = embedded_database(spark, f"{tmp_path}/db-{count}")
        reports.export_report_to_topic(spark, data_dir, jdbc_url=database.url)
        assert database.read("covid_new_rate").count() == count
    with settings(spark, {JDBC_URL_SETTING: database.url}):
        assert Sandbox(spark, "configured").database().url == database.url


def test_unique_constraint_is_enforced_and_create_is_idempotent(spark, tmp_path):
    database = embedded_database(spark, f"{tmp_path}/db")
    df = make_df(spark, READING, [{"id": 1}])
    database.create("readings", READING, unique=["id"])
    database.append(df, "readings")
    database.create("readings", READING, unique=["id"])
    with pytest.raises(Py4JJavaError):
        database.append(df, "readings")


def test_folder_broker_isolates_topics_preserves_order_and_skips_duplicate_tokens(
    spark, tmp_path
):
    broker = topics.FolderBroker(spark, tmp_path)
    for token, version in [("z", 1), ("a", 2), ("z", 3)]:
        df = make_entries_df(spark, ("covid", version, None), ("Covid", version, None))
        broker.publish(
            encode_json(df, col("key"), headers={"n": col("version")}), token
        )
    assert broker.topics() == ["Covid", "covid"]
    ordered_rows = collect_tuples(broker.read("covid"), "offset_no", "topic", "headers")
    assert [row[1:] for row in ordered_rows] == [
        ("covid", [("n", "1")]),
        ("covid", [("n", "2")]),
    ]


def test_folder_broker_handles_arbitrary_topic_names_without_path_traversal(
    spark, tmp_path
):
    broker = topics.FolderBroker(spark, tmp_path / "topics")
    names = ["", "../elsewhere", "_hidden", "a b*é"]
    broker.publish(encode_json(make_entries_df(spark, *zip(names)), col("key")))
    assert broker.topics() == names
    assert [broker.read(name).count() for name in names] == [1] * 4
    assert [path.name for path in tmp_path.iterdir()] == ["topics"]


def test_kafka_records_convert_to_messages_and_back(spark):
    sent_at = datetime(2021, 3, 14, 2, 30, tzinfo=timezone.utc)
    records = spark.createDataFrame(
        [
            (None, b"{}", "covid", 2, 9, sent_at, [("n", b"1"), ("n", b"2")]),
            (b"k", None, "covid", 2, 10, sent_at, None),
        ],
        KAFKA_RECORD,
    )
    messages = topics.from_kafka_records(records)
    assert collect_tuples(
        messages, "partition_no", "offset_no", "sent_at", "headers"
    ) == [
        (2, 9, sent_at.replace(tzinfo=None), [("n", "2")]),
        (2, 10, sent_at.replace(tzinfo=None), None),
    ]
    assert collect_tuples(
        topics.to_kafka_records(messages), "key", "value", "headers"
    ) == [
        (None, b"{}", [{"key": "n", "value": b"2"}]),
        (b"k", None, None),
    ]


def test_kafka_broker_passes_servers_topic_and_options_to_connector(spark, monkeypatch):
    """Stub load/save and record the options, since the Kafka connector is not installed for tests."""
    recorded_options = []

    def record_options(target, **options):
        recorded_options.append(options)
        return target

    for cls in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(cls, "options", record_options)
    for cls in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(
            cls, "load", lambda _: spark.createDataFrame([], KAFKA_RECORD)
        )
    monkeypatch.setattr(DataFrameWriter, "save", lambda _: None)

    broker = topics.KafkaBroker(spark, "a:9092", {"minPartitions": "64"})
    broker.subscribe("covid")
    broker.publish(broker.read("covid"))
    write_options = {"kafka.bootstrap.servers": "a:9092", "minPartitions": "64"}
    read_options = dict(
        write_options,
        subscribe="covid",
        startingOffsets="earliest",
        includeHeaders="true",
    )
    assert recorded_options == [read_options, read_options, write_options]


def test_workspaces_are_unique_subdirectories_of_shared_checkpoint_dir(spark):
    paths = [workspace.create_workspace(spark, "job") for _ in range(2)]
    first, second = (Path(path.removeprefix("file:")) for path in paths)
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert first.parent == second.parent == Path(shared_dir.removeprefix("file:"))


def test_short_lived_cleans_up_only_workspaces_created_in_its_scope(spark):
    materialized_df = workspace.materialize(spark.range(3), "lasting")
    with workspace.short_lived():
        temp_dir = Path(
            workspace.create_workspace(spark, "passing").removeprefix("file:")
        )
        assert temp_dir.exists()
    assert not temp_dir.exists()
    assert materialized_df.count() == 3


def test_create_workspace_raises_on_cluster_without_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(workspace, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors"):
        workspace.create_workspace(spark, "job")


@pytest.mark.parametrize("replay", [unordered_deliveries, offset_ordered_deliveries])
@pytest.mark.parametrize("layout", ["file", "folder"])
def test_replay_delivers_every_row_exactly_once_in_non_empty_batches(
    spark, awkward_dir, tmp_path, replay, layout
):
    messages = load(spark, awkward_dir, "topic_messages")
    data_dir = awkward_dir
    if layout == "folder":
        data_dir = f"{tmp_path}/data [1]"
        messages.repartition(3).write.parquet(f"{data_dir}/topic_messages.parquet")
    batches = []

    def collect_batch(batch_df, _):
        batches.append(collect_rows(batch_df))

    for stream_df in replay(spark, data_dir, "topic_messages"):
        await_termination(
            write_batches(stream_df, collect_batch, f"{tmp_path}/checkpoint")
        )
    first, second = batches
    assert first and second
    assert_same_rows(first + second, messages)
