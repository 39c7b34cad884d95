"""Fault tolerance tests: failures and retries must not lose or duplicate data."""

from contextlib import suppress
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from caseledger import schemas
from caseledger.files import Folder
from caseledger.jobs import end_to_end
from caseledger.jobs.exports import REPORT_CHANGE_SCHEMA, IncrementalExport
from caseledger.operators.changes import dedupe_changes, include_tables
from caseledger.operators.messages import decode_json
from caseledger.operators.report import rate_report
from caseledger.plans import catalog, topics_sql
from caseledger.sources.database import (
    JdbcDatabase,
    ParquetWarehouse,
    embedded_database,
)
from caseledger.sources.dataset import unordered_deliveries
from caseledger.sources.topics import FolderBroker, RecordedTopics
from caseledger.streaming import capture, monitors, report_loads, totals
from caseledger.streaming.control import (
    await_termination,
    stop_after,
    write_batches,
    write_folder,
)
from tests.support import (
    HEADER,
    NOON,
    FileStreamFixture,
    assert_same_rows,
    make_row_change,
    csv_line,
    make_df,
    write_landing_file,
    make_message,
    run_duckdb_query,
    get_reference_sql,
    collect_tuples,
)

OBSERVATION = {"location": "Alba", "date": "2021-01-02"}


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def crash(*_):
    raise InjectedFailure


@pytest.fixture
def retried_batches(monkeypatch):
    """Inject a failure after every committed write and retry each micro-batch until it succeeds."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_move_to = Folder.move_to

    def move_and_crash(folder, target):
        original_move_to(folder, target)
        raise InjectedFailure

    def with_retries(write):
        def write_with_retries(batch_df, batch_id):
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(Folder, "move_to", move_and_crash)
                for _ in range(20):
                    with suppress(InjectedFailure):
                        return write(batch_df, batch_id)
            raise AssertionError("every retry wrote something new")

        return write_with_retries

    def foreach_batch_with_retries(writer, write):
        return original_foreach_batch(writer, with_retries(write))

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_retries)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_with_header_check",
        "lake_to_table_by_header",
        "load_report_with_quarantine",
        "location_totals_from_changes",
        "publish_document_changes",
        "replay_topic_from_time",
        "sink_documents",
        "site_view_from_two_feeds",
        "stream_late_observations",
        "stream_message_to_commit",
        "stream_replicas",
        "stream_weekly_totals",
    ],
)
def test_batch_retry_is_idempotent_after_any_write(
    spark, awkward_dir, retried_batches, name
):
    query = catalog()[name]
    assert_same_rows(
        query(spark, awkward_dir),
        run_duckdb_query(awkward_dir, get_reference_sql(query)),
    )


@pytest.mark.parametrize(
    ("job", "open_store", "statement"),
    [
        (
            monitors.monitor_throughput,
            monitors.throughput_table,
            "STREAM_TOPIC_THROUGHPUT",
        ),
        (
            monitors.monitor_sessions,
            monitors.DeliverySessions,
            "STREAM_DELIVERY_SESSIONS",
        ),
    ],
)
def test_monitors_include_late_messages(
    spark, awkward_dir, tmp_path, job, open_store, statement
):
    store = open_store(spark, tmp_path / "store")
    for messages in unordered_deliveries(spark, awkward_dir, "topic_messages", count=3):
        await_termination(job(messages, store, f"{tmp_path}/checkpoint"))
    assert_same_rows(
        store.read(), run_duckdb_query(awkward_dir, getattr(topics_sql, statement))
    )


def test_messages_join_to_commits_regardless_of_arrival_order(
    spark, data_dir, tmp_path
):
    delays = monitors.CommitDelays(spark, tmp_path / "delays")
    feeds = (
        unordered_deliveries(spark, data_dir, t, 3)
        for t in ("topic_messages", "row_changes")
    )
    for messages, change_log in zip(*feeds, strict=True):
        job_args = (
            RecordedTopics(messages),
            include_tables(change_log, ["covid_data"]),
            delays,
        )
        await_termination(
            monitors.monitor_commit_delays(*job_args, f"{tmp_path}/checkpoint")
        )
    assert_same_rows(
        delays.read(), run_duckdb_query(data_dir, topics_sql.STREAM_MESSAGE_TO_COMMIT)
    )


def test_hourly_invalidation_is_republished_for_late_changes_but_not_duplicates(
    spark, tmp_path
):
    change_log = FileStreamFixture(spark, tmp_path / "log", schemas.ROW_CHANGE)
    broker = FolderBroker(spark, tmp_path / "topics")
    for seq in (5, 5, 2):
        change_log.deliver(
            make_row_change(seq, 1, "u", {"location": "Alba", "date": date(2021, 1, 2)})
        )
        await_termination(
            capture.publish_invalidations(
                change_log.stream, broker, f"{tmp_path}/checkpoint"
            )
        )
    schema = schemas.build_schema(changes=schemas.LONG, last_seq=schemas.LONG)
    invalidations = decode_json(broker.read(capture.INVALIDATION_TOPIC), schema)
    assert collect_tuples(invalidations, "changes", "last_seq") == [(1, 5), (2, 5)]


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamFixture(spark, tmp_path / "inbox", schemas.MESSAGE)


def test_rerunning_load_appends_only_new_messages(spark, tmp_path, inbox):
    database = embedded_database(spark, f"{tmp_path}/db")

    def load_and_count_rows():
        source = RecordedTopics(inbox.stream)
        await_termination(
            report_loads.load_report(source, database, f"{tmp_path}/checkpoint")
        )
        return database.read("covid_new_rate").count()

    inbox.deliver(
        make_message(0, OBSERVATION), make_message(1, OBSERVATION, topic="Covid")
    )
    assert [load_and_count_rows(), load_and_count_rows()] == [1, 1]
    inbox.deliver(make_message(2, OBSERVATION))
    assert load_and_count_rows() == 2


@pytest.mark.parametrize("open_database", [embedded_database, ParquetWarehouse])
def test_crash_between_write_and_commit_does_not_duplicate_rows(
    spark, tmp_path, inbox, open_database
):
    database = open_database(spark, f"{tmp_path}/db")
    job_args = (RecordedTopics(inbox.stream), database, f"{tmp_path}/checkpoint")
    inbox.deliver(make_message(0, OBSERVATION), make_message(5, OBSERVATION))
    with pytest.raises(StreamingQueryException):
        await_termination(
            report_loads.load_report_exactly_once(*job_args, on_written=crash)
        )
    assert database.read("covid_new_rate").count() == 2
    inbox.deliver(
        make_message(6, OBSERVATION), make_message(0, OBSERVATION, partition_no=1)
    )
    for _ in range(2):
        await_termination(report_loads.load_report_exactly_once(*job_args))
        stored_offsets = collect_tuples(
            database.read("covid_new_rate"), "partition_no", "offset_no"
        )
        assert stored_offsets == [(0, 0), (0, 5), (0, 6), (1, 0)]


def test_task_retry_after_commit_does_not_duplicate_rows(spark, tmp_path, inbox):
    class TaskRetryDatabase(JdbcDatabase):
        def append(self, df, table):
            df = make_df(spark, df.schema, df.toArrow().to_pylist())
            super().append(df.filter("offset_no = 1"), table)
            super().append(df, table)

    database = TaskRetryDatabase(spark, embedded_database(spark, f"{tmp_path}/db").url)
    source = RecordedTopics(
        inbox.deliver(*(make_message(offset, OBSERVATION) for offset in range(3)))
    )
    await_termination(
        report_loads.load_report_exactly_once(
            source, database, f"{tmp_path}/checkpoint"
        )
    )
    assert collect_tuples(database.read("covid_new_rate"), "offset_no") == [
        (0,),
        (1,),
        (2,),
    ]


def test_capture_recovers_from_crash_and_publishes_snapshot_once_before_changes(
    spark, tmp_path
):
    class CrashAfterChangesBroker(FolderBroker):
        def publish(self, messages, token=None):
            super().publish(messages, token)
            if "snapshot" not in token:
                raise InjectedFailure

    change_log = FileStreamFixture(spark, tmp_path / "log", schemas.ROW_CHANGE)
    snapshots = {"covid_data": make_df(spark, schemas.SNAPSHOT, [{"row_id": 1}])}
    broker = FolderBroker(spark, tmp_path / "topics")
    checkpoint = f"{tmp_path}/checkpoint"
    change_log.deliver(make_row_change(4, 1, "u"))
    with pytest.raises(StreamingQueryException):
        failing_broker = CrashAfterChangesBroker(spark, tmp_path / "topics")
        await_termination(
            capture.capture_tables(
                change_log.stream, snapshots, failing_broker, checkpoint
            )
        )
    change_log.deliver(make_row_change(4, 1, "u"), make_row_change(2, 1, "d"))
    await_termination(
        capture.capture_tables(change_log.stream, snapshots, broker, checkpoint)
    )
    published = decode_json(
        broker.read("covid.covid_data"), schemas.ROW_CHANGE, ["offset_no"]
    )
    assert [seq for _, seq in collect_tuples(published, "offset_no", "seq")] == [
        0,
        4,
        2,
    ]


def test_capture_republishes_snapshot_for_new_checkpoint(spark, tmp_path):
    change_log = FileStreamFixture(spark, tmp_path / "log", schemas.ROW_CHANGE).stream
    snapshots = {"covid_data": make_df(spark, schemas.SNAPSHOT, [{"row_id": 1}])}
    broker = FolderBroker(spark, tmp_path / "topics")
    for checkpoint in ("first", "first", "second"):
        await_termination(
            capture.capture_tables(
                change_log, snapshots, broker, f"{tmp_path}/{checkpoint}"
            )
        )
    assert broker.read("covid.covid_data").count() == 2


def test_watermark_bounds_deduplication_state(spark, tmp_path):
    change_log = FileStreamFixture(spark, tmp_path / "log", schemas.ROW_CHANGE)
    deduped_df = dedupe_changes(change_log.stream, within="1 day")
    later_change = make_row_change(2, 1, "u", ts=NOON + timedelta(days=30))
    for batch in (
        [make_row_change(1, 1, "c")],
        [make_row_change(1, 1, "c"), later_change],
        [later_change],
    ):
        change_log.deliver(*batch)
        query = write_folder(deduped_df, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        await_termination(query)
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out"), "seq") == [(1,), (2,)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_retracting_large_value_preserves_precision_of_small_values(spark, tmp_path):
    change_log = FileStreamFixture(spark, tmp_path / "log", schemas.ROW_CHANGE)
    rows = [{"row_id": 1, "location": "Alba", "new_cases": 0.1}]
    store = totals.LocationTotals(spark, tmp_path / "totals")
    job_args = (
        change_log.stream,
        make_df(spark, schemas.SNAPSHOT, rows),
        store,
        f"{tmp_path}/checkpoint",
    )
    for seq, cases in [(1, 1e300), (3, 0.2), (2, 77)]:
        change_log.deliver(
            make_row_change(seq, 2, "u", {"location": "Alba", "new_cases": cases})
        )
        await_termination(totals.maintain_location_totals(*job_args))
    assert collect_tuples(store.read(), "location", "row_count", "cases") == [
        ("Alba", 2, 0.3)
    ]


def test_large_values_of_different_magnitudes_are_retracted_exactly(spark, tmp_path):
    change_log = FileStreamFixture(spark, tmp_path / "log", schemas.ROW_CHANGE)
    rows = [{"row_id": 1, "new_cases": 1e300}, {"row_id": 2, "new_cases": 1e19}]
    store = totals.LocationTotals(spark, tmp_path / "totals")
    job_args = (
        change_log.stream,
        make_df(spark, schemas.SNAPSHOT, rows),
        store,
        f"{tmp_path}/checkpoint",
    )
    for row_id, cases, total in [(1, 5, 1e19), (2, 7, 12)]:
        change_log.deliver(make_row_change(row_id, row_id, "u", {"new_cases": cases}))
        await_termination(totals.maintain_location_totals(*job_args))
        assert collect_tuples(store.read(), "row_count", "cases") == [(2, total)]


def test_deduplication_keeps_one_state_row_per_change(spark, tmp_path):
    change_log = FileStreamFixture(spark, tmp_path / "log", schemas.ROW_CHANGE)
    for _ in range(2):
        change_log.deliver(*(make_row_change(seq % 5, 1, "u") for seq in range(50)))
    query = write_folder(
        dedupe_changes(change_log.stream), f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    )
    await_termination(query)
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [5]


def test_incremental_export_is_idempotent_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def build_report(**cases):
        day = date(2021, 1, 2)
        rows = [
            {"row_id": ord(key), "date": day, "new_cases": n}
            for key, n in cases.items()
        ]
        return rate_report(make_df(spark, schemas.SNAPSHOT, rows), keep=["row_id"])

    def run_export(**cases):
        IncrementalExport(spark, tmp_path / "state").export(
            build_report(**cases), broker
        )
        return collect_tuples(
            decode_json(broker.read("covid_new_rate"), REPORT_CHANGE_SCHEMA),
            "op",
            "new_cases",
        )

    broker = FolderBroker(spark, tmp_path / "topics")
    assert run_export(a=1, b=2) == run_export(a=1, b=2) == [("c", 1), ("c", 2)]
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(broker, "publish", crash)
        run_export(a=5)
    assert run_export(a=5) == [("c", 1), ("c", 2), ("d", 2), ("u", 5)]


def test_stage_failure_skips_downstream_stages(spark, tmp_path, monkeypatch):
    broker = FolderBroker(spark, tmp_path / "topics")
    database = ParquetWarehouse(spark, tmp_path / "db")
    database.create("covid_new_rate", schemas.REPORT)
    monkeypatch.setattr(database, "append", crash)
    landing_dir = write_landing_file(tmp_path, "a.csv", HEADER, csv_line("Alba"))
    with pytest.raises(StreamingQueryException):
        end_to_end.run_all_stages(
            spark, landing_dir, broker, database, f"{tmp_path}/checkpoint"
        )
    assert broker.topics() == ["covid"]


def test_stream_is_stopped_on_timeout(spark, tmp_path, inbox):
    def start_unbounded_query():
        return write_batches(
            inbox.stream, crash, f"{tmp_path}/checkpoint", interval="1 second"
        )

    assert stop_after(start_unbounded_query(), 0.2) is False
    with pytest.raises(TimeoutError):
        await_termination(start_unbounded_query(), 0.2)
    assert spark.streams.active == []


def test_batch_stage_is_cancelled_on_timeout(spark):
    with pytest.raises(TimeoutError), end_to_end.time_limit(spark, 0.01):
        spark.range(10**15).selectExpr("max(hash(id))").collect()


def test_starting_stream_leaves_session_config_unchanged(spark, tmp_path, inbox):
    original_conf = dict(spark.conf.getAll)
    await_termination(write_batches(inbox.stream, crash, f"{tmp_path}/checkpoint"))
    assert spark.conf.getAll == original_conf
