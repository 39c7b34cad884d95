import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from caseledger.plans import ingest as plans
from caseledger.sources import landing
from caseledger.sources.dataset import load
from caseledger.sources.tables import AppendTable
from caseledger.sources.topics import FolderBroker
from caseledger.streaming import control, ingest
from caseledger.streaming.control import await_termination
from tests.support import (
    HEADER,
    collect_all_tuples,
    assert_same_rows,
    csv_line,
    write_landing_file,
    settings,
    collect_tuples,
    write_dataset,
)

OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, tmp_path / "topics")


def test_ingests_one_file_per_batch_exactly_once(spark, tmp_path, broker):
    for name in "abc":
        landing_dir = write_landing_file(
            tmp_path, f"{name}.csv", HEADER, csv_line(name)
        )

    def ingest_and_count_batches():
        query = ingest.ingest(spark, landing_dir, broker, f"{tmp_path}/checkpoint")
        await_termination(query)
        return sum(progress.numInputRows > 0 for progress in query.recentProgress)

    assert ingest_and_count_batches() == 3
    assert ingest_and_count_batches() == 0
    write_landing_file(tmp_path, "d.csv", HEADER, csv_line("d"), csv_line("d"))
    assert ingest_and_count_batches() == 1
    assert broker.read("covid").count() == 5


@pytest.fixture
def plain_session(spark):
    """Return a session with Spark's default file splitting for four cores."""
    session = spark.newSession()
    session.conf.unset(OPEN_COST_SETTING)
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    return session


def ingest_long_file(session, tmp_path, *leading_lines):
    """Assert that a 1.2 MB file is published in full and in order, and return the task count."""
    locations = [f"{i:0>1000}" for i in range(1100)]
    landing_dir = write_landing_file(
        tmp_path, "long.csv", *leading_lines, HEADER, *map(csv_line, locations)
    )
    broker = FolderBroker(session, tmp_path / "topics")
    original_conf = session.conf.getAll
    query = ingest.ingest(session, landing_dir, broker, f"{tmp_path}/checkpoint")
    await_termination(query)
    published_df = broker.read("covid")
    rows = collect_tuples(published_df, "offset_no", "value")
    assert [json.loads(value)["location"] for _, value in rows] == locations
    assert query.lastProgress.batchId == 0
    assert session.conf.getAll == original_conf
    return len(published_df.inputFiles())


@pytest.mark.parametrize("blank_lines", [0, 600])
def test_single_file_batch_is_split_across_tasks(plain_session, tmp_path, blank_lines):
    assert ingest_long_file(plain_session, tmp_path, *[" " * 1000] * blank_lines) >= 3


def test_ingest_respects_session_open_cost_setting(plain_session, tmp_path):
    plain_session.conf.set(OPEN_COST_SETTING, "8m")
    assert ingest_long_file(plain_session, tmp_path) == 1


def test_file_source_log_is_compacted_without_losing_entries(
    plain_session, tmp_path, broker
):
    plain_session.conf.set("spark.sql.streaming.minBatchesToRetain", "2")
    plain_session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    for names in ("abcdefg", "h"):
        for name in names:
            landing_dir = write_landing_file(
                tmp_path, f"{name}.csv", HEADER, csv_line(name)
            )
        await_termination(
            ingest.ingest(plain_session, landing_dir, broker, f"{tmp_path}/checkpoint")
        )
    assert len(list(tmp_path.glob("checkpoint/sources/0/[0-9]*"))) <= 4
    assert broker.read("covid").count() == 8


def test_ingest_query_runs_in_calling_session(spark, tmp_path, broker):
    landing_dir = write_landing_file(tmp_path, "a.csv", HEADER, csv_line("Alba"))
    query = ingest.ingest(
        spark, landing_dir, broker, f"{tmp_path}/checkpoint", interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.id in [active_query.id for active_query in spark.streams.active]
        assert spark.catalog.listTables("global_temp", "source_*") == []
    finally:
        query.stop()


def test_cluster_uses_filesystem_checkpoint_manager_for_file_uris(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(control, "is_local", lambda session: False)
    managers = []

    def record_checkpoint_manager(batch_df, token):
        conf_key = "spark.sql.streaming.checkpointFileManagerClass"
        managers.append(
            batch_df.sparkSession.conf.get(conf_key, "default").split(".")[-1]
        )

    lines_df = landing.read_lines(spark, write_landing_file(tmp_path, "a.csv", HEADER))
    await_termination(
        control.write_batches(
            lines_df, record_checkpoint_manager, f"file://{tmp_path}/checkpoint"
        )
    )
    assert managers == ["FileSystemBasedCheckpointFileManager"]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, broker):
    landing_dir = write_landing_file(tmp_path, "new.csv", HEADER, csv_line("New"))
    await_termination(
        ingest.ingest(spark, landing_dir, broker, f"{tmp_path}/checkpoint")
    )
    write_landing_file(tmp_path, "old.csv", HEADER, csv_line("Old"))
    os.utime(f"{landing_dir}/old.csv", (1_000_000, 1_000_000))
    await_termination(
        ingest.ingest(spark, landing_dir, broker, f"{tmp_path}/checkpoint")
    )
    assert broker.read("covid").count() == 2


def test_files_with_glob_characters_in_name_are_read_once(spark, tmp_path, broker):
    for name in ("cases", "cases[1]", "{cases}"):
        landing_dir = write_landing_file(
            tmp_path, f"{name}.csv", HEADER, csv_line("Alba")
        )
    await_termination(
        ingest.ingest(
            spark, landing_dir, broker, f"{tmp_path}/checkpoint", max_files=None
        )
    )
    assert broker.read("covid").count() == 3


def test_splitting_large_files_preserves_rows(spark, awkward_dir, tmp_path, broker):
    for topic, max_lines in [("whole", 10**9), ("cut", 3)]:
        landing.restore_files(
            load(spark, awkward_dir, "lake_lines"), f"{tmp_path}/{topic}", max_lines
        )
        ingest_args = (
            spark,
            f"{tmp_path}/{topic}",
            broker,
            f"{tmp_path}/{topic}-checkpoint",
            topic,
        )
        await_termination(ingest.ingest(*ingest_args, max_files=None))
    assert len(list(tmp_path.glob("cut/*/*"))) > len(list(tmp_path.glob("whole/*/*")))
    assert_same_rows(
        broker.read("cut").select("value"), broker.read("whole").select("value")
    )


def recorded(tmp_path, *files):
    rows = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files)
        for line_no, line in lines
    ]
    return write_dataset(tmp_path / "data", lake_lines=rows)


def test_ingest_plan_runs_one_batch_per_file(spark, tmp_path):
    data_dir = recorded(tmp_path, *[[(1, HEADER), (2, csv_line("Alba"))]] * 40)
    published_df = plans.ingest_csv_to_topic(spark, data_dir)
    assert len({Path(file).parent for file in published_df.inputFiles()}) == 40


def test_large_file_with_blank_chunks_has_one_header_check_result(spark, tmp_path):
    lines = ["", " ", HEADER, "", csv_line("Alba")]
    data_dir = recorded(
        tmp_path,
        [(n * landing.MAX_LINES_PER_FILE, line) for n, line in enumerate(lines)],
    )
    assert collect_all_tuples(plans.ingest_with_header_check(spark, data_dir)) == [
        (0, 56, None, True, 1, 1)
    ]


def test_readers_parse_lines_and_numbers_consistently(spark, tmp_path):
    numeric_literals = ["12d", "3f", "0x1p3", "1e2"]
    numeric_lines = [csv_line("3d", new_cases=text) for text in numeric_literals]
    lines = [
        " ",
        f"{HEADER}\r",
        csv_line("Al\rba"),
        "\t",
        "  ",
        "x,y,Short\r",
        *numeric_lines,
    ]
    data_dir = recorded(tmp_path, list(enumerate(lines, 1)))
    expected = [
        (None, None),
        *[("3d", None)] * 3,
        ("3d", 100),
        ("Al\rba", None),
        ("Short", None),
    ]
    for query in (plans.ingest_csv_to_topic, plans.lake_to_table_by_header):
        assert (
            collect_tuples(query(spark, data_dir), "location", "new_cases") == expected
        )
    audit_df = plans.ingest_with_header_check(spark, data_dir)
    assert collect_tuples(audit_df, "data_lines", "published") == [(7, 7)]


def test_ingest_with_header_check_scans_files_once(spark, tmp_path, broker):
    landing_dir = write_landing_file(
        tmp_path, "a.csv", HEADER, csv_line("Alba"), "short"
    )
    audit = ingest.HeaderAudit(spark, tmp_path / "audit")
    query = ingest.ingest_checking_headers(
        spark, landing_dir, broker, audit, f"{tmp_path}/checkpoint"
    )
    await_termination(query)
    assert query.lastProgress.numInputRows == 3


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path, broker):
    lines = [
        csv_line("Alba", new_cases="1" if line_no % 50 else "many")
        for line_no in range(2, 301)
    ]
    landing_dir = write_landing_file(tmp_path, "long.csv", HEADER, *lines)
    quarantine = AppendTable(spark, tmp_path / "quarantine")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        await_termination(
            ingest.ingest_strictly(
                spark, landing_dir, broker, quarantine, f"{tmp_path}/checkpoint"
            )
        )
    rejected = collect_tuples(quarantine.read(), "line_no", "reason", "bad_field")
    assert rejected == [
        (line_no, "bad_number", "new_cases") for line_no in range(50, 301, 50)
    ]
    assert broker.read("covid").count() == len(lines) - len(rejected)


def test_invalid_header_quarantines_entire_file(spark, tmp_path, broker):
    shifted_lines = ["", f"extra,{HEADER}", f"1,{csv_line('Bad')}"]
    write_landing_file(tmp_path, "bad.csv", *shifted_lines)
    landing_dir = write_landing_file(
        tmp_path, "good.csv", HEADER.upper(), csv_line("Good")
    )
    audit = ingest.HeaderAudit(spark, tmp_path / "audit")
    await_termination(
        ingest.ingest_checking_headers(
            spark, landing_dir, broker, audit, f"{tmp_path}/checkpoint"
        )
    )
    assert collect_tuples(audit.quarantine.read(), "line_no", "line") == list(
        enumerate(shifted_lines, 1)
    )
    [published] = (
        broker.read("covid").select(col("value").cast("string"), "headers").collect()
    )
    assert published.value == '{"location":"Good","date":"2021-01-02"}'
    assert published.headers["source_file"].endswith("good.csv")
