"""End-to-end tests that run every command through the real argument parser on small inputs."""

import shutil
from datetime import date

import pytest

from caseledger.cli import main, open_broker, open_database
from caseledger.commands.changes import TABLE_VIEWS
from caseledger.commands.topics import MESSAGE_VIEWS, TOPIC_VIEWS
from caseledger.operators.changes import flatten_images, drop_deleted
from caseledger.operators.messages import encode_headers
from caseledger.plans import changes_sql, documents_sql
from caseledger.sources.database import ParquetWarehouse, embedded_database
from caseledger.sources.dataset import load
from caseledger.sources.topics import FolderBroker, KafkaBroker
from caseledger.streaming.replicas import replica_table
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_line,
    write_landing_file,
    run_duckdb_query,
)


@pytest.fixture
def run(spark, tmp_path, awkward_dir):
    """Return a CLI runner that expands ``~`` to a temp folder and ``@`` to the edge-case dataset."""

    def run_command(line):
        placeholders = str.maketrans({"~": str(tmp_path), "@": awkward_dir})
        main([arg.translate(placeholders) for arg in line.split()], spark)

    write_landing_file(
        tmp_path,
        "a.csv",
        HEADER,
        csv_line("Alba", total_cases="200", total_deaths="3"),
        "short",
    )
    for table in ("row_changes", "doc_messages", "doc_changes"):
        (tmp_path / table).mkdir()
        shutil.copy(f"{awkward_dir}/{table}.parquet", tmp_path / table)
    return run_command


def count_stored_rows(spark, folder):
    return spark.read.parquet(str(folder), recursiveFileLookup=True).count()


def test_pipeline_stages_run_individually(spark, tmp_path, run, capsys):
    database_url = embedded_database(spark, f"{tmp_path}/db").url
    run("ingest --folder ~/landing --broker ~/topics --checkpoint ~/ingest")
    run(
        f"load-report --broker ~/topics --database {database_url} --checkpoint ~/load --timeout 120"
    )
    run(f"export-report --broker ~/topics --database {database_url}")
    run("tail --broker ~/topics")
    expected_json = (
        '{"location":"Alba","date":"2021-01-02",'
        '"total_cases":200.0,"total_deaths":3.0,"mortality_rate":1.5}'
    )
    assert expected_json in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "written"),
    [
        (
            "run-all --folder ~/landing --broker ~/t --database ~/db --report-topic out",
            "t/out",
        ),
        (
            "ingest-checked --folder ~/landing --broker ~/t --output ~/out",
            "out/verdicts",
        ),
        (
            "ingest-checked --folder ~/landing --broker ~/t --output ~/out --check lines",
            "out",
        ),
        ("convert-by-header --folder ~/landing --output ~/out", "out"),
        (
            "export-report-changes --snapshot @/snapshot_new.parquet --broker ~/t --topic x",
            "t/x",
        ),
        (
            "capture-tables --changes ~/row_changes --broker ~/t --tables covid_archive sites"
            " --snapshots sites=@/snapshot_old.parquet --prefix db --suffix log",
            "t/db.sites.log",
        ),
        ("route-changes --changes ~/row_changes --broker ~/t", "t/covid.covid_data"),
        (
            "publish-log --changes ~/row_changes --broker ~/t --partitions 3",
            "t/covid.covid_data",
        ),
        (
            "follow-sites --messages ~/doc_messages --topics sourceB --changes ~/row_changes"
            " --documents @/stored_docs.parquet --snapshot @/snapshot_old.parquet --output ~/out",
            "out/view",
        ),
        ("dedupe-log --changes ~/row_changes --output ~/out", "out"),
        (
            "invalidate-caches --changes ~/row_changes --broker ~/t --target stale",
            "t/stale",
        ),
        (
            "follow-collection --messages ~/doc_messages --topics sourceB"
            " --documents @/stored_docs.parquet --output ~/out",
            "out",
        ),
        ("replicate --changes ~/row_changes --output ~/out", "out"),
        (
            "sink-documents --messages ~/doc_messages --topics sourceA sourceB --default sink"
            " --overrides sourceB=sites:key --block note --renames props.k=level"
            " --rename-patterns ^src_=source_ --delete-on-null --output ~/out",
            "out/collections/sites",
        ),
        (
            "publish-document-changes --changes ~/doc_changes --documents @/stored_docs.parquet"
            " --ops update --matches doc.kind=CLINIC --collation UNICODE_CI_AI"
            " --namespace health.sites --broker ~/t",
            "t/health.sites",
        ),
        *(
            (
                f"follow-table --table-view {view} --changes ~/row_changes"
                " --snapshot @/snapshot_old.parquet --output ~/out",
                "out",
            )
            for view in TABLE_VIEWS
        ),
    ],
)
def test_file_source_commands_write_output(spark, tmp_path, run, line, written):
    run(f"{line} --checkpoint ~/checkpoint")
    assert count_stored_rows(spark, tmp_path / written) > 0


@pytest.mark.parametrize(
    ("line", "written"),
    [
        (
            "load-report --database ~/db --exactly-once --checkpoint ~/c",
            "db/covid_new_rate",
        ),
        ("replay --start 2021-07-01T00:00 --target again --checkpoint ~/c", "t/again"),
        (
            "store-json --topics covid --max-bytes 9 --output ~/out --checkpoint ~/c",
            "out/rejected",
        ),
        ("dedupe-topic --target clean --checkpoint ~/c", "t/clean"),
        (
            "match-commits --changes ~/row_changes --output ~/out --checkpoint ~/c",
            "out/events",
        ),
        (
            "sink-documents --topics covid --default sink --output ~/out --checkpoint ~/c",
            "out/collections/sink",
        ),
        ("schema-history --topic covid --target history", "t/history"),
        *(
            (f"follow-topic --topic-view {view} --output ~/out --checkpoint ~/c", "out")
            for view in TOPIC_VIEWS | MESSAGE_VIEWS
        ),
    ],
)
def test_topic_source_commands_write_output(
    spark, tmp_path, awkward_dir, run, line, written
):
    source_dfs = [
        load(spark, awkward_dir, name) for name in ("topic_messages", "change_messages")
    ]
    combined_df = source_dfs[0].union(source_dfs[1])
    messages_df = combined_df.selectExpr("'covid' AS topic", "key", "value").select(
        "*", encode_headers({})
    )
    FolderBroker(spark, tmp_path / "t").publish(messages_df)
    run(f"{line} --broker ~/t")
    assert count_stored_rows(spark, tmp_path / written) > 0


def test_repeated_polling_publishes_rows_once(spark, tmp_path, awkward_dir, run):
    database = embedded_database(spark, f"{tmp_path}/db")
    snapshot_df = load(spark, awkward_dir, "snapshot_old")
    database.append(snapshot_df, "covid_data")
    for _ in range(2):
        run(
            f"poll-table --database {database.url} --broker ~/t --checkpoint ~/checkpoint"
        )
        assert (
            count_stored_rows(spark, tmp_path / "t/covid.covid_data")
            == snapshot_df.count()
        )


def test_replica_stays_in_sync_with_polled_table_via_topic(
    spark, tmp_path, awkward_dir, run
):
    for snapshot_name in ("snapshot_old", "snapshot_new"):
        snapshot_df = load(spark, awkward_dir, snapshot_name)
        ParquetWarehouse(spark, tmp_path / snapshot_name).append(
            snapshot_df, "covid_data"
        )
        run(
            f"poll-table --database ~/{snapshot_name} --broker ~/t --checkpoint ~/polling"
        )
        run("record-changes --broker ~/t --output ~/log --checkpoint ~/recording")
        run("replicate --changes ~/log --output ~/replica --checkpoint ~/replicating")
        replica_df = drop_deleted(replica_table(spark, tmp_path / "replica").read())
        assert_same_rows(replica_df.select(snapshot_df.columns), snapshot_df)


def test_batch_commands(spark, tmp_path, run, capsys):
    run("backfill --observations @/observations.parquet --output ~/months")
    run(
        "store-report-documents --observations @/observations.parquet --output ~/documents"
    )
    run("query --name latest_rates --data @ --output ~/rates")
    run("query --name latest_rates --data @")
    daily_count, monthly_count, location_count = (
        count_stored_rows(spark, tmp_path / folder)
        for folder in ("months", "documents", "rates")
    )
    assert daily_count > monthly_count > location_count > 0
    assert "mortality_date" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "statement"),
    [
        (
            "row-history --changes ~/row_changes --snapshot @/snapshot_old.parquet",
            changes_sql.ROW_VERSION_HISTORY,
        ),
        (
            "merge-documents --messages ~/doc_messages --topics sourceB"
            " --documents @/stored_docs.parquet",
            documents_sql.UPSERT_DOCUMENTS,
        ),
        (
            "rebuild-collection --changes ~/doc_changes --documents @/stored_docs.parquet",
            documents_sql.APPLY_DOCUMENT_CHANGES,
        ),
    ],
    ids=["row-history", "merge-documents", "rebuild-collection"],
)
def test_single_table_commands_match_reference_sql(
    spark, tmp_path, awkward_dir, run, line, statement
):
    run(f"{line} --output ~/out")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), run_duckdb_query(awkward_dir, statement)
    )


def test_compact_log_writes_row_images(spark, tmp_path, awkward_dir, run):
    run("compact-log --changes ~/row_changes --output ~/out")
    output_df = flatten_images(spark.read.parquet(f"{tmp_path}/out"))
    assert_same_rows(
        output_df, run_duckdb_query(awkward_dir, changes_sql.COMPACT_CHANGE_LOG)
    )


def test_url_selects_connector_and_repr_hides_credentials(spark, tmp_path):
    # These are dummy credentials for this test.
    properties_path = tmp_path / "db.properties"
    properties_path.write_text("# login\nuser = loader\n\npassword=not=real\n")
    database = open_database(spark, "jdbc:postgresql://db/health", properties_path)
    assert database.properties == {"user": "loader", "password": "not=real"}
    assert "real" not in repr(database)
    assert open_broker(spark, "kafka://a:9092,b:9092", {}) == KafkaBroker(
        spark, "a:9092,b:9092"
    )


def test_replicates_table_with_custom_schema_and_composite_key(spark, tmp_path, run):
    schema = "ward string, bed int, patient struct<age: int>, since date"
    snapshots = [
        [("east", 1, (70,), None), ("east", 2, None, None), ("west", 1, (8,), None)],
        [
            ("east", 1, (71,), date(2021, 1, 2)),
            ("west", 1, (8,), None),
            ("west", 2, (5,), None),
        ],
    ]
    key_args = "--keys ward bed"
    for version, rows in enumerate(snapshots):
        beds_df = spark.createDataFrame(rows, schema)
        ParquetWarehouse(spark, tmp_path / f"db{version}").append(beds_df, "beds")
        run(
            f"poll-table --database ~/db{version} --table beds --broker ~/t --checkpoint ~/p {key_args}"
        )
    source_args = "--broker ~/t --topics covid.beds --snapshot ~/db0/beds"
    run(f"record-changes {source_args} --output ~/log --checkpoint ~/record {key_args}")
    run(
        f"replicate --changes ~/log --output ~/replica --checkpoint ~/replicate {key_args}"
    )
    log_schema = spark.read.parquet(f"{tmp_path}/log").schema
    replica_df = drop_deleted(
        replica_table(spark, tmp_path / "replica", log_schema, ["ward", "bed"]).read()
    )
    expected_df = spark.createDataFrame(snapshots[1], schema)
    assert_same_rows(replica_df.select(expected_df.columns), expected_df)
