"""Tests for recovering quarantined messages. The malformed payloads are synthetic."""

import json
from contextlib import suppress
from datetime import date, datetime, timedelta

from caseledger.operators.message_repair import repair_observations
from caseledger.operators.messages import encode_headers
from caseledger.plans import reports, reports_sql
from caseledger.schemas import MEASURES, MESSAGE
from caseledger.sources.topics import FolderBroker
from caseledger.streaming import report_loads
from caseledger.streaming.control import await_termination
from tests.support import (
    assert_same_rows,
    make_df,
    make_message,
    run_duckdb_query,
    collect_tuples,
)

DAY = date(2021, 1, 2)

# Each payload with the expected (repairs, location, date, new_cases) per recovered observation.
PAYLOADS = [
    (
        '{"location":"a","date":"02/01/2021","new_cases":"12"}',
        [("redated", "a", DAY, 12)],
    ),
    ('{"date":18629,"new_cases":"n/a","Other":1}', [("redated", None, DAY, None)]),
    ('{"LOCATION":"a","Date":"2021-01-02"}', [("renamed", "a", DAY, None)]),
    (b'{"location":"Zo\xeb","date":"2021-01-02"}', [("re_encoded", "Zoë", DAY, None)]),
    (
        ' [{"date":"2021-01-02"}, 5, null, {}, {"Date":18629}]',
        [
            ("unwrapped", None, DAY, None),
            ("unwrapped,renamed,redated", None, DAY, None),
        ],
    ),
    (b'{"location":"S\xc3\xa3o \xff","date":"2021-01-02"}', []),
    ('{"date":"31/12/2999"}', []),
    ('{"date":"30/02/2021"}', []),
    ('{"date":1609545600}', []),
    ('{"date":"2021-01-02","new_cases":1', []),
    ('[{"date":"2021-01-02"},{"date":', []),
    ("", []),
    (None, []),
]


def make_malformed_messages_df(spark):
    return make_df(
        spark,
        MESSAGE,
        [make_message(offset, value) for offset, (value, _) in enumerate(PAYLOADS)],
    )


def test_repairs_only_unambiguous_errors(spark):
    repaired_df = repair_observations(make_malformed_messages_df(spark))
    actual = collect_tuples(
        repaired_df, "offset_no", "item_no", "repairs", "location", "date", "new_cases"
    )
    expected = [
        (offset, *row) for offset, (_, rows) in enumerate(PAYLOADS) for row in rows
    ]
    assert [(offset, *row) for offset, _, *row in actual] == expected


def test_recovered_messages_are_loaded_once_and_not_quarantined_again(spark, tmp_path):
    broker = FolderBroker(spark, tmp_path / "topics")
    broker.publish(make_malformed_messages_df(spark).select("*", encode_headers({})))
    tables = report_loads.LoadOutcomeTables(spark, tmp_path / "load")
    for _ in range(3):
        await_termination(
            report_loads.load_report_with_quarantine(
                broker, tables, f"{tmp_path}/loading"
            )
        )
        await_termination(
            report_loads.recover_quarantined(tables, broker, f"{tmp_path}/recovery")
        )
    assert tables.report.read().count() == sum(len(rows) for _, rows in PAYLOADS)
    assert tables.quarantine.read().count() == len(PAYLOADS)


def test_recovered_message_does_not_overwrite_later_revision(spark, tmp_path):
    broker = FolderBroker(spark, tmp_path / "topics")
    for day, cases in [("02/01/2021", 10), ("2021-01-02", 99)]:
        message = make_message(0, {"location": "Alba", "date": day, "new_cases": cases})
        broker.publish(
            make_df(spark, MESSAGE, [message]).select("*", encode_headers({}))
        )
    tables = report_loads.LoadOutcomeTables(spark, tmp_path / "load")
    await_termination(
        report_loads.load_report_with_quarantine(broker, tables, f"{tmp_path}/loading")
    )
    await_termination(
        report_loads.recover_quarantined(tables, broker, f"{tmp_path}/recovery")
    )
    report = report_loads.current_report(spark, tmp_path / "report")
    await_termination(report_loads.upsert_report(broker, report, f"{tmp_path}/upsert"))
    assert broker.read("covid").count() == 3
    assert collect_tuples(report.read(), "new_cases") == [(99,)]


def parse_items_leniently(payload):
    for encoding in ("utf-8", "latin-1"):
        with suppress(ValueError):
            value = json.loads(payload.decode(encoding))
            return value if isinstance(value, list) else [value]
    return []


def parse_date_leniently(text, sent_at):
    with suppress(ValueError):
        return datetime.strptime(text[:10], "%Y-%m-%d").date()
    parsed_date = (
        date(1970, 1, 1) + timedelta(int(text)) if text.isdigit() else date.max
    )
    with suppress(ValueError):
        parsed_date = datetime.strptime(text, "%d/%m/%Y").date()
    return parsed_date if parsed_date <= sent_at.date() + timedelta(1) else None


def parse_number_leniently(value):
    with suppress(ValueError):
        return float(str(value))
    return None


def test_recovery_matches_reference_implementation(spark, dataset):
    quarantined_sql = f"""
        SELECT m.* FROM ({reports_sql.LOAD_REPORT_WITH_QUARANTINE})
        JOIN topic_messages AS m USING (partition_no, offset_no)
        WHERE topic = 'covid' AND outcome IN ('malformed', 'bad_date')"""
    expected = []
    for row in run_duckdb_query(dataset, quarantined_sql):
        position = {"partition_no": row["partition_no"], "offset_no": row["offset_no"]}
        for item_no, item in enumerate(parse_items_leniently(row["value"])):
            fields = (
                {k.lower(): v for k, v in item.items()}
                if isinstance(item, dict)
                else {}
            )
            if parsed_date := parse_date_leniently(
                str(fields.get("date")), row["sent_at"]
            ):
                measures = {
                    name: parse_number_leniently(fields.get(name)) for name in MEASURES
                }
                expected.append(
                    {**position, "item_no": item_no, "date": parsed_date, **measures}
                )
    recovered_df = reports.recover_quarantined_messages(spark, dataset)
    assert_same_rows(recovered_df.select(*expected[0]), expected)
