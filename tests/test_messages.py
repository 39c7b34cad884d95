"""Tests for message encoding and decoding. The malformed payloads are synthetic."""

import json
import math
from datetime import date

import pytest

from caseledger import schemas
from caseledger.operators import messages
from caseledger.operators.changes import route_changes
from caseledger.operators.topic_audits import field_profile
from caseledger.plans import topics
from caseledger.sources.dataset import TABLE_SCHEMAS, load
from caseledger.sources.topics import FolderBroker
from tests.support import (
    assert_same_rows,
    make_df,
    make_message,
    get_physical_plan,
    read_table_rows,
    collect_tuples,
)

DAY = date(2021, 1, 2)
NULL_ROW = (None, None, None)

# Each payload with its expected (location, date, new_cases) and load outcome.
PAYLOADS = [
    ('{"location":"a","date":"2021-01-02","new_cases":1}', ("a", DAY, 1.0), "loaded"),
    (
        ' {"new_cases":1E2,"x":{"date":3},"d\\u0061te":"2021-01-02"}\n',
        (None, DAY, 100.0),
        "loaded",
    ),
    ('{"Location":"a","date":"2021-01-02T10:00:00"}', (None, DAY, None), "loaded"),
    ('{"location":[1],"date":"2021-01-02"}', ("[1]", DAY, None), "loaded"),
    ('{"date":"2021-01-02","new_cases":"Infinity"}', (None, DAY, math.inf), "loaded"),
    (
        '{"new_cases":"12","location":" a ","date":"2021-01-02"}',
        (" a ", DAY, None),
        "loaded_with_nulls",
    ),
    (
        '{"icu_patients":[{"new_cases":3}],"date":"2021-01-02"}',
        (None, DAY, None),
        "loaded_with_nulls",
    ),
    (
        '{"date":"2020-02-29","new_cases":"12"}',
        (None, date(2020, 2, 29), None),
        "before_cutoff",
    ),
    ('{"date":"02/01/2021","new_cases":1}', (None, None, 1.0), "bad_date"),
    ('{"date":18629}', NULL_ROW, "bad_date"),
    ('{"date":"18629"}', NULL_ROW, "bad_date"),
    ('{"date":"2021-02-29"}', NULL_ROW, "bad_date"),
    ('{"date":"2021-01-023"}', NULL_ROW, "bad_date"),
    ("{}", NULL_ROW, "bad_date"),
    (" { }\r\n", NULL_ROW, "bad_date"),
    ('{"location":"a","date":"2021-01-02"', NULL_ROW, "malformed"),
    ('{"location":"a","date":"2021-01-02",}', NULL_ROW, "malformed"),
    ('{"location":"a","date":"2021-01-02"}}', NULL_ROW, "malformed"),
    ('{"location":"a","date":"2021-01-02"}{}', NULL_ROW, "malformed"),
    ('{"location":"a","date":"2021-01-02"},"next":{}', NULL_ROW, "malformed"),
    ('{"date":"2021-01-02","review":{"by":"a"}', NULL_ROW, "malformed"),
    ('{"date":"2021-01-02","location":"a}', NULL_ROW, "malformed"),
    ('{"location":"a\\q","date":"2021-01-02"}', NULL_ROW, "malformed"),
    ('[{"location":"a","date":"2021-01-02"}]', NULL_ROW, "malformed"),
    (b'{"location":"\xff","date":"2021-01-02"}', NULL_ROW, "malformed"),
    ("null", NULL_ROW, "malformed"),
    ("", NULL_ROW, "empty"),
    (None, NULL_ROW, "empty"),
]


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        schemas.MESSAGE,
        [
            make_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ],
    )


def test_decoding_matches_fields_by_name_and_returns_nulls_for_invalid_payloads(spark):
    payloads, expected, _ = zip(*PAYLOADS)
    decoded_df = messages.decode_observations(
        make_messages_df(spark, payloads), keep=["offset_no"]
    )
    actual = collect_tuples(decoded_df, "offset_no", "location", "date", "new_cases")
    assert [row[1:] for row in actual] == list(expected)


def test_classifies_each_payload_by_load_outcome(spark):
    payloads, _, expected = zip(*PAYLOADS)
    classified_df = messages.classify_observations(make_messages_df(spark, payloads))
    assert collect_tuples(classified_df, "offset_no", "outcome") == list(
        enumerate(expected)
    )


def test_filter_does_not_duplicate_json_parsing(spark, data_dir):
    decoded_df = messages.decode_keyed_observations(
        load(spark, data_dir, "topic_messages"), ["new_cases"]
    )
    assert (
        get_physical_plan(decoded_df.filter("date >= '2020-03-01'")).count("from_json")
        == 1
    )


def test_encoding_preserves_column_order_and_omits_nulls(spark):
    rows = [{"new_cases": math.nan, "date": DAY, "location": "Zoë"}, {}]
    encoded_df = messages.encode_json(
        make_df(spark, schemas.OBSERVATION, rows), "covid"
    )
    assert collect_tuples(encoded_df, "key", "value") == [
        (None, '{"location":"Zoë","date":"2021-01-02","new_cases":"NaN"}'.encode()),
        (None, b"{}"),
    ]


@pytest.mark.parametrize(
    "table", ["observations", "row_changes", "doc_changes", "doc_messages"]
)
def test_json_round_trip_preserves_rows(spark, awkward_dir, table):
    df = load(spark, awkward_dir, table)
    assert_same_rows(
        messages.decode_json(messages.encode_json(df, "any"), TABLE_SCHEMAS[table]), df
    )


def test_field_profile_uses_raw_json_type_of_last_duplicate_key(spark):
    payload = r'{"a":1,"a":"true","b":{"c":1,"c":2},"s\"":"[\\","":null,"n":-1e3,"f":false,"l":["x"]}'
    assert collect_tuples(
        field_profile(make_messages_df(spark, [payload])), "field", "json_type"
    ) == [
        ("", "null"),
        ("a", "string"),
        ("b", "object"),
        ("f", "boolean"),
        ("l", "array"),
        ("n", "number"),
        ('s"', "string"),
    ]


def test_tail_returns_all_messages_as_text_and_prints_without_truncation(
    spark, dataset, capsys
):
    def decode_utf8(raw):
        return None if raw is None else raw.decode(errors="replace")

    source_rows = [
        row
        for row in read_table_rows(dataset, "topic_messages")
        if row["topic"] == "covid"
    ]
    expected = [
        {"key": decode_utf8(row["key"]), "value": decode_utf8(row["value"])}
        for row in source_rows
    ]
    assert_same_rows(topics.tail_topic_to_console(spark, dataset), expected)
    stdout = capsys.readouterr().out
    assert any(
        len(row["value"] or "") > 100 and row["value"] in stdout for row in expected
    )


@pytest.mark.parametrize(
    ("value", "outcome"),
    [
        ('{"date":"2021-01-02","new_cases":NaN}', "malformed"),
        ('{"date":"2021-01-02","new_cases":+INF}', "malformed"),
        ('{"date":"2021-01-02","other":[-Infinity]}', "malformed"),
        ('{"date":"2021-01-02"},null]} junk', "malformed"),
        ('{"date":"2021-01-02"},"":null}} junk', "malformed"),
        ('1},"sealed":{"":{"date":"2021-01-02"}', "malformed"),
        ('{"date":"2021-01-02"},"":null},"more":{"":{}', "malformed"),
        ('{"date":"2021-01-02 junk"}', "bad_date"),
        ('{"date":"2021-01-02T10:30:00.5+01:00","location":"\\" NaN"}', "loaded"),
        ('{"date":"2021-01-02","new_cases":"NaN"}', "loaded"),
    ],
)
def test_only_well_formed_json_is_loaded(spark, value, outcome):
    classified_df = messages.classify_observations(
        make_df(spark, schemas.MESSAGE, [make_message(0, value)])
    )
    assert collect_tuples(classified_df, "outcome") == [(outcome,)]
