"""A small edge-case dataset. All of the data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

from caseledger.schemas import DOCUMENT, MEASURES, OBSERVATION_FIELDS, ROW_FIELDS
from tests.support import HEADER, write_dataset

LOCATIONS = [
    "Alba",
    "Alba",
    "Alba",
    " alba",
    "ALBA ",
    "Zoë",
    "Zoë",
    'The "Reach", North',
    "Өлз",
    "",
]
METRIC_VALUES = [
    None,
    None,
    0.0,
    -3.0,
    0.1,
    12.0,
    250.5,
    4000.0,
    1e6,
    math.nan,
    math.inf,
    -math.inf,
]
DATES = [
    None,
    date(2020, 2, 29),
    date(2020, 3, 1),
    date(2020, 12, 31),
    date(2021, 1, 1),
    date(2021, 7, 4),
]

# The first timestamp falls in a daylight saving gap in the test session's time zone.
TIMESTAMPS = [
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 6, 30, 23, 59, 59, 999999),
    datetime(2021, 7, 1),
    datetime(2021, 7, 1, 0, 30),
    datetime(2021, 7, 1, 1, 0, 0, 1),
    datetime(2021, 7, 2),
    datetime(2021, 7, 15),
    datetime(2021, 8, 1),
    datetime(2023, 12, 31, 23, 59, 59, 123456),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"12",
    b"{}",
    b"[]",
    b"not json",
    b"\xff\xfe",
    b'{"location":"Alba","date":"2021-01-01"',
    b'{"location":"Alba","date":"2021-01-01"} trailing',
    b'[{"location":"Alba","date":"2021-01-01"}]',
    b"{'location':'Alba','date':'2021-01-01'}",
    b'{"location":"Al\xffba","date":"2021-01-01"}',
]


def write_edge_case_dataset(folder):
    rng = random.Random(7)
    return write_dataset(
        folder,
        observations=_generate_observations(rng),
        lake_lines=_generate_lake_lines(rng),
        topic_messages=_assign_topic_metadata(
            rng, _generate_observation_messages(rng), ["covid"] * 5 + ["Covid"]
        ),
        snapshot_old=[{"row_id": row_id, **_row(rng)} for row_id in range(-2, 14)],
        snapshot_new=[{"row_id": row_id, **_row(rng)} for row_id in range(4, 24)],
        row_changes=_simulate_redelivery(rng, _generate_row_changes(rng)),
        change_messages=_assign_topic_metadata(
            rng, _generate_change_messages(rng), ["covid.covid_data"] * 4 + ["covid.x"]
        ),
        stored_docs=[
            {"doc_id": doc_id, **_document(rng)} for doc_id in ["", *"aAbc", "kept"]
        ],
        doc_messages=_simulate_redelivery(rng, _generate_document_messages(rng)),
        doc_changes=_simulate_redelivery(rng, _generate_document_changes(rng)),
    )


def _row(rng):
    if rng.random() < 0.2:
        return dict.fromkeys(ROW_FIELDS)
    metrics = {name: rng.choice(METRIC_VALUES) for name in ROW_FIELDS[2:]}
    return {
        "location": rng.choice([None, *LOCATIONS]),
        "date": rng.choice(DATES),
        **metrics,
    }


def _generate_observations(rng):
    rows = [
        {**_row(rng), "continent": rng.choice([None, "East", "east"])}
        for _ in range(150)
    ]
    for location in ["Alba", "Zoë", "Өлз", "Flat"]:
        total_cases = 0.0
        for offset in range(110):
            baseline_cases = round(300 + 280 * math.sin(offset / 9))
            cases = 5.0 if location == "Flat" else baseline_cases + rng.random()
            total_cases += cases
            observation = {
                "location": location,
                "continent": "West" if rng.random() < 0.1 else "East",
                "date": date(2020, 2, 10) + timedelta(offset),
                "new_cases": cases * (40 if rng.random() < 0.03 else 1),
                "new_deaths": float(rng.randrange(9)),
                "total_cases": total_cases * (0.8 if rng.random() < 0.05 else 1),
                "total_deaths": float(offset),
                "people_vaccinated": offset * 1100.0 if rng.random() < 0.4 else None,
                "population": 100_000.0,
                "new_cases_per_million": cases * 10,
                "new_tests": rng.choice(METRIC_VALUES),
                "hosp_patients": rng.choice(METRIC_VALUES),
                "hospital_beds_per_thousand": rng.choice(
                    [None, None, 0.0, 2.5, math.nan]
                ),
                "stringency_index": rng.choice(
                    [None, math.nan, offset // 12 % 3 * 15.0]
                ),
            }
            if rng.random() < 0.95:
                rows += [observation] * rng.choice([1, 1, 1, 3])
            if rng.random() < 0.15:
                rows.append(
                    {**observation, rng.choice(MEASURES[:4]): rng.choice(METRIC_VALUES)}
                )
    rng.shuffle(rows)
    return [
        {"obs_id": index - 50, "loaded_at": rng.choice(TIMESTAMPS), **row}
        for index, row in enumerate(rows)
    ]


def _generate_csv_line(rng):
    fields = dict.fromkeys(OBSERVATION_FIELDS, "")
    fields["location"] = rng.choice(LOCATIONS)
    fields["tests_units"] = rng.choice(["", "back\\slash", " padded ", "#note"])
    bad_dates = ["2021-02-29", "2021-1-1", "+12021-01-01", "0000-01-01", "2021", ""]
    fields["date"] = rng.choice(["2021-01-01"] * 8 + ["2020-02-29", *bad_dates])
    numbers = ["12", "-3.5", "0", "1e3", "+.5"] * 8 + ["NaN", "1e999", "1,5", "n/a"]
    fields.update({name: rng.choice(numbers) for name in ROW_FIELDS[2:]})
    quote_all = rng.random() < 0.2
    cells = [
        '"' + text.replace('"', '""') + '"' if quote_all or "," in text else text
        for text in fields.values()
    ]
    return ",".join((cells + ["x", ""])[: rng.choice([56] * 8 + [1, 4, 55, 57, 58])])


def _generate_lake_lines(rng):
    swapped_header = HEADER.replace("total_cases,new_cases,", "new_cases,total_cases,")
    quoted_header = ",".join(f'"{name}"' for name in OBSERVATION_FIELDS)
    drifted_headers = [
        swapped_header,
        HEADER + ",date",
        "x,y, location,date",
        _generate_csv_line(rng),
    ]
    headers = [HEADER, HEADER.upper(), quoted_header, *drifted_headers]
    files = [["", "  "], [HEADER]]
    for header in headers:
        body = [_generate_csv_line(rng) for _ in range(14)] + [
            "",
            " ",
            header,
            HEADER,
            ",,,",
        ]
        files.append(["", header, *rng.sample(body, len(body)), body[0]])
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files, start=-2)
        for line_no, line in enumerate(lines, start=99_990)
    ][::-1]


def _generate_observation_messages(rng):
    edge_case_dates = ["2021-01-01T10:00:00", "2021-02-30", "18629", 18629, None]
    edge_case_numbers = ["12", "NaN", "-Infinity", "", True, [1], {"a": 1}]
    dates = [str(day) for day in DATES] * 3 + edge_case_dates
    numbers = [None, 0, 12, -3, 250.5, 1e6] * 3 + edge_case_numbers
    messages = [{"value": value} for value in MALFORMED_PAYLOADS * 2]
    for _ in range(130):
        payload = {name: rng.choice(numbers) for name in rng.sample(ROW_FIELDS[2:], 5)}
        payload |= {
            "location": rng.choice([*LOCATIONS, None, 5, ["x"]]),
            "date": rng.choice(dates),
        }
        payload |= rng.choice(
            [{}, {}, {"Location": "Other"}, {"a.b": {"date": "2022-02-02"}}]
        )
        value = json.dumps(payload, ensure_ascii=rng.random() < 0.5).encode()
        key = rng.choice([None, b"", b"\xff"])
        messages += [{"key": key, "value": value}] * rng.choice([1, 1, 2])
    return messages


def _assign_topic_metadata(rng, messages, topics):
    rng.shuffle(messages)
    return [
        {
            "topic": rng.choice(topics),
            "partition_no": rng.choice([0, 0, 0, 1, 7]),
            "offset_no": offset if offset < 150 else 2**40 + offset,
            "sent_at": rng.choice(TIMESTAMPS),
            **message,
        }
        for offset, message in enumerate(messages)
    ]


def _simulate_redelivery(rng, rows):
    delivered = rows + rng.sample(rows, len(rows) // 4) + [rows[3]] * (len(rows) // 2)
    return rng.sample(delivered, len(delivered))


def _generate_row_changes(rng):
    sparse_image = {"location": "Alba", "date": date(2021, 1, 1)}
    images = [None, *(_row(rng) for _ in range(12)), sparse_image]
    tables = ["covid_data"] * 5 + ["Covid_Data", "covid_archive", "a/b"]
    return [
        {
            "seq": seq * 2**54 + 1,
            "tx_id": rng.randrange(-5, 90),
            "source_table": rng.choice(tables),
            "row_id": rng.choice([1, rng.randrange(25), rng.randrange(25)]),
            "op": rng.choice("ccuuuddrD"),
            "ts": rng.choice(TIMESTAMPS),
            "before": rng.choice(images),
            "after": rng.choice(images),
        }
        for seq in range(-10, 170)
    ]


def _generate_change_messages(rng):
    def generate_row_image():
        fields = {
            "location": rng.choice(["Alba", 5, None]),
            "date": rng.choice(["2021-01-01", "2021-01-01T10:00:00", 18629]),
            "total_cases": rng.choice([12, 0.5, "12", "NaN", None]),
            rng.choice(["population", "Population", "a.b", ""]): 7,
            "review": {"date": "2022-02-02"},
        }
        return rng.choice([fields] * 5 + [None, {}, "text", [fields]])

    messages = [
        {"key": b'{"row_id":1}', "value": value} for value in MALFORMED_PAYLOADS
    ]
    for _ in range(150):
        envelope = {
            "source_table": rng.choice(["covid_data"] * 4 + ["Covid_Data", 5, None]),
            "op": rng.choice([*"cuuudm", 1]),
            "seq": rng.choice([rng.randrange(60)] * 9 + ["4", 4.5, None]),
            "ts_ms": rng.choice([1615689000123, -1, "now", None]),
            "before": generate_row_image(),
            "after": generate_row_image(),
        }
        wrapped = {"schema": {}, "payload": envelope}
        value = rng.choice([envelope, wrapped, {**envelope, "payload": 3}])
        bad_keys = [{"row_id": "1"}, {"Row_id": 1}, 1]
        key = rng.choice([{"row_id": rng.randrange(-1, 14)}] * 9 + bad_keys)
        messages.append(
            {"key": json.dumps(key).encode(), "value": json.dumps(value).encode()}
        )
    return messages


def _document(rng):
    choices = {
        "kind": ["clinic", "CLÍNIC", "clínic", "clinic ", "", "lab"],
        "location": LOCATIONS,
        "amount": METRIC_VALUES,
        "note": ["", 'line\nbreak "quoted" \\ \x00 \U0001f600'],
        "tags": [[], ["a", "a"], [None]],
        "props": [{}, {"k": 3, "src_name": "src_desk", "src_rev": 1}],
    }
    return {
        name: rng.choice(values) if rng.random() < 0.6 else None
        for name, values in choices.items()
    }


_DOC_IDS = ["a", "a", "a", "A", "", "b", "c", "d", "e", "f", "g"]


def _generate_document_messages(rng):
    return [
        {
            "seq": seq,
            "topic": rng.choice(["sourceA", "sourceB", "sourceB", "sourceb"]),
            "key": rng.choice(
                [None, {}] + [{"id": rng.choice(_DOC_IDS), "shard": 1}] * 5
            ),
            "value": rng.choice(
                [None, {}] + [{"_id": rng.choice(_DOC_IDS), **_document(rng)}] * 3
            ),
        }
        for seq in range(-5, 90)
    ]


def _generate_document_changes(rng):
    return [
        {
            "seq": seq,
            "doc_id": rng.choice(_DOC_IDS),
            "op": rng.choice(
                ["update"] * 7 + ["insert", "replace", "delete", "Update", "drop"]
            ),
            "ts": rng.choice(TIMESTAMPS),
            "doc": rng.choice([None, {}] + [_document(rng)] * 4),
            "removed": rng.choice(
                [None, [], [None], ["Kind", "props.k"], rng.sample(DOCUMENT.names, 2)]
            ),
        }
        for seq in range(-5, 90)
    ]
