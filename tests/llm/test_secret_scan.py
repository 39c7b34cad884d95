"""Tests for secret scanning. All credentials in this file are dummy values."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseledger.llm import queries
from caseledger.llm.secret_scan import RULES, Rule, find_secrets, scan_documents
from caseledger.llm.trigram_index import Postings, build_index, build_postings
from caseledger.llm.trigram_queries import MATCH_ALL, build_trigram_query
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    get_physical_plan,
    collect_rows,
    read_table_rows,
    collect_tuples,
)

REGEX_ATOMS = [
    "a",
    "b",
    "K",
    "é",
    "abk",
    "[ab]",
    "[^a]",
    ".",
    r"\b",
    "(?=a)",
    "(?i:ks)",
]
CASE_FOLDING_CHARS = "\N{KELVIN SIGN}ſ"
PATTERNS = st.recursive(
    st.sampled_from(REGEX_ATOMS),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map("(?:%s|%s)".__mod__),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{4,5}"])).map(
            "(?:%s)%s".__mod__
        ),
    ),
    max_leaves=6,
)


def candidates(pattern, texts):
    postings = Postings(build_postings(pa.array(texts)).tobytes(), len(texts))
    return postings.candidates(build_trigram_query(re.compile(pattern)))


def find_secret_spans(docs_df, rules=RULES):
    results = collect_rows(scan_documents(docs_df, rules))
    assert results == collect_rows(find_secrets(build_index(docs_df), rules))
    return {
        row["text"]: [tuple(span.values()) for span in row["spans"]] for row in results
    }


@settings(max_examples=500, deadline=None, database=None)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from([*"abKé ", "abk", CASE_FOLDING_CHARS]), max_size=8)
    ),
)
def test_trigram_prefilter_has_no_false_negatives(pattern, fragment_lists):
    texts = ["", *map("".join, fragment_lists)]
    matching_indices = {
        index for index, text in enumerate(texts) if re.search(pattern, text)
    }
    assert matching_indices <= candidates(pattern, texts)


def test_posting_lists_prune_candidates():
    texts = ["an api_key", "APIKEY", "api and key", "secret", "sec", "ret"]
    assert candidates("api_?key|secret", texts) == {0, 1, 3}


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.compiled()) == MATCH_ALL
    ] == ["hex"]


def test_base_rules_at_boundary_values(spark):
    texts = [
        "😀é PassWord\" :  'abc123' token=12345 api_key=AKIA" + "A" * 16,
        "AKIA" + "A" * 15 + " " + "f" * 23 + " " + "F" * 30,
        "secret=" + "0" * 24,
        "token=token: abcdefgh",
        "paſſword=abcdefgh to\N{KELVIN SIGN}en=abcdefgh",
        prose(1, 150_000) + " apikey: at-the-very-end",
    ]
    spans_by_text = find_secret_spans(documents(spark, texts))
    assert spans_by_text == {text: plain.find_base_secrets(text) for text in texts}
    assert spans_by_text[texts[0]] == [
        ("assign", 3, 23),
        ("assign", 37, 65),
        ("access", 45, 65),
    ]
    assert (
        spans_by_text[texts[1]]
        == spans_by_text[texts[3]]
        == spans_by_text[texts[4]]
        == []
    )


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("private_key", "-----BEGIN RSA PRIVATE KEY-----\n" + "X" * 64),
        ("github_token", "ghp_" + "X" * 36),
        ("slack_token", "xoxb-" + "X" * 12),
        ("stripe_key", "sk_live_" + "X" * 20),
        ("google_key", "AIza" + "X" * 35),
        ("web_token", "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX"),
        ("bearer", "Authorization: Bearer " + "X" * 20),
        ("url_password", "://me:made-up@"),
    ],
)
def test_detects_known_credential_formats(spark, kind, secret):
    text = f"see {secret} here"
    assert find_secret_spans(documents(spark, [text])) == {
        text: [(kind, 4, 4 + len(secret))]
    }


def test_overlapping_spans_are_redacted_once(spark):
    docs_df = documents(spark, [f"a token={'0' * 24}{'Z' * 3} b {'1' * 24}", "clean"])
    result_df = find_secrets(build_index(docs_df))
    assert collect_tuples(result_df, "doc_id", "redacted") == [
        (0, "a [SECRET] b [SECRET]"),
        (1, None),
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_persisted_index_supports_new_rules(spark, tmp_path):
    docs_df = documents(spark, [f"ticket-{n}" for n in range(600)]).coalesce(1)
    build_index(docs_df).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    matches_df = find_secrets(index_df, [Rule("ticket", r"ticket-[25]55")]).filter(
        "size(spans) > 0"
    )
    assert index_df.count() == 3 and collect_tuples(matches_df, "doc_id") == [
        (255,),
        (555,),
    ]


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "spans", "postings"
    )
    results = collect_rows(
        find_secrets(build_index(docs_df, carry=["doc_id", "spans"]))
    )
    assert collect_tuples(results, "doc_id", "text") == collect_tuples(
        EDGE_CASE_DOCUMENTS, "doc_id", "text"
    )
    assert all(row["spans"] == [] for row in results)
    assert find_secret_spans(documents(spark, [])) == {}
    assert find_secret_spans(documents(spark, [None])) == {None: []}


def test_corpus_findings_match_full_scan(spark, data_dir):
    expected = []
    for doc_id, text in collect_tuples(
        read_table_rows(data_dir, "documents"), "doc_id", "text"
    ):
        spans = plain.find_base_secrets(text)
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    result_df = queries.secret_findings(spark, data_dir)
    assert collect_tuples(result_df, *result_df.columns[:5]) == expected
