import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseledger.llm import queries
from caseledger.llm.quality_rules import (
    binomial_cdf,
    binomial_upper_bound,
    calibrate,
    apply_quality_policy,
)
from caseledger.llm.quality_signals import count_texts
from caseledger.schemas import INT, LONG, build_schema
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, read_table_rows, collect_tuples

LABEL = build_schema(doc_id=LONG, quality=INT)
TEXT_FRAGMENTS = st.sampled_from(["a ", "a ", "é\n", "#", "\t", "\n", "long-word-"])


def make_labelled_documents(spark, *groups):
    """Build document and label DataFrames from (count, lang, quality, is_uppercase) groups."""
    specs = [spec for count, *spec in groups for _ in range(count)]
    rows = [
        {"doc_id": n, "lang": lang, "quality": quality}
        | {"text": prose(n, 30).upper() if is_uppercase else prose(n, 30)}
        for n, (lang, quality, is_uppercase) in enumerate(specs)
    ]
    return documents(spark, rows), make_df(spark, LABEL, rows)


def count_rejected_by_language(docs_df, policy):
    return collect_tuples(
        apply_quality_policy(docs_df, policy)
        .filter("not kept")
        .groupBy("lang")
        .count(),
        "lang",
        "count",
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS), min_size=1))
def test_counts_match_reference(fragment_lists):
    texts = ["".join(fragments * 3) for fragments in fragment_lists]
    for text, actual in zip(texts, count_texts(pa.array(texts)).to_pylist()):
        expected = plain.compute_base_counts(text)
        del expected["base_failed"]
        assert expected.items() <= actual.items()


def test_base_rules_at_boundary_values(spark):
    passage = prose(1, 15)
    boundary_text = f"{passage} {prose(2, 70)} {passage}"
    texts = [
        prose(3, 19),
        prose(3, 20),
        boundary_text,
        f"{passage} {prose(2, 69)} {passage}",
    ]
    docs_df = documents(spark, texts)
    verdicts_df = apply_quality_policy(
        docs_df, calibrate(docs_df, make_df(spark, LABEL, []))
    )
    actual = collect_tuples(verdicts_df, "doc_id", "n_repeat_words", "kept")
    assert actual == [(0, 0, False), (1, 0, True), (2, 30, True), (3, 30, False)]


def test_binomial_cdf_and_upper_bound_match_exact_values():
    expected = sum(math.comb(60, k) * 0.1**k * 0.9 ** (60 - k) for k in range(4))
    assert binomial_cdf(3, 60, 0.1) == pytest.approx(expected)
    assert binomial_upper_bound(0, 59, 0.05) == pytest.approx(1 - 0.05 ** (1 / 59))
    assert binomial_upper_bound(5, 5, 0.05) == pytest.approx(1)


def test_skips_rule_for_stratum_with_high_false_rejection_rate(spark):
    docs_df, labels_df = make_labelled_documents(
        spark,
        (300, "aa", 1, False),
        (9000, "aa", 0, True),
        (170, None, 1, False),
        (30, None, 1, True),
    )
    policy = calibrate(docs_df, labels_df)
    assert count_rejected_by_language(docs_df, policy) == [("aa", 9000)]
    [certificate] = collect_rows(policy.certificates)
    assert certificate["stratum"] == '["aa"]' and certificate["risk_bound"] <= 0.05


def test_sparse_strata_are_pooled_and_certified_only_with_enough_labels(spark):
    def make_corpus(good_per_lang):
        groups = [(good_per_lang, lang, 1, False) for lang in "abc"] + [
            (20, "a", 0, True)
        ]
        return make_labelled_documents(spark, *groups)

    docs_df, labels_df = make_corpus(good_per_lang=60)
    policy = calibrate(docs_df, labels_df)
    assert {row["pool"] for row in collect_rows(policy.certificates)} == {"pooled"}
    assert count_rejected_by_language(docs_df, policy) == [("a", 20)]
    docs_df, labels_df = make_corpus(good_per_lang=15)
    assert count_rejected_by_language(docs_df, calibrate(docs_df, labels_df)) == []


def test_duplicate_texts_do_not_count_as_independent_samples(spark):
    texts = [prose(0, 30)] * 300 + [prose(n, 30).upper() for n in range(30)]
    labels = [{"doc_id": n, "quality": int(n < 300)} for n in range(330)]
    assert calibrate(
        documents(spark, texts), make_df(spark, LABEL, labels)
    ).certificates.isEmpty()


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "KEPT", "stratum", "rung", "a.b"
    )
    labels = [
        dict(zip(LABEL.names, pair)) for pair in [(6, 1), (6, 0), (7, None), (None, 1)]
    ]
    policy = calibrate(docs_df, make_df(spark, LABEL, labels))
    verdicts = collect_rows(apply_quality_policy(docs_df, policy))
    assert len(verdicts) == len(EDGE_CASE_DOCUMENTS)
    for row in verdicts:
        assert plain.compute_base_counts(row["text"]).items() <= row.items()
        assert (
            row["kept"] is not row["base_failed"]
            and row["rung"] == row["a.b"] == "clash"
        )
    empty_df = documents(spark, [])
    assert (
        collect_rows(
            apply_quality_policy(
                empty_df, calibrate(empty_df, make_df(spark, LABEL, []))
            )
        )
        == []
    )


def test_corpus_verdicts_agree_with_reference_and_labels(spark, data_dir):
    verdicts = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_verdicts(spark, data_dir))
    }
    for row in read_table_rows(data_dir, "documents"):
        assert (
            plain.compute_base_counts(row["text"]).items()
            <= verdicts[row["doc_id"]].items()
        )
    kept_by_quality = {0: [], 1: []}
    for label in read_table_rows(data_dir, "labels"):
        if not verdicts[label["doc_id"]]["base_failed"]:
            kept_by_quality[label["quality"]].append(verdicts[label["doc_id"]]["kept"])
    assert np.mean(kept_by_quality[1]) >= 0.95 and np.mean(kept_by_quality[0]) <= 0.25
