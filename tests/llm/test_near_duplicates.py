import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseledger.llm import queries, queries_sql
from caseledger.llm.crowded_buckets import find_link_candidates
from caseledger.llm.near_duplicates import drop_near_duplicates, near_duplicates
from caseledger.llm.set_sketch import SetSketch
from caseledger.llm.similarity_tiles import Similarity
from tests import support
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows, collect_tuples

SKETCH = SetSketch(240)


def sketches(*hash_sets):
    return SKETCH.registers(
        np.concatenate(hash_sets), np.array([len(hashes) for hashes in hash_sets])
    )


def generate_hashes(seed, *shape):
    return np.random.default_rng(seed).integers(2**64, size=shape, dtype=np.uint64)


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_sketches_are_mergeable_and_batch_independent():
    hashes = generate_hashes(0, 50_000)
    left, right, union, empty = sketches(
        hashes[:30], hashes[20:90], hashes[:90], hashes[:0]
    )
    assert (SKETCH.merge(left, right) == union).all() and not empty.any()
    assert (sketches(hashes, hashes[:30])[1] == left).all()


@pytest.mark.parametrize(
    ("ours", "shared", "theirs"), [(10, 80, 10), (0, 4, 1), (100, 100, 300)]
)
def test_likelihood_estimates_jaccard_and_prefilters_without_false_negatives(
    ours, shared, theirs
):
    hashes = generate_hashes(1, 300, ours + shared + theirs)
    jaccard = shared / (ours + shared + theirs)
    left = sketches(*hashes[:, : ours + shared])
    right = sketches(*hashes[:, ours:])
    comparison = SKETCH.compare(
        left, right, np.full(300, ours + shared), np.full(300, shared + theirs)
    )
    assert comparison.estimate().mean() == pytest.approx(jaccard, abs=0.01)
    assert (comparison.may_reach(0.8) == (jaccard >= 0.8)).all()


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAé \n", max_size=30), min_size=1))
def test_shingle_sets_match_reference(texts):
    actual = [
        set(shingles.tolist())
        for shingles in Similarity(4).shingle_sets(pa.array(texts))
    ]
    expected = [plain.build_shingles(text, 4) for text in texts]
    assert [len(shingles & actual[0]) for shingles in actual] == [
        len(shingles & expected[0]) for shingles in expected
    ]
    assert list(map(len, actual)) == list(map(len, expected))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(200)]
    texts = [" ".join(words[: size + 4]) for size in (125, 100, 80, 63)]
    texts += ["Two Words", "two\nwords"]
    actual = collect_tuples(
        near_duplicates(documents(spark, texts)), "doc_id", "n_shingles", "component_id"
    )
    assert actual == [
        (0, 125, 0),
        (1, 100, 0),
        (2, 80, 0),
        (3, 63, 3),
        (4, 1, 4),
        (5, 1, 4),
    ]


@pytest.mark.parametrize("block_size", [7, 512])
def test_components_match_reference_for_large_buckets_near_threshold(spark, block_size):
    base_text = prose(0, 120)
    variants = [apply_random_edits(base_text, 1 + n % 5, n) for n in range(120)]
    derived_variants = [
        apply_random_edits(text, 2, -n) for n, text in enumerate(variants[::3])
    ]
    extended_texts = [f"{base_text} {prose(n, 10 * n)}" for n in range(1, 20)]
    texts = dict(
        enumerate(derived_variants + variants + extended_texts + [variants[0]] * 90)
    )
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        result_df = near_duplicates(
            documents(spark, texts.values()), block_size=block_size
        )
    expected = plain.find_duplicate_groups(texts, 5)
    assert 20 < len(set(expected.values())) < 150
    assert dict(collect_tuples(result_df, "doc_id", "component_id")) == expected


def test_components_match_reference_for_documents_with_shared_passage(spark):
    passage = prose(0, 150)
    texts = [f"{passage} {prose(n, 5 + n % 70)}" for n in range(1, 160)]
    texts = dict(enumerate(texts + [f"{text} again" for text in texts[::9]]))
    expected = plain.find_duplicate_groups(texts, 5)
    assert 40 < len(set(expected.values())) < 120
    result_df = near_duplicates(documents(spark, texts.values()), block_size=4)
    assert dict(collect_tuples(result_df, "doc_id", "component_id")) == expected


@pytest.mark.parametrize(
    ("own_words", "linkable"),
    [([11, 11, 11], []), ([4, 16, 17], [0, 1]), ([0, 20, 21], [0, 1])],
)
def test_prunes_bucket_members_that_cannot_reach_threshold(spark, own_words, linkable):
    passage = [f"common{n}" for n in range(80)]
    rows = [
        (
            key,
            0,
            0,
            key,
            80 + count,
            " ".join(passage + [f"own{key}-{n}" for n in range(count)]),
        )
        for key, count in enumerate(own_words)
    ]
    bucket_df = spark.createDataFrame(
        rows, "key band bucket component n_shingles text".split()
    )
    candidates_df = find_link_candidates(
        bucket_df.drop("text"), bucket_df.select("key", "text"), Similarity(1)
    )
    assert collect_tuples(candidates_df, "key", "hub") == [(key, 0) for key in linkable]


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "key", "kept", "row"
    )
    min_id, max_id = -(2**63), 2**63 - 1
    representatives = [
        (n, n, True) for n in (None, None, min_id, 1, 2, 3, 4, 5, 6, 6, 7, 8)
    ]
    actual = collect_tuples(near_duplicates(docs_df), "doc_id", "component_id", "kept")
    assert actual == [*representatives, (max_id, min_id, False)]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (n,) for n in (None, None, min_id, *range(1, 9))
    ]
    assert collect_rows(near_duplicates(documents(spark, []))) == []


def test_corpus_components_match_all_pairs_comparison(spark, data_dir):
    texts = dict(
        collect_tuples(read_table_rows(data_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(plain.build_shingles(texts[doc_id], 4)),
            component_id,
            doc_id == component_id,
        )
        for doc_id, component_id in plain.find_duplicate_groups(texts, 4).items()
    ]
    result_df = queries.near_duplicate_groups(spark, data_dir)
    assert (
        collect_tuples(result_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert (
            sorted(connection.sql(queries_sql.NEAR_DUPLICATE_GROUPS).fetchall())
            == expected
        )
