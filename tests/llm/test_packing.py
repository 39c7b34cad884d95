import math
import zlib
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseledger.llm import packing, queries
from caseledger.llm.packing import assemble_sequences, match_and_fit, pack_documents
from caseledger.llm.token_ids import Encoder, get_tokenizer_path
from tests.llm.plain import load_reference_encoder
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from tests.support import (
    get_physical_plan,
    collect_rows,
    read_table_rows,
    collect_tuples,
)

VOCABULARY = get_tokenizer_path(queries.PACKING_VOCABULARY)


def get_validated_bin_lengths(placements, capacity):
    """Return each bin's length after asserting its items are contiguous and within capacity."""
    bin_lengths = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == bin_lengths[bin_id]
        bin_lengths[bin_id] += length
    assert all(length <= capacity for length in bin_lengths.values())
    return list(bin_lengths.values())


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, VOCABULARY)


def test_matches_large_items_and_places_small_items_by_best_fit():
    lengths = [40, 70, 60, 55, 35, 10, 30, 34]
    bins, offsets = match_and_fit(lengths, 100)
    assert bins == [1, 0, 1, 2, 2, 2, 0, 3]
    assert offsets == [60, 0, 0, 0, 55, 90, 70, 0]


def test_equal_length_items_are_placed_in_input_order():
    assert match_and_fit([5, 5, 5], 10) == ([0, 0, 1], [0, 5, 0])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)))
def test_no_two_bins_can_be_merged(lengths):
    smallest_two = sorted(
        get_validated_bin_lengths(zip(*match_and_fit(lengths, 30), lengths), 30)
    )[:2]
    assert len(smallest_two) < 2 or sum(smallest_two) > 30


def test_splits_only_documents_exceeding_capacity(spark, encoder):
    pieces_df = pack_documents(
        documents(spark, ["a " * 7, "a " * 8, "a " * 15]), encoder, capacity=8
    )
    expected = [(0, 0, 0, 8), (1, 0, 0, 8), (1, 1, 8, 1), (2, 0, 0, 8), (2, 1, 8, 8)]
    assert collect_tuples(pieces_df, "doc_id", "piece", "start", "length") == expected


def test_packs_consecutive_documents_without_shuffle(spark, encoder, monkeypatch):
    monkeypatch.setattr(
        packing, "materialize", materialize_spy := Mock(wraps=packing.materialize)
    )
    docs_df = spark.range(40, numPartitions=4).selectExpr(
        "id AS doc_id", "'a b' AS text"
    )
    pieces_df = pack_documents(docs_df, encoder, capacity=15, shuffle=False)
    assert "Exchange" not in get_physical_plan(pieces_df)
    assert "Exchange" not in get_physical_plan(materialize_spy.call_args.args[0])
    sequences = collect_tuples(assemble_sequences(pieces_df), "sequence_id", "doc_ids")
    assert [ids for _, ids in sequences] == [
        list(range(n, n + 5)) for n in range(0, 40, 5)
    ]


@pytest.mark.parametrize("shuffle", [False, True])
def test_repacks_partially_filled_sequences_across_pools(spark, encoder, shuffle):
    docs_df = spark.range(440, numPartitions=20).selectExpr(
        "id AS doc_id", "'a b' AS text"
    )
    pieces = collect_rows(
        pack_documents(docs_df, encoder, capacity=15, pool_size=50, shuffle=shuffle)
    )
    assert collect_tuples(pieces, "doc_id") == [(n,) for n in range(440)]
    assert (
        get_validated_bin_lengths(
            collect_tuples(pieces, "sequence_id", "offset", "length"), 15
        )
        == [15] * 88
    )


def test_handles_edge_case_and_duplicate_rows(spark, encoder):
    input_rows = EDGE_CASE_DOCUMENTS + [{"doc_id": 9, "text": "again"}] * 50
    docs_df = with_conflicting_columns(
        documents(spark, input_rows), "piece", "offset", "length"
    )
    pieces_df = pack_documents(docs_df, encoder, capacity=512, pool_size=8)
    reference_encode = load_reference_encoder(VOCABULARY)
    expected = [
        {
            "doc_id": row["doc_id"],
            "start": start,
            "token_ids": np.uint32(ids[start : start + 512]).tobytes(),
        }
        for row in input_rows
        for ids in [reference_encode(row["text"])]
        for start in range(0, len(ids), 512)
    ]
    assert collect_tuples(pieces_df, *expected[0]) == collect_tuples(
        expected, *expected[0]
    )
    bin_lengths = get_validated_bin_lengths(
        collect_tuples(pieces_df, "sequence_id", "offset", "length"), 512
    )
    sequences = collect_rows(assemble_sequences(pieces_df))
    assert sorted(len(row["token_ids"]) // 4 for row in sequences) == sorted(
        bin_lengths
    )
    assert collect_rows(pack_documents(documents(spark, []), encoder)) == []


def test_corpus_packing_is_lossless_and_near_optimal(spark, data_dir):
    reference_encode = load_reference_encoder(VOCABULARY)
    expected = [
        (doc_id, start, zlib.crc32(np.uint32(ids[start : start + 2048])))
        for doc_id, text in collect_tuples(
            read_table_rows(data_dir, "documents"), "doc_id", "text"
        )
        for ids in [reference_encode(text)]
        for start in range(0, len(ids), 2048)
    ]
    pieces = collect_rows(queries.packed_pieces(spark, data_dir))
    assert collect_tuples(pieces, "doc_id", "start", "ids_crc32") == expected
    bin_lengths = get_validated_bin_lengths(
        collect_tuples(pieces, "sequence_id", "offset", "length"), 2048
    )
    assert len(bin_lengths) <= 1.01 * math.ceil(sum(bin_lengths) / 2048)
