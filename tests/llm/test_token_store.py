import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseledger.llm import perfect_hash, queries
from caseledger.llm.token_ids import Encoder, get_tokenizer_path
from caseledger.llm.token_store import TokenStore, write_token_store
from tests import support
from tests.llm.plain import load_reference_encoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows, collect_tuples

BYTE_LEVEL_VOCABULARY = get_tokenizer_path(queries.STORE_VOCABULARY)
WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aZ1.,!'éΣ😀\N{COMBINING ACUTE ACCENT}",
    "'s",
    "  ",
    "<|endoftext|>",
]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, BYTE_LEVEL_VOCABULARY)


@pytest.mark.parametrize(
    "vocabulary", [queries.STORE_VOCABULARY, queries.PACKING_VOCABULARY]
)
def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary):
    small_cache_encoder = Encoder(
        spark, get_tokenizer_path(vocabulary), cached_words=20
    )
    reference_encode = load_reference_encoder(get_tokenizer_path(vocabulary))

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(small_cache_encoder, texts) == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer_config = json.loads(Path(BYTE_LEVEL_VOCABULARY).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "spaced.json"
    path.write_text(json.dumps(tokenizer_config))
    assert encode_texts(Encoder(spark, path), ["One.\nTwo"]) == [
        load_reference_encoder(path)("One.\nTwo")
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 10, 5000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.column_stack([np.arange(count) // 2, np.arange(count) % 2]).astype(
        np.uint64
    )
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.slots(
        keys, pilots[perfect_hash.pilot_indices(keys, count)], count
    )
    assert sorted(slots) == list(range(count))


def test_shards_store_ordered_raw_ids_and_support_key_lookup(spark, encoder, tmp_path):
    texts = {7 * n: prose(n, n % 30) for n in range(200)}
    docs_df = documents(
        spark, [{"doc_id": n, "text": texts[n]} for n in reversed(texts)]
    )
    path = tmp_path / "a store"
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(docs_df, encoder, str(path), keys_per_index=50)
    reference_encode = load_reference_encoder(BYTE_LEVEL_VOCABULARY)
    shards = sorted(path.glob("shard-*.ids"))
    payload = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 1 and len(list(path.glob("index-*.mph"))) > 1
    assert payload.tolist() == [
        token for text in texts.values() for token in reference_encode(text)
    ]

    # Simulate a partial shard left by a task attempt on a lost executor.
    (path / "shard-000000-abandoned.ids").write_bytes(b"half")
    store = TokenStore(str(path))
    for doc_id in range(1400):
        actual = store.get(doc_id)
        assert (
            actual.tolist() == reference_encode(texts[doc_id])
            if doc_id in texts
            else actual is None
        )
    keys_df = spark.range(20).selectExpr("id AS doc_id", "0 AS copy")
    assert collect_tuples(store.fetch(keys_df), "doc_id") == [(0,), (7,), (14,)]
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, encoder, str(path))


def test_edge_case_rows_round_trip(spark, encoder, tmp_path):
    input_rows = EDGE_CASE_DOCUMENTS + [
        {"doc_id": 6, "text": f"more {n}"} for n in range(40)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, input_rows), "copy", "offset", "shard"
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store = write_token_store(docs_df, encoder, f"{tmp_path}/store")
    actual = sorted(
        collect_rows(store.fetch(store.keys(spark))), key=lambda row: row["start"]
    )
    reference_encode = load_reference_encoder(BYTE_LEVEL_VOCABULARY)
    expected = [
        row | {"token_ids": np.uint32(reference_encode(row["text"])).tobytes()}
        for row in input_rows
    ]
    assert collect_tuples(actual, "doc_id", "token_ids") == collect_tuples(
        expected, "doc_id", "token_ids"
    )
    assert [(row["doc_id"],) for row in actual] == collect_tuples(expected, "doc_id")
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(r["n_tokens"] for r in actual[:-1]),
    ]
    assert store.get(None, copy=1) is not None and store.get(None, copy=2) is None


def test_empty_store_returns_no_results(spark, encoder, tmp_path):
    store = write_token_store(documents(spark, []), encoder, f"{tmp_path}/store")
    assert collect_rows(store.fetch(store.keys(spark))) == [] and store.get(1) is None


def test_corpus_round_trips(spark, data_dir):
    reference_encode = load_reference_encoder(BYTE_LEVEL_VOCABULARY)
    expected = []
    start = 0
    for doc_id, text in collect_tuples(
        read_table_rows(data_dir, "documents"), "doc_id", "text"
    ):
        ids = reference_encode(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.uint32(ids))))
        start += len(ids)
    result_df = queries.stored_token_ids(spark, data_dir)
    assert (
        collect_tuples(result_df, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )
