import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from caseledger.llm import queries, token_ids
from caseledger.llm.batches import SLICE_BYTES
from caseledger.llm.token_ids import Encoder, get_tokenizer_path
from tests.llm.plain import load_reference_encoder
from tests.llm.support import prose

VOCABULARY = get_tokenizer_path(queries.PACKING_VOCABULARY)


def measure_encoding_memory(encoder, texts):
    """Return the total bytes retained after encoding and the peak bytes allocated outside Arrow."""
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    return retained_bytes + pa.total_allocated_bytes() - initial_arrow_bytes, peak_bytes


def load_encoder(spark, **options):
    encoder = Encoder(spark, VOCABULARY, **options)
    encoder.encode(pa.array([""]))
    return encoder


def test_memory_per_cached_word_is_bounded(spark):
    text = prose(1, 50_000)
    retained_bytes, _ = measure_encoding_memory(load_encoder(spark), pa.array([text]))
    assert retained_bytes < 40 * len(set(text.split()))


def test_peak_memory_is_under_twice_input_size(spark):
    texts = pa.array(["So it is, and so it was. " * 160] * 1000)
    _, peak_bytes = measure_encoding_memory(load_encoder(spark), texts)
    assert peak_bytes < 2 * texts.nbytes


def test_full_cache_retains_earliest_and_most_recent_words(spark):
    encoder = load_encoder(spark, cached_words=300)
    texts = [pa.array(["".join(f" w{n}x{k}" for k in range(3))]) for n in range(200)]
    for text in texts:
        encoder.encode(text)
    cache_cls = token_ids._WordCache
    with patch.object(
        cache_cls, "_ask_library", autospec=True, side_effect=cache_cls._ask_library
    ) as tokenizer_spy:
        for index, expected_misses in (0, 0), (199, 0), (150, 3):
            encoder.encode(texts[index])
            assert (
                sum(len(call.args[1]) for call in tokenizer_spy.call_args_list)
                == expected_misses
            )


@pytest.mark.parametrize("cached_words", [0, 100, 10_000])
def test_multi_slice_encoding_matches_reference_tokenizer(spark, cached_words):
    encoder = load_encoder(spark, cached_words=cached_words)
    reference_encode = load_reference_encoder(VOCABULARY)
    passage = f"{prose(1, 300)} "
    long_text = passage * (SLICE_BYTES // len(passage) + 1)
    short_texts = [prose(2, 200), "é" * 100, passage]
    for texts in ["", long_text, "", *short_texts], [], ["", ""], short_texts:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [tokens.tolist() for tokens in np.split(ids, offsets)[1:-1]] == list(
            map(reference_encode, texts)
        )
