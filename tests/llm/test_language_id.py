import zlib

import numpy as np
import pytest

from caseledger.llm import queries
from caseledger.llm.byte_gru import PADDING, ByteGru
from caseledger.llm.language_id import (
    identify_languages,
    detect_language_spans,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    collect_all_tuples,
    collect_rows,
    read_table_rows,
    collect_tuples,
)

# Two synthetic languages with the same letters in reverse order, distinguishable only by context.
RISING, FALLING = "abcde " * 60, "edcba " * 60


@pytest.fixture(scope="module")
def model(spark):
    texts = {"up": RISING, "down": FALLING, "other": prose(1, 200, "wxyz")}
    rows = [{"text": text, "lang": lang} for lang, text in texts.items()]
    invalid_rows = [{"text": "no language"}, {"text": "123", "lang": "digits"}]
    return train_language_model(documents(spark, rows + invalid_rows), steps=80)


def test_bptt_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*(5 * param.astype(float) for param in ByteGru.random(3, 2, rng)))
    windows = rng.integers(3, size=(6, 2))
    windows[4:, 1] = PADDING
    labels = rng.integers(2, size=windows.shape)
    _, gradients = network.gradients(windows, labels)
    for weights, gradient in zip(network, gradients):
        for index in np.argsort(-np.abs(gradient), axis=None)[:40]:
            losses = []
            for step in (1e-6, -2e-6):
                weights.flat[index] += step
                losses.append(network.gradients(windows, labels)[0])
            weights.flat[index] += 1e-6
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                gradient.flat[index], abs=1e-6
            )


def test_padding_does_not_affect_unpadded_positions():
    network = ByteGru.random(4, 3, np.random.default_rng(1))
    window = np.array([[104], [105], [33]])
    padded = np.vstack([window, np.full((5, 1), PADDING)])
    assert network.probabilities(padded)[:, :3] == pytest.approx(
        network.probabilities(window)
    )


def test_language_spans_label_every_position_using_context(spark, model):
    spans = collect_all_tuples(
        detect_language_spans(documents(spark, [RISING + FALLING, None, ""]), model)
    )
    labels = [lang for _, start, end, lang in spans for _ in range(start, end)]
    assert len(labels) == 720
    assert set(labels[:300]) == {"up"} and set(labels[420:]) == {"down"}
    assert collect_rows(detect_language_spans(documents(spark, [None]), model)) == []


def test_prediction_uses_full_text_and_ignores_input_label(spark, model):
    df = documents(
        spark, [{"doc_id": 0, "text": RISING * 30 + FALLING * 90, "lang": "up"}]
    )
    [prediction] = collect_rows(identify_languages(df, model))
    assert model.languages == ["down", "other", "up"]
    assert prediction["lang_pred"] == "down"
    assert prediction["probabilities"] == pytest.approx([0.75, 0, 0.25], abs=0.03)


def test_handles_edge_case_documents(spark, model):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "score", "carried", "has_letter"
    )
    predictions = collect_tuples(
        identify_languages(df, model), "doc_id", "lang_pred", "score"
    )
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS)
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (None, 1, 2, 3, 4)
    ]
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert collect_rows(identify_languages(documents(spark, []), model)) == []


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = train_language_model(documents(spark, []))
    predictions = identify_languages(documents(spark, ["words"]), untrained_model)
    assert collect_tuples(predictions, "lang_pred", "score") == [("und", 0)]


def test_held_out_accuracy(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    predictions = collect_rows(queries.document_languages(spark, data_dir))
    held_out = [row for row in predictions if row["held_out"]]
    assert len(predictions) == len(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        > 0.98
    )
