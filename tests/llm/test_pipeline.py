import pytest

import corpus_pipeline
from caseledger.workspace import materialize
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows, collect_tuples


def run_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, data_dir), name)
    return results


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    text = prose(1, 200)
    # The password is a dummy test value.
    texts = ["too short", text, f"{text} more", f"{prose(2, 30)} password=made-up"]
    texts += [prose(n, 30) for n in range(3, 21)]
    sources = ["small"] * 6 + ["large"] * 16
    rows = [
        {"doc_id": -1 - n, "text": texts[n], "source": sources[n]} for n in range(22)
    ]
    results = run_stages(spark, documents(spark, rows), data_dir)
    ids_by_stage = {
        name: {row["doc_id"] for row in collect_rows(df)}
        for name, df in results.items()
    }
    assert {row["doc_id"] for row in rows} - ids_by_stage["quality_rules"] == {-1}
    assert ids_by_stage["quality_rules"] - ids_by_stage["near_duplicates"] == {-2}
    assert ids_by_stage["secret_scan"] == ids_by_stage["near_duplicates"]
    redacted = f"{prose(2, 30)} [SECRET]"
    actual = collect_tuples(
        results["secret_scan"].filter("doc_id = -4"), "text", "n_chars"
    )
    assert actual == [(redacted, len(redacted))]
    source_counts_df = results["source_mixing"].groupBy("source").count()
    assert collect_tuples(source_counts_df, "source", "count") == [
        ("large", 16),
        ("small", 4),
    ]
    assert (
        ids_by_stage["packing"]
        == ids_by_stage["source_mixing"]
        == ids_by_stage["secret_scan"]
    )


def test_mixing_retains_all_documents_with_long_tail_sources(spark, data_dir):
    sources = ["web", "books"] * 300 + [f"site{n}" for n in range(21)]
    rows = [{"doc_id": n, "source": source} for n, source in enumerate(sources)]
    mixed_df = corpus_pipeline.mix_to_target_weights(
        spark, documents(spark, rows), data_dir
    )
    assert collect_tuples(mixed_df, "doc_id", "source") == collect_tuples(
        rows, "doc_id", "source"
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_stages_before_packing_preserve_input_schema(spark, data_dir, rows):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "row", "kept", "spans", "slot", "redacted"
    )
    *filtered_dfs, packed_df = run_stages(spark, docs_df, data_dir).values()
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    expected_ids = [(None,), (-(2**63),), (6,), (7,)] if rows else []
    assert collect_tuples(filtered_dfs[2], "doc_id") == expected_ids
    assert packed_df.isEmpty() == (not rows)


def test_output_corpus_is_quality_filtered_and_deduplicated(spark, data_dir):
    texts = dict(
        collect_tuples(read_table_rows(data_dir, "documents"), "doc_id", "text")
    )
    retained_texts = {
        n: texts[n]
        for (n,) in collect_tuples(corpus_pipeline.run(spark, data_dir), "doc_id")
    }
    assert len(retained_texts) > 0.6 * len(texts)
    assert not any(
        plain.compute_base_counts(text)["base_failed"]
        for text in retained_texts.values()
    )
    assert all(
        n == component_id
        for n, component_id in plain.find_duplicate_groups(retained_texts, 5).items()
    )
